"""Batch jobs over a data folder: loads, cleaning, reports, quality checks, merges.

Every function takes a Spark session and the folder holding the input
tables, and returns the job's result as a DataFrame. Jobs that store a table
write it under a fresh folder of the shared root and return what they wrote.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.entities import ALL_ENTITIES, BY_NAME, CUSTOMERS, ORDERS
from larder.functions.parsing import number_text
from larder.jobs.common import declared_bronze_rows, export, table_path
from larder.operators import maintenance, quality
from larder.operators.aggregates import table_row_counts as count_tables
from larder.operators.joins import enrich_items
from larder.plans import baskets, cleaning, forecast, reports
from larder.sources.batch_load import load_all, load_entity, load_report
from larder.functions.json import json_field
from larder.sources.events import DEFAULT_PARTITION_KEY, encode_events, write_event_lines
from larder.sources.inference import column_types, read_csv_text, write_csv
from larder.sources.notices import landing_file_audit as audit_notices
from larder.sources.sinks import materialize_table
from larder.workspace import new_layout

# ---------------------------------------------------------------- loads


def _load(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    layout = new_layout(spark)
    e = BY_NAME[entity]
    dst = layout.processed(entity)
    load_entity(spark, table_path(data_dir, e.export_table), dst, e)
    return spark.read.parquet(dst)


def load_orders_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "orders")


def load_customers_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "customers")


def load_products_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "products")


def load_order_items_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "order_items")


def load_deliveries_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "deliveries")


def batch_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five loads in order, with rows read, written and dropped per entity."""
    layout = new_layout(spark)
    sources = {e.name: table_path(data_dir, e.export_table) for e in ALL_ENTITIES}
    destinations = {e.name: layout.processed(e.name) for e in ALL_ENTITIES}
    return load_report(spark, load_all(spark, sources, destinations))


def infer_export_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type of each column of the five exports, found from their CSV copies, which are written side by side."""
    layout = new_layout(spark)

    def one(table: str) -> DataFrame:
        path = layout.scratch(f"{table}_csv")
        write_csv(spark.read.parquet(table_path(data_dir, table)), path)
        return column_types(read_csv_text(spark, path)).select(F.lit(table).alias("table_name"), "*")

    with ThreadPoolExecutor(max_workers=len(ALL_ENTITIES)) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, [e.export_table for e in ALL_ENTITIES]))


# ---------------------------------------------------------------- events and notices


def encode_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order export rows as JSON events, written as JSON lines and read back with their keys."""
    layout = new_layout(spark)
    events = encode_events(spark, export(spark, data_dir, "orders"), ORDERS.key, ORDERS.columns)
    path = layout.scratch("order_events")
    write_event_lines(events, path)
    lines = spark.read.text(path)
    key = json_field("value", ORDERS.key, DEFAULT_PARTITION_KEY)
    return lines.select(key.alias("partition_key"), "value")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_notices(spark.read.parquet(table_path(data_dir, "landing_notices")))


# ---------------------------------------------------------------- cleaning


def _clean_and_store(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    layout = new_layout(spark)
    cleaned = cleaning.CLEANERS[entity](export(spark, data_dir, entity))
    cleaned.write.mode("overwrite").partitionBy("processing_date").parquet(layout.silver(entity))
    return spark.read.parquet(layout.silver(entity)).select(*cleaned.columns)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_store(spark, data_dir, "orders")


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_store(spark, data_dir, "customers")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_store(spark, data_dir, "products")


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_store(spark, data_dir, "order_items")


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_and_store(spark, data_dir, "deliveries")


def _clean(spark: SparkSession, data_dir: str, entity: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Cleaned rows of an entity; ``columns`` limits them to what a report reads."""
    return cleaning.CLEANERS[entity](export(spark, data_dir, entity), columns=columns)


def order_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return reports.order_preview(export(spark, data_dir, "orders"), n)


# ---------------------------------------------------------------- reports


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_revenue(_clean(spark, data_dir, "orders", ("city", "total_amount")))


def city_revenue_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_revenue_priced(_clean(spark, data_dir, "orders", ("city", "total_amount")))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_performance(
        _clean(spark, data_dir, "order_items", ("product_id", "quantity", "line_total")),
        _clean(spark, data_dir, "products", ("category",)),
    )


def delivery_sla(spark: SparkSession, data_dir: str, minutes: int = reports.SLA_MINUTES) -> DataFrame:
    return reports.delivery_sla(_clean(spark, data_dir, "deliveries", ("city", "delivery_minutes")), minutes)


def running_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.running_city_revenue(_clean(spark, data_dir, "orders", ("city", "order_date", "total_amount")))


def top_customers_by_orders(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return reports.top_customers_by_orders(_clean(spark, data_dir, "orders", ("customer_id", "city")), k)


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_spend_rank(export(spark, data_dir, "orders"), export(spark, data_dir, "customers"))


def monthly_order_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_order_change(export(spark, data_dir, "orders"))


def frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.frequent_customers(export(spark, data_dir, "orders"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention(_clean(spark, data_dir, "orders", ("customer_id", "order_date")))


def payment_method_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_method_share(_clean(spark, data_dir, "orders", ("payment_method", "total_amount")))


def enrich_items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_items(
        _clean(spark, data_dir, "order_items", ("order_id", "product_id", "quantity", "line_total")),
        _clean(spark, data_dir, "products", ("product_name", "category", "unit_price")),
    )


def product_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.product_revenue_rank(
        _clean(spark, data_dir, "order_items", ("product_id", "quantity", "line_total")),
        _clean(spark, data_dir, "products", ("product_name", "category")),
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.customer_lifetime_value(
        _clean(spark, data_dir, "orders", ("customer_id", "order_date", "total_amount"))
    )


def delivery_agent_performance(spark: SparkSession, data_dir: str, minutes: int = reports.SLA_MINUTES) -> DataFrame:
    return reports.delivery_agent_performance(
        _clean(spark, data_dir, "deliveries", ("agent_id", "agent_name", "delivery_minutes", "rating")), minutes
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products with their common baskets, as the table ``gold.products_bought_together``."""
    layout = new_layout(spark)
    counted, held = layout.scratch("product_pairs"), layout.scratch("product_baskets")
    lines = export(spark, data_dir, "order_items")
    counts = baskets.pair_counts(baskets.basket_chunks(lines))
    counts.write.parquet(counted)
    stored = spark.read.schema(counts.schema).parquet(counted)
    products = baskets.product_counts(stored)
    products.write.parquet(held)
    pairs = baskets.products_bought_together(stored, spark.read.schema(products.schema).parquet(held))
    return materialize_table(pairs, "gold", "products_bought_together", layout.gold("products_bought_together"))


def revenue_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The steps that lead from revenue by order to revenue by product."""
    return reports.revenue_gap(
        _clean(spark, data_dir, "orders", ("total_amount",)),
        _clean(spark, data_dir, "order_items", ("order_id", "product_id", "line_total")),
        export(spark, data_dir, "products"),
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each product is expected to sell next month, with a backtest on the last month."""
    path = new_layout(spark).scratch("monthly_sales")
    sales = forecast.monthly_sales(export(spark, data_dir, "orders"), export(spark, data_dir, "order_items"))
    sales.write.parquet(path)
    return forecast.product_demand_forecast(spark.read.schema(sales.schema).parquet(path))


# ---------------------------------------------------------------- quality


def _exports(spark: SparkSession, data_dir: str) -> dict[str, tuple[DataFrame, str]]:
    return {e.export_table: (export(spark, data_dir, e.name), e.key) for e in ALL_ENTITIES}


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [quality.null_check(df, name) for name, (df, _) in _exports(spark, data_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(_exports(spark, data_dir))


#: Child table, key column (named alike in both tables) and parent table.
EXPORT_LINKS = (
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_order_items", "order_id", "raw_orders"),
    ("raw_order_items", "product_id", "raw_products"),
    ("raw_deliveries", "order_id", "raw_orders"),
)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per link between exports, the rows that point to nothing."""
    tables = {name: df for name, (df, _) in _exports(spark, data_dir).items()}
    parts = [
        quality.foreign_key_check(tables[child], tables[parent], key).select(
            F.lit(child).alias("child_table"), F.lit(key).alias("key_column"), F.lit(parent).alias("parent_table"), "*"
        )
        for child, key, parent in EXPORT_LINKS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def delivery_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders to look into: refunds due, missing deliveries and stale statuses."""
    orders, updates, deliveries = (
        spark.read.parquet(table_path(data_dir, t)) for t in ("raw_orders", "order_updates", "raw_deliveries")
    )
    return quality.delivery_status_conflicts(orders, updates, deliveries)


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [quality.profile_table(df, name, key) for name, (df, key) in _exports(spark, data_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_summary(_exports(spark, data_dir))


INPUT_TABLES = (
    "raw_orders", "raw_customers", "raw_products", "raw_order_items", "raw_deliveries",
    "landed_events", "landing_notices", "order_updates",
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_tables({t: spark.read.parquet(table_path(data_dir, t)) for t in INPUT_TABLES})


def order_rules() -> dict:
    """The two table rules of bronze orders: an id is present, the amount is not negative."""
    return {
        "order_id_not_null": F.col("order_id").isNotNull(),
        "total_amount_non_negative": number_text("total_amount") >= 0,
    }


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_constraints(declared_bronze_rows(spark, data_dir, "orders"), order_rules())


VALIDATED = {
    "orders_bronze": ("orders", "order_id", ("order_id", "customer_id", "order_date", "total_amount", "status", "city")),
    "customers_bronze": ("customers", "customer_id", ("customer_id", "name", "city", "membership_tier")),
}


def validate_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        quality.validate_table(declared_bronze_rows(spark, data_dir, feed), name, key, expected)
        for name, (feed, key, expected) in VALIDATED.items()
    ]
    return quality.require_rows(parts[0].unionByName(parts[1]))


# ---------------------------------------------------------------- merges and maintenance


def _typed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = spark.read.parquet(table_path(data_dir, "order_updates"))
    return cleaning.type_orders(updates.select(*ORDERS.columns, "updated_at"))


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections merged into silver orders, written to a new location and read back."""
    layout = new_layout(spark)
    target = cleaning.order_columns(_clean(spark, data_dir, "orders"))
    merged = maintenance.upsert(target, _typed_updates(spark, data_dir), [ORDERS.key])
    merged.write.mode("overwrite").parquet(layout.silver("orders_merged"))
    return spark.read.parquet(layout.silver("orders_merged"))


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row-level changes that the corrections make to silver orders."""
    updates = _typed_updates(spark, data_dir)
    # All rows of an id go through cleaning together, so the choice among them can come first.
    touched = maintenance.keyed_rows(export(spark, data_dir, "orders"), updates, [ORDERS.key])
    before = cleaning.order_columns(cleaning.clean_orders(touched))
    return maintenance.change_feed(before, updates, [ORDERS.key], ORDERS.columns)


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver customers with the customer feed's latest record per id merged in.

    The feed's records are cleaned like silver customers; of several records
    for one id the one that landed last wins. Untouched customers keep every
    row they had (silver customers are not deduplicated).
    """
    target = _clean(spark, data_dir, "customers").drop("processing_date")
    feed = declared_bronze_rows(spark, data_dir, "customers")
    cleaned = cleaning.type_customers(feed.filter(F.col("customer_id").isNotNull()))
    cols = [c for c in CUSTOMERS.columns if c != CUSTOMERS.key]
    latest = cleaned.groupBy(CUSTOMERS.key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols], F.col("_landed_at")), "_landed_at").alias("r")
    ).select(CUSTOMERS.key, *[F.col("r").getField(c).alias(c) for c in cols], F.col("r._landed_at").alias("updated_at"))
    return maintenance.upsert(target, latest, [CUSTOMERS.key])


def compact_cluster_orders(spark: SparkSession, data_dir: str, n_files: int = 3) -> DataFrame:
    layout = new_layout(spark)
    dst = layout.silver("orders_clustered")
    maintenance.compact_and_cluster(cleaning.order_columns(_clean(spark, data_dir, "orders")), dst, "city", n_files, few_values=True)
    return spark.read.parquet(dst)


def table_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes of silver orders as written by day, and of its clustered copy."""
    layout = new_layout(spark)
    written = layout.silver("orders")
    clustered = layout.silver("orders_clustered")
    orders = _clean(spark, data_dir, "orders")
    orders.write.mode("overwrite").partitionBy("processing_date").parquet(written)
    maintenance.compact_and_cluster(spark.read.parquet(written), clustered, "city", 3)
    return maintenance.table_file_stats(spark, written).select(
        F.lit("silver_orders").alias("table_name"), "num_files", "size_bytes"
    ).unionByName(
        maintenance.table_file_stats(spark, clustered).select(
            F.lit("silver_orders_clustered").alias("table_name"), "num_files", "size_bytes"
        )
    )
