"""Incremental jobs over a data folder's landed lines: bronze, silver, gold, refresh.

Each job runs the real streaming queries (checkpointed, available-now
triggers) into a fresh folder of the shared root and returns the table they
produced. Checks that only read bronze compute its rows in one batch pass
(see :func:`larder.jobs.common.bronze_rows`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.entities import ALL_ENTITIES
from larder.functions.columns import named
from larder.jobs.common import BATCH_SOURCE, bronze_rows, declared_bronze_rows, landed_lines, landing_source
from larder.operators import quality
from larder.operators.lineage import new_run_id
from larder.plans import reports
from larder.plans.cleaning import purge_invalid_orders
from larder.sources.catalog import register_tables
from larder.streaming import refresh
from larder.streaming.bronze import bronze_columns, read_bronze
from larder.streaming.gold import build_gold, GOLD_TABLES, latest_snapshot, stream_city_revenue
from larder.streaming.live_orders import read_orders_by_hour, stream_orders_by_hour
from larder.streaming.schema import SchemaStore, evolve_feed_schema
from larder.streaming.silver import read_silver
from larder.streaming.strict import read_quarantine, stream_strict_ingest
from larder.workspace import Layout, new_layout

FEEDS = tuple(e.name for e in ALL_ENTITIES)

BRONZE_LINEAGE = ("_source", "_ingest_ts", "_file_name", "_file_path", "_run_id", "ingest_date")


def _bronze_view(df: DataFrame) -> DataFrame:
    """Data columns in landing order, then lineage, as bronze readers see them."""
    data = [c for c in bronze_columns(df) if c not in BRONZE_LINEAGE]
    return df.select(*map(named, data), *BRONZE_LINEAGE)


def _run_bronze(spark: SparkSession, data_dir: str, feeds: Sequence[str]) -> Layout:
    layout = new_layout(spark)
    refresh.ingest(spark, landing_source(spark, data_dir), layout, list(feeds), new_run_id())
    return layout


def _run_silver(spark: SparkSession, data_dir: str, entities: Sequence[str]) -> Layout:
    layout = _run_bronze(spark, data_dir, entities)
    refresh.silver(spark, layout, list(entities))
    return layout


# ---------------------------------------------------------------- bronze


def _bronze_ingest(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    layout = _run_bronze(spark, data_dir, [feed])
    return _bronze_view(read_bronze(spark, layout, feed))


def bronze_ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_ingest(spark, data_dir, "orders")


def bronze_ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_ingest(spark, data_dir, "customers")


def bronze_ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_ingest(spark, data_dir, "products")


def bronze_ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_ingest(spark, data_dir, "order_items")


def bronze_ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bronze_ingest(spark, data_dir, "deliveries")


def bronze_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each bronze table after an ingest run of all five feeds."""
    layout = _run_bronze(spark, data_dir, FEEDS)
    parts = [
        read_bronze(spark, layout, f).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(f).alias("feed"), "row_count"
        )
        for f in FEEDS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def evolve_event_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed's carried schema after a run over all landed lines."""
    layout = new_layout(spark)
    store = SchemaStore(spark, layout.schema_store("orders"))
    lines = landed_lines(spark, data_dir).filter(F.col("feed") == "orders")
    evolve_feed_schema(store, lines)
    return (
        store.rows().filter(F.col("field_name").isNotNull())
        .groupBy("field_name")
        .agg(F.min("first_landed_at").alias("first_landed_at"))
        .select("field_name", F.lit("string").alias("data_type"), "first_landed_at")
    )


EXPECTED_ORDER_FIELDS = (
    "order_id", "customer_id", "order_date", "order_time", "status", "total_amount",
    "delivery_minutes", "payment_method", "city", "event_timestamp", "event_time", "ingest_date",
)


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-feed fields the bronze schema does not expect, and expected fields that never arrive."""
    lines = landed_lines(spark, data_dir).filter(F.col("feed") == "orders")
    holding = (
        lines.select("landed_at", F.explode(F.array_distinct(F.json_object_keys("body"))).alias("column_name"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("first_landed_at"))
    )
    expected = spark.createDataFrame([(n,) for n in EXPECTED_ORDER_FIELDS], "column_name string")
    joined = holding.join(F.broadcast(expected.withColumn("_expected", F.lit(True))), "column_name", "full_outer")
    problem = F.when(F.col("_expected").isNull(), F.lit("extra")).when(F.col("lines").isNull(), F.lit("missing"))
    return joined.select(
        "column_name",
        problem.alias("problem"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        "first_landed_at",
    ).filter(F.col("problem").isNotNull())


def strict_order_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order events without schema evolution; returns the lines kept out of bronze, with the reason."""
    layout = new_layout(spark)
    lines = landing_source(spark, data_dir).stream("orders")
    query = stream_strict_ingest(spark, layout, "orders", lines, EXPECTED_ORDER_FIELDS, source=BATCH_SOURCE, run_id=new_run_id())
    query.awaitTermination()
    return read_quarantine(spark, layout, "orders")


def purge_invalid_bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return purge_invalid_orders(bronze_rows(spark, data_dir, "orders"))


def late_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing month: live order events and those that landed a day or more late."""
    return reports.late_order_events(landed_lines(spark, data_dir))


def delivered_orders(spark: SparkSession, data_dir: str, status: str = reports.DELIVERED) -> DataFrame:
    return reports.delivered_orders(declared_bronze_rows(spark, data_dir, "orders"), status)


# ---------------------------------------------------------------- silver

SILVER_TAIL = ("processing_date",)


def _silver_view(df: DataFrame, entity: str) -> DataFrame:
    cols = [c for c in bronze_columns(df) if c not in BRONZE_LINEAGE + SILVER_TAIL + ("pickup_ts", "drop_ts")]
    extra = ("pickup_ts", "drop_ts") if entity == "deliveries" else ()
    return df.select(*map(named, cols), *BRONZE_LINEAGE, *extra, *SILVER_TAIL)


def _silver_stream(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    layout = _run_silver(spark, data_dir, [entity])
    return _silver_view(read_silver(spark, layout, entity), entity)


def silver_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_stream(spark, data_dir, "orders")


def silver_customers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_stream(spark, data_dir, "customers")


def silver_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_stream(spark, data_dir, "products")


def silver_order_items_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_stream(spark, data_dir, "order_items")


def silver_deliveries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_stream(spark, data_dir, "deliveries")


def reconcile_silver_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the silver jobs read and kept per entity, after a full bronze and silver run."""
    layout = _run_silver(spark, data_dir, FEEDS)
    pairs = {}
    for e in FEEDS:
        before = read_bronze(spark, layout, e)
        if e == "orders":
            before = purge_invalid_orders(before)
        pairs[e] = (before, read_silver(spark, layout, e))
    return quality.reconcile_counts(pairs)


# ---------------------------------------------------------------- gold


def _gold(spark: SparkSession, data_dir: str, name: str, entities: Sequence[str]) -> DataFrame:
    layout = _run_silver(spark, data_dir, entities)
    key, fn = GOLD_TABLES[name]
    silver = {e: read_silver(spark, layout, e) for e in entities}
    return build_gold(spark, layout, name, fn(silver), key)


def gold_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir, "city_revenue", ["orders"])


def gold_product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _gold(spark, data_dir, "product_performance", ["order_items", "products"])
    return df.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last())


def gold_delivery_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gold(spark, data_dir, "delivery_sla", ["deliveries"])


def streaming_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live city revenue kept by a stateful streaming aggregate over silver orders."""
    layout = _run_silver(spark, data_dir, ["orders"])
    schema = read_silver(spark, layout, "orders").schema
    stream_city_revenue(spark, layout, schema).awaitTermination()
    return latest_snapshot(spark, layout.gold("live_city_revenue"))


def live_orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders and their value per city and UTC hour, from a stream of the landed lines."""
    layout = new_layout(spark)
    stream_orders_by_hour(spark, layout, landing_source(spark, data_dir).stream("orders")).awaitTermination()
    return read_orders_by_hour(spark, layout)


def refresh_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    layout = new_layout(spark)
    return refresh.refresh_layers(spark, landing_source(spark, data_dir), layout)


def register_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every layer, then register its tables under bronze, silver and gold databases."""
    layout = new_layout(spark)
    refresh.refresh_layers(spark, landing_source(spark, data_dir), layout)
    suffix = layout.base.rsplit("-", 1)[-1][:8]
    listings = []
    for layer, names, path_of in (
        ("bronze", FEEDS, layout.bronze),
        ("silver", FEEDS, layout.silver),
        ("gold", tuple(GOLD_TABLES), layout.gold),
    ):
        db = f"{layer}_{suffix}"
        listing = register_tables(
            spark, db, {n: path_of(n) for n in names}, database_location=f"{layout.base}/_catalog/{layer}"
        )
        listings.append(listing.select(F.lit(layer).alias("layer"), "namespace", "tableName"))
    out = listings[0]
    for p in listings[1:]:
        out = out.unionByName(p)
    return out
