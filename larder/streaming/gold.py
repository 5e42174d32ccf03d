"""Gold tables: small aggregates rebuilt from silver, merged and clustered.

A gold build aggregates the whole silver table, merges the result into the
current gold table on its grouping key (NULL matching NULL), and rewrites
the merged rows into a few files clustered by that key. Each step reads one
location and writes another, so the table being replaced is never read and
overwritten in the same job.

The live city revenue view is a streaming aggregate instead: its per-city
state lives in the query's checkpoint, every micro-batch folds only the new
silver rows into it, and the complete result (one row per city) is written
as a snapshot labelled with the batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.functions.money import money
from larder.operators.maintenance import compact_and_cluster, upsert
from larder.plans.reports import city_revenue, delivery_sla, product_performance
from larder.workspace import Layout, ensure_table

GOLD_FILES = 3


def build_gold(
    spark: SparkSession,
    layout: Layout,
    name: str,
    aggregate: DataFrame,
    key: str,
    n_files: int = GOLD_FILES,
) -> DataFrame:
    """Replace gold table ``name`` with ``aggregate``, merged on ``key`` and clustered by it."""
    target = layout.gold(name)
    staged = layout.scratch(f"gold_{name}_merged")
    ensure_table(spark, target, aggregate.schema)
    current = spark.read.schema(aggregate.schema).parquet(target)
    # The aggregate is grouped on the key, so its keys are unique by construction.
    merged = upsert(current, aggregate, [key], check_unique=False)
    merged.write.mode("overwrite").parquet(staged)
    compact_and_cluster(spark.read.parquet(staged), target, key, n_files)
    return spark.read.parquet(target)


GOLD_TABLES: dict[str, tuple[str, Callable[..., DataFrame]]] = {
    "city_revenue": ("city", lambda silver: city_revenue(silver["orders"])),
    "product_performance": (
        "category",
        lambda silver: product_performance(silver["order_items"], silver["products"]),
    ),
    "delivery_sla": ("city", lambda silver: delivery_sla(silver["deliveries"])),
}


def build_gold_tables(
    spark: SparkSession, layout: Layout, silver: dict[str, DataFrame], names: Sequence[str] = tuple(GOLD_TABLES)
) -> dict[str, DataFrame]:
    """Build the gold tables side by side, each from its own driver thread."""

    def one(name: str) -> DataFrame:
        key, fn = GOLD_TABLES[name]
        return build_gold(spark, layout, name, fn(silver), key)

    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        futures = {name: pool.submit(one, name) for name in names}
        return {name: f.result() for name, f in futures.items()}


def city_revenue_state(orders: DataFrame) -> DataFrame:
    """Per-city running state: order count, exact revenue and count of priced orders."""
    return orders.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(money("total_amount")).alias("revenue"),
        F.count("total_amount").alias("priced_orders"),
    )


def city_revenue_view(state: DataFrame) -> DataFrame:
    revenue = F.col("revenue").cast("double")
    return state.select(
        "city",
        "total_orders",
        revenue.alias("total_revenue"),
        (revenue / F.col("priced_orders")).alias("avg_order_value"),
    )


def stream_city_revenue(spark: SparkSession, layout: Layout, silver_orders_schema: StructType, name: str = "live_city_revenue"):
    """Start the live city revenue query over silver orders; returns the query.

    Output mode is complete: the state is one row per city, so each batch
    writes the full, small result. The snapshot of batch ``n`` is written to
    ``batch_id=n``, which a replay of the same batch simply overwrites.
    """
    silver = spark.readStream.schema(silver_orders_schema).parquet(layout.silver("orders"))
    target = layout.gold(name)

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            city_revenue_view(batch)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{target}/batch_id={batch_id}")
        )

    return (
        city_revenue_state(silver)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", layout.checkpoint(name))
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest ``batch_id=`` snapshot under ``path``."""
    snaps = spark.read.parquet(path)
    newest = snaps.agg(F.max("batch_id").alias("batch_id"))
    return snaps.join(F.broadcast(newest), "batch_id", "left_semi").drop("batch_id")
