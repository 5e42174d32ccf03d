"""Silver streams: bronze rows cleaned, typed and, for keyed entities, kept once per key.

Customers are appended as they come (no dedup), through the streaming file
sink. Orders, products, order lines and deliveries keep one row per key over
all runs, and the version that landed first wins. Each micro-batch:

1. cleans and types its rows (orders are purged of missing ids and
   negative amounts first, as bronze itself stays append-only);
2. keeps, per key, the row with the earliest landing time, with a
   ``min_by`` aggregate whose map-side partial step shrinks a hot key before
   the shuffle;
3. drops keys silver already holds;
4. appends the rest, partitioned by processing date.

The keys already in silver are the dedup state. It lives in the silver table
itself, so it survives restarts, and a batch replayed after a failure finds
its keys already present and appends nothing again. The lookup reads only
silver's key column, within the range of the batch's keys, and Spark picks the
join from the measured sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.entities import BY_NAME
from larder.functions.columns import named
from larder.operators.lineage import stamp_processing_date
from larder.plans.cleaning import (
    purge_invalid_orders,
    type_customers,
    type_deliveries,
    type_order_items,
    type_orders,
    type_products,
)
from larder.operators.filters import drop_null_keys
from larder.streaming.bronze import LANDED_AT, bronze_schema, carried_fields
from larder.workspace import Layout, ensure_table

TYPERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "orders": lambda df: type_orders(purge_invalid_orders(df)),
    "customers": lambda df: type_customers(drop_null_keys(df, "customer_id")),
    "products": lambda df: type_products(drop_null_keys(df, "product_id")),
    "order_items": lambda df: type_order_items(drop_null_keys(df, "item_id")),
    "deliveries": lambda df: type_deliveries(drop_null_keys(df, "delivery_id")),
}


def clean_bronze(df: DataFrame, entity: str) -> DataFrame:
    """Typed silver rows of a bronze frame (batch or stream), without dedup."""
    return stamp_processing_date(TYPERS[entity](df))


def earliest_per_key(df: DataFrame, key: str, order_col: str = LANDED_AT) -> DataFrame:
    """One row per key: the one with the smallest ``order_col`` (ties: any one)."""
    cols = [c for c in df.columns if c != key]
    first = F.min_by(F.struct(*map(named, cols)), F.col(order_col))
    return (
        df.groupBy(key)
        .agg(first.alias("_row"))
        .select(key, *[F.col("_row").getField(c).alias(c) for c in cols])
        .select(*map(named, df.columns))
    )


def new_keys_only(spark: SparkSession, batch: DataFrame, silver_path: str, key: str) -> DataFrame:
    """Rows of ``batch`` whose key silver does not hold yet.

    Only keys between the batch's smallest and largest are looked up. Where ids grow with
    time, as order ids do, that leaves out the files and row groups of older days.
    """
    ensure_table(spark, silver_path, f"`{key}` string, processing_date date", ("processing_date",))
    low, high = batch.agg(F.min(key), F.max(key)).first()
    existing = spark.read.schema(f"`{key}` string").parquet(silver_path).filter(F.col(key).between(low, high))
    return batch.join(existing, key, "left_anti")


def dedup_batch_writer(spark: SparkSession, entity: str, silver_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that appends the batch's first-landed new keys to silver."""
    key = BY_NAME[entity].key

    def write(batch: DataFrame, batch_id: int) -> None:
        first = earliest_per_key(clean_bronze(batch, entity), key).persist()
        try:
            fresh = new_keys_only(spark, first, silver_path, key)
            fresh = fresh.sortWithinPartitions("processing_date", key)  # narrow key ranges for later lookups
            fresh.write.mode("append").partitionBy("processing_date").parquet(silver_path)
        finally:
            first.unpersist()

    return write


def silver_schema(spark: SparkSession, bronze_schema: StructType, entity: str) -> StructType:
    """Schema of a silver table: the cleaning step applied to the bronze schema."""
    return clean_bronze(spark.createDataFrame([], bronze_schema), entity).schema


def stream_silver(
    spark: SparkSession, layout: Layout, entity: str, bronze_schema: StructType, *, query_suffix: str = ""
):
    """Start the silver query of one entity over its bronze table; returns the query.

    The query drains what bronze holds now and stops (available-now trigger).
    """
    ensure_table(spark, layout.silver(entity), silver_schema(spark, bronze_schema, entity), ("processing_date",))
    bronze = spark.readStream.schema(bronze_schema).parquet(layout.bronze(entity))
    writer_base = bronze
    checkpoint = layout.checkpoint(f"silver_{entity}")
    if entity == "customers":
        rows = clean_bronze(writer_base, entity)
        return (
            rows.writeStream.format("parquet")
            .option("checkpointLocation", checkpoint)
            .partitionBy("processing_date")
            .outputMode("append")
            .trigger(availableNow=True)
            .queryName(f"silver_{entity}{query_suffix}")
            .start(layout.silver(entity))
        )
    return (
        writer_base.writeStream.foreachBatch(dedup_batch_writer(spark, entity, layout.silver(entity)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(f"silver_{entity}{query_suffix}")
        .start()
    )


def read_silver(spark: SparkSession, layout: Layout, entity: str) -> DataFrame:
    """A silver table as a batch frame, its schema derived from the bronze table's."""
    schema = silver_schema(spark, bronze_schema(carried_fields(spark, layout, entity)), entity)
    return spark.read.schema(schema).parquet(layout.silver(entity))
