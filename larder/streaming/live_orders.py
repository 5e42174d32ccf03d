"""Live orders and their value per city and hour, kept current while events stream in.

Every event that was ever counted is remembered, by the digest of its text, in the
query's state store. So an event that lands again counts once, however much later,
and a late one still counts in its own hour: there is no watermark after which
either would be dropped. The hourly totals are state too. Each micro-batch stores only
the totals it changed, under its batch number, which a batch repeated after a failure
replaces; a reader takes each hour's latest totals.

The remembered digests grow with the events (32 bytes each). On a cluster, keep them on
the executors' disks with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.json import select_text_fields
from larder.functions.money import money
from larder.functions.parsing import event_instant, number_text
from larder.streaming.bronze import is_json_object
from larder.workspace import Layout, ensure_table

TABLE = "live_orders_by_hour"
TOTALS = "city string, hour_start timestamp, orders bigint, order_value decimal(38,10)"
HOUR_SECONDS = 3600


def live_orders(lines: DataFrame) -> DataFrame:
    """Live order events among landed lines: ``event``, a digest of the text, ``city``, ``hour_start`` and ``amount``.

    Live events are JSON objects with a readable ``event_time``; replayed export rows
    have none.
    """
    events = lines.filter((F.col("feed") == "orders") & is_json_object(F.col("body"))).withColumn("event", F.unhex(F.sha2("body", 256)))
    fields = select_text_fields(events, "body", {c: c for c in ("city", "event_time", "total_amount")}, ["event"])
    seconds = F.unix_seconds(event_instant("event_time"))
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(HOUR_SECONDS)))  # UTC, whatever the session's zone
    return fields.select("event", "city", hour.alias("hour_start"), money(number_text("total_amount")).alias("amount")).filter("hour_start IS NOT NULL")


def orders_by_hour(events: DataFrame) -> DataFrame:
    """Distinct events counted and summed per city and hour (batch or stream)."""
    totals = events.dropDuplicates(["event"]).groupBy("city", "hour_start")
    return totals.agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("order_value"))


def stream_orders_by_hour(spark: SparkSession, layout: Layout, lines: DataFrame) -> StreamingQuery:
    """Fold the lines that landed since the last run into the hourly totals, then stop; returns the started query."""
    target = layout.gold(TABLE)
    ensure_table(spark, target, f"{TOTALS}, batch_id bigint", ("batch_id",))

    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    return (
        orders_by_hour(live_orders(lines))
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", layout.checkpoint(TABLE))
        .trigger(availableNow=True)
        .queryName(TABLE)
        .start()
    )


def read_orders_by_hour(spark: SparkSession, layout: Layout) -> DataFrame:
    """The current totals per city and hour; a city that is NULL or absent is one group."""
    stored = spark.read.schema(f"{TOTALS}, batch_id bigint").parquet(layout.gold(TABLE))
    latest = stored.groupBy("city", "hour_start").agg(F.max_by(F.struct("orders", "order_value"), "batch_id").alias("t"))
    return latest.select("city", "hour_start", "t.orders", F.col("t.order_value").cast("double").alias("order_value"))
