"""Encoding export rows as JSON events for replay into the stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.functions.dates import event_time_text
from larder.functions.json import row_to_json

# Partition key an event gets when its key field is NULL.
DEFAULT_PARTITION_KEY = "1"


def encode_events(spark: SparkSession, df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """(partition_key, value) per row: the row as a JSON object plus ``event_timestamp``.

    Every column is written under its name, NULLs kept as JSON null;
    ``event_timestamp`` is the run's UTC time. The partition key is the key
    column's value, or ``1`` when it is NULL.
    """
    cols = list(columns or df.columns)
    stamped = df.select(*cols, event_time_text(spark).alias("event_timestamp"))
    return stamped.select(
        F.coalesce(F.col(key), F.lit(DEFAULT_PARTITION_KEY)).alias("partition_key"),
        row_to_json([*cols, "event_timestamp"]).alias("value"),
    )


def write_event_lines(events: DataFrame, path: str) -> int:
    """Write each event's JSON as one line of text files; returns the number written."""
    written = Observation("events_written")
    events.select("value").observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").text(path)
    return int(written.get["n"])
