"""Landed event lines: where streamed JSON arrives before bronze.

A landed line is one line of a JSON file in the landing folder, with the
file's path (relative to the landing root), its feed and the time the file
landed. Two sources give the same shape:

* :func:`line_table_stream` reads a table that already holds landed lines
  (``event_file, line_no, feed, landed_at, body``), as new Parquet files of
  that table arrive;
* :func:`json_file_stream` reads the raw JSON files of one feed under
  ``<landing>/streaming/<feed>/yyyy/MM/dd/HH/`` as text, taking the file
  path and modification time from the file metadata.

Both are file-source streams: the checkpoint records the files already read,
so a restart reads only files not yet processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

LANDED_LINE_SCHEMA = StructType(
    [
        StructField("event_file", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("feed", StringType(), True),
        StructField("landed_at", TimestampType(), True),
        StructField("body", StringType(), True),
    ]
)

LANDED_COLUMNS = tuple(LANDED_LINE_SCHEMA.fieldNames())


def line_table(spark: SparkSession, path: str) -> DataFrame:
    """The landed-line table as a batch frame."""
    return spark.read.schema(LANDED_LINE_SCHEMA).parquet(path).select(*LANDED_COLUMNS)


def line_table_stream(
    spark: SparkSession, folder: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed-line table as a stream of its Parquet files, oldest first.

    ``glob`` narrows the files of ``folder`` that belong to the table, for a
    folder that holds several tables side by side.
    """
    reader = spark.readStream.schema(LANDED_LINE_SCHEMA).option("latestFirst", False)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).select(*LANDED_COLUMNS)


def feed_glob(landing: str, feed: str) -> str:
    """Glob of a feed's files: ``streaming/<feed>/yyyy/MM/dd/HH/<name>``."""
    return f"{landing.rstrip('/')}/streaming/{feed}/*/*/*/*/*"


# A landed file's own part of its path: streaming/<feed>/yyyy/MM/dd/HH/<name>.
LANDED_PATH_PATTERN = r"^.*/(streaming/[^/]+/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[^/]+)$"


def _relative_path(path_col):
    """Path of a landed file from its ``streaming/`` folder on, as the landing zone names it."""
    return F.regexp_extract(path_col, LANDED_PATH_PATTERN, 1)


def json_files(spark: SparkSession, landing: str, feed: str) -> DataFrame:
    """A feed's landed JSON files as a batch frame of landed lines."""
    raw = spark.read.format("text").load(feed_glob(landing, feed))
    return _as_lines(raw, feed)


def json_file_stream(
    spark: SparkSession, landing: str, feed: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A feed's landed JSON files as a stream of landed lines, oldest files first."""
    reader = spark.readStream.format("text").option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_lines(reader.load(feed_glob(landing, feed)), feed)


def _as_lines(raw: DataFrame, feed: str) -> DataFrame:
    return raw.select(
        _relative_path(F.col("_metadata.file_path")).alias("event_file"),
        F.lit(None).cast("int").alias("line_no"),  # text is read in parts, which don't know their line numbers
        F.lit(feed).alias("feed"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )
