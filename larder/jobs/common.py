"""Shared plumbing of the jobs: where the input tables are and how to read them.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Jobs write their own output under a fresh folder of the shared root (see
:mod:`larder.workspace`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.entities import BY_NAME, declared_feed_fields
from larder.sources.exports import read_export
from larder.streaming.bronze import bronze_columns, parse_feed_lines
from larder.streaming.landing import line_table
from larder.streaming.refresh import LineTableSource
from larder.streaming.schema import FeedField, bronze_fields, field_order, observed_fields

LANDED_EVENTS = "landed_events"
BATCH_SOURCE = "landing"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def export(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """An entity's raw export, every column text."""
    e = BY_NAME[entity]
    return read_export(spark, table_path(data_dir, e.export_table), e)


def landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_table(spark, table_path(data_dir, LANDED_EVENTS))


def landing_source(spark: SparkSession, data_dir: str) -> LineTableSource:
    """The landed-line table of a data folder, as a streaming source.

    A table stored as a folder of part files is streamed from that folder; one
    that is a single file is picked out of the data folder by its name.
    """
    path = table_path(data_dir, LANDED_EVENTS)
    name = f"{LANDED_EVENTS}.parquet"
    if any(f.endswith(f"/{name}") for f in landed_lines(spark, data_dir).inputFiles()):
        return LineTableSource(spark, data_dir.rstrip("/"), name)
    return LineTableSource(spark, path)


def feed_fields(lines: DataFrame, feed: str) -> list[str]:
    """Bronze data columns of a feed over all its landed lines (declared first)."""
    rows = field_order(observed_fields(lines.filter(F.col("feed") == feed))).collect()
    seen = [FeedField(r["field_name"], r["first_landed_at"], r["position"]) for r in rows]
    return bronze_fields(declared_feed_fields(feed), seen)


def bronze_rows_with_landing(spark: SparkSession, data_dir: str, feed: str, run_id: str = "batch") -> DataFrame:
    """A feed's bronze rows in one batch pass over the landed lines, with their landing time."""
    lines = landed_lines(spark, data_dir)
    return parse_feed_lines(lines, feed, feed_fields(lines, feed), source=BATCH_SOURCE, run_id=run_id)


def bronze_rows(spark: SparkSession, data_dir: str, feed: str, run_id: str = "batch") -> DataFrame:
    """A feed's bronze rows computed in one batch pass over the landed lines.

    Gives the same rows as the streamed bronze table (lineage clocks aside)
    and serves checks that read bronze without running an ingest.
    """
    rows = bronze_rows_with_landing(spark, data_dir, feed, run_id)
    return rows.select(*bronze_columns(rows))


def declared_bronze_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """A feed's bronze rows with the declared fields only, and their landing time.

    For jobs that read known columns: the lines are parsed once, without a pass that
    looks for further fields.
    """
    fields = bronze_fields(declared_feed_fields(feed), [])
    return parse_feed_lines(landed_lines(spark, data_dir), feed, fields, source=BATCH_SOURCE, run_id="batch")
