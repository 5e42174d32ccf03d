"""The daily refresh: bronze ingest of every feed, silver cleaning, gold tables.

Each stage drains what its input holds and stops (available-now triggers),
so the refresh can run once a day, or more often, without double work:
checkpoints make every query resume where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.entities import ALL_ENTITIES
from larder.operators.lineage import new_run_id
from larder.streaming.bronze import ingest_feed, ingest_feeds, read_bronze
from larder.streaming.gold import build_gold_tables
from larder.streaming.landing import json_file_stream, json_files, line_table, line_table_stream
from larder.streaming.silver import read_silver, stream_silver
from larder.workspace import Layout

FEEDS = tuple(e.name for e in ALL_ENTITIES)
DEFAULT_SOURCE = "landing"


@dataclass(frozen=True)
class LineTableSource:
    """Landed lines kept as a Parquet table; ``glob`` picks its files within ``folder``.

    ``max_files_per_trigger`` bounds the files of one micro-batch, which keeps
    batches (and the silver key lookups they drive) at a fixed size when a
    large backlog is drained.
    """

    spark: SparkSession
    folder: str
    glob: str | None = None
    max_files_per_trigger: int | None = None

    def batch(self, feed: str) -> DataFrame:
        path = self.folder if self.glob is None else f"{self.folder.rstrip('/')}/{self.glob}"
        return line_table(self.spark, path).filter(F.col("feed") == feed)

    def stream(self, feed: str) -> DataFrame:
        return line_table_stream(self.spark, self.folder, self.glob, self.max_files_per_trigger)


@dataclass(frozen=True)
class JsonFolderSource:
    """Raw landed JSON files under ``<landing>/streaming/<feed>/``."""

    spark: SparkSession
    landing: str
    max_files_per_trigger: int | None = None

    def batch(self, feed: str) -> DataFrame:
        return json_files(self.spark, self.landing, feed)

    def stream(self, feed: str) -> DataFrame:
        return json_file_stream(self.spark, self.landing, feed, self.max_files_per_trigger)


def ingest(spark: SparkSession, source, layout: Layout, feeds: Sequence[str], run_id: str, label: str = DEFAULT_SOURCE):
    """Bronze ingest of ``feeds``; one feed runs alone, several run side by side."""
    if len(feeds) == 1:
        return [
            ingest_feed(
                spark, layout, feeds[0], lambda: source.batch(feeds[0]), lambda: source.stream(feeds[0]),
                source=label, run_id=run_id,
            )
        ]
    return ingest_feeds(spark, layout, feeds, source.batch, source.stream, source=label, run_id=run_id)


def silver(spark: SparkSession, layout: Layout, entities: Sequence[str]) -> None:
    """Run the silver queries of ``entities`` side by side and wait for all of them."""

    def run(entity: str) -> None:
        stream_silver(spark, layout, entity, read_bronze(spark, layout, entity).schema).awaitTermination()

    with ThreadPoolExecutor(max_workers=max(1, len(entities))) as pool:
        for f in [pool.submit(run, e) for e in entities]:
            f.result()


def refresh_layers(
    spark: SparkSession, source, layout: Layout, run_id: str | None = None, label: str = DEFAULT_SOURCE
) -> DataFrame:
    """Bronze, silver and gold end to end; returns one row per table written with its row count."""
    run_id = run_id or new_run_id()
    ingest(spark, source, layout, FEEDS, run_id, label)
    silver(spark, layout, FEEDS)
    silver_frames = {e: read_silver(spark, layout, e) for e in FEEDS}
    gold = build_gold_tables(spark, layout, silver_frames)
    parts = (
        [("bronze", f, read_bronze(spark, layout, f)) for f in FEEDS]
        + [("silver", e, silver_frames[e]) for e in FEEDS]
        + [("gold", name, df) for name, df in gold.items()]
    )
    counts = None
    for layer, name, df in parts:
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    return counts.select(F.lit(run_id).alias("run_id"), "layer", "table_name", "row_count")
