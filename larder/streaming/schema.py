"""The evolving schema of a JSON feed, carried between runs.

Every top-level field a feed has ever carried becomes a text column of its
bronze table. The set of fields is kept in a small append-only store (Parquet
files under the feed's schema folder): a run adds the fields it sees for the
first time, and loading takes the union of everything stored, so the schema
only ever widens. Finding new fields is an aggregate over the lines landed
after the store's high-water mark, so a run inspects only new data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.entities import BRONZE_STAMPS, REPLACED_EVENT_FIELDS

# Field rows (kind 'field') and scan rows (kind 'scan'), partitioned by kind.
STORE_SCHEMA = "field_name string, first_landed_at timestamp, position int, seq bigint, kind string"


@dataclass(frozen=True)
class FeedField:
    name: str
    first_landed_at: datetime | None
    position: int


def object_keys(body: str | Column = "body") -> Column:
    """Top-level keys of a JSON object line; NULL for a line that is not one."""
    return F.json_object_keys(F.col(body) if isinstance(body, str) else body)


def observed_fields(lines: DataFrame) -> DataFrame:
    """Each field seen in JSON-object lines, with its first landing time and earliest position.

    A field counts even when its value is null; names compare exactly.
    """
    return (
        lines.select("landed_at", F.posexplode(object_keys("body")).alias("position", "field_name"))
        .groupBy("field_name")
        .agg(F.min("landed_at").alias("first_landed_at"), F.min("position").alias("position"))
    )


def field_order(fields: DataFrame) -> DataFrame:
    """Fields in the order they first landed, then by position in the line, then by name."""
    return fields.orderBy("first_landed_at", "position", "field_name")


class SchemaStore:
    """Append-only record of a feed's fields under ``path``.

    Field rows name a field with the time and position it first landed.
    Scan rows (no field name) record how far the landed lines were inspected,
    so the next run only inspects lines that landed since.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def rows(self) -> DataFrame:
        """The stored rows; none when nothing was stored yet. Reading writes nothing."""
        try:
            return self.spark.read.schema(STORE_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], STORE_SCHEMA)

    def load(self) -> tuple[list[FeedField], datetime | None]:
        """The carried fields in first-landed order, and the scan high-water mark.

        One small aggregate: a row per field, plus one row (no name) whose
        latest time is the high-water mark.
        """
        merged = self.rows().groupBy("field_name").agg(
            F.min("first_landed_at").alias("first_landed_at"),
            F.max("first_landed_at").alias("last_scan"),
            F.min("position").alias("position"),
            F.min("seq").alias("seq"),
        )
        rows = merged.orderBy(F.col("seq").asc_nulls_first(), "first_landed_at", "position", "field_name").collect()
        fields = [r for r in rows if r["field_name"] is not None]
        mark = next((r["last_scan"] for r in rows if r["field_name"] is None), None)
        return [FeedField(r["field_name"], r["first_landed_at"], r["position"]) for r in fields], mark

    def add(self, fields: Sequence[FeedField], scanned_through: datetime | None, seq_start: int) -> None:
        rows = [(f.name, f.first_landed_at, f.position, seq_start + i, "field") for i, f in enumerate(fields)]
        if scanned_through is not None:
            rows.append((None, scanned_through, None, None, "scan"))
        if rows:
            (
                self.spark.createDataFrame(rows, STORE_SCHEMA)
                .coalesce(1)
                .write.mode("append")
                .partitionBy("kind")
                .parquet(self.path)
            )


def evolve_feed_schema(store: SchemaStore, lines: DataFrame, everything: bool = False) -> list[FeedField]:
    """Widen the carried schema with the fields of lines landed since the last scan.

    With ``everything``, all lines are inspected: a file can arrive later than
    its landing time says, and its fields may then be new or older than known.

    Returns every field carried so far, in first-landed order. Lines that
    landed at the high-water mark itself are inspected again, so a file that
    landed in the same instant as the last scan is not missed.
    """
    known, mark = store.load()
    recent = lines if mark is None or everything else lines.filter(F.col("landed_at") >= F.lit(mark))
    # One aggregate gives both the fields and how far the lines were read:
    # every line takes part (lines that are no JSON object under no name).
    per_field = (
        recent.select("landed_at", F.posexplode_outer(object_keys("body")).alias("position", "field_name"))
        .groupBy("field_name")
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
            F.min("position").alias("position"),
        )
    )
    rows = per_field.orderBy(F.col("first_landed_at").asc_nulls_last(), "position", "field_name").collect()
    seen = [r for r in rows if r["field_name"] is not None]
    through = max((r["last_landed_at"] for r in rows if r["last_landed_at"] is not None), default=None)
    since = {f.name: f.first_landed_at for f in known}
    found = [FeedField(r["field_name"], r["first_landed_at"], r["position"]) for r in seen]
    fresh = [f for f in found if f.name not in since]
    earlier = [f for f in found if f.name in since and f.first_landed_at < since[f.name]]
    store.add(fresh + earlier, through, seq_start=len(known) + 1)
    return known + fresh


def bronze_fields(declared: Sequence[str], fields: Sequence[FeedField]) -> list[str]:
    """Data columns of a bronze table: declared fields, then discovered ones in landing order.

    The event's own ``ingest_date`` is left out; bronze replaces it.
    """
    names = list(declared) + [f.name for f in fields if f.name not in declared]
    return [n for n in names if n not in REPLACED_EVENT_FIELDS]


def column_names(fields: Sequence[str]) -> dict[str, str]:
    """The bronze column of each field, and the field behind it, in the order of ``fields``.

    Column names ignore case and field names don't. So a field whose name differs from
    an earlier field's only in case, or is that of a lineage column, has its name
    followed by a number. Carried fields keep their order, hence also their columns.
    """
    columns: dict[str, str] = {}
    taken = {c.lower() for c in BRONZE_STAMPS}
    for field in fields:
        column, n = field, 1
        while column.lower() in taken:
            n += 1
            column = f"{field}_{n}"
        taken.add(column.lower())
        columns[column] = field
    return columns
