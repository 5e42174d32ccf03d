"""Bronze ingestion: landed JSON lines to append-only bronze tables with lineage.

Each feed gets its own streaming query and checkpoint. A line becomes a
bronze row when it is a JSON object; empty or cut-off lines are skipped and
do not stop the job. Every field is kept as text exactly as the event sent
it ('' stays '', a JSON null or an absent field gives NULL), and the rows get
lineage columns: where they came from, which run loaded them and when.

Schema evolution is additive. Before a run, the fields of lines landed since
the last run are added to the feed's carried schema; the query then reads
every field of that schema. If a line with a still unknown field arrives
while the query runs, the batch fails before it commits, and the run widens
the schema and restarts from the same offsets, so no value is dropped.
Fields whose names differ only in case get a column each.
Files written under an older schema simply lack the new columns, which read
as NULL: readers take the table's schema from the carried fields.

Bronze tables are written by the streaming file sink: its commit log makes
every micro-batch land exactly once, and readers of the folder only ever see
committed files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from larder.entities import declared_feed_fields
from larder.functions.json import select_text_fields
from larder.operators.lineage import add_lineage
from larder.operators.maintenance import enforce_schema
from larder.streaming.schema import (
    SchemaStore,
    bronze_fields,
    column_names,
    evolve_feed_schema,
    object_keys,
)
from larder.workspace import Layout, ensure_table

UNKNOWN_FIELD_ERROR = "LANDED_LINE_HAS_UNKNOWN_FIELD"
LANDED_AT = "_landed_at"


def is_json_object(body: Column) -> Column:
    """TRUE for a line that parses as a JSON object."""
    return object_keys(body).isNotNull()


def parse_feed_lines(
    lines: DataFrame,
    feed: str,
    fields: Sequence[str],
    *,
    source: str,
    run_id: str,
    guard_unknown: bool = False,
) -> DataFrame:
    """Bronze rows of one feed from landed lines (batch or stream).

    ``fields`` become the data columns, all text as sent. With
    ``guard_unknown`` a line carrying a field outside ``fields`` (other than
    the replaced ``ingest_date``) fails the query instead of losing that
    field's value.
    """
    body = F.col("body")
    feed_lines = lines.filter((F.col("feed") == feed) & is_json_object(body))
    if guard_unknown:
        allowed = F.array(*[F.lit(n) for n in list(fields) + ["ingest_date"]])
        unknown = F.array_except(object_keys(body), allowed)
        feed_lines = feed_lines.filter(
            F.when(F.size(unknown) > 0, F.raise_error(F.concat(F.lit(UNKNOWN_FIELD_ERROR + ": "), F.array_join(unknown, ","))))
            .otherwise(F.lit(True))
        )
    data = select_text_fields(feed_lines, "body", column_names(fields), ["event_file", "landed_at"])
    with_lineage = add_lineage(
        data, source=source, entity=feed, run_id=run_id, file_path=F.col("event_file")
    )
    return with_lineage.withColumn(LANDED_AT, F.col("landed_at")).drop("event_file", "landed_at")


def bronze_schema(fields: Sequence[str]) -> StructType:
    """Schema of a bronze table: text data fields, lineage, landing time, ingest date."""
    return StructType(
        [StructField(n, StringType(), True) for n in column_names(fields)]
        + [
            StructField("_source", StringType(), True),
            StructField("_ingest_ts", TimestampType(), True),
            StructField("_file_name", StringType(), True),
            StructField("_file_path", StringType(), True),
            StructField("_run_id", StringType(), True),
            StructField(LANDED_AT, TimestampType(), True),
            StructField("ingest_date", DateType(), True),
        ]
    )


def carried_fields(spark: SparkSession, layout: Layout, feed: str) -> list[str]:
    """The fields behind a feed's bronze data columns: declared fields plus every field carried so far."""
    known, _ = SchemaStore(spark, layout.schema_store(feed)).load()
    return bronze_fields(declared_feed_fields(feed), known)


def bronze_columns(df: DataFrame) -> list[str]:
    """Columns a bronze reader sees: data and lineage, without the landing time."""
    return [c for c in df.columns if c != LANDED_AT]


@dataclass(frozen=True)
class IngestResult:
    feed: str
    fields: tuple[str, ...]
    restarts: int


def ingest_feed(
    spark: SparkSession,
    layout: Layout,
    feed: str,
    batch_lines: Callable[[], DataFrame],
    stream_lines: Callable[[], DataFrame],
    *,
    source: str,
    run_id: str,
    evolve: bool = True,
):
    """Drain one feed's landed lines into its bronze table, then stop.

    ``batch_lines`` and ``stream_lines`` give the same landed lines as a
    batch and as a stream. The batch is used only to find fields new since
    the last run. With ``evolve`` off, a field outside the declared ones
    stops the run instead of becoming a column.
    """
    store = SchemaStore(spark, layout.schema_store(feed))
    declared = declared_feed_fields(feed)

    def widened(everything: bool = False) -> list[str]:
        fields = bronze_fields(declared, evolve_feed_schema(store, batch_lines(), everything))
        enforce_schema(spark.createDataFrame([], bronze_schema(fields)), bronze_schema(bronze_fields(declared, [])), evolve)
        ensure_table(spark, layout.bronze(feed), bronze_schema(fields), ("ingest_date",))
        return fields

    fields = widened()

    def start():
        rows = parse_feed_lines(
            stream_lines(), feed, fields, source=source, run_id=run_id, guard_unknown=True
        )
        return (
            rows.writeStream.format("parquet")
            .option("checkpointLocation", layout.checkpoint(f"bronze_{feed}"))
            .partitionBy("ingest_date")
            .outputMode("append")
            .trigger(availableNow=True)
            .queryName(f"bronze_{feed}_{run_id[:8]}")
            .start(layout.bronze(feed))
        )

    restarts = 0
    while True:
        query = start()
        try:
            query.awaitTermination()
            return IngestResult(feed, tuple(fields), restarts)
        except StreamingQueryException as exc:
            if UNKNOWN_FIELD_ERROR not in str(exc):
                raise
            known, fields = fields, widened(everything=True)
            if fields == known:
                raise
            restarts += 1


def ingest_feeds(
    spark: SparkSession,
    layout: Layout,
    feeds: Sequence[str],
    batch_lines: Callable[[str], DataFrame],
    stream_lines: Callable[[str], DataFrame],
    *,
    source: str,
    run_id: str,
) -> list[IngestResult]:
    """Ingest several feeds at once: one query and checkpoint per feed, then wait for all.

    Each feed is prepared (schema widened), started and awaited from its own
    driver thread, so the feeds' jobs run side by side on the shared
    executors; a feed that stops for a new field restarts on its own.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(feeds))) as pool:
        futures = [
            pool.submit(
                ingest_feed, spark, layout, feed,
                (lambda f=feed: batch_lines(f)), (lambda f=feed: stream_lines(f)),
                source=source, run_id=run_id,
            )
            for feed in feeds
        ]
        return [f.result() for f in futures]


def read_bronze(spark: SparkSession, layout: Layout, feed: str) -> DataFrame:
    """A bronze table as a batch frame with every carried field.

    The schema comes from the feed's carried fields, so files written before
    a field existed read NULL for it, and a feed with no rows yet gives an
    empty table.
    """
    schema = bronze_schema(carried_fields(spark, layout, feed))
    return spark.read.schema(schema).parquet(layout.bronze(feed))
