"""Table maintenance as DataFrame jobs: keyed upsert, change feed, compaction, file stats.

Plain Parquet has no transaction log, so every maintenance step reads one
table and writes its result to a new location given by the caller; the
source is never overwritten while it is being read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

CHANGE_TYPE = "_change_type"


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool) -> Column:
    conds = [
        left[k].eqNullSafe(right[k]) if null_safe else (left[k] == right[k]) for k in keys
    ]
    return reduce(lambda a, b: a & b, conds)


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once (a NULL key is a value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = True,
    check_unique: bool = True,
) -> DataFrame:
    """Replace target rows whose key is in the source and insert the rest.

    The result is every source row plus every target row with no matching
    source key. Keys compare null-safe by default, so a NULL key replaces a
    NULL key instead of being inserted again. A source with a repeated key is
    rejected, since it would make the merge ambiguous. Columns only one side
    has read NULL on the other side's rows. Running the same merge on its
    own output changes nothing.
    """
    if check_unique and repeated_keys(source, keys).limit(1).count() > 0:
        raise ValueError(f"merge source repeats values of key {list(keys)}")
    src_keys = source.select(*keys)
    untouched = target.join(src_keys, _key_match(target, src_keys, keys, null_safe), "left_anti")
    return untouched.unionByName(source, allowMissingColumns=True)


def change_feed(before: DataFrame, after: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Row-level changes from ``before`` to ``after`` keyed on ``keys``.

    An id only after gives an ``insert`` row, only before a ``delete`` row;
    an id on both sides with any column different (NULL equal to NULL)
    gives an ``update_preimage`` and an ``update_postimage`` row. One full
    outer join; all four kinds are emitted from it in a single pass.
    """
    b = before.select(*[F.col(c).alias("b_" + c) for c in columns], F.lit(True).alias("_b"))
    a = after.select(*[F.col(c).alias("a_" + c) for c in columns], F.lit(True).alias("_a"))
    cond = reduce(lambda x, y: x & y, [b["b_" + k].eqNullSafe(a["a_" + k]) for k in keys])
    joined = b.join(a, cond, "full_outer")
    in_b = F.coalesce(F.col("_b"), F.lit(False))
    in_a = F.coalesce(F.col("_a"), F.lit(False))
    same = reduce(
        lambda x, y: x & y, [F.col("b_" + c).eqNullSafe(F.col("a_" + c)) for c in columns]
    )
    changed = in_b & in_a & ~same

    def image(side: str, kind: str) -> Column:
        return F.struct(*[F.col(side + c).alias(c) for c in columns], F.lit(kind).alias(CHANGE_TYPE))

    rows = F.array(
        F.when(in_a & ~in_b, image("a_", "insert")),
        F.when(in_b & ~in_a, image("b_", "delete")),
        F.when(changed, image("b_", "update_preimage")),
        F.when(changed, image("a_", "update_postimage")),
    )
    return (
        joined.select(F.explode(rows).alias("c"))
        .filter(F.col("c").isNotNull())
        .select("c.*")
    )


def keyed_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key occurs in ``source`` (a NULL key is a value)."""
    wanted = source.select(*keys).distinct()
    return target.join(wanted, _key_match(target, wanted, keys, null_safe=True), "left_semi")


#: How much a task gathers before it cuts the rows by value, and the most rows of such a block.
GATHERED_BYTES = 8 << 20
VALUE_ROWS = 2000


def _packed_rows(df: DataFrame, col: str, by_value: bool = False) -> DataFrame:
    """Rows of ``df``, sorted by ``col`` within each partition, as compressed blocks: ``least`` (the first ``col``) and ``rows``.

    The first and the last value of a batch may go on in its neighbours, so their rows
    get blocks of their own. All other blocks have ranges of ``col`` that no other has.
    With ``by_value`` the rows may come in any order, and each block holds one value.
    """

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.nbytes for b in held) >= GATHERED_BYTES:
                rows, held = pa.concat_batches(held), []
                yield rows.sort_by(col)
        if held:
            yield pa.concat_batches(held).sort_by(col)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches) if by_value else batches:
            values = batch.column(col)
            codes = values.dictionary_encode(null_encoding="encode").indices.to_numpy()
            changes = (np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist()
            inner = [*changes, *range(0, len(batch), VALUE_ROWS)] if by_value else [*changes[:1], *changes[-1:]]
            edges = sorted({0, *inner, len(batch)})
            for start, end in zip(edges, edges[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(batch.slice(start, end - start))
                yield pa.RecordBatch.from_arrays([values.slice(start, 1), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["least", "rows"])

    return df.mapInArrow(pack, StructType([StructField("least", df.schema[col].dataType), StructField("rows", BinaryType())]))


def _unpacked_rows(blocks: DataFrame, schema: StructType) -> DataFrame:
    """The rows of the blocks, in order."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch.column("rows"):
                yield from pa.ipc.open_stream(rows.as_buffer())

    return blocks.mapInArrow(unpack, StructType([StructField(f.name, f.dataType, True, f.metadata) for f in schema]))


def compact_and_cluster(df: DataFrame, dst: str, col: str, n_files: int, few_values: bool = False) -> None:
    """Rewrite ``df`` into at most ``n_files`` files with disjoint ``col`` ranges.

    Rows are sorted in many small partitions, which may share a frequent value.
    The task that writes a file then only puts compressed blocks of sorted rows
    in order, so it needs little memory however large the file is. Range
    partitioning sends equal values to the same file. NULLs sort first, so they
    sit together in the first file. Parquet min/max statistics of ``col`` then
    let a filter on it skip whole files.

    ``few_values`` is for a ``col`` with up to some thousand values, such as cities: rows
    are then put in blocks of one value where they are, and only the blocks are
    shuffled. With many values these blocks would hold few rows and take more room.
    """
    if few_values:
        packed = _packed_rows(df, col, by_value=True)
    else:
        spread = F.xxhash64(*[name for name, kind in df.dtypes if "map<" not in kind])
        pieces = df.repartitionByRange(F.col(col).asc_nulls_first(), spread).sortWithinPartitions(F.col(col).asc_nulls_first())
        packed = _packed_rows(pieces, col)
    blocks = packed.repartitionByRange(n_files, F.col("least").asc_nulls_first())
    ordered = _unpacked_rows(blocks.sortWithinPartitions(F.col("least").asc_nulls_first()), df.schema)
    ordered.write.mode("overwrite").parquet(dst)


def table_file_stats(spark: SparkSession, path: str) -> DataFrame:
    """Number of data files and their total bytes under a table's folder.

    Lists files through the ``binaryFile`` source without reading their
    contents; files of empty partitions count too. Folders and files whose
    names start with ``_`` or ``.`` (logs, markers, checksums) are skipped.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .load(path)
        .select("path", "length")
    )
    return files.agg(
        F.count(F.lit(1)).alias("num_files"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("size_bytes"),
    ).select(F.lit(path).alias("location"), "num_files", "size_bytes")


class SchemaMismatch(ValueError):
    """A write would add columns while schema evolution is off."""


def enforce_schema(df: DataFrame, expected: StructType | Sequence[str], allow_evolution: bool = False) -> DataFrame:
    """Refuse a frame that adds columns to ``expected`` unless evolution is on."""
    names = expected.fieldNames() if isinstance(expected, StructType) else list(expected)
    extra = [c for c in df.columns if c not in names]
    if extra and not allow_evolution:
        raise SchemaMismatch(f"columns {extra} are not in the table schema; enable schema evolution to add them")
    return df
