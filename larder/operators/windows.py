"""Rankings, running totals, period-over-period changes and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def rank_within(keys: Sequence[str], metric: str | Column, nulls_last: bool = True) -> Column:
    """Descending rank within each group: ties share a rank and leave gaps."""
    m = F.col(metric) if isinstance(metric, str) else metric
    order = m.desc_nulls_last() if nulls_last else m.desc_nulls_first()
    return F.rank().over(Window.partitionBy(*keys).orderBy(order))


def top_k_per_group(df: DataFrame, keys: Sequence[str], metric: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep rows ranked <= k in their group; ties can give more than k rows.

    A filter on ``rank`` lets Spark insert a per-partition group limit before
    the shuffle, so a huge group is cut to its top rows map-side.
    """
    return df.withColumn(rank_col, rank_within(keys, metric)).filter(F.col(rank_col) <= k)


def running_total(keys: Sequence[str], order: Column, metric: str | Column) -> Column:
    """Cumulative sum from the first row of the group to the current one."""
    m = F.col(metric) if isinstance(metric, str) else metric
    frame = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(m).over(frame)


def lag_change(df: DataFrame, order: Column, metric: str, prev_col: str, change_col: str) -> DataFrame:
    """Previous row's value and the difference from it; NULL on the first row.

    The window is unpartitioned, so it belongs after an aggregate that has
    already reduced the data to a handful of rows (one per month).
    """
    w = Window.orderBy(order)
    return df.withColumn(prev_col, F.lag(metric).over(w)).withColumn(
        change_col, F.col(metric) - F.col(prev_col)
    )


def _local_ranks(group_col: str, metric: str, rank_col: str):
    """mapInPandas function: ranks within each group of one range partition.

    Rows arrive sorted by group, then metric descending with NULLs last, in
    Arrow batches; the running position, last value and last rank are
    carried from one batch to the next, so a partition of any size is
    ranked in bounded memory.
    """
    def run(batches):
        carry_key, carry_val, carry_rank, carry_pos = None, None, 0, 0
        for pdf in batches:
            if pdf.empty:
                continue
            g = pdf[group_col]
            key = g.isna().map({True: "1|", False: "0|"}) + g.fillna("").astype(str)
            val = pdf[metric]
            key_prev = key.shift(1)
            key_prev.iloc[0] = carry_key
            new_group = key.ne(key_prev)
            block = new_group.cumsum()
            pos = pdf.groupby(block.values).cumcount().add(1).astype("int64")
            if not new_group.iloc[0]:
                pos[block == block.iloc[0]] += carry_pos
            val_prev = val.shift(1)
            val_prev.iloc[0] = carry_val if carry_val is not None else float("nan")
            same_val = (val.eq(val_prev) | (val.isna() & val_prev.isna())) & ~new_group
            if carry_key is None:
                same_val.iloc[0] = False
            rank = pos.where(~same_val).astype("float64")
            if same_val.iloc[0]:
                rank.iloc[0] = carry_rank
            rank = rank.ffill().astype("int64")
            carry_key, carry_val = key.iloc[-1], val.iloc[-1]
            carry_rank, carry_pos = int(rank.iloc[-1]), int(pos.iloc[-1])
            out = pdf.copy()
            out[rank_col] = rank.values
            yield out

    return run


def rank_desc_within(
    df: DataFrame, group_col: str, metric: str, rank_col: str, partitions: int
) -> DataFrame:
    """Rank rows within each group by ``metric`` descending, ties sharing a rank, NULLs last.

    Same result as ``rank()`` over a window partitioned by the group, but a
    group holding a large share of all rows no longer lands in one task:

    1. range partitioning on (group, metric) spreads a big group over many
       partitions, keeps equal keys together and orders the partitions;
    2. each row carries the number of its partition and is checkpointed, so
       the number holds however later steps regroup the rows;
    3. each partition ranks its rows locally (Arrow batches, pandas);
    4. per (partition, group) row counts, a table of at most
       partitions + groups rows, give each partition the number of rows of
       the group that precede it; that offset is added to the local rank.
    """
    order = F.col(metric).desc_nulls_last()
    ranged = (
        df.repartitionByRange(partitions, F.col(group_col).asc_nulls_first(), order)
        .sortWithinPartitions(F.col(group_col).asc_nulls_first(), order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    schema = StructType(ranged.schema.fields + [StructField(rank_col, LongType(), False)])
    local = ranged.mapInPandas(_local_ranks(group_col, metric, rank_col), schema)
    counts = ranged.groupBy("_pid", group_col).agg(
        F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_pid").alias("_offset_pid"),
        F.col(group_col).alias("_offset_group"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    joined = local.join(
        offsets,
        on=[F.col("_pid") == F.col("_offset_pid"), F.col(group_col).eqNullSafe(F.col("_offset_group"))],
        how="inner",
    )
    return joined.select(
        *df.columns, (F.col(rank_col) + F.col("_offset")).cast("int").alias(rank_col)
    )
