"""Exact join of near vectors: pivots partition them, and cells join on their own.

Vectors of cosine ``threshold`` or more lie within a fixed distance once scaled to
length one. Each vector belongs to the cell of its nearest pivot. By the triangle
inequality, only vectors within that distance of a cell's border can have partners
across it, so those are copied to the cell and no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from larder.llm.common import stored
from larder.llm.components import connected_components
from larder.llm.vectors import matrix, usable_vectors

#: Vectors of each side that meet in one task.
BLOCK_ROWS = 1 << 13
_CHUNK = 512


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one, without overflow for extreme components."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def assign_cells(classes: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """A row for each cell a vector is in: its own (``home``) and those whose border is within ``reach``."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                own = batch.filter(pa.array(dims == dim))
                centres = shared.value[int(dim)]
                near = unit(matrix(own.column("embedding"))) @ centres.T
                home = near.argmax(axis=1)
                apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
                rows, cells = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * apart + 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [*own.take(pa.array(rows)).columns, pa.array(cells, pa.int32()), pa.array(cells == home[rows])],
                    names=[*own.schema.names, "cell", "home"],
                )

    return classes.mapInArrow(run, StructType([*classes.schema.fields, StructField("cell", IntegerType()), StructField("home", BooleanType())]))


def join_block(ids: np.ndarray, points: np.ndarray, other_ids: np.ndarray, others: np.ndarray, copies: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    """Links from one side's vectors to the other's: each id, its number of links, and a node its group is linked to.

    The groups found within the block are given as a star, so that a group of
    near copies gives a row per vector and not per pair.
    """
    links = np.zeros(len(ids), np.int64)
    group = np.arange(len(others))
    joined = np.full(len(ids), -1)
    for start in range(0, len(ids), _CHUNK):
        cosine = points[start : start + _CHUNK] @ others.T
        near = cosine >= threshold
        for row, column in zip(*np.nonzero(np.abs(cosine - threshold) < 1e-12)):  # decided by a fixed order of summing
            near[row, column] = (points[start + row] * others[column]).sum() >= threshold
        near &= ids[start : start + _CHUNK, None] != other_ids
        links[start : start + _CHUNK] = near @ copies
        for row in np.flatnonzero(near.any(axis=1)):
            partners = np.flatnonzero(near[row])
            groups = np.unique(group[partners])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
            joined[start + row] = partners[0]
    linked = joined >= 0
    touched = np.flatnonzero(np.bincount(group[joined[linked]], minlength=len(others))[group] > 0) if linked.any() else np.zeros(0, np.int64)
    return (
        np.concatenate([ids[linked], other_ids[touched]]),
        np.concatenate([links[linked], np.zeros(len(touched), np.int64)]),
        other_ids[np.concatenate([group[joined[linked]], group[touched]])],
    )


def near_vectors(vectors: DataFrame, work: str, threshold: float = 0.9, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Groups of vectors linked by a cosine of ``threshold`` or more, in double precision.

    Reads ``vec_id`` and ``embedding``; gives a row per ``vec_id`` with
    ``n_links`` (other vectors it is linked to), ``component_id`` (the smallest
    id reachable by links) and ``kept`` (whether that is its own). Vectors that
    are null, zero or hold null or non-finite components have no links, and
    vectors of different lengths aren't compared. Equal vectors are joined once,
    as a class. ``work`` is a new shared folder.
    """
    usable = usable_vectors(vectors)
    good = usable.withColumn("same", F.sha2(F.array_join(F.transform("embedding", lambda x: (x + F.lit(0.0)).cast("string")), " ").cast("binary"), 256))
    classes = stored(good.groupBy("dim", "same").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies"), F.min_by("embedding", "vec_id").alias("embedding")), f"{work}/classes")
    sizes = {r["dim"]: r["count"] for r in classes.groupBy("dim").count().collect()}
    reach = float(np.sqrt(2 - 2 * threshold))
    pivots = {}
    for dim, rows in sizes.items():  # a pivot for each block of vectors
        chosen = classes.where(F.col("dim") == dim).orderBy(F.xxhash64("class_id")).limit(-(-rows // block_rows))
        pivots[dim] = unit(np.array([r["embedding"] for r in chosen.select("embedding").collect()], np.float64))
    cells = stored(assign_cells(classes.select("class_id", "copies", "dim", "embedding"), pivots, reach), f"{work}/cells")

    parts = cells.groupBy("dim", "cell").agg(
        F.ceil(F.count(F.when(F.col("home"), 1)) / block_rows).cast("int").alias("rows"), F.ceil(F.count("*") / block_rows).cast("int").alias("columns")
    ).where("rows > 0")
    placed = cells.join(parts, ["dim", "cell"])
    part = lambda n: F.pmod(F.xxhash64("class_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    keys, values = ["dim", "cell", "row", "column"], ["class_id", "copies", "embedding"]
    left = placed.where("home").select("dim", "cell", part("rows").alias("row"), every("columns").alias("column"), *values)
    right = placed.select("dim", "cell", every("rows").alias("row"), part("columns").alias("column"), *values)
    right = right.toDF(*right.columns)  # columns of its own, as both sides come from one table

    def join(mine: pa.Table, theirs: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(mine) and len(theirs):
            sides = [(t["class_id"].to_numpy(), unit(matrix(t["embedding"]))) for t in (mine, theirs)]
            found = join_block(*sides[0], *sides[1], theirs["copies"].to_numpy(), threshold)
        return pa.table(dict(zip(("class_id", "links", "near"), found)))

    linked = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(join, "class_id long, links long, near long")
    linked = stored(linked, f"{work}/linked")
    groups = connected_components(linked.select("class_id", "near"), f"{work}/components").withColumnRenamed("node", "class_id")
    counts = linked.groupBy("class_id").agg(F.sum("links").alias("links"))
    found = classes.select("dim", "same", "class_id", "copies").join(counts, "class_id", "left").join(groups, "class_id", "left")
    members = good.select("vec_id", "dim", "same").join(found, ["dim", "same"]).select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "class_id").alias("component_id")
    )
    every_vector = vectors.select(F.col("vec_id").cast("long")).join(members, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return every_vector.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
