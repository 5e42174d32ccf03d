"""Nearest vectors by inner product, with a vantage-point tree for each shard.

One more component gives all vectors of a shard the same length, so that the
largest inner product is the smallest distance and the triangle inequality
holds. A branch is left out when no vector in it can be near enough; a ``factor``
above one leaves out more, and one restores exact search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.vectors import matrix, usable_vectors

SHARD_ROWS = 1 << 14
QUERY_ROWS = 1 << 12
LEAF_ROWS = 256
#: Finds 99 of 100 neighbours of random vectors of 8 components, and more of longer ones.
FACTOR = 1.5


class VantageTree:
    """A tree over the rows of ``points``: each node keeps a vantage point and the median distance to it."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.points, self.leaf_rows = points, leaf_rows
        squares = np.einsum("ij,ij->i", points, points)
        self.top = squares.max(initial=0.0)
        self.lift = np.sqrt(np.maximum(self.top - squares, 0))
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= self.leaf_rows:
            return rows
        vantage = rows[0]
        inner = self.points[rows] @ self.points[vantage] + self.lift[rows] * self.lift[vantage]
        distance = np.sqrt(np.maximum(2 * (self.top - inner), 0))
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        return vantage, distance[order[half]], self._build(rows[order[:half]]), self._build(rows[order[half:]])

    def search(self, queries: np.ndarray, ids: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and inner products of the ``k`` best found for each query, ties by the smaller of ``ids``; row -1 fills gaps."""
        best = np.full((len(queries), k), -np.inf)
        rows = np.full((len(queries), k), -1)
        squares = np.einsum("ij,ij->i", queries, queries) + self.top
        slack = 1e-12 * squares  # more than the error of a product of matrices

        def visit(node, some: np.ndarray) -> None:
            if not len(some):
                return
            if isinstance(node, np.ndarray):
                near = queries[some] @ self.points[node].T >= (best[some, -1] - slack[some])[:, None]
                query, column = np.nonzero(near)
                fresh, vector = some[query], node[column]
                asked = np.unique(fresh)
                query = np.concatenate([np.repeat(asked, k), fresh])
                vector = np.concatenate([rows[asked].ravel(), vector])
                score = np.concatenate([best[asked].ravel(), inner_products(self.points, node[column], queries, fresh)])
                order = np.lexsort((ids[vector], -score, query))
                query = query[order]
                kept = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
                best[asked], rows[asked] = score[kept].reshape(-1, k), vector[kept].reshape(-1, k)
                return
            vantage, median, inside, outside = node
            distance = np.sqrt(np.maximum(squares[some] - 2 * queries[some] @ self.points[vantage], 0))
            near = distance < median
            for mine, first, second in ((near, inside, outside), (~near, outside, inside)):
                chosen = some[mine]
                visit(first, chosen)
                reach = np.sqrt(np.maximum(squares[chosen] - 2 * best[chosen, -1], 0))  # infinite until k are found
                visit(second, chosen[np.abs(distance[mine] - median) * factor <= reach * (1 + 1e-9) + 1e-9])

        visit(self.root, np.arange(len(queries)))
        return rows, best


def inner_products(points: np.ndarray, rows: np.ndarray, queries: np.ndarray, asked: np.ndarray, chunk: int = 1 << 16) -> np.ndarray:
    """Inner products of pairs, each summed by itself, so that equal ones come out equal wherever they lie."""
    out = np.empty(len(rows))
    for at in range(0, len(rows), chunk):
        part = slice(at, at + chunk)
        out[part] = (points[rows[part]] * queries[asked[part]]).sum(axis=1)
    return out


def search_shard(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, ...]:
    """Query id, vector id and inner product of each query's ``k`` best of a shard, itself excluded."""
    order = np.argsort(ids)
    points, ids = points[order], ids[order]
    distinct, member = np.unique(points, axis=0, return_inverse=True)  # equal vectors are searched once
    by_vector = np.argsort(member, kind="stable")
    first = np.searchsorted(member[by_vector], np.arange(len(distinct) + 1))
    want = min(k + 1, len(distinct))
    rows, scores = VantageTree(distinct).search(queries, ids[by_vector[first[:-1]]], want, factor)
    query, column = np.nonzero(rows >= 0)
    vector, score = rows[query, column], scores[query, column]
    copies = np.minimum(first[vector + 1] - first[vector], k + 1)
    query, vector, score = (np.repeat(x, copies) for x in (query, vector, score))
    nth = np.arange(len(query)) - np.repeat(np.cumsum(copies) - copies, copies)
    found = ids[by_vector[first[vector] + nth]]
    other = found != query_ids[query]
    query, found, score = query[other], found[other], score[other]
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query_ids[query[best]], found[best], score[best]


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, factor: float = FACTOR, shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query among all other vectors.

    Reads ``vec_id`` and ``embedding``; ``is_query`` chooses the queries. Gives
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties by the smaller
    ``vec_id``. Vectors that are null, zero or hold null or non-finite components
    take no part, and vectors of different lengths aren't compared. Shards and
    blocks of queries have bounded sizes, and each pair of them is a task's work.
    """
    good = usable_vectors(vectors)
    total, asked = good.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = -(-total // shard_rows) or 1, -(-asked // query_rows) or 1
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    points = good.select("dim", part(shards).alias("shard"), spread(blocks).alias("block"), "vec_id", "embedding")
    queries = good.where(is_query).select("dim", spread(shards).alias("shard"), part(blocks).alias("block"), "vec_id", "embedding")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(left) and len(right):
            found = search_shard(left["vec_id"].to_numpy(), matrix(left["embedding"]), right["vec_id"].to_numpy(), matrix(right["embedding"]), k, factor)
        return pa.table({"query_id": found[0], "vec_id": found[1], "score": found[2]})

    keys = ["dim", "shard", "block"]
    found = points.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
