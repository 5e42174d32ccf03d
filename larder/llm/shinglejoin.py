"""Exact Jaccard join of documents on word shingles, filtered under several global token orders.

Two sets that are similar enough share a token among the first few of each, under
any order of tokens that all documents follow. Rare tokens come first, by counts over
the whole corpus. The first order finds candidates through an index of these
prefixes, and the places of a shared token bound the similarity.
Another order, by hash alone, gives other prefixes and so a second bound, which a
pair must pass before its whole sets are compared.

Groups of near copies would give a pair for every two members. So each document is
first compared with one leader. Only candidates that this leaves in different groups
are compared next, which finds every link that can still join groups. Where many
documents share a token, these candidates come from their differences from one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored, text_groups
from larder.llm.components import connected_components
from larder.llm.hubs import differing_tokens, pairs_apart
from larder.llm.rareindex import Sets, may_match, prefix_size, rare_tokens
from larder.llm.shingles import WORDS, set_keys, shingle_groups_of, shingle_sets
from larder.llm.wordhash import mix

_SALT = np.uint64(0xA24BAED4963EE407)
#: Documents with a common token of which every two are candidates; more are compared by way of a hub.
PAIRED_NODES = 16


def first_by_hash(tokens: np.ndarray, percent: int) -> np.ndarray:
    """The prefix of a set when tokens are ordered by a hash, ascending by token."""
    keep = prefix_size(len(tokens), percent)
    return np.sort(tokens[np.argpartition(mix(tokens ^ _SALT), keep - 1)[:keep]]) if keep < len(tokens) else tokens


def _batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))


def describe_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``node`` (key of the set, null for an empty one)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            groups = [(set_keys(*group), group[1]) for group in shingle_groups_of(batch.column(1).to_pylist(), words)]
            if groups:
                nodes, sizes = (np.concatenate(x) for x in zip(*groups))
                yield _batch({"doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "node": pa.array(nodes, pa.int64(), mask=sizes == 0)})

    return docs.mapInArrow(run, "doc_id long, n_shingles long, node long")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar; only those that may be, by their prefixes under the second order, fetch them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = lambda name: [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(name)]
            most = lambda x, y, m, n: len(np.intersect1d(x, y, assume_unique=True)) + max(m - len(x), n - len(y))
            rows = zip(read("a_some"), read("b_some"), batch.column("a_n").to_pylist(), batch.column("b_n").to_pylist())
            kept = [most(x, y, m, n) * (100 + percent) >= (m + n) * percent for x, y, m, n in rows]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    pairs = pairs.select("a", "b")
    for some in ("first", "tokens"):
        for name in "ab":
            pairs = pairs.join(sets.select("node", "n", some).toDF(name, f"{name}_n", f"{name}_some"), name)
        pairs = pairs.mapInArrow(run, "a long, b long")
    return pairs


def shingle_groups(docs: DataFrame, work: str, percent: int = 80, words: int = WORDS) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more of their shingle sets.

    Reads ``doc_id`` and ``text``; gives a row per document with ``n_shingles`` (the
    size of its set) and ``component_id`` (the smallest ``doc_id`` reachable by
    links, itself included). Documents with equal sets are one node. A document
    without words, or with a null text, is linked with nothing. ``work`` is a new
    shared folder. Sets and tokens are compared by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    nodes = stored(describe_documents(docs, words), f"{work}/documents")
    chosen = nodes.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    def read(batch: pa.RecordBatch) -> Iterator[Sets]:
        for group in text_groups([batch]):
            for tokens, sizes in shingle_groups_of(group.column(1).to_pylist(), words):
                yield set_keys(tokens, sizes), sizes, tokens

    total = nodes.agg(F.sum("n_shingles")).first()[0] or 0
    index = stored(rare_tokens(docs, read, total, percent), f"{work}/tokens")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            found = shingle_sets(batch.column("text").to_pylist(), words)
            other = [first_by_hash(s, percent).tobytes() for s in found]
            yield _batch({"node": batch.column("node"), "n": pa.array(map(len, found), pa.int64()), "tokens": pa.array([s.tobytes() for s in found], pa.binary()), "first": pa.array(other, pa.binary())})

    def sets_for(pairs: DataFrame, name: str) -> DataFrame:
        needed = chosen.join(pairs.select(F.explode(F.array(*pairs.columns)).alias("node")).distinct(), "node", "left_semi")
        sets = docs.join(stored(needed, f"{work}/{name}-needed"), "doc_id").select("node", "text")
        return stored(sets.mapInArrow(sets_of, "node long, n long, tokens binary, first binary"), f"{work}/{name}-sets")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        pairs = stored(pairs, f"{work}/{name}-pairs")
        return stored(similar_pairs(pairs, sets_for(pairs, name), percent), f"{work}/{name}")

    side = lambda entries, name, *more: entries.select("token", F.col("node").alias(name), F.col("n").alias(f"{name}_n"), F.col("place").alias(f"{name}_place"), *more)

    # The text that others were copied from shares its tokens with most of them, so it leads best.
    weights = index.join(index.groupBy("token").agg(F.count("*").alias("nodes")).where("nodes > 1"), "token").groupBy("node").agg(F.sum("nodes").alias("weight"))
    leaders = index.join(weights, "node").groupBy("token").agg(F.max_by(F.struct("node", "n", "place"), F.struct("weight", "node")).alias("b")).select("token", "b.*")
    led = side(index, "a").join(side(leaders, "b"), "token").where((F.col("a") != F.col("b")) & may_match(percent))
    led = led.groupBy("a", "b").agg(F.count("*").alias("common")).groupBy("a").agg(F.max_by("b", F.struct("common", "b")).alias("b"))
    links = verified(led, "led")
    groups = connected_components(links, f"{work}/led-groups")

    placed = index.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    placed = stored(placed.drop("component"), f"{work}/placed")
    held = placed.groupBy("token", "group").count().groupBy("token").agg(F.count("*").alias("groups"), F.sum("count").alias("nodes"), F.max_by("group", F.struct("count", "group")).alias("largest"))
    mixed = placed.join(held.where("groups > 1").drop("groups"), "token")
    few = mixed.where(F.col("nodes") <= PAIRED_NODES)
    others = side(few.where(F.col("group") != F.col("largest")), "a", F.col("group").alias("a_group"))
    apart = others.join(side(few, "b", "group"), "token").where((F.col("a_group") != F.col("group")) & may_match(percent))
    pairs = apart.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))

    many = mixed.where(F.col("nodes") > PAIRED_NODES).join(leaders.select("token", F.col("node").alias("hub")), "token")
    spokes = stored(many.where("node != hub").select("node", "hub", "group").distinct(), f"{work}/spokes")
    sets = sets_for(spokes.select("node", "hub"), "spokes").select("node", "tokens")
    spokes = spokes.join(sets, "node").join(sets.toDF("hub", "hub_tokens"), "hub")
    differing = stored(differing_tokens(spokes, percent), f"{work}/differing")
    links = links.union(differing.where("near").select("node", "hub").distinct())
    pairs = pairs.union(pairs_apart(differing, percent)).distinct()
    links = links.union(verified(pairs, "rest"))

    groups = connected_components(links, f"{work}/groups")
    grouped = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))
