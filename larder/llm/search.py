"""Ranked search of many items at once, with the work that items share done once.

The items of a block are mined for sets of terms that several of them hold: again and
again, the two symbols found together in the most items become one new symbol, which
replaces both there. A symbol stands for a set of terms, and the symbols form a graph
in which each is the sum of two earlier ones. For a group of documents, every symbol's
partial scores are worked out once, in the order of the graph, and an item's scores
are the sum of its few remaining symbols.

Documents stay where they are read. Only the best of each task are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import slices, stored

#: Items searched for together; a larger set of items is searched block by block.
BLOCK_ITEMS = 512
#: The most shared symbols among which common pairs are sought; others are added up singly.
MINED_SYMBOLS = 4096
#: Partial scores held at once in a task.
HELD_SCORES = 1 << 22

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text as UTF-8, A to Z in lower case, a part of the text at a time."""
    for part in slices(text or ""):
        yield part.encode().translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class SharedPlan:
    """How to add up the scores of a block of items.

    Symbol ``i`` below ``len(leaves)`` is a term (its number and how often an item
    repeats it). ``rounds`` lists the further symbols, each the sum of two earlier ones
    (three arrays: new, left, right). ``items`` holds each item's remaining symbols.
    """

    leaves: np.ndarray
    rounds: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    items: list[np.ndarray]

    @property
    def symbols(self) -> int:
        return len(self.leaves) + sum(len(new) for new, *_ in self.rounds)


def mine_shared_sets(items: list[dict[int, int]]) -> SharedPlan:
    """The plan for items given as the number of occurrences of each term number."""
    leaves = sorted({leaf for item in items for leaf in item.items()})
    number = {leaf: i for i, leaf in enumerate(leaves)}
    held = np.zeros((len(leaves), len(items)), bool)  # which symbol is left in which item
    for i, item in enumerate(items):
        held[[number[leaf] for leaf in item.items()], i] = True
    rounds = []
    while True:
        uses = held.sum(axis=1)
        shared = np.argsort(-uses, kind="stable")[: min(MINED_SYMBOLS, int((uses > 1).sum()))]
        rows = held[shared].astype(np.float32)
        together = np.triu(rows @ rows.T, 1)
        left, right = np.nonzero(together > 1)
        pairs, taken = [], set()
        for at in np.argsort(-together[left, right], kind="stable").tolist():
            a, b = int(left[at]), int(right[at])
            if a not in taken and b not in taken:
                taken |= {a, b}
                pairs.append((shared[a], shared[b]))
        if not pairs:
            return SharedPlan(np.array(leaves, np.int64).reshape(-1, 2), rounds, [np.flatnonzero(held[:, i]) for i in range(len(items))])
        a, b = np.array(pairs).T
        both = held[a] & held[b]
        held[a] &= ~both
        held[b] &= ~both
        rounds.append((np.arange(len(held), len(held) + len(a)), a, b))
        held = np.vstack([held, both])


def item_scores(plan: SharedPlan, by_term: np.ndarray) -> np.ndarray:
    """Scores of documents (columns) for the items (rows), from their score for each term (rows)."""
    scores = np.empty((plan.symbols, by_term.shape[1]), np.int64)
    np.multiply(by_term[plan.leaves[:, 0]], plan.leaves[:, 1:], out=scores[: len(plan.leaves)])
    for new, left, right in plan.rounds:
        scores[new] = scores[left] + scores[right]
    return np.array([scores[own].sum(axis=0) for own in plan.items])


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: ``n``, how many terms it has, and ``terms`` and ``counts`` of those in the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = known.value.get
        for batch in batches:
            sizes, found, counts = [], [], []
            for text in batch.column(1):
                size, own = 0, Counter()
                for part in terms(text.as_py()):
                    size += len(part)
                    own.update(map(find, part, repeat(-1)))
                own.pop(-1, None)
                sizes.append(size)
                found.append(list(own))
                counts.append(list(own.values()))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def _best(items: np.ndarray, docs: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each item, equal ones by ascending document."""
    order = np.lexsort((docs, -scores, items))
    items = items[order]
    place = np.arange(len(items)) - np.searchsorted(items, items)
    order = order[place < k]
    return items[place < k], docs[order], scores[order]


def _search_block(docs: DataFrame, items: list[tuple[int, str | None]], k: int, work: str) -> DataFrame:
    counted = [Counter(t for part in terms(text) for t in part) for _, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted({t for item in counted for t in item}))}
    plan = mine_shared_sets([{vocabulary[t]: times for t, times in item.items()} for item in counted])
    found = stored(term_counts(docs, vocabulary), f"{work}/counts")
    documents, total = found.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    holding = np.zeros(len(vocabulary))
    for term, count in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the terms of the items
        holding[term] = count
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((plan, weights))
    ids = np.array([i for i, _ in items], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights = shared.value
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        step = max(1, HELD_SCORES // max(1, plan.symbols + len(weights)))
        for batch in batches:
            for at in range(0, len(batch), step):
                doc_ids, n, terms, counts = batch.slice(at, step).columns
                n, tf = n.to_numpy(), counts.flatten().to_numpy()
                column = np.repeat(np.arange(len(n)), counts.value_lengths().to_numpy())
                m = 25 + 75 * n * documents // total
                by_term = np.zeros((len(weights), len(n)), np.int64)
                row = terms.flatten().to_numpy()
                by_term[row, column] = weights[row] * (1_000_000_000 * tf // (1000 * tf + 8 * m[column]))
                scores = item_scores(plan, by_term)
                if scores.shape[1] > k:  # ties with the last place stay until ids are compared
                    least = np.partition(scores, -k, axis=1)[:, -k, None]
                else:
                    least = 0
                item, doc = np.nonzero((scores > 0) & (scores >= least))
                new = (item, doc_ids.to_numpy()[doc], scores[item, doc])
                best = _best(*(np.concatenate(pair) for pair in zip(best, new)), k)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (ids[best[0]], best[1], best[2])], names=["item_id", "doc_id", "score"])

    return found.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, work: str, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) with the highest score for each item (``item_id``, ``text``).

    A term's weight in a document grows with its count there, less so in long
    documents, and with its rarity in all documents. Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, equal scores by ascending ``doc_id``. Only scores above 0
    count. ``work`` is a new shared folder.

    A null text has no terms; an item without terms, or without an id, finds nothing. A
    document without an id counts for the statistics but isn't found. Repeated rows of
    documents are found each; of items with the same id, the one with the smallest text
    is searched for. Other columns are not read.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id IS NOT NULL").groupBy("item_id").agg(F.min("text").alias("text"))
    blocks = F.pmod(F.xxhash64("item_id"), F.lit(max(1, -(-wanted.count() // block_items))))
    wanted = stored(wanted.withColumn("block", blocks), f"{work}/items")
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for (block,) in wanted.select("block").distinct().orderBy("block").collect():
        own = [(r["item_id"], r["text"]) for r in wanted.where(F.col("block") == block).orderBy("item_id").collect()]  # about block_items rows
        found = found.union(stored(_search_block(docs, own, k, f"{work}/block-{block}"), f"{work}/found-{block}"))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
