"""Packing of tokenized documents into training sequences, shortest pack first.

Documents are cut into pieces of at most one sequence. Only the histogram of
piece lengths, which the sequence length bounds, reaches the planner: it places
lengths longest first into the shortest open pack and counts equal packs as one
pattern. Pieces then find their place by their rank among pieces of equal
length, without a sort of the corpus.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored, text_groups
from larder.llm.tokens import worker_encoder

PIECES = "doc_id long, start long, length int, doc_tokens long, ids_crc32 long, part int, place long, ids binary"


@dataclass(frozen=True)
class Slots:
    """Places for pieces: those of ``length`` with ranks from ``rank`` on go to sequences from ``sequence`` on."""

    length: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def plan_patterns(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Pack lengths shortest pack first; gives (number of packs, their lengths in order).

    Lengths go longest first. Each goes to the open packs with the fewest
    tokens; when it doesn't fit these it fits none, and new packs are opened.
    """
    packs: list[tuple[int, int, int, tuple]] = []  # (tokens, tie, packs, lengths as a linked list)
    tie = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                tokens, _, count, lengths = heapq.heappop(packs)
                used = min(left, count)
                if used < count:
                    tie += 1
                    heapq.heappush(packs, (tokens, tie, count - used, lengths))
            else:
                tokens, used, lengths = 0, left, ()
            tie += 1
            heapq.heappush(packs, (tokens + length, tie, used, (length, lengths)))
            left -= used
    out = []
    for _, _, count, chain in sorted(packs):
        lengths = []
        while chain:
            length, chain = chain
            lengths.append(length)
        out.append((count, tuple(reversed(lengths))))
    return out


def lay_out(patterns: Iterable[tuple[int, tuple[int, ...]]]) -> Slots:
    """Number the sequences of all patterns and give each length's ranks their slots."""
    ranks: dict[int, int] = {}
    rows, sequence = [], 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rank = ranks.get(length, 0)
            rows.append((length, rank, sequence, offset))
            ranks[length] = rank + count
            offset += length
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Slots(*table.T)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int) -> DataFrame:
    """The pieces of every document: its ids with the end id, cut every ``size`` ids.

    ``part`` and ``place`` number the pieces of one length within the task that cut them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        part = TaskContext.get().partitionId()
        seen = np.zeros(size + 1, np.int64)
        for batch in text_groups(batches):
            ids, counts = encoder.encode(batch.column(1).to_pylist())
            rows, end = [], 0
            for doc, n in zip(batch.column(0).to_pylist(), counts.tolist()):
                own = np.append(ids[end : end + n], np.uint32(end_id)).astype("<u4")
                end += n
                for start in range(0, n + 1, size):
                    piece = own[start : start + size]
                    raw = piece.tobytes()
                    rows.append((doc, start, len(piece), n + 1, zlib.crc32(raw), part, seen[len(piece)], raw))
                    seen[len(piece)] += 1
            columns = list(zip(*rows)) or [()] * 8
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[f.split()[0] for f in PIECES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, work: str, tokenizer: str, end_id: int, size: int = 4096) -> DataFrame:
    """Pack the documents (``doc_id``, ``text``; other columns are ignored) into sequences.

    Gives a row per piece: ``doc_id``, ``start`` (ids of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (in the
    sequence), ``ids`` (little-endian unsigned 32-bit) and their ``ids_crc32``.
    A null or empty text is one piece that holds only the end id. An empty
    table gives no rows. ``work`` is a new shared folder for the cut pieces,
    and ``tokenizer`` the definition (JSON) of the word tokenizer.
    """
    spark = docs.sparkSession
    pieces = stored(cut_documents(docs, tokenizer, end_id, size), f"{work}/pieces")
    counts = stored(pieces.groupBy("part", "length").count(), f"{work}/counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}  # at most `size` rows
    slots = lay_out(plan_patterns(histogram, size))
    shared = spark.sparkContext.broadcast((slots.length << 40 | slots.rank, slots))

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        keys, slots = shared.value
        rank = rank.to_numpy()
        at = np.searchsorted(keys, length.to_numpy(np.int64) << 40 | rank, side="right") - 1
        return pd.DataFrame({"sequence_id": slots.sequence[at] + rank - slots.rank[at], "offset": slots.offset[at]})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    placed = pieces.join(ranks, ["part", "length"]).withColumn("slot", find("length", F.col("earlier") + F.col("place")))
    return placed.select("doc_id", "start", F.col("length").cast("long").alias("length"), "doc_tokens", "slot.sequence_id", "slot.offset", "ids_crc32", "ids")
