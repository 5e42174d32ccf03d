"""Token-id files: frequency-ranked ids in one to four bytes each, lengths kept in separate control bytes.

The commonest ids get the smallest ranks, so most take one byte. Each control
byte holds the lengths of four ranks, and reading is a numpy table lookup.

A file starts with ``HEAD``: magic, number of ids in the rank table; then the
table (unsigned 32-bit id of each rank). Blocks follow: ``BLOCK`` gives the
number of documents, control bytes and data bytes; then the documents' ids and
token counts (signed 64-bit each), the control bytes and the data bytes. Every
document starts a control byte of its own. All numbers are little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored
from larder.llm.tokens import worker_encoder

HEAD = "<4sI"
BLOCK = "<QQQ"
MAGIC = b"FRV1"
#: Token ids aimed at in one file.
FILE_IDS = 1 << 24

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ranks(ranks: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of documents' ranks; ``counts`` says how many belong to each document."""
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < size[:, None]]
    padded = -(-counts // 4) * 4
    shift = np.repeat(np.cumsum(padded) - padded - np.cumsum(counts) + counts, counts)
    codes = np.zeros(int(padded.sum()), np.uint8)
    codes[np.arange(len(ranks)) + shift] = size - 1
    return (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, counts: np.ndarray) -> np.ndarray:
    """The ranks of all documents, in order."""
    padded = -(-counts // 4) * 4
    shift = np.repeat(np.cumsum(padded) - padded - np.cumsum(counts) + counts, counts)
    size = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[np.arange(len(shift)) + shift]
    raw = np.append(np.frombuffer(data, np.uint8), np.zeros(4, np.uint8)).astype(np.uint32)
    first = np.cumsum(size) - size
    ranks = raw[first]
    for byte in range(1, 4):
        more = np.flatnonzero(size > byte)
        ranks[more] |= raw[first[more] + byte] << np.uint32(8 * byte)
    return ranks


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The ids of each text and the end id, as four planes of bytes (lowest bytes first), which compress well."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            ids, counts = encoder.encode(batch.column(1).to_pylist())
            parts = np.split(ids, np.cumsum(counts)[:-1]) if len(counts) else []
            planes = [np.append(x, np.uint32(end_id)).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for x in parts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(planes, pa.binary())], names=["doc_id", "planes"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, planes binary")


def _ids(planes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all rows one after another, and the number of ids of each."""
    own = [np.frombuffer(p.as_buffer(), np.uint8).reshape(4, -1).T for p in planes]
    ids = np.ascontiguousarray(np.concatenate(own)).view("<u4").ravel() if own else np.zeros(0, np.uint32)
    return ids, np.array([len(x) for x in own], np.int64)


def _small(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches cut into parts of few documents, which bounds the memory that coding takes."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, len(batch), rows))


def count_ids(tokens: DataFrame) -> DataFrame:
    """How often each id occurs in the whole table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in _small(batches):
            found = np.bincount(_ids(batch.column(0))[0])
            if len(found) > len(total):
                found[: len(total)] += total
                total = found
            else:
                total[: len(found)] += found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total[ids], pa.int64())], names=["id", "n"])

    return tokens.select("planes").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_files(tokens: DataFrame, by_rank: np.ndarray, folder: str, files: int) -> DataFrame:
    """Write the documents in ascending ``doc_id`` order, a file for each range of ids.

    Gives each written file's ``part`` (its place in the order), ``file`` and
    number of ``ids``. A repeated attempt of a task writes a file of its own, and
    only the file of the attempt that counts is in the result.
    """
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    shared = tokens.sparkSession.sparkContext.broadcast((by_rank.astype("<u4").tobytes(), rank_of))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, ranks = shared.value
        task = TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        name, written = f"ids-{task.partitionId():06d}-{task.taskAttemptId()}.frv", 0
        with store.open_output_stream(f"{base}/{name}") as out:
            out.write(struct.pack(HEAD, MAGIC, len(table) // 4) + table)
            for batch in _small(batches):
                ids, counts = _ids(batch.column(1))
                control, data = encode_ranks(ranks[ids], counts)
                out.write(struct.pack(BLOCK, len(counts), len(control), len(data)))
                for part in (batch.column(0).to_numpy().astype("<i8").tobytes(), counts.astype("<i8").tobytes(), control, data):
                    out.write(part)
                written += len(ids)
        if written:
            yield pa.RecordBatch.from_arrays([pa.array([task.partitionId()], pa.int32()), pa.array([name]), pa.array([written], pa.int64())], names=["part", "file", "ids"])

    ordered = tokens.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(run, "part int, file string, ids long")


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """Read files (``file``, ``start``: the ids in all files before it) back, a row per document.

    Gives ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_stream(f"{base}/{name}") as src:
                    magic, ranks = struct.unpack(HEAD, src.read(struct.calcsize(HEAD)))
                    if magic != MAGIC:
                        raise ValueError(f"{name} is not a token-id file")
                    by_rank = np.frombuffer(src.read(4 * ranks), "<u4")
                    while head := src.read(struct.calcsize(BLOCK)):
                        docs, control, data = struct.unpack(BLOCK, head)
                        doc_ids, counts = np.frombuffer(src.read(16 * docs), "<i8").reshape(2, -1)
                        ids = by_rank[decode_ranks(src.read(control), src.read(data), counts)]
                        ends = np.cumsum(counts)
                        rows = [doc_ids, start + ends - counts, counts]
                        texts = [x.tobytes() for x in np.split(ids, ends[:-1])]
                        yield pa.RecordBatch.from_arrays([*(pa.array(r, pa.int64()) for r in rows), pa.array(texts, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])
                        start += int(counts.sum())

    return files.select("file", "start").mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def write_token_files(docs: DataFrame, work: str, tokenizer: str, end_id: int, file_ids: int = FILE_IDS) -> tuple[DataFrame, str]:
    """Tokenize the documents (``doc_id``, ``text``; other columns are ignored) into token-id files.

    A null or empty text is its end id alone; an empty table makes no file.
    ``work`` is a new shared folder. Gives the list of files (``file``, ``start``,
    ``ids``) and their folder.
    """
    spark, folder = docs.sparkSession, f"{work}/files"
    tokens = stored(tokenize(docs, tokenizer, end_id), f"{work}/tokens")
    counted = sorted(count_ids(tokens).collect(), key=lambda r: (-r["n"], r["id"]))  # at most the vocabulary
    by_rank = np.array([r["id"] for r in counted], np.int64)
    files = max(1, -(-sum(r["n"] for r in counted) // file_ids))
    written = stored(write_files(tokens, by_rank, folder, files), f"{work}/list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    listed = written.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    return stored(listed.repartition(files, "part"), f"{work}/starts"), folder
