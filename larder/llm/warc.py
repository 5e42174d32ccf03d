"""Web archives (WARC) compressed with Zstandard: one frame per record, the dictionary in a leading skippable frame.

Pages with equal payloads are stored once: the page with the smallest id is a
``response`` record, the others are ``revisit`` records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored

#: Number that starts the skippable frame with the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
#: Bytes of payload after which a task starts another archive.
ARCHIVE_BYTES = 128 << 20
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
_NAMES = [field.split()[0] for field in RECORDS.split(", ")]


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int, url: str | None, payload: bytes, first: int) -> bytes:
    """A record of the page: a response, or a revisit when page ``first`` holds the same payload."""
    revisit = first != page_id
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if revisit:
        headers |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": IDENTICAL}
    else:
        block += payload
    headers["Content-Length"] = str(len(block))
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in headers.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def parse_record(record: bytes) -> tuple:
    """The fields of ``RECORDS`` from one record; raises ValueError when its headers or lengths are wrong."""
    head, mark, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not mark or not head.startswith(b"WARC/1.") or missing:
        raise ValueError(f"not a record: {head[:60]!r}, without {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes where its header says {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size, digest = int(_fields(http)["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"{fields['warc-record-id']}: its payload doesn't match its length or digest")
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2])
    refers_to = number("warc-refers-to") if revisit else None
    return number("warc-record-id"), fields["warc-target-uri"], size, digest, fields["warc-type"], refers_to, None if revisit else payload


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from some records, or none when they are too few or too uniform to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 16 << 10] for r in records[:300]]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """A decompressor with the dictionary, which an archive may hold compressed."""
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)


def read_records(source, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The record in each frame of an archive, one at a time."""
    start = source.read(8)
    if len(start) < 8:
        return
    magic, size = struct.unpack("<II", start)
    dictionary, data = (source.read(size), b"") if magic == DICTIONARY_FRAME else (b"", start)
    archive = _decompressor(dictionary)
    while data := data or source.read(chunk):
        frame, parts = archive.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = source.read(chunk)
            if not data:
                raise ValueError("the archive ends within a record")
        data = frame.unused_data
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each page (``page_id``, ``url``, ``html``; other columns are ignored).

    A null html is an empty payload. Payloads under ``min_revisit_bytes`` are
    always stored in full. Gives the archives (``file``, ``records``); an empty
    table makes none. A repeated attempt of a task writes files of its own.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("same", F.sha2("payload", 256))
    firsts = pages.groupBy("same").agg(F.min("page_id").alias("first"))
    first = F.when(F.length("payload") >= min_revisit_bytes, F.col("first")).otherwise(F.col("page_id"))
    rows = pages.join(firsts, "same").select("page_id", "url", "payload", first.alias("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        made: list[list] = []
        out = None
        try:
            for batch in batches:
                for at in range(0, len(batch), 300):
                    records = [format_record(*(c.as_py() for c in row)) for row in zip(*(c[at : at + 300] for c in batch.columns))]
                    if out is None or held > archive_bytes:
                        if out is not None:
                            out.close()
                        made.append([f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{len(made)}.warc.zst", 0])
                        dictionary, held = train_dictionary(records), 0
                        archive = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
                        out = store.open_output_stream(f"{base}/{made[-1][0]}")
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                    for record in records:
                        out.write(archive.compress(record))
                        held += len(record)
                    made[-1][1] += len(records)
        finally:
            if out is not None:
                out.close()
        yield pa.RecordBatch.from_arrays([pa.array([m[0] for m in made], pa.string()), pa.array([m[1] for m in made], pa.int64())], names=["file", "records"])

    return rows.mapInArrow(run, "file string, records long")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives (``file``), with the columns of ``RECORDS``; a revisit has no payload of its own."""

    def rows(found: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                found, held = [], 0
                with store.open_input_stream(f"{base}/{name}") as source:
                    for record in read_records(source):
                        found.append(parse_record(record))
                        held += len(record)
                        if held > 8 << 20:
                            yield rows(found)
                            found, held = [], 0
                if found:
                    yield rows(found)

    return archives.select("file").mapInArrow(run, RECORDS)


def archive_pages(pages: DataFrame, work: str) -> tuple[DataFrame, str]:
    """Write the pages' archives under ``work``, a new shared folder; gives their list, an archive to a partition, and folder."""
    folder = f"{work}/archives"
    archives = stored(write_archives(pages, folder), f"{work}/list")
    return archives.repartition(max(1, archives.count()), "file"), folder
