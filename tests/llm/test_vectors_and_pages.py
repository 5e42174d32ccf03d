"""Operators on embeddings and web pages, against brute force and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import io
import struct

import numpy as np
import pytest
import zstandard
from larder.llm.components import connected_components
from larder.llm.metricjoin import near_vectors
from larder.llm.nearest import FACTOR, nearest_vectors, search_shard
from larder.llm.warc import DICTIONARY_FRAME, archive_pages, format_record, parse_record, read_archives, read_records
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors with copies, near copies, ties and rows that take no part."""
    random = np.random.default_rng(1)
    rows = [random.normal(size=8).tolist() for _ in range(150)]
    rows += [rows[0]] * 12 + [(np.array(rows[i % 5]) * 2 + random.normal(size=8) * 0.2).tolist() for i in range(60)]
    rows += [None, [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] * 8, []]
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, component string").repartition(3)


def usable(vectors):
    rows = sorted((r["vec_id"], r["embedding"]) for r in vectors.where("vec_id < 222").collect())
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)


def test_exact_search_finds_the_nearest(vectors):
    ids, points = usable(vectors)
    found = nearest_vectors(vectors, F.col("vec_id") % 10 == 0, k=5, factor=1.0, shard_rows=60, query_rows=7).collect()
    assert len(found) == 5 * 23
    for query in range(0, 222, 10):
        scores = points @ points[query]
        best = sorted((-round(scores[i], 9), i) for i in ids if i != query)[:5]
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query)
        assert [v for _, v, _ in own] == [i for _, i in best]
        assert np.allclose([s for *_, s in own], [-s for s, _ in best])
    assert nearest_vectors(vectors.where("vec_id < 0"), F.col("vec_id") % 10 == 0).count() == 0


def test_tied_vectors_come_by_id(spark):
    """Different vectors with equal inner products, in an order that isn't that of their ids."""
    random = np.random.default_rng(3)
    rows = [[1.0, *random.integers(-9, 9, 3).astype(float).tolist()] for _ in range(900)]
    table = spark.createDataFrame([(0, [1.0, 0.0, 0.0, 0.0]), *((i + 1, r) for i, r in enumerate(rows))], "vec_id long, embedding array<double>")
    for factor in (1.0, FACTOR):
        found = nearest_vectors(table, F.col("vec_id") == 0, factor=factor, shard_rows=400).collect()
        ids = [r["vec_id"] for r in sorted(found)]
        assert len(ids) == 20 and ids == sorted(ids) and {r["score"] for r in found} == {1.0}
        assert factor > 1 or ids == list(range(1, 21))


@pytest.mark.parametrize("dim", [8, 16, 64])
def test_relaxed_search_finds_most_of_random_vectors(dim):
    points = np.random.default_rng(dim).normal(size=(12000, dim))
    ids = np.arange(len(points))
    query, found, _ = search_shard(ids, points, ids[::60], points[::60], 20, FACTOR)
    scores = points[::60] @ points.T
    scores[np.arange(len(scores)), ids[::60]] = -np.inf
    best = np.argpartition(-scores, 20, axis=1)[:, :20]
    hits = sum(len(np.intersect1d(found[query == q], b)) for q, b in zip(ids[::60], best))
    assert hits >= 0.9 * best.size


def test_near_vectors_match_brute_force(vectors, scratch):
    ids, points = usable(vectors)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    near = (points @ points.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    group = ids.copy()
    for _ in ids:
        group = np.array([min(group[i], group[near[i]].min(initial=999)) for i in ids])
    expected = {int(i): (int(near[i].sum()), int(group[i])) for i in ids} | {i: (0, i) for i in range(222, 228)}
    rows = near_vectors(vectors, f"{scratch}/a", block_rows=40).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in rows} == expected
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in rows)
    assert near_vectors(vectors.where("vec_id < 0"), f"{scratch}/b").count() == 0


def test_components_of_a_long_chain(spark, scratch):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(60, 50), (60, 60), (70, None)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links, scratch).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 60: 50}


def test_archives_give_back_every_page(spark, scratch):
    pages = [(5, "http://a/x y", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "http://b", None), (4, "http://c", ""), (9, "http://d", "é\r\n\r\n" * 5000)]
    pages += [(i, f"http://e/{i}", f"<html><body>page {i} of many</body></html>" * 9) for i in range(20, 90)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    archives, folder = archive_pages(table, f"{scratch}/a")
    found = {r["page_id"]: r for r in read_archives(archives, folder).collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        own = (html or "").encode()
        first = {5: 2, 4: 3}.get(page)
        row = found[page]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(own), base64.b32encode(hashlib.sha1(own).digest()).decode())
        assert (row["record_type"], row["refers_to"]) == (("revisit", first) if first else ("response", None))
        assert first or bytes(row["payload"]) == own
    archives, folder = archive_pages(table.where("page_id < 0"), f"{scratch}/b")
    assert read_archives(archives, folder).count() == 0


def test_damaged_records_are_refused():
    record = format_record(1, "http://a", b"payload", 1)
    assert parse_record(record)[0] == 1
    for damaged in (record[:-1], record.replace(b"payload", b"pAyload"), record.replace(b"WARC/1.1", b"WORD/1.1"), record.replace(b"WARC-Date", b"Date")):
        with pytest.raises(ValueError):
            parse_record(damaged)
    assert list(read_records(io.BytesIO(b""))) == []


def test_double_vectors_keep_their_precision(spark, scratch):
    """The second vector is just within the threshold and the third just outside, by less than a float can tell."""
    side = lambda cosine: [cosine, float(np.sqrt(1 - cosine * cosine))]
    rows = [(0, [1.0, 0.0]), (1, side(0.9 + 1e-10)), (2, [0.9 - 1e-10, -side(0.9 - 1e-10)[1]])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), scratch).collect()
    assert {r["vec_id"]: r["n_links"] for r in found} == {0: 1, 1: 1, 2: 0}


def test_archive_with_a_compressed_dictionary():
    records = [format_record(i, "http://a", f"<p>page {i} of a made up site</p>".encode() * 20, i) for i in range(300)]
    dictionary = zstandard.train_dictionary(4096, records).as_bytes()
    packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
    for stored in (dictionary, zstandard.ZstdCompressor().compress(dictionary)):
        archive = struct.pack("<II", DICTIONARY_FRAME, len(stored)) + stored + b"".join(map(packer.compress, records))
        assert list(read_records(io.BytesIO(archive))) == records
