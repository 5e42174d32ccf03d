"""The source mix, against seats handed out one at a time and against its own passages."""

from __future__ import annotations

import heapq

import pytest
from larder.llm.mixing import mix_sources, mixed_passages, share_by_weight, source_quotas
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def documents(spark):
    """Eight sources, one with a third of the rows, and texts that are null, blank, long or repeated."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(i * 7 % 90)), f"s{i % 7 if i % 3 else 0}") for i in range(600)]
    rows += [(900, None, "s1"), (901, "", None), (902, " \t\n", "s2"), (903, "long " * 5000, "s3"), (904, "a b c\x0bd", None), (905, "a", "s9")]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string").repartition(5)


def seats_one_by_one(targets, most, blocks):
    """Each next block goes to the source with the highest quotient that can take one more."""
    heap, seats = [(-t, i, 1) for i, t in enumerate(targets)], [0] * len(targets)
    heapq.heapify(heap)
    for _ in range(blocks):
        _, i, seat = heapq.heappop(heap)
        seats[i] += 1
        if seat < most[i]:
            heapq.heappush(heap, (-targets[i] / (2 * seat + 1), i, seat + 1))
    return seats


@pytest.mark.parametrize("blocks", [1, 3, 40, 1000])
def test_quotas_equal_seats_given_one_by_one(spark, scratch, blocks):
    targets = [float(x) for x in (503, 201, 97, 55, 31, 8, 3, 102)]
    most = [10**6] * 7 + [102]
    rows = spark.createDataFrame([(i, t, m) for i, (t, m) in enumerate(zip(targets, most))], "place long, target double, most long")
    found = {r["place"]: r["quota"] for r in source_quotas(rows, sum(targets), blocks, scratch + "/a").collect()}
    assert [found[i] for i in range(8)] == seats_one_by_one(targets, most, blocks)


def test_targets_stop_at_the_passes_and_the_rest_is_shared_again(spark):
    rows = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 200, 1.0)], "source string, source_size long, weight double")
    found = {r["source"]: r["target"] for r in share_by_weight(rows, 465.0, 2).collect()}
    assert found == {"a": 20.0, "b": 200.0, "c": 245.0}


def test_mix_keeps_to_targets_and_documents(spark, documents, scratch):
    mix = mix_sources(documents, scratch + "/a", shard_documents=60)
    rows = {r["doc_id"]: r for r in mix.collect()}
    assert len(rows) == documents.count()
    sizes = {r["doc_id"]: len((r["text"] or "").replace(" ", "_").split()) for r in documents.collect()}
    assert {i: r["size"] for i, r in rows.items()} == sizes
    assert abs(sum(r["taken"] for r in rows.values()) - 1.5 * sum(sizes.values())) < 500
    for source in {r["source"] for r in rows.values()}:
        own = [r for r in rows.values() if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(64, 0.03 * own[0]["target"])
    for r in rows.values():
        assert r["taken"] == sum((p["last"] - p["first"]) * p["times"] for p in r["passages"]) <= 2 * r["size"]
    again = mix_sources(documents.repartition(2), scratch + "/b", shard_documents=60)
    assert {r["doc_id"]: r for r in again.collect()} == rows
    texts = mixed_passages(documents, mix).select("doc_id", F.size(F.split(F.trim("passage"), r"[\s]+")).alias("n"), "times").collect()
    assert sum(r["n"] * r["times"] for r in texts) == sum(r["taken"] for r in rows.values())


def test_empty_table_gives_an_empty_mix(documents, scratch):
    assert mix_sources(documents.where("doc_id < 0"), scratch + "/a").count() == 0
    assert {r["taken"] for r in mix_sources(documents.where("doc_id in (900, 901)"), scratch + "/b").collect()} == {0}
