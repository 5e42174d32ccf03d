"""Quality checks and table maintenance on small hand-made frames."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from larder.operators import maintenance, quality


def test_null_check_counts_null_and_empty_only(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), (" ",)], "v string")
    r = quality.null_check(df, "t").collect()[0]
    assert (r.column_name, r.null_count, r.valid) == ("v", 2, False)


def test_duplicates_treat_null_keys_as_equal(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    assert df.agg(quality.duplicate_count(df, "k")).collect()[0][0] == 2


def test_missing_key_column_is_an_error(spark):
    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        quality.duplicate_count(df, "order_item_id")


def test_validation_thresholds(spark):
    rows = [(None if i == 0 else str(i), "x") for i in range(20)]
    df = spark.createDataFrame(rows, "k string, v string")
    got = {r.check_name: r for r in quality.validate_table(df, "t", "k", ["k", "v", "w"]).collect()}
    assert got["null_check"].passed is False and got["null_check"].null_count == 1
    assert got["schema_check"].missing_columns == ["w"]
    assert got["metadata_check"].passed is False
    empty = spark.createDataFrame([], "k string")
    res = quality.validate_table(empty, "e", "k", ["k"])
    got = {r.check_name: r.passed for r in res.collect()}
    assert got["row_count"] is False and got["null_check"] is False
    with pytest.raises(AssertionError):
        quality.require_rows(res)


def test_constraint_with_null_result_passes(spark):
    df = spark.createDataFrame([("a", 5.0), (None, -1.0), ("b", None)], "id string, amt double")
    rules = {"id": F.col("id").isNotNull(), "amt": F.col("amt") >= 0}
    got = {r.rule: r.violations for r in quality.check_constraints(df, rules).collect()}
    assert got == {"id": 1, "amt": 1}


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 7)], "k string, v int")
    source = spark.createDataFrame([("b", 9), ("c", 3), (None, 8)], "k string, v int")
    once = maintenance.upsert(target, source, ["k"])
    twice = maintenance.upsert(once, source, ["k"])
    assert sorted(once.collect(), key=str) == sorted([("a", 1), ("b", 9), ("c", 3), (None, 8)], key=str)
    assert sorted(twice.collect(), key=str) == sorted(once.collect(), key=str)
    with pytest.raises(ValueError):
        maintenance.upsert(target, source.unionByName(source), ["k"])


def test_change_feed(spark):
    before = spark.createDataFrame([("a", 1), ("b", 2), ("d", None)], "k string, v int")
    after = spark.createDataFrame([("b", 9), ("c", 3), ("d", None)], "k string, v int")
    got = sorted((r.k, r.v, r._change_type) for r in maintenance.change_feed(before, after, ["k"], ["k", "v"]).collect())
    assert got == [("a", 1, "delete"), ("b", 2, "update_preimage"), ("b", 9, "update_postimage"), ("c", 3, "insert")]


def test_compaction_keeps_rows_and_gives_disjoint_sorted_files(spark, scratch):
    rows = [(str(i), c) for i, c in enumerate(["b", "a", None, "c", "a", "d", None, "b", "e", "c"] * 30)]
    df = spark.createDataFrame(rows, "id string, city string").repartition(7)
    dst = os.path.join(scratch, "clustered")
    maintenance.compact_and_cluster(df, dst, "city", 3)
    files = sorted(f for f in os.listdir(dst) if f.endswith(".parquet"))
    assert 1 <= len(files) <= 3
    ranges = []
    for f in files:
        cities = pq.read_table(os.path.join(dst, f)).column("city").to_pylist()
        key = [(c is not None, c or "") for c in cities]
        assert key == sorted(key)
        ranges.append((key[0], key[-1]))
    ranges.sort()
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert sorted(spark.read.parquet(dst).collect(), key=str) == sorted(df.collect(), key=str)
    stats = maintenance.table_file_stats(spark, dst).collect()[0]
    assert stats.num_files == len(files)
    assert stats.size_bytes == sum(os.path.getsize(os.path.join(dst, f)) for f in files)


def test_compaction_orders_blocks_of_rows_and_cuts_them_between_values(spark, scratch):
    keys = [None] * 20 + ["common"] * 500 + [f"k{i % 90:02}" for i in range(270)]
    df = spark.createDataFrame([(i, k, i / 3) for i, k in enumerate(keys)], "id long, key string, part double").repartition(5)
    assert maintenance._packed_rows(df.coalesce(1).sortWithinPartitions("key"), "key").count() <= 3
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "16")
    try:
        maintenance.compact_and_cluster(df, scratch, "key", 4)
    finally:
        spark.conf.set(size, before)
    ranges = []
    for f in (f for f in os.listdir(scratch) if f.endswith(".parquet")):
        own = [(k is not None, k or "") for k in pq.read_table(os.path.join(scratch, f)).column("key").to_pylist()]
        assert own == sorted(own)
        ranges.append((own[0], own[-1]))
    ranges.sort()
    assert 2 <= len(ranges) <= 4
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert sorted(spark.read.parquet(scratch).collect()) == sorted(df.collect())


def test_few_values_are_clustered_in_blocks_of_one_value(spark, scratch, monkeypatch):
    """Rows come unsorted and twice; one value has most of them, some are NULL or empty."""
    keys = [None] * 20 + ["common"] * 500 + ["", "é", "z", "Z"] * 30 + [f"k{i % 9}" for i in range(90)]
    df = spark.createDataFrame([(i, k, i / 3) for i, k in enumerate(keys)] * 2, "id long, key string, part double").repartition(5)
    monkeypatch.setattr(maintenance, "VALUE_ROWS", 40)
    blocks = maintenance._packed_rows(df, "key", by_value=True)
    assert "Exchange range" not in blocks._jdf.queryExecution().executedPlan().toString()
    common = maintenance._unpacked_rows(blocks.filter("least = 'common'"), df.schema)
    assert common.count() == common.filter("key = 'common'").count() == 1000
    maintenance.compact_and_cluster(df, scratch, "key", 3, few_values=True)
    ranges = []
    for f in (f for f in os.listdir(scratch) if f.endswith(".parquet")):
        own = [(k is not None, k or "") for k in pq.read_table(os.path.join(scratch, f)).column("key").to_pylist()]
        assert own == sorted(own)
        ranges.append((own[0], own[-1]))
    ranges.sort()
    assert 2 <= len(ranges) <= 3
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert sorted(spark.read.parquet(scratch).collect(), key=str) == sorted(df.collect(), key=str)


def test_no_rows_are_clustered(spark, scratch):
    maintenance.compact_and_cluster(spark.createDataFrame([], "id long, key string"), os.path.join(scratch, "none"), "key", 3, few_values=True)
    assert spark.read.schema("id long, key string").parquet(os.path.join(scratch, "none")).count() == 0


def test_schema_enforcement(spark):
    df = spark.createDataFrame([("a", "x")], "k string, extra string")
    with pytest.raises(maintenance.SchemaMismatch):
        maintenance.enforce_schema(df, ["k"])
    assert maintenance.enforce_schema(df, ["k"], allow_evolution=True) is df


def test_foreign_key_check_counts_unknown_and_null_keys(spark):
    child = spark.createDataFrame([("a",), ("a",), ("A",), ("",), ("x",), ("x",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert tuple(quality.foreign_key_check(child, parent, "k").first()) == (7, 1, 4, 3)
    assert tuple(quality.foreign_key_check(child.where("false"), parent, "k").first()) == (0, 0, 0, 0)


def test_delivery_status_conflicts(spark):
    orders = [("a", " Cancelled "), ("a", " Cancelled "), ("b", "pending"), ("c", "delivered"), ("d", "cancelled"), ("e", "delivered"), ("", "DELIVERED"), (None, "delivered"), ("f", None)]
    updates = [("d", None), ("e", "pending"), ("new", "delivered")]
    deliveries = [("a", "1"), ("a", "1"), ("a", "2"), ("b", "3"), ("d", "4"), ("e", "5"), ("f", "6"), (None, "7")]
    status = "order_id string, status string"
    found = quality.delivery_status_conflicts(
        spark.createDataFrame(orders, status), spark.createDataFrame(updates, status), spark.createDataFrame(deliveries, "order_id string, delivery_id string")
    )
    assert sorted(map(tuple, found.collect())) == [
        ("", "delivered_without_record", 0), ("a", "cancelled_but_delivered", 2), ("b", "pending_but_delivered", 1),
        ("c", "delivered_without_record", 0), ("e", "pending_but_delivered", 1), ("new", "delivered_without_record", 0),
    ]
