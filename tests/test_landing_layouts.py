"""Landed tables as a file and as a folder, late fields, and reads that write nothing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from larder.functions.parsing import int_text
from larder.functions.text import title_case
from larder.jobs import streams
from larder.operators.windows import rank_desc_within
from larder.streaming import refresh
from larder.streaming.bronze import read_bronze
from larder.streaming.landing import LANDED_LINE_SCHEMA
from larder.streaming.refresh import LineTableSource
from larder.streaming.silver import read_silver
from larder.workspace import Layout
from pyspark.sql import functions as F


@pytest.mark.parametrize("layout", ["parts", "by feed"])
def test_folder_of_part_files_gives_the_same_bronze_rows(spark, sf001, scratch, layout):
    lines = spark.read.parquet(f"{sf001}/landed_events.parquet").where("feed = 'products'")
    writer = lines.repartition(4).write
    (writer.partitionBy("feed") if layout == "by feed" else writer).parquet(f"{scratch}/landed_events.parquet")
    columns = ["product_id", "product_name", "_file_path"]
    one = streams.bronze_ingest_products(spark, sf001).select(columns)
    many = streams.bronze_ingest_products(spark, scratch).select(columns)
    assert many.count() == one.count() > 0 and many.exceptAll(one).count() == 0


def _land(spark, folder, name, day, body):
    row = (f"streaming/orders/2024/01/{day:02}/00/{name}.json", 0, "orders", dt.datetime(2024, 1, day), body)
    spark.createDataFrame([row], "event_file string, line_no int, feed string, landed_at timestamp, body string").select(
        *[F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], LANDED_LINE_SCHEMA).schema]
    ).coalesce(1).write.mode("append").parquet(folder)


def test_late_file_with_a_new_field_is_ingested(spark, scratch):
    """The orders are made up for the test."""
    folder, layout = f"{scratch}/lines", Layout(f"{scratch}/layers")
    _land(spark, folder, "a", 20, '{"order_id": "A", "total_amount": "1"}')
    refresh.ingest(spark, LineTableSource(spark, folder), layout, ["orders"], "first")
    _land(spark, folder, "b", 10, '{"order_id": "B", "total_amount": "2", "utm.source": "mail"}')
    refresh.ingest(spark, LineTableSource(spark, folder), layout, ["orders"], "second")
    refresh.silver(spark, layout, ["orders"])
    files = lambda: sorted(os.path.join(d, f) for d, _, names in os.walk(layout.base) for f in names)
    before = files()
    for table in (read_bronze(spark, layout, "orders"), read_silver(spark, layout, "orders")):
        assert {(r["order_id"], r["utm.source"]) for r in table.collect()} == {("A", None), ("B", "mail")}
    assert files() == before


def test_ranks_hold_when_partitions_are_regrouped(spark):
    rows = spark.createDataFrame([(f"c{i % 3}", float(i // 6)) for i in range(300)], "city string, total double")
    ranked = lambda: rank_desc_within(rows, "city", "total", "place", 8)
    plain = sorted(map(tuple, ranked().collect()))
    assert len(plain) == 300
    assert sorted(map(tuple, ranked().coalesce(1).collect())) == plain
    assert sorted(map(tuple, rows.limit(0).withColumn("place", F.lit(0)).union(ranked()).collect())) == plain


def test_white_space_and_long_fractions(spark):
    row = spark.createDataFrame([("new\tDELHI bay", "18.00000000001", "18.0")], "city string, a string, b string")
    assert tuple(row.select(title_case("city"), int_text("a"), int_text("b")).first()) == ("New\tDelhi Bay", None, 18)
