"""Loads from CSV and Parquet exports, event encoding round trip, and catalog registration.

The export rows below are made up for the test.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from larder.entities import ORDERS, PRODUCTS
from larder.sources.batch_load import load_entity
from larder.sources.catalog import register_tables
from larder.sources.events import encode_events, write_event_lines
from larder.sources.exports import csv_scan_strings

ROWS = [
    ("ORD1", "C1", "2024-01-05", "10:00:00", "DELIVERED", "12.5", "18.0", "Card", "Kestrel Bay"),
    ("ORD2", "C2", "2024-02-30", "11:00:00", " pending ", "bad", None, "Voucher", "Zoë's Place"),
    (None, "C3", "2024-01-07", "12:00:00", "CANCELLED", "-4", None, None, None),
    ("", "C4", None, "13:00:00", None, "", None, "Card", "Quillon"),
]


def test_csv_and_parquet_loads_agree(spark, scratch):
    # An empty CSV field reads as NULL, so the CSV copy leaves out the row with an empty id.
    rows = [r for r in ROWS if r[0] != ""]
    raw = spark.createDataFrame(rows, ORDERS.text_schema)
    csv_dir = os.path.join(scratch, "csv")
    parquet_dir = os.path.join(scratch, "parquet")
    raw.coalesce(1).write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(csv_dir)
    raw.write.parquet(parquet_dir)
    a = load_entity(spark, csv_dir, os.path.join(scratch, "out_csv"), ORDERS, fmt="csv")
    b = load_entity(spark, parquet_dir, os.path.join(scratch, "out_parquet"), ORDERS)
    assert (a.rows_read, a.rows_written, a.rows_dropped) == (3, 2, 1) == (b.rows_read, b.rows_written, b.rows_dropped)
    cols = [c for c in ORDERS.columns]
    got_csv = sorted(spark.read.parquet(os.path.join(scratch, "out_csv")).select(*cols).collect(), key=str)
    got_pq = sorted(spark.read.parquet(os.path.join(scratch, "out_parquet")).select(*cols).collect(), key=str)
    assert got_csv == got_pq
    by_id = {r.order_id: r for r in got_pq}
    assert by_id["ORD1"].total_amount == 12.5 and by_id["ORD1"].delivery_minutes == "18.0"
    assert by_id["ORD2"].order_date is None and by_id["ORD2"].total_amount is None


def test_missing_csv_gives_no_rows_when_allowed(spark, scratch):
    df = csv_scan_strings(spark, os.path.join(scratch, "absent"), PRODUCTS, missing_ok=True)
    assert df.count() == 0 and df.columns == list(PRODUCTS.columns)


def test_event_encoding_round_trip(spark, scratch):
    raw = spark.createDataFrame(ROWS, ORDERS.text_schema)
    events = encode_events(spark, raw, ORDERS.key, ORDERS.columns)
    path = os.path.join(scratch, "events")
    assert write_event_lines(events, path) == len(ROWS)
    lines = [r.value for r in spark.read.text(path).collect()]
    decoded = sorted((tuple(json.loads(v)[c] for c in ORDERS.columns) for v in lines), key=str)
    assert decoded == sorted(ROWS, key=str)
    stamps = {json.loads(v)["event_timestamp"] for v in lines}
    assert len(stamps) == 1 and len(next(iter(stamps))) == len("2024-01-01T00:00:00.000000")
    keys = sorted(r.partition_key for r in events.collect())
    assert keys == sorted(["ORD1", "ORD2", "1", ""])


def test_register_tables(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.createDataFrame([("a", "2024-01-01")], "k string, d string").write.partitionBy("d").parquet(path)
    listing = register_tables(spark, "larder_test_db", {"things": path}, database_location=os.path.join(scratch, "db"))
    assert [r.tableName for r in listing.collect()] == ["things"]
    assert spark.table("larder_test_db.things").filter(F.col("k") == "a").count() == 1
