"""Values that the load, silver and gold jobs return, on a small hand-made data folder.

All rows and events below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from larder.entities import BY_NAME
from larder.jobs import batch, streams
from larder.streaming.landing import LANDED_LINE_SCHEMA

DAY = dt.date(2024, 1, 5)


def at(hour, minute=0):
    return dt.datetime(2024, 1, 5, hour, minute)


EXPORTS = {
    "customers": [
        ("C1", " Zoë O'Hara ", "KESTREL BAY", "2024-01-05", "Gold", None, "1"), ("C1", "z", None, "2024/01/05", None, "a@b", ""),
        (None, "x", "y", "2024-01-05", "Gold", None, None), ("", "", "kestrel-bay north", "2024-02-30", "gold", None, None),
    ],
    "products": [
        ("P1", " Tea & more", "HOT Drinks", " 3.50 ", "box", None, "True"), ("P2", "Milk", None, "n/a", "l", "S", "0"),
        ("P3", "Salt", "baking", "-1", "kg", "S", "yes"), ("P4", "Flour", "Baking", None, "kg", "S", "true"),
    ],
    "order_items": [
        ("I1", "O1", "P1", "2.0", "3.5", "7.00"), ("I1", "O1", "P1", "2.0", "3.5", "7.00"), ("I2", "O1", "P3", "1.5", "x", "1.1"),
        ("I3", None, "P4", "3", None, "2.2"), (None, "O2", "P1", "9", "9", "9"), ("I4", "O2", "P9", "5", "1", "5"), ("I5", "O2", "P2", None, "1", "n/a"),
    ],
    "deliveries": [
        ("D1", "O1", "A1", "Ann", "Quillon", "2024-01-05 10:00:00", "2024-01-05T10:14:59", "15.0", "2.5", "5"),
        ("D2", "O2", "A1", "Ann", "Quillon", "2024-01-05", None, "15.5", "", "4.0"),
        ("D3", "O3", "A2", "Bob", "quillon", "2024-01-05 10:00", "2024-02-30 10:00:00", "16", "x", None),
        ("D4", "O4", "A2", "Bob", "Quillon", None, None, "3", None, None), (None, "O5", "A2", "Bob", "Quillon", None, None, "3", None, None),
    ],
    "orders": [
        ("O1", "C1", "2024-01-05", "10:00:00", "DELIVERED", "12.5", "15", "Card", "Quillon"), ("O2", "C1", "bad", "10:00:00", " Pending", "", None, "Card", None),
        ("O3", "C1", "2024-01-05", "10:00:00", None, "-0.01", None, None, None), (None, "C1", None, None, None, "1", None, None, None),
    ],
}
LOADED = {
    "customers": [("C1", " Zoë O'Hara ", "KESTREL BAY", DAY, "Gold", None, "1"), ("C1", "z", None, None, None, "a@b", ""), ("", "", "kestrel-bay north", None, "gold", None, None)],
    "products": [
        ("P1", " Tea & more", "HOT Drinks", 3.5, "box", None, 1), ("P2", "Milk", None, None, "l", "S", 0),
        ("P3", "Salt", "baking", -1.0, "kg", "S", None), ("P4", "Flour", "Baking", None, "kg", "S", 1),
    ],
    "order_items": [
        ("I1", "O1", "P1", 2, 3.5, 7.0), ("I1", "O1", "P1", 2, 3.5, 7.0), ("I2", "O1", "P3", None, None, 1.1),
        ("I3", None, "P4", 3, None, 2.2), ("I4", "O2", "P9", 5, 1.0, 5.0), ("I5", "O2", "P2", None, 1.0, None),
    ],
    "deliveries": [
        ("D1", "O1", "A1", "Ann", "Quillon", at(10), dt.datetime(2024, 1, 5, 10, 14, 59), 15, 2.5, 5.0),
        ("D2", "O2", "A1", "Ann", "Quillon", None, None, None, None, 4.0), ("D3", "O3", "A2", "Bob", "quillon", None, None, 16, None, None),
        ("D4", "O4", "A2", "Bob", "Quillon", None, None, 3, None, None),
    ],
}
SILVER = {
    "customers": [(*r[:2], c, d, *r[4:]) for r, c, d in zip(LOADED["customers"], ["Kestrel Bay", None, "Kestrel-bay North"], ["2024-01-05", "2024/01/05", "2024-02-30"])],
    "products": [
        ("P1", " Tea & more", "hot drinks", 3.5, "box", None, True), ("P2", "Milk", None, None, "l", "S", False),
        ("P3", "Salt", "baking", -1.0, "kg", "S", None), ("P4", "Flour", "baking", None, "kg", "S", True),
    ],
    "order_items": LOADED["order_items"][1:],
    "deliveries": [(*r[:5], r[5] and DAY, r[6] and DAY, *r[7:]) for r in LOADED["deliveries"]],
}


@pytest.fixture(scope="module")
def folder(spark):
    """The exports, and the same rows as landed events: first as they are, then again later with another city or price."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = []
    for entity, rows in EXPORTS.items():
        e = BY_NAME[entity]
        spark.createDataFrame(rows, e.text_schema).write.parquet(os.path.join(base, f"{e.export_table}.parquet"))
        bodies = [json.dumps(dict(zip(e.columns, r)) | {"event_timestamp": "2024-01-05T00:00:00"}) for r in rows]
        lines += [(f"streaming/{entity}/1.json", i, entity, at(1), b) for i, b in enumerate(bodies + ["", bodies[0][:-4]])]
        if entity in ("products", "deliveries"):
            later = dict(zip(e.columns, rows[0])) | {"unit_price": "99", "city": "Elsewhere"}
            lines.append((f"streaming/{entity}/2.json", 0, entity, at(2), json.dumps({k: later[k] for k in e.columns})))
    spark.createDataFrame(lines, LANDED_LINE_SCHEMA).coalesce(1).write.parquet(os.path.join(base, "landed_events.parquet"))
    return base


def values(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.mark.parametrize("entity", sorted(LOADED))
def test_loads(spark, folder, entity):
    loaded = getattr(batch, f"load_{entity}_batch")(spark, folder)
    assert loaded.columns == [*BY_NAME[entity].columns, "ingestion_timestamp"]
    assert values(loaded, BY_NAME[entity].columns) == sorted(LOADED[entity], key=str)
    assert loaded.select("ingestion_timestamp").distinct().count() == 1


@pytest.mark.parametrize("entity", sorted(SILVER))
def test_silver_streams(spark, folder, entity):
    silver = getattr(streams, f"silver_{entity}_stream")(spark, folder)
    assert values(silver, BY_NAME[entity].columns) == sorted(SILVER[entity], key=str)
    assert {r.file for r in silver.selectExpr("_file_path file").collect()} == {f"streaming/{entity}/1.json"}
    if entity == "deliveries":
        assert values(silver, ["delivery_id", "pickup_ts", "drop_ts"]) == [(r[0], *r[5:7]) for r in LOADED["deliveries"]]


def test_purge(spark, folder):
    assert values(streams.purge_invalid_bronze_orders(spark, folder), ["order_id", "total_amount", "status"]) == [("O1", "12.5", "DELIVERED"), ("O2", "", " Pending")]


def test_reconcile(spark, folder):
    found = {r.entity: tuple(r)[1:] for r in streams.reconcile_silver_layers(spark, folder).collect()}
    assert found == {"orders": (2, 2, 0), "customers": (4, 3, 1), "products": (5, 4, 1), "order_items": (7, 5, 2), "deliveries": (6, 4, 2)}


def test_gold_tables(spark, folder):
    products = [tuple(r) for r in streams.gold_product_performance(spark, folder).collect()]
    assert products == [("hot drinks", 2, 7.0), ("baking", 3, pytest.approx(3.3)), (None, None, None)]
    assert {tuple(r) for r in streams.gold_delivery_sla(spark, folder).collect()} == {("Quillon", 3, 2, 66.67), ("quillon", 1, 0, 0.0)}


def test_revenue_gap(spark, folder):
    found = {r.cause: (r.records, pytest.approx(r.amount)) for r in batch.revenue_gap(spark, folder).collect()}
    assert found == {
        "order_revenue": (2, 12.5), "orders_without_lines": (0, 0.0), "orders_without_amount": (1, 5.0), "charges_beyond_lines": (1, 8.1 - 12.5),
        "lines_without_order": (1, 2.2), "lines_without_product": (1, -5.0), "product_revenue": (4, 10.3),
    }
