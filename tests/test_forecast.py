"""Demand forecast: hand-worked sales, a plain smoothing loop, and its error on stored exports."""

from __future__ import annotations

import os

import pytest

from larder.entities import ORDER_ITEMS, ORDERS
from larder.jobs import batch
from larder.jobs.common import export
from larder.plans.forecast import FADING, SHARES, monthly_sales, product_demand_forecast


def orders(spark, rows):
    return spark.createDataFrame([(o, None, d, *[None] * 6) for o, d in rows], ORDERS.text_schema)


def items(spark, rows):
    return spark.createDataFrame([(*r, None, None) for r in rows], ORDER_ITEMS.text_schema)


def test_sales_are_counted_once_in_their_orders_month(spark):
    o = orders(spark, [("a", "2024-03-31"), ("a", "2024-02-01"), ("a", "bad"), ("b", "2024-03-02"), ("c", "2024-02-30"), (None, "2024-01-01")])
    i = items(spark, [
        ("1", "a", "P", "2.0"), ("1", "a", "P", "2.0"), ("2", "a", "P", "2"), (None, "b", "P", "5"), ("4", "b", "Q", "0"),
        ("5", "c", "P", "9"), ("6", "zz", "P", "9"), ("7", None, "P", "9"), ("8", "b", None, "9"), ("9", "b", "P", "1.5"),
    ])
    assert {(r.product_id, str(r.month), r.units) for r in monthly_sales(o, i).collect()} == {("P", "2024-02-01", 4), ("P", "2024-03-01", 5), ("Q", "2024-03-01", 0)}


def plain_forecast(series):
    """The level per product after all months of ``series``, with the share that fits them best."""
    best = None
    for share in SHARES:
        total, levels = 0.0, {}
        for product, units in series.items():
            level, error = (units[0] if units else 0.0), 0.0
            for sold in units:
                error = error * FADING + (sold - level) ** 2
                level += share * (sold - level)
            total += error
            levels[product] = level
        best = min(best or (total, share, levels), (total, share, levels), key=lambda b: b[:2])
    return best[2]


def test_forecast_equals_a_plain_loop(spark):
    series = {"P": [3, 0, 5, 9, 2, 4], "Q": [0, 0, 0, 0, 0, 7], "R": [10, 11, 12, 13, 14, 0]}
    rows = [(p, f"202{3 + (m + 9) // 12}-{(m + 9) % 12 + 1:02d}-01", u) for p, units in series.items() for m, u in enumerate(units) if u]
    sales = spark.createDataFrame(rows, "product_id string, month string, units long").selectExpr("product_id", "date(month) month", "units")
    found = {r.product_id: r for r in product_demand_forecast(sales).collect()}
    expected, before = plain_forecast(series), plain_forecast({p: u[:-1] for p, u in series.items()})
    for p, units in series.items():
        r = found[p]
        assert (r.forecast_month, r.last_month_units) == ("2024-04", units[-1])
        assert (r.expected_units, r.backtest_units) == (pytest.approx(expected[p]), pytest.approx(before[p]))


def test_short_and_empty_histories(spark):
    one = spark.createDataFrame([("P", 4)], "product_id string, units long").selectExpr("product_id", "date'2024-12-01' month", "units")
    assert [tuple(r) for r in product_demand_forecast(one).collect()] == [("P", "2025-01", 4.0, 4, 0.0)]
    assert product_demand_forecast(one.filter("units < 0")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_backtest_beats_repeating_the_month_before(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = batch.product_demand_forecast(spark, data_dir).collect()
    sales = {(r.product_id, r.month): r.units for r in monthly_sales(export(spark, data_dir, "orders"), export(spark, data_dir, "order_items")).collect()}
    months = sorted({m for _, m in sales})
    assert {r.product_id for r in rows} == {p for p, _ in sales}
    assert all(r.last_month_units == sales.get((r.product_id, months[-1]), 0) for r in rows)
    ours = sum((r.backtest_units - r.last_month_units) ** 2 for r in rows)
    naive = sum((sales.get((r.product_id, months[-2]), 0) - r.last_month_units) ** 2 for r in rows)
    assert ours < 0.9 * naive and all(r.expected_units >= 0 for r in rows)
