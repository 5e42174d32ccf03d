"""Reports on small hand-made order, delivery and customer rows."""

from __future__ import annotations

import datetime as dt

from larder.entities import CUSTOMERS, ORDERS
from larder.plans import cleaning, reports

ORDER_SCHEMA = ", ".join(f"{c} string" for c in ORDERS.columns)
CUSTOMER_SCHEMA = ", ".join(f"{c} string" for c in CUSTOMERS.columns)


def orders(spark, rows):
    """Raw order rows from (order_id, customer_id, order_date, status, total_amount, city)."""
    full = [(o, c, d, "10:00:00", s, a, None, "Card", city) for o, c, d, s, a, city in rows]
    return spark.createDataFrame(full, ORDER_SCHEMA)


def test_clean_orders_drops_only_null_ids_and_negative_amounts(spark):
    raw = orders(spark, [
        ("o1", "c", "2024-01-01", "DELIVERED", "5", "X"),
        ("o2", "c", "2024-01-01", "DELIVERED", "0", "X"),
        ("o3", "c", "2024-01-01", "DELIVERED", "-1", "X"),
        ("o4", "c", "2024-01-01", "DELIVERED", "bad", "X"),
        ("o5", "c", "2024-01-01", "DELIVERED", None, "X"),
        (None, "c", "2024-01-01", "DELIVERED", "7", "X"),
        ("", "c", "2024-01-01", " Pending ", "3", "X"),
        ("o1", "c", "2024-01-01", "DELIVERED", "5", "X"),
    ])
    got = {r["order_id"]: (r["total_amount"], r["status"]) for r in cleaning.clean_orders(raw).collect()}
    assert got == {
        "o1": (5.0, "delivered"), "o2": (0.0, "delivered"), "o4": (None, "delivered"),
        "o5": (None, "delivered"), "": (3.0, " pending "),
    }


def test_city_revenue_counts_unpriced_orders(spark):
    raw = orders(spark, [("a", "c", "2024-01-01", "DELIVERED", "10", "X"),
                         ("b", "c", "2024-01-01", "CANCELLED", "20", "X"),
                         ("c", "c", "2024-01-01", "PENDING", None, "X")])
    clean = cleaning.clean_orders(raw)
    q1 = reports.city_revenue(clean).collect()[0]
    q2 = reports.city_revenue_priced(clean).collect()[0]
    assert (q1.total_orders, q1.total_revenue, q1.avg_order_value) == (3, 30.0, 15.0)
    assert (q2.total_orders, q2.total_revenue, q2.avg_order_value) == (2, 30.0, 15.0)


def test_delivery_sla(spark):
    rows = [(f"d{i}", "o", "a", "n", "X", None, None, m, "1", "4") for i, m in enumerate(["14", "15", "16", None])]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in (
        "delivery_id", "order_id", "agent_id", "agent_name", "city", "pickup_time", "drop_time",
        "delivery_minutes", "distance_km", "rating")))
    r = reports.delivery_sla(cleaning.clean_deliveries(df)).collect()[0]
    assert (r.total_deliveries, r.within_sla, r.sla_percentage) == (4, 2, 50.0)


def test_running_total_skips_empty_months(spark):
    raw = orders(spark, [("a", "c", "2024-01-15", "DELIVERED", "10", "X"),
                         ("b", "c", "2024-03-02", "DELIVERED", "5", "X")])
    got = [(r.month, r.monthly_revenue, r.running_total)
           for r in reports.running_city_revenue(cleaning.clean_orders(raw)).orderBy("month").collect()]
    assert got == [(dt.date(2024, 1, 1), 10.0, 10.0), (dt.date(2024, 3, 1), 5.0, 15.0)]


def test_top_customers_keep_ties(spark):
    rows = []
    for cust, n in [("c5", 5), ("c4", 4), ("c3a", 3), ("c3b", 3), ("c2", 2)]:
        rows += [(f"{cust}-{i}", cust, "2024-01-01", "DELIVERED", "1", "X") for i in range(n)]
    got = sorted((r.customer_id, r.city_rank) for r in reports.top_customers_by_orders(cleaning.clean_orders(orders(spark, rows))).collect())
    assert got == [("c3a", 3), ("c3b", 3), ("c4", 2), ("c5", 1)]


def test_spend_rank_per_order_city(spark):
    raw = orders(spark, [("a", "c1", "2024-01-01", "DELIVERED", "10", "X"),
                         ("b", "c1", "2024-01-01", "DELIVERED", "20", "Y"),
                         ("c", "c2", "2024-01-01", "DELIVERED", "bad", "X")])
    customers = spark.createDataFrame([("c1", "Zoë", "X", None, None, None, None),
                                       ("c2", "Ødegård", "X", None, None, None, None)], CUSTOMER_SCHEMA)
    got = sorted((r.customer_id, r.city, r.total_order_amount, r.city_rank)
                 for r in reports.customer_spend_rank(raw, customers).collect())
    assert got == [("c1", "X", 10.0, 1), ("c1", "Y", 20.0, 1), ("c2", "X", None, 2)]


def test_monthly_change(spark):
    rows = [(f"j{i}", "c", "2024-01-05", "DELIVERED", "1", "X") for i in range(2)]
    rows += [(f"m{i}", "c", "2024-03-05", "DELIVERED", "1", "X") for i in range(5)]
    got = [(r.order_count, r.prev_month_count, r.change) for r in reports.monthly_order_change(orders(spark, rows)).collect()]
    assert got == [(2, None, None), (5, 2, 3)]


def test_frequent_customers_need_no_delivery(spark):
    rows = [(f"a{i}", "A", "2024-01-01", "DELIVERED", "1", "X") for i in range(3)]
    rows += [(f"b{i}", "B", "2024-01-01", "CANCELLED", "1", "X") for i in range(4)]
    got = [(r.customer_id, r.total_orders, r.delivered_count) for r in reports.frequent_customers(orders(spark, rows)).collect()]
    assert got == [("B", 4, 0)]


def test_cohorts(spark):
    raw = orders(spark, [("1", "A", "2024-01-03", "DELIVERED", "1", "X"),
                         ("2", "A", "2024-03-03", "DELIVERED", "1", "X"),
                         ("3", "B", "2024-01-09", "DELIVERED", "1", "X"),
                         ("4", "C", "2024-03-09", "DELIVERED", "1", "X"),
                         ("5", None, "2024-02-09", "DELIVERED", "1", "X")])
    got = [(r.acquisition_month, r.customers_acquired, r.still_active)
           for r in reports.cohort_retention(cleaning.clean_orders(raw)).collect()]
    assert got == [(dt.date(2024, 1, 1), 2, 1), (dt.date(2024, 2, 1), 0, 0), (dt.date(2024, 3, 1), 1, 1)]


def test_last_running_total_equals_city_revenue(spark, sf001):
    from larder.jobs import batch
    last = {}
    for r in batch.running_city_revenue(spark, sf001).collect():
        if r.month is None or r.city not in last or (last[r.city][0] is not None and r.month > last[r.city][0]):
            if r.city not in last or last[r.city][0] is not None:
                last[r.city] = (r.month, r.running_total)
    revenue = {r.city: r.total_revenue for r in batch.city_revenue(spark, sf001).collect()}
    assert {c: round(v[1] or 0, 4) for c, v in last.items()} == {c: round(v or 0, 4) for c, v in revenue.items()}
