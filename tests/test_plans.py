"""Physical plans: filters reach the scan, top-k is cut before the shuffle, small sides broadcast."""

from __future__ import annotations

from larder.jobs import batch, common
from larder.plans import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_prune_columns(spark, sf001):
    text = plan(batch.city_revenue(spark, sf001))
    assert "ReadSchema: struct<order_id:string,total_amount:string,city:string>" in text


def test_status_filter_is_pushed_to_the_scan(spark, sf001):
    raw = common.export(spark, sf001, "orders")
    text = plan(reports.frequent_customers(raw.filter(raw.status == "DELIVERED")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,DELIVERED)]" in text


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = plan(batch.top_customers_by_orders(spark, sf001))
    assert "WindowGroupLimit" in text


def test_catalogue_is_broadcast(spark, sf001):
    text = plan(batch.product_performance(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_dedup_and_report_aggregate_map_side(spark, sf001):
    text = plan(batch.city_revenue(spark, sf001))
    assert "partial_min(struct(" in text
    assert "partial_sum(" in text


def test_spend_rank_has_no_single_partition_window_over_customers(spark, sf001):
    text = plan(batch.customer_spend_rank(spark, sf001))
    assert "MapInPandas" in text
    assert "rank(" not in text


def test_delivered_filter_reaches_the_stored_bronze_scan(spark, scratch):
    import datetime as dt
    import json

    from larder.streaming import refresh
    from larder.streaming.bronze import read_bronze
    from larder.streaming.landing import LANDED_LINE_SCHEMA
    from larder.streaming.refresh import LineTableSource
    from larder.workspace import Layout

    folder = f"{scratch}/lines"
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    bodies = [json.dumps({"order_id": f"o{i}", "status": s}) for i, s in enumerate(["DELIVERED", "PENDING"])]
    rows = [("streaming/orders/a.json", i, "orders", at, b) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, LANDED_LINE_SCHEMA).write.parquet(folder)
    layout = Layout(f"{scratch}/base")
    refresh.ingest(spark, LineTableSource(spark, folder), layout, ["orders"], "r")
    df = reports.delivered_orders(read_bronze(spark, layout, "orders"))
    text = plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,DELIVERED)]" in text
    assert "ReadSchema: struct<order_id:string,customer_id:string,status:string,total_amount:string>" in text
    assert [r.order_id for r in df.collect()] == ["o0"]


def test_change_feed_reads_only_touched_orders(spark, sf001):
    text = plan(batch.order_change_feed(spark, sf001))
    assert "LeftSemi" in text


def test_preview_takes_ids_from_two_columns_first(spark, sf001):
    text = plan(batch.order_preview(spark, sf001))
    assert "TakeOrderedAndProject" in text and "LeftSemi" in text
    assert "ReadSchema: struct<order_id:string,total_amount:string>" in text


def test_silver_lookup_skips_keys_outside_the_batch(spark, scratch):
    from larder.streaming.silver import new_keys_only

    keys = spark.createDataFrame([("O1", "2024-01-01"), ("O5", "2024-01-01")], "order_id string, day string")
    keys.selectExpr("order_id", "date(day) processing_date").write.partitionBy("processing_date").parquet(f"{scratch}/silver")
    batch_rows = spark.createDataFrame([("O4",), ("O5",), ("O7",)], "order_id string")
    fresh = new_keys_only(spark, batch_rows, f"{scratch}/silver", "order_id")
    assert "GreaterThanOrEqual(order_id,O4), LessThanOrEqual(order_id,O7)" in plan(fresh)
    assert {r.order_id for r in fresh.collect()} == {"O4", "O7"}
