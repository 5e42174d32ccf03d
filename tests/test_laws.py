"""Laws that tie queries together, checked on the sf0.01 tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from larder.jobs import batch, common, streams
from tests.helpers import same_multiset


def test_cohort_sizes_add_up_to_ordering_customers(spark, sf001):
    cohorts = batch.cohort_retention(spark, sf001)
    total = cohorts.agg(F.sum("customers_acquired")).collect()[0][0]
    clean = batch.clean_orders(spark, sf001)
    assert total == clean.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()


def test_city_orders_add_up_to_clean_rows(spark, sf001):
    total = batch.city_revenue(spark, sf001).agg(F.sum("total_orders")).collect()[0][0]
    assert total == batch.clean_orders(spark, sf001).count()


def test_load_counts_add_up(spark, sf001):
    for r in batch.batch_load_all(spark, sf001).collect():
        assert r.rows_read == r.rows_written + r.rows_dropped


def test_upsert_row_count_law(spark, sf001):
    target = batch.clean_orders(spark, sf001)
    updates = spark.read.parquet(common.table_path(sf001, "order_updates"))
    new_ids = updates.join(target, "order_id", "left_anti").count()
    assert batch.upsert_orders(spark, sf001).count() == target.count() + new_ids


def test_live_revenue_equals_gold_revenue(spark, sf001):
    live = streams.streaming_city_revenue(spark, sf001).collect()
    gold = streams.gold_city_revenue(spark, sf001).collect()
    assert same_multiset(live, gold)
    silver_rows = streams.silver_orders_stream(spark, sf001).count()
    assert sum(r.total_orders for r in gold) == silver_rows


def test_customer_feed_latest_record_wins(spark, sf001):
    merged = batch.upsert_customers(spark, sf001)
    touched = merged.filter(F.col("updated_at").isNotNull())
    assert touched.groupBy("customer_id").count().filter("count > 1").count() == 0
    lines = common.bronze_rows_with_landing(spark, sf001, "customers").filter(F.col("customer_id").isNotNull())
    latest = lines.groupBy("customer_id").agg(F.max("_landed_at").alias("latest"))
    joined = touched.join(latest, "customer_id")
    assert joined.count() == latest.count()
    assert joined.filter(F.col("updated_at") != F.col("latest")).count() == 0
