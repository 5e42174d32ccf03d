"""Products bought together, on made-up order lines against a plain count."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import pytest

from larder.plans.baskets import basket_chunks, pair_counts, product_counts, products_bought_together
from larder.sources.sinks import materialize_table, table_scan

LINES = "order_id string, product_id string"


@pytest.mark.parametrize("chunk_products", [3, 128])
def test_pairs_match_a_plain_count(spark, chunk_products):
    """One basket holds every product and a third of all lines; others hold a few."""
    r = random.Random(1)
    products = [f"P{i}" for i in range(20)] + ["", "é", "z", "Z"]
    lines = [("big", r.choice(products)) for _ in range(300)] + [("big", p) for p in products]
    lines += [(f"O{r.randint(1, 150)}", r.choice(products)) for _ in range(500)]
    lines += [(None, "P1"), ("O1", None), ("", "P1"), ("", "P2"), ("only-null", None)]
    baskets = {}
    for order, product in lines:
        if order is not None and product is not None:
            baskets.setdefault(order, set()).add(product)
    single = Counter(p for b in baskets.values() for p in b)
    pairs = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    expected = {(a, b, n, single[a], single[b], round(n * len(baskets) / (single[a] * single[b]), 9)) for (a, b), n in pairs.items()}
    counts = pair_counts(basket_chunks(spark.createDataFrame(lines, LINES).repartition(3), chunk_products))
    rows = products_bought_together(counts).collect()
    assert {(*row[:5], round(row.lift, 9)) for row in rows} == expected and len(rows) == len(expected)


def test_no_lines_give_no_pairs(spark):
    assert products_bought_together(pair_counts(basket_chunks(spark.createDataFrame([], LINES)))).count() == 0


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_lines_are_shuffled_once_for_their_baskets(spark):
    assert shuffles(basket_chunks(spark.createDataFrame([("O1", "P1")], LINES))) == 1


def test_pairs_are_not_shuffled_to_meet_a_small_list_of_products(spark, scratch):
    """The table of pairs is too large to broadcast, the table of products is not."""
    pairs, products = os.path.join(scratch, "pairs"), os.path.join(scratch, "products")
    ids = spark.range(200).selectExpr("concat('P', id) AS product_a")
    all_pairs = ids.crossJoin(ids.withColumnRenamed("product_a", "product_b")).selectExpr("*", "hash(*) & 1023L AS baskets")
    all_pairs.write.parquet(pairs)
    counts = spark.read.parquet(pairs)
    product_counts(counts).write.parquet(products)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "30k")
    try:
        assert shuffles(products_bought_together(counts, spark.read.parquet(products))) == 0
        assert shuffles(products_bought_together(counts)) > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_named_table_is_replaced_and_earlier_readers_keep_their_rows(spark, scratch):
    first = materialize_table(spark.range(3), "result_test", "numbers", os.path.join(scratch, "1"))
    second = materialize_table(spark.range(5), "result_test", "numbers", os.path.join(scratch, "2"))
    assert (first.count(), second.count(), table_scan(spark, "result_test", "numbers").count()) == (3, 5, 5)
