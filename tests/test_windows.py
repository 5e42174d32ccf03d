"""The distributed rank against Spark's window rank on skewed groups with ties and NULLs."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators.windows import rank_desc_within


def test_distributed_rank_equals_window_rank(spark):
    rng = random.Random(7)
    rows = []
    for i in range(6000):
        # One group holds most rows; values repeat so ties cross batch and partition edges.
        group = "hot" if i % 3 else rng.choice(["a", "b", None])
        value = None if rng.random() < 0.05 else float(rng.randint(0, 300))
        rows.append((i, group, value))
    df = spark.createDataFrame(rows, "id long, g string, v double")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    try:
        got = {r.id: r.rk for r in rank_desc_within(df, "g", "v", "rk", 7).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = {r.id: r.rk for r in df.select("id", F.rank().over(w).alias("rk")).collect()}
    assert got == want
