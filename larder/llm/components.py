"""Connected components of a large graph by alternating large-star and small-star steps.

Each step replaces links so that they point to the smallest neighbour; the number
of links never grows, and after a logarithmic number of steps every node points to
the smallest of its component. Links stay distributed and are written to shared
storage after each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest in its neighbourhood."""
    both = links.union(links.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return others.union(least.select("high", F.col("least").alias("low")))


def connected_components(links: DataFrame, work: str) -> DataFrame:
    """The component of each linked node: ``node`` and ``component``, its smallest node.

    ``links`` has two columns of long node ids; their order, repeats, self-links
    and nulls don't matter. Nodes without a link to another aren't in the result.
    ``work`` is a new shared folder.
    """
    a, b = (F.col(c) for c in links.columns)
    current = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    state, step = None, 0
    while True:
        current = stored(current, f"{work}/step-{step}")
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if seen == state:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(current.select("low", "low").distinct())
        state, step = seen, step + 1
        current = _small_star(_large_star(current).distinct()).distinct()
