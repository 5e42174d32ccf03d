"""Which products are bought in the same order.

A basket is the set of products on an order's lines. Baskets are cut into chunks of
a bounded number of products, in product order. The pairs within a chunk come from
that chunk alone; only in baskets of several chunks does each chunk also meet the
others, and these pairs of chunks are dealt over all tasks. So an order with very many
lines or products never has to be paired up in one task.

One pass counts everything: a product paired with itself stands for the baskets
that hold it, and a pair of NULLs for all baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_PRODUCTS = 128


def basket_chunks(lines: DataFrame, chunk_products: int = CHUNK_PRODUCTS) -> DataFrame:
    """Each basket's distinct products, ascending, in numbered chunks: ``order_id``, ``chunk``, ``products``, ``chunks``.

    Lines without an order or a product are in no basket. Each order's products are
    gathered before the shuffle, so there is one shuffle and it holds no repeats. A whole
    basket is held as one list, which is short next to the pairs that come from it.
    """
    held = lines.select("order_id", "product_id").dropna()
    baskets = held.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("basket"))
    starts = F.sequence(F.lit(1), F.size("basket"), F.lit(chunk_products))
    cut = F.transform(starts, lambda start: F.slice("basket", start, chunk_products))
    return baskets.select("order_id", F.posexplode(cut).alias("chunk", "products"), F.size(starts).alias("chunks"))


def pair_counts(chunks: DataFrame) -> DataFrame:
    """Baskets per ``product_a`` and ``product_b`` not before it; per (NULL, NULL), all baskets."""
    none = F.array(F.lit(None).cast("string"))
    # The first chunk of a basket also lists a NULL, which is paired with itself only.
    listed = chunks.select(F.when(F.col("chunk") == 0, F.concat(none, "products")).otherwise(F.col("products")).alias("products"))
    start = listed.select("products", F.posexplode("products").alias("place", "product_a"))
    rest = F.slice("products", F.col("place") + 1, F.size("products"))
    within = start.select("product_a", F.explode(F.when(F.col("product_a").isNull(), none).otherwise(rest)).alias("product_b"))

    # A chunk goes to each pair of chunks that it is part of, where it meets the other one.
    large = chunks.filter("chunks > 1").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    sides = large.filter("chunk != other").select(
        "order_id", "chunk", "products", F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second")
    )
    pair = ["order_id", "first", "second"]
    # With a number, as Spark would otherwise merge partitions that are small before their products are paired.
    tasks = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = sides.repartition(tasks, *pair).groupBy(*pair).agg(F.min_by("products", "chunk").alias("a"), F.max_by("products", "chunk").alias("b"))
    across = met.select(F.explode("a").alias("product_a"), "b").select("product_a", F.explode("b").alias("product_b"))

    return within.unionByName(across).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))


def product_counts(counts: DataFrame) -> DataFrame:
    """Baskets per product, from :func:`pair_counts`."""
    return counts.filter("product_a = product_b").select(F.col("product_a").alias("product_id"), "baskets")


def products_bought_together(counts: DataFrame, products: DataFrame | None = None) -> DataFrame:
    """Pairs of different products with the baskets that hold both and each, and their lift.

    ``counts`` are stored :func:`pair_counts`. ``products`` are their :func:`product_counts`;
    if these are stored too, Spark knows their size and shuffles the pairs for the joins
    only if there are too many products to broadcast. A lift of 1 is what chance gives;
    above it the products are bought together more often.
    """
    single = product_counts(counts) if products is None else products
    of_a = single.select(F.col("product_id").alias("product_a"), F.col("baskets").alias("orders_a"))
    of_b = single.select(F.col("product_id").alias("product_b"), F.col("baskets").alias("orders_b"))
    total = counts.filter("product_a IS NULL").agg(F.coalesce(F.max("baskets"), F.lit(0))).first()[0]
    pairs = counts.filter("product_a < product_b").join(of_a, "product_a").join(of_b, "product_b")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "product_a",
        "product_b",
        F.col("baskets").alias("orders_together"),
        "orders_a",
        "orders_b",
        (F.col("baskets").cast("double") * F.lit(total) / expected).alias("lift"),
    )
