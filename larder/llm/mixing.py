"""Mixing of sources to target weights, in blocks of equally many words.

Sources share the words of the mix by weight, up to a number of passes over each.
Each target becomes a whole number of blocks by the Sainte-Laguë method: block k of a
source has the quotient target / (2k - 1), and the highest quotients win. The same
method splits a source's blocks over its shards. A shard is a seeded order of
documents laid end to end and cut into blocks; its quota picks blocks at even steps
from a seeded start, so each is taken equally often, give or take one.

Blocks are never listed: the number taken before a position has a closed form, so the
work grows with documents, not with blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
#: About this many documents form a shard, which is ordered in one task.
SHARD_DOCUMENTS = 1 << 18


def numbered(rows: DataFrame, order: list[Column], path: str) -> DataFrame:
    """``rows`` with ``place``, their position from 0 in ``order``; no task holds all of them."""
    at = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sorted_rows = stored(rows.orderBy(*order).select("*", F.spark_partition_id().alias("part"), at.alias("at")), path)
    ahead, before = {}, 0
    for part, count in sorted(sorted_rows.groupBy("part").count().collect()):  # a row per partition
        ahead[part], before = before, before + count
    starts = rows.sparkSession.createDataFrame(list(ahead.items()), "part int, ahead long")
    return sorted_rows.join(F.broadcast(starts), "part").withColumn("place", F.col("ahead") + F.col("at")).drop("part", "at", "ahead")


def _bids(parties: DataFrame, share: Column, total: Column, seats: Column, count: Column) -> DataFrame:
    """``parties`` with their ``sure`` seats and an array ``open`` of the seats still to be competed for.

    Rounding every share to whole seats misses the number of seats by at most half a
    seat a party. So a divisor for half a seat a party fewer gives only seats that are
    won for sure, and one for as many more gives all that can be won.
    """
    margin = count / 2 + 1
    rounded = lambda n: F.floor(F.coalesce(F.try_divide(share * F.greatest(n, F.lit(0)), total), F.lit(0)) + 0.5).cast("long")
    sure = F.least(rounded(seats - margin), F.col("most"))
    last = F.least(rounded(seats + margin) + 1, F.col("most"))
    return parties.withColumn("sure", sure).withColumn("open", F.when(last > F.col("sure"), F.sequence(F.col("sure") + 1, last)))


def source_quotas(sources: DataFrame, total: float, blocks: int, path: str) -> DataFrame:
    """``quota``, each source's blocks, for sources with ``place``, ``target`` and ``most``, by highest quotients.

    ``most``, the blocks that a source can give, is no less than its target in blocks.
    """
    parties = _bids(sources, F.col("target"), F.lit(total), F.lit(blocks), F.lit(sources.count()))
    left = blocks - (parties.agg(F.sum("sure")).first()[0] or 0)
    bids = parties.select(F.col("place").alias("source_place"), "target", F.explode("open").alias("seat"))
    quotient = F.col("target") / (2 * F.col("seat") - 1)
    won = numbered(bids, [quotient.desc(), F.col("source_place")], path).where(F.col("place") < left)
    won = won.groupBy(F.col("source_place").alias("place")).agg(F.count("*").alias("won"))
    return parties.join(won, "place", "left").withColumn("quota", F.col("sure") + F.coalesce("won", F.lit(0))).drop("sure", "open", "won")


def shard_quotas(shards: DataFrame) -> DataFrame:
    """``shard_quota``, each shard's blocks of its source's ``quota``, for shards with ``place``, ``shard``, ``words`` and ``most``."""
    source = Window.partitionBy("place")
    shards = shards.withColumn("all_words", F.sum("words").over(source)).withColumn("shards", F.count("*").over(source))
    parties = _bids(shards, F.col("words"), F.col("all_words"), F.col("quota"), F.col("shards"))
    parties = parties.withColumn("left", F.col("quota") - F.sum("sure").over(source))
    bids = parties.select("place", "shard", "left", F.explode("open").alias("seat"), (F.col("words") / (2 * F.col("seat") - 1)).alias("quotient"))
    ranked = bids.withColumn("rank", F.row_number().over(source.orderBy(F.desc("quotient"), "shard")))
    won = ranked.where("rank <= left").groupBy("place", "shard").agg(F.count("*").alias("won"))
    quota = F.col("sure") + F.coalesce("won", F.lit(0))
    return parties.join(won, ["place", "shard"], "left").select("place", "shard", F.col("most").alias("doubled"), quota.alias("shard_quota"))


def share_by_weight(sources: DataFrame, total: float, passes: int) -> DataFrame:
    """``target``: ``total`` shared by ``weight``, at most ``passes`` times ``source_size``; what that cuts is shared again."""
    most = F.col("source_size") * passes
    level = None
    while True:
        full = F.lit(False) if level is None else most <= F.col("weight") * level
        held, weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - (held or 0)) / weight if weight else level
        if new == level or new is None:
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(new or 0.0)))
        level = new


def mix_sources(
    docs: DataFrame,
    work: str,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    passes: int = 2,
    block_words: int = 32,
    seed: int = 0,
    shard_documents: int = SHARD_DOCUMENTS,
) -> DataFrame:
    """What a mix of all sources takes of each document of ``docs`` (``doc_id``, ``text``, ``source``).

    ``weights`` go to the sources in ascending order, null last, and start again when
    used up. The mix has ``share`` times the words of ``docs``, and takes no document
    more than ``passes`` times. Returns ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` of its source, ``taken`` words, repeats counted, and
    ``passages``: the runs of words taken (``first`` from 0, ``last`` exclusive,
    ``times``). ``work`` is a new shared folder.

    A null text has no words and an empty table gives an empty one. Rows with the same
    or no ``doc_id`` count each for itself. Only the three columns are read. The same
    rows and ``seed`` give the same mix, however they are partitioned.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size")), f"{work}/sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    sources = numbered(sources, [F.col("source").asc_nulls_last()], f"{work}/sources")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights) + 1).cast("int"))
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = share_by_weight(sources.withColumn("weight", weight), words * share, passes)

    blocks = lambda words: F.ceil(words / block_words).cast("long")
    sources = sources.withColumn("most", blocks(F.col("source_size")) * passes)
    sources = stored(source_quotas(sources, words * share, round(words * share / block_words), f"{work}/bids"), f"{work}/quotas")

    order = F.xxhash64(F.lit(seed), "doc_id")
    shard = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), F.ceil(F.col("documents") / shard_documents)).cast("long")
    known = sources.withColumnRenamed("source", "name")
    placed = sizes.join(known, sizes["source"].eqNullSafe(known["name"])).withColumn("shard", shard)
    shards = placed.groupBy("place", "shard").agg(F.sum("size").alias("words"), F.first("quota").alias("quota"))
    shards = shard_quotas(shards.withColumn("most", blocks(F.col("words")) * passes))

    line = Window.partitionBy("place", "shard").orderBy(order, "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = placed.withColumn("end", F.sum("size").over(line)).join(shards, ["place", "shard"])
    laid = laid.withColumn("start", F.col("end") - F.col("size")).withColumn("blocks", F.greatest((F.col("doubled") / passes).cast("long"), F.lit(1)))
    laid = laid.withColumn("offset", F.pmod(F.xxhash64(F.lit(seed), "place", "shard"), "blocks"))

    takes = lambda block: f"(({block}) * shard_quota + offset) div blocks"  # of all blocks before this one
    times = lambda block: f"({takes(block + ' + 1')} - {takes(block)})"
    before = lambda word: f"({takes(f'{word} div {block_words}')}) * {block_words} + ({word} % {block_words}) * {times(f'{word} div {block_words}')}"
    cut = f"named_struct('first', greatest(b * {block_words} - start, 0), 'last', least((b + 1) * {block_words} - start, size), 'times', {times('b')})"
    passages = f"filter(transform(sequence(start div {block_words}, (end - 1) div {block_words}), b -> {cut}), p -> p.times > 0)"
    return laid.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.expr(f"({before('end')}) - ({before('start')})").alias("taken"),
        F.when(F.col("size") > 0, F.expr(passages)).otherwise(F.array()).alias("passages"),
    )


def mixed_passages(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The text of every passage that a mix takes: ``doc_id``, ``passage`` and ``times``, for documents with distinct ids."""
    words = F.regexp_extract_all("text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    taken = mix.where("taken > 0").select("doc_id", F.explode("passages").alias("p"))
    texts = docs.select(F.col("doc_id").cast("long"), words.alias("words"))
    passage = F.array_join(F.slice("words", (F.col("p.first") + 1).cast("int"), (F.col("p.last") - F.col("p.first")).cast("int")), "")
    return taken.join(texts, "doc_id").select("doc_id", passage.alias("passage"), "p.times")
