"""Candidate pairs within large groups of texts that share a token, without a pair for every two members.

All members are compared with one of them, the hub. Those similar to it are linked
through it. For any other similar pair, at least one of the two is far from the hub, so
both differ from it in the same way: they have tokens in common that it lacks, or lack
the same of its tokens. So the differences from the hub are joined instead of the sets,
by a prefix of each. Tokens that the hub lacks come first, as few texts share those.

The filter is exact. With d(x) for the differences of x from the hub, sets x and y differ in
as many tokens as d(x) and d(y) do, which bounds what d(x) and d(y) have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import text_groups
from larder.llm.wordhash import mix


def differences(own: np.ndarray, hub: np.ndarray, percent: int) -> tuple[bool, np.ndarray, int, int]:
    """How the set ``own`` differs from the set ``hub``; both are distinct tokens.

    Gives whether they are similar, the differing tokens in the order that all sets
    follow, and the sizes of two prefixes: one for partners that are far from the
    hub, and one for any partner.
    """
    more, less = np.setdiff1d(own, hub, assume_unique=True), np.setdiff1d(hub, own, assume_unique=True)
    order = np.concatenate([x[np.argsort(mix(x))] for x in (more, less)])
    unlike, like, n = 100 - percent, 100 + percent, len(own)
    near = len(order) * like <= (n + len(hub)) * unlike
    common = (len(order) * like + (len(hub) - n) * unlike) // (2 * like) + 1  # at least, with a partner far from the hub
    whole = min(len(order), unlike * n // percent + 1)
    return near, order, min(len(order) - common + 1, whole), whole


def differing_tokens(spokes: DataFrame, percent: int) -> DataFrame:
    """The first tokens by which each member of a group differs from its hub, at least one per member; ``near`` says that the two are similar.

    ``spokes`` has ``hub`` and ``node`` (keys of different sets), their tokens ``hub_tokens``
    and ``tokens`` as bytes or longs, and ``group``, in which a member needs no further partner.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_groups(batches):
            read = lambda name: (np.frombuffer(x.as_buffer(), np.uint64) if isinstance(x, pa.BinaryScalar) else x.values.to_numpy().view(np.uint64) for x in batch.column(name))
            parts = []
            for own, hub in zip(read("tokens"), read("hub_tokens")):
                near, order, some, whole = differences(own, hub, percent)
                # Members near the hub meet only far ones; far ones meet both kinds.
                places = np.arange(some) if near else np.append(np.arange(some), np.arange(whole))
                parts.append((places, order[places], near | (np.arange(len(places)) >= some), (near, len(own), len(order))))
            if parts:
                places, tokens, by_near, about = zip(*parts)
                rows = np.repeat(np.arange(len(parts)), [len(x) for x in places])
                near, n, size = (np.array(x)[rows] for x in zip(*about))
                ids = [batch.column(c).take(pa.array(rows)) for c in ("hub", "node", "group")]
                own = [np.concatenate(tokens).view(np.int64), np.concatenate(by_near), near, n, size, np.concatenate(places)]
                yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, own)], names=names)

    names = ["hub", "node", "group", "token", "by_near", "near", "n", "size", "place"]
    kinds = ["long"] * 4 + ["boolean"] * 2 + ["long"] * 3
    return spokes.select("hub", "node", "group", "tokens", "hub_tokens").mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))


def pairs_apart(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` and ``b`` of different groups whose differences from a hub, as in ``rows``, may be alike enough."""
    keys = ["hub", "token", "by_near"]
    side = lambda name, part: part.select(*keys, *(F.col(c).alias(f"{name}_{c}") for c in ("node", "group", "near", "n", "size", "place")))
    a, b = side("a", rows.where("NOT near")), side("b", rows.where("near = by_near"))
    left = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    alike = left * 2 * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * (100 + percent) - (F.col("a_n") + F.col("b_n")) * (100 - percent)
    pairs = a.join(b, keys).where(alike & (F.col("a_group") != F.col("b_group")) & (F.col("b_near") | (F.col("a_node") < F.col("b_node"))))
    return pairs.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()
