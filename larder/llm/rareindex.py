"""An index of the rarest tokens of many sets, from which exact similarity joins take their candidates.

All sets order their tokens alike: those of one set alone first, then by the number of
sets that have them. Similar sets share a token among the first few of each. A token
of one set alone takes a place there but finds no partner, so it isn't kept; most texts
have enough of these to leave the index altogether, and passages that many texts share
come last and hardly enter it.

Tokens are counted themselves, each with all its sets, in bins of hashes. One that several
texts of a small group have is common: the group sends it once, and it comes
after all others in the order, so that no token fills a bin.

With ``halved``, half of all tokens, chosen by hash, come before the other half. Most sets
have enough of the first half for their prefix and send no others, which halves what is
shuffled; in return, common tokens enter prefixes a little more often.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.wordhash import mix

#: Tokens that one task receives, about.
BIN_TOKENS = 1 << 21
#: A token that so many sets of one group have is common.
COMMON_SETS = 4
_COMMON = np.int32((1 << 31) - 1)
_SALT = np.uint64(0xD6E8FEB86659FD93)
_PACKED = "bin long, own long, tokens binary, nodes binary, sizes binary, early binary, ranks binary"
_TYPES = {"tokens": np.uint64, "nodes": np.int64, "sizes": np.int32, "early": np.int32, "ranks": np.int32}
_SCHEMA = pa.schema([("bin", pa.int64()), ("own", pa.int64()), *((name, pa.binary()) for name in _TYPES)])

#: Keys, sizes and tokens (one set after another) of a group of sets.
Sets = tuple[np.ndarray, np.ndarray, np.ndarray]


def prefix_size(n, percent: int):
    """Tokens of a set of ``n`` among which any similar enough set has one of its own first tokens."""
    return n + (percent * n) // -100 + 1


def _bin_of(hashes: np.ndarray, bins: int) -> np.ndarray:
    return (mix(hashes.view(np.uint64)) % np.uint64(bins)).astype(np.int64)


def _late(tokens: np.ndarray) -> np.ndarray:
    """Whether a token is of the half that comes last."""
    return mix(tokens ^ _SALT) >> np.uint64(63) == 1


def _bytes(values: np.ndarray) -> bytes:
    """Small integers by byte instead of by value, so that their zero bytes stand together and compress."""
    return (values.view(np.uint8).reshape(-1, 4).T if values.itemsize == 4 else values).tobytes()


def _values(data: pa.Scalar, kind: type) -> np.ndarray:
    if np.dtype(kind).itemsize != 4:
        return np.frombuffer(data.as_buffer(), kind)
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T).view(kind).ravel()


def _packed(bins: np.ndarray, columns: list[np.ndarray], own: int = 0) -> pa.Table:
    """A row for each bin, with its part of every column as bytes."""
    order = np.argsort(bins, kind="stable")
    bins, columns = bins[order], [np.asarray(c, t)[order] for c, t in zip(columns, _TYPES.values())]
    edges = [*np.flatnonzero(np.append(True, bins[1:] != bins[:-1])[: len(bins)]).tolist(), len(bins)]
    parts = [[_bytes(c[i:j]) for i, j in zip(edges, edges[1:])] for c in columns]
    return pa.table([bins[edges[:-1]], [own] * (len(edges) - 1), *parts], schema=_SCHEMA)


def _unpacked(table: pa.Table) -> list[np.ndarray]:
    return [np.concatenate([_values(b, t) for b in table[name]]) for name, t in _TYPES.items()]


def _distinct(nodes: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, percent: int) -> Sets:
    """Each set once, without those that are similar only to their equals."""
    first = np.zeros(len(nodes), bool)
    first[np.unique(nodes, return_index=True)[1]] = True
    first &= sizes * 100 >= (sizes + 1) * percent
    return nodes[first], sizes[first], tokens[np.repeat(first, sizes)]


def rare_tokens(items: DataFrame, read: Callable[[pa.RecordBatch], Iterable[Sets]], total: int, percent: int, halved: bool = False) -> DataFrame:
    """The first tokens of each set that other sets have too: ``token``, ``node`` (the set's key), ``n`` (its size) and ``place``.

    ``read`` makes the sets from batches of ``items``; ``total`` is about the number of
    their tokens. Places count from 0 in the order of tokens that all sets follow.
    """
    bins = int(total // BIN_TOKENS) + 1

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in read(batch):
                nodes, sizes, tokens = _distinct(*group, percent)
                if not len(tokens):
                    continue
                early = sizes
                if halved:
                    late = _late(tokens)
                    ends = np.cumsum(sizes)
                    so_far = np.append(0, np.cumsum(~late))
                    early = so_far[ends] - so_far[ends - sizes]
                    sent = ~late | np.repeat(early < prefix_size(sizes, percent), sizes)
                    nodes, early, sizes, tokens = np.repeat(nodes, sizes)[sent], np.repeat(early, sizes)[sent], np.repeat(sizes, sizes)[sent], tokens[sent]
                else:
                    nodes, early, sizes = np.repeat(nodes, sizes), np.repeat(early, sizes), np.repeat(sizes, sizes)
                order = np.argsort(tokens)
                runs = np.flatnonzero(np.append(True, np.diff(tokens[order]) != 0))
                counts = np.diff(runs, append=len(tokens))
                common = np.zeros(len(tokens), bool)
                common[order] = np.repeat(counts >= COMMON_SETS, counts)
                marks = tokens[order[runs[counts >= COMMON_SETS]]]  # of size 0: they say that a token is common
                none = np.zeros(len(marks), np.int64)
                sent = [np.append(x[~common], y) for x, y in ((tokens, marks), (nodes, none), (sizes, none), (early, none))]
                yield from _packed(_bin_of(sent[0], bins), [*sent, np.zeros(len(sent[0]))]).to_batches()
                if common.any():
                    own = 1 + int(nodes[0] & 0xFFFFFFFF)  # deals these rows over the tasks; they are known to be shared
                    ranks = np.full(common.sum(), _COMMON)
                    yield from _packed(_bin_of(nodes[common], bins), [tokens[common], nodes[common], sizes[common], early[common], ranks], own).to_batches()

    def shared(table: pa.Table) -> pa.Table:
        if table["own"][0].as_py():
            return table
        tokens, nodes, sizes, early, _ = _unpacked(table)
        order = np.argsort(tokens)
        same = tokens[order][1:] == tokens[order][:-1]
        kept = order[np.append(same, False) | np.append(False, same)]
        kept = kept[np.lexsort((nodes[kept], tokens[kept]))]
        tokens, nodes, sizes, early = tokens[kept], nodes[kept], sizes[kept], early[kept]
        new = np.append(True, (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1]))[: len(tokens)]  # copies in several groups
        tokens, nodes, sizes, early = tokens[new], nodes[new], sizes[new], early[new]
        runs = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])[: len(tokens)])
        counts = np.diff(runs, append=len(tokens))
        common = np.minimum.reduceat(sizes, runs) == 0 if len(runs) else np.zeros(0, bool)
        ranks = np.repeat(np.where(common, _COMMON, counts), counts)
        kept = (ranks > 1) & (sizes > 0)
        return _packed(_bin_of(nodes[kept], bins), [x[kept] for x in (tokens, nodes, sizes, early, ranks)])

    def first(table: pa.Table) -> pa.Table:
        tokens, nodes, sizes, early, ranks = _unpacked(table)
        late = _late(tokens) if halved else np.zeros(len(tokens), bool)
        order = np.lexsort((mix(tokens), ranks, late, nodes))
        tokens, nodes, late, sizes, early = tokens[order], nodes[order], late[order], sizes[order].astype(np.int64), early[order]
        new = np.append(True, (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1]))[: len(tokens)]
        tokens, nodes, late, sizes, early = tokens[new], nodes[new], late[new], sizes[new], early[new]
        runs = np.flatnonzero(np.append(True, (nodes[1:] != nodes[:-1]) | (late[1:] != late[:-1]))[: len(nodes)])
        counts = np.diff(runs, append=len(nodes))
        last = np.where(late, sizes, early)  # where this half of the set ends; tokens that no other set has come first in it
        place = last - np.repeat(counts + runs, counts) + np.arange(len(nodes))
        kept = place < prefix_size(sizes, percent)
        return pa.table({"token": tokens[kept].view(np.int64), "node": nodes[kept], "n": sizes[kept].astype(np.int32), "place": place[kept].astype(np.int32)})

    known = items.mapInArrow(spread, _PACKED).groupBy("bin", "own").applyInArrow(shared, _PACKED)
    return known.groupBy("bin").applyInArrow(first, "token long, node long, n int, place int")


def may_match(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can be similar, if the token of this row is the first that they share.

    Compares their sizes, and the tokens that each has left from its place on with
    those that similar sets of these sizes have in common.
    """
    a, b = F.col("a_n"), F.col("b_n")
    left = F.least(a - F.col("a_place"), b - F.col("b_place"))
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (left * (100 + percent) >= (a + b) * percent)
