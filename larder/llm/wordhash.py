"""Splitting of UTF-8 text into words and 64-bit word hashes, in numpy over whole buffers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes hashed at once; bounds the temporary arrays.
BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    up = np.full(BLOCK_BYTES + 1, _BASE, np.uint64)
    down = np.full(BLOCK_BYTES + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that close values land far apart."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; equal spans have equal hashes wherever they lie.

    Spans are in order and don't overlap. A span longer than a block is hashed
    block by block.
    """
    out = np.zeros(len(starts), np.uint64)
    up, down = _powers()
    one = np.uint64(1)  # no byte counts as nothing, or a text could end in zero bytes unnoticed
    first = 0
    while first < len(starts):
        base = int(starts[first])
        last = int(np.searchsorted(ends, base + BLOCK_BYTES, side="right"))
        if last <= first:  # one very long span
            h = np.uint64(0)
            for at in range(base, int(ends[first]), BLOCK_BYTES):
                part = data[at : min(at + BLOCK_BYTES, int(ends[first]))] + one
                h = mix(np.array([h + (part * up[: len(part)]).sum(dtype=np.uint64)]))[0]
            out[first] = h
            first += 1
            continue
        part = data[base : int(ends[last - 1])] + one
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        s, e = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        first = last
    return mix(out)


def word_spans(blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that aren't blank."""
    edge = np.diff(blank.astype(np.int8), prepend=1, append=1)
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
