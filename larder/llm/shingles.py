"""Sets of word shingles of whole texts, as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from larder.llm.wordhash import mix, span_hashes, word_spans

WORDS = 5
#: Bytes of text hashed together.
GROUP_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLANK = np.isin(np.arange(256), [*range(9, 14), 32])
_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _group_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    data = _LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    starts, ends = word_spans(_BLANK[data])
    hashes = np.append(span_hashes(data, starts, ends), np.zeros(words, np.uint64))
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)]))
    held = np.diff(bounds)
    sizes = np.where(held >= words, held - words + 1, np.minimum(held, 1))
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(owner)) + (bounds[:-1] - np.cumsum(sizes) + sizes)[owner]
    held = held[owner]
    tokens = np.where(held < words, held, 0).astype(np.uint64)
    for i in range(words):
        tokens += np.where(i < held, hashes[at + i], np.uint64(0)) * _FACTORS[i]
    tokens = mix(tokens)
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    new = np.append(True, (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1]))[: len(tokens)]
    return tokens[new], np.bincount(owner[new], minlength=len(texts))


def shingle_groups_of(texts: Iterable[str | None], words: int = WORDS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct shingles of each text, ascending, for groups of texts of about ``GROUP_BYTES``.

    Gives the sets one after another in one array, and their sizes. Words are runs
    without ASCII white space, with A to Z in lower case. A text of fewer words than a
    shingle has one shingle, the whole sequence; a text without words, or null, has none.
    """
    group, held = [], 0
    for text in texts:
        group.append((text or "").encode())
        held += len(group[-1])
        if held >= GROUP_BYTES:
            yield _group_sets(group, words)
            group, held = [], 0
    if group:
        yield _group_sets(group, words)


def shingle_sets(texts: Iterable[str | None], words: int = WORDS) -> list[np.ndarray]:
    """The distinct shingles of each text, ascending."""
    return [s for tokens, sizes in shingle_groups_of(texts, words) for s in np.split(tokens, np.cumsum(sizes)[:-1])]


def set_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A signed 64-bit key of each set: equal sets have equal keys."""
    sums = np.append(np.uint64(0), np.cumsum(mix(tokens ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64))
    ends = np.cumsum(sizes)
    return mix(mix(sums[ends] - sums[ends - sizes]) + sizes.astype(np.uint64)).view(np.int64)
