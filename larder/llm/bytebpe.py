"""Byte-level BPE encoding and decoding by merge ranks, with a segment tree of pair ranks.

A text is cut by the tokenizer's split pattern and each match is merged on its
own. A segment tree over the byte positions of a match holds the leftmost pair
of lowest rank at its root; a merge changes up to three leaves, each with a
logarithmic number of updates. Trees of one size are updated together in numpy.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tokens import MEMO_WORDS, UnitEncoder, split_signs

#: How texts are split before merging: contractions, words, numbers and signs with a space before them, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space outside ASCII, which the search for words in bytes doesn't know.
WIDE_SPACE = regex.compile(r"[\x85\xa0  -     　]")
_BLANK = np.isin(np.arange(256), [*range(9, 14), 32])
#: A byte that UTF-8 never has; it ends each text in a buffer.
_END = 0xFF
_NONE = np.int64(1) << 62


def read_ranks(text: str) -> dict[bytes, int]:
    """Merge ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in text.splitlines() if line)}


class PairRanks:
    """Rank of the token that two neighbouring tokens make together, looked up for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted(
            (left << 32 | right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        )
        self.keys = np.array([k for k, _ in pairs] + [_NONE], np.int64)
        self.ranks = np.array([r for _, r in pairs] + [0], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; a pair with no token, or with a side of -1, has none."""
        keys = left << 32 | right
        at = np.searchsorted(self.keys, keys)
        at[(left < 0) | (right < 0)] = 0
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], _NONE)


def merge_all(ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Merge rows of byte ids (padded with -1 to a power of two) until no pair has a rank; -1 marks empty places."""
    rows, width = ids.shape
    ids = np.concatenate([ids, np.full((rows, 2), -1)], axis=1)  # the last column is before the first place, the one before it after the last
    after = np.tile(np.append(np.arange(1, width + 1), [width, 0]), (rows, 1))
    before = np.tile(np.append(np.arange(-1, width), width), (rows, 1))
    before[:, 0] = width + 1
    tree = np.full((rows, 2 * width), _NONE)

    def leaf(ranks: np.ndarray, place: np.ndarray) -> np.ndarray:
        return np.where(ranks == _NONE, _NONE, ranks * width + place)

    tree[:, width:] = leaf(pair_ranks(ids[:, :width], ids[:, 1 : width + 1]), np.arange(width))
    for node in range(width - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    live = np.flatnonzero(tree[:, 1] != _NONE)
    while len(live):
        rank, at = np.divmod(tree[live, 1], width)
        gone = after[live, at]
        right, left = after[live, gone], before[live, at]
        ids[live, at] = rank
        ids[live, gone] = -1
        after[live, at] = right
        before[live, right] = at
        ids[live, width] = ids[live, width + 1] = -1
        for place, ranks in ((gone, None), (at, pair_ranks(rank, ids[live, right])), (left, pair_ranks(ids[live, left], rank))):
            there = place < width
            row, node = live[there], place[there] + width
            tree[row, node] = _NONE if ranks is None else leaf(ranks, place)[there]
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        live = live[tree[live, 1] != _NONE]
    return ids[:, :width]


class ByteEncoder(UnitEncoder):
    """Encodes texts by merge ranks and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], memo_words: int = MEMO_WORDS):
        super().__init__(memo_words)
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.pair_ranks = PairRanks(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.token_size = np.array([len(t) for t in tokens], np.int64)
        self.token_first = np.cumsum(self.token_size) - self.token_size
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _units(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Spans that the pattern splits alike wherever they stand.

        Words with the space before them, and runs of white space. The last
        character before a word leaves its run: the word takes a space, any
        other sign stands alone.
        """
        kind = _BLANK[data].astype(np.int8)
        kind[data == _END] = 2
        edge = np.diff(kind, prepend=-1) != 0
        edge[1:] |= data[:-1] == _END
        words = np.flatnonzero(edge[1:] & (kind[1:] == 0) & (kind[:-1] == 1))  # the character before each
        edge[words] = True
        edge[words[data[words] == 32] + 1] = False
        starts = np.flatnonzero(edge)
        ends = np.append(starts[1:], len(data))
        text = data[starts] != _END
        return split_signs(data, starts[text], ends[text])

    def _buffer(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return super()._buffer([t + bytes([_END]) for t in texts])

    def merge(self, matches: list[bytes]) -> list[np.ndarray]:
        """Ids of each match of the pattern."""
        out: list = [None] * len(matches)
        sizes = np.fromiter(map(len, matches), np.int64, len(matches))
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64)
        for width in np.unique(widths).tolist():
            chosen = np.flatnonzero(widths == width)
            for some in np.array_split(chosen, -(-len(chosen) * width // (1 << 19))):
                ids = np.full((len(some), width), -1)
                inside = np.arange(width) < sizes[some][:, None]
                ids[inside] = self.byte_ids[np.frombuffer(b"".join([matches[i] for i in some]), np.uint8)]
                merged = merge_all(ids, self.pair_ranks)
                kept = merged >= 0
                for i, own in zip(some.tolist(), np.split(merged[kept], np.cumsum(kept.sum(axis=1))[:-1])):
                    out[i] = own
        return out

    def _new_ids(self, units: list[bytes]) -> list:
        numbers: dict[str, int] = {}
        split = [[numbers.setdefault(m, len(numbers)) for m in self.pattern.findall(u.decode())] for u in units]
        ids = [x.tolist() for x in self.merge([m.encode() for m in numbers])]
        return [ids[s[0]] if len(s) == 1 else [i for m in s for i in ids[m]] for s in split]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        wide = {i for i, t in enumerate(texts) if t and not t.isascii() and WIDE_SPACE.search(t)}
        if not wide:
            return super().encode(texts)
        ids, counts = super().encode(["" if i in wide else t for i, t in enumerate(texts)])
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for i in wide:
            parts[i] = np.array(self._new_ids([texts[i].encode()])[0], np.uint32)
        return np.concatenate(parts), np.array([len(p) for p in parts], np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        size = self.token_size[ids]
        stop = np.cumsum(size)
        take = np.repeat(self.token_first[ids] - stop + size, size)
        take += np.arange(len(take))
        return self.token_bytes[take].tobytes()


@lru_cache(maxsize=2)
def worker_byte_encoder(ranks: str) -> ByteEncoder:
    """One encoder for each worker process, kept from task to task."""
    return ByteEncoder(read_ranks(ranks))


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Encode every text (``doc_id``, ``text``; other columns are ignored) and decode it again.

    Gives ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit) and
    ``decoded`` (the bytes the ids stand for, equal to the text's UTF-8). A null
    text counts as empty, and an empty text has no ids. ``ranks`` is the text of
    a rank file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_byte_encoder(ranks)
        for batch in batches:
            ids, counts = encoder.encode(batch.column(1).to_pylist())
            own = np.split(ids.astype("<u4"), np.cumsum(counts)[:-1]) if len(counts) else []
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array([x.tobytes() for x in own], pa.binary()),
                    pa.array([encoder.decode(x) for x in own], pa.binary()),
                ],
                names=["doc_id", "n_tokens", "ids", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, n_tokens long, ids binary, decoded binary")
