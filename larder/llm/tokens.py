"""Encoding of whole texts with BPE tokenizers, fast through a memo of words.

Tokenizers that never join characters across white space give a text the ids of
its words in order. Words are found and hashed in numpy; each worker encodes a
word once and then looks its 64-bit hash up (two different words of one worker's
memo share a hash with a chance below one in a million).
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from larder.llm.wordhash import span_hashes, word_spans

#: Words a worker remembers before it starts its memo anew.
MEMO_WORDS = 2_500_000
#: Bytes of text encoded together.
GROUP_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BLANK = np.isin(np.arange(256), [ord(" "), ord("\n")])
_SIGN = np.isin(np.arange(256), [b for b in range(33, 127) if not chr(b).isalnum()])
_ASCII_LETTER = np.isin(np.arange(256), [b for b in range(128) if chr(b).isalpha()])


def _byte_letters() -> list[str]:
    """The printable stand-in of each byte in byte-level vocabularies.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = iter(range(256, 512))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


def split_signs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut the ASCII signs that end a word off as a span of their own.

    Only after a letter, as tokenizers keep signs in a row together.
    """
    if not len(ends):
        return starts, ends
    last_other = np.maximum.accumulate(np.where(_SIGN[data], np.int32(-1), np.arange(len(data), dtype=np.int32)))[ends - 1]
    before = np.maximum(last_other, 1)
    value, lead = data[before], data[before - 1]
    letter = _ASCII_LETTER[value] | ((lead == 0xC3) & (value != 0x97) & (value != 0xB7))  # Latin-1 letters, without × and ÷
    cut = (last_other > starts) & (last_other < ends - 1) & letter
    at = last_other[cut] + 1
    return np.sort(np.concatenate([starts, at])), np.sort(np.concatenate([ends, at]))


class UnitEncoder:
    """Encodes texts unit by unit through a memo of units' ids.

    A subclass says where units lie (``_units``) and gives the ids of units
    not seen before (``_new_ids``).
    """

    def __init__(self, memo_words: int = MEMO_WORDS):
        self.memo_words = memo_words
        self._reset()

    def _reset(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # hashes of known units, ascending
        self.first = np.zeros(0, np.int64)  # where a unit's ids begin
        self.size = np.zeros(0, np.int32)
        self.flat = np.zeros(0, np.uint32)

    def _units(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def _new_ids(self, units: list[bytes]) -> list:
        raise NotImplementedError

    def _learn(self, keys: np.ndarray, units: list[bytes]) -> None:
        """Add units not seen before; ``keys`` are their hashes, ascending."""
        ids = self._new_ids(units)
        size = np.fromiter(map(len, ids), np.int32, len(ids))
        first = len(self.flat) + np.cumsum(size, dtype=np.int64) - size
        self.flat = np.concatenate([self.flat, np.fromiter((i for x in ids for i in x), np.uint32, int(size.sum()))])
        at = np.searchsorted(self.keys, keys)
        self.keys, self.first, self.size = (np.insert(old, at, new) for old, new in ((self.keys, keys), (self.first, first), (self.size, size)))

    def _encode_group(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a buffer of texts, and how many belong to the text that ends at each bound."""
        starts, ends = self._units(data)
        keys, at, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > self.memo_words:
            self._reset()
        place = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = place < len(self.keys)
        new[inside] = self.keys[place[inside]] != keys[inside]
        if new.any():
            whole = data.tobytes()
            self._learn(keys[new], [whole[s:e] for s, e in zip(starts[at[new]].tolist(), ends[at[new]].tolist())])
            place = np.searchsorted(self.keys, keys)
        size = self.size[place].astype(np.int64)[number]
        stop = np.cumsum(size)
        take = np.repeat(self.first[place][number] - stop + size, size)
        take += np.arange(len(take))
        total = np.concatenate([[0], stop])
        return self.flat[take], np.diff(total[np.searchsorted(starts, bounds)], prepend=0)

    def _buffer(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """One buffer of the texts, and the end of each in it."""
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids (uint32) of all texts one after another, and the number of ids of each text."""
        counts, found = [], []
        group: list[bytes] = []
        held = 0
        for i, text in enumerate(texts):
            group.append((text or "").encode())
            held += len(group[-1])
            if held >= GROUP_BYTES or i == len(texts) - 1:
                ids, each = self._encode_group(*self._buffer(group))
                found.append(ids)
                counts.append(each)
                group, held = [], 0
        return (np.concatenate(found), np.concatenate(counts)) if found else (np.zeros(0, np.uint32), np.zeros(0, np.int64))


class WordEncoder(UnitEncoder):
    """Gives the ids of texts as the word tokenizer itself would, special tokens read as plain text."""

    def __init__(self, definition: str, memo_words: int = MEMO_WORDS):
        super().__init__(memo_words)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(_byte_letters()))

    def _buffer(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = super()._buffer([t + b"\n" for t in texts])
        return _LOWER[data], bounds

    def _units(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return split_signs(data, *word_spans(_BLANK[data]))

    def _new_ids(self, units: list[bytes]) -> list:
        return [self._word(u.decode()) for u in units]

    def _word(self, word: str) -> list[int]:
        if word.isalpha():
            if not word.isascii():
                word = unicodedata.normalize("NFC", word)
                lower = word.lower()
                if "Σ" in word or not lower.isalpha():
                    return self.tokenizer.encode(word, add_special_tokens=False).ids
                word = lower.encode().decode("latin-1").translate(self.letters)
            return [t.id for t in self.model.tokenize(word)]  # letters only: one unit, which the model takes as it is
        return self.tokenizer.encode(word, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def worker_encoder(definition: str) -> WordEncoder:
    """One encoder for each worker process, kept from task to task."""
    return WordEncoder(definition)
