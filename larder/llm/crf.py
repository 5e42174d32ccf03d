"""A linear-chain conditional random field over word-shape features, in numpy."""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import numpy as np

FEATURE_BITS = 14
TOKEN = re.compile(r"\d+|[^\W\d_]+|[^\w\s]|_")
_EDGE = ("", "", "")


@lru_cache(maxsize=1 << 16)
def describe(token: str) -> tuple[str, str]:
    """The shape of a token, and the word itself: digits by their number, letters by case, signs as they are."""
    if token.isdigit():
        return f"d{min(len(token), 20)}", ""
    if token.isalpha():
        return "Aa" if token.istitle() else "A" if token.isupper() else "a", token.lower()
    return token, ""


@lru_cache(maxsize=1 << 18)
def _number(place: int, kind: str, value: str) -> int:
    return crc32(f"{place}{kind}{value}".encode()) % (1 << FEATURE_BITS)


def features(text: str, spans: list[tuple[int, int]]) -> np.ndarray:
    """Feature numbers of each token: shapes and words around it, and whether white space precedes it and the next."""
    seen = [(*describe(text[s:e]), " " if s and text[s - 1].isspace() else "") for s, e in spans]
    seen = [_EDGE, _EDGE, *seen, _EDGE, _EDGE]
    rows = []
    for i in range(2, len(seen) - 2):
        row = [_number(k, "s", seen[i + k][0]) for k in range(-2, 3)]
        row += [_number(k, "w", seen[i + k][1]) for k in range(-2, 2)]
        row += [_number(0, "g", seen[i][2] + "|" + seen[i + 1][2]), _number(0, "p", seen[i - 1][0] + seen[i][2] + seen[i][0])]
        rows.append(row)
    return np.array(rows, np.int64).reshape(len(rows), 11)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class ChainModel:
    """Weights of features and of label pairs; label 0 is outside any span."""

    def __init__(self, labels: int):
        self.emit = np.zeros((1 << FEATURE_BITS, labels))
        self.step = np.zeros((labels, labels))

    def fit(self, sequences: list[tuple[np.ndarray, np.ndarray]], epochs: int = 40, rate: float = 0.2, decay: float = 1e-3, seed: int = 3) -> ChainModel:
        """Raise the likelihood of labelled sequences by stochastic gradient steps."""
        random = np.random.default_rng(seed)
        for epoch in range(epochs):
            size = rate / (1 + epoch / 10)
            for i in random.permutation(len(sequences)):
                seen, labels = sequences[i]
                scores = self.emit[seen].sum(axis=1)
                ahead, back = np.zeros_like(scores), np.zeros_like(scores)
                ahead[0] = scores[0]
                for t in range(1, len(scores)):
                    ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, None] + self.step, 0)
                for t in range(len(scores) - 2, -1, -1):
                    back[t] = _log_sum(self.step + scores[t + 1] + back[t + 1], 1)
                total = _log_sum(ahead[-1], 0)
                error = -np.exp(ahead + back - total)
                error[np.arange(len(labels)), labels] += 1
                pairs = -np.exp(ahead[:-1, :, None] + self.step + (scores + back)[1:, None, :] - total).sum(axis=0)
                np.add.at(pairs, (labels[:-1], labels[1:]), 1)
                np.add.at(self.emit, seen, size * error[:, None, :])
                self.step += size * (pairs - decay * self.step)
            self.emit *= 1 - decay
        return self

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest labels of each sequence, by Viterbi over all sequences at once."""
        if not sequences:
            return []
        order = np.argsort([-len(s) for s in sequences], kind="stable")
        sizes = np.array([len(sequences[i]) for i in order])
        ends = np.cumsum(sizes)
        scores = self.emit[np.concatenate([sequences[i] for i in order])].sum(axis=1)
        first = ends - sizes
        came = np.zeros(scores.shape, np.int8)
        best = scores[first].copy()
        for t in range(1, int(sizes[0])):
            live = int(np.searchsorted(-sizes, -t))  # sequences longer than t, as the longest come first
            options = best[:live, :, None] + self.step
            came[first[:live] + t] = options.argmax(axis=1)
            best[:live] = options.max(axis=1) + scores[first[:live] + t]
        labels = np.zeros(len(scores), np.int8)
        now = best.argmax(axis=1)
        for t in range(int(sizes[0]) - 1, -1, -1):
            live = int(np.searchsorted(-sizes, -t))
            labels[first[:live] + t] = now[:live]
            now[:live] = np.where(t > 0, came[first[:live] + t][np.arange(live), now[:live]], 0)
        out: list = [None] * len(sequences)
        for i, part in zip(order.tolist(), np.split(labels, ends[:-1])):
            out[i] = part
        return out
