"""Language identification by averaged subword embeddings and a linear softmax.

A text's subwords are its byte sequences of two to four, hashed into buckets. The
embeddings of its buckets are averaged and a linear layer gives each language's
score. Both are trained by stochastic gradient descent on a bounded sample of
labelled texts, and a part of the sample that isn't trained on calibrates the
probabilities. A text is rejected when no language reaches the least probability,
which lies below one half so that a text in two languages stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import slices

UNKNOWN = "und"
BUCKET_BITS = 15
#: Texts of each language to train on, about.
SAMPLE_PER_LANGUAGE = 500
#: Texts below this probability are rejected.
MIN_PROBABILITY = 0.4

_FOLD = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket of hashed subwords occurs in the whole text."""
    total = np.zeros(1 << BUCKET_BITS, np.float32)
    for part in slices(text):
        data = _FOLD[np.frombuffer(f" {part.lower()} ".encode(), np.uint8)]
        data = data[np.append(True, (data[1:] != 32) | (data[:-1] != 32))]
        hashes, rolled = [], data
        for size in range(2, 5):
            rolled = rolled[:-1] * np.uint32(0x01000193) + data[size - 1 :]
            hashes.append(rolled * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS))
        total += np.bincount(np.concatenate(hashes), minlength=len(total))
    return total


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds each bucket's score per language: its embedding times the linear layer."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    sharpness: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        counts = subword_counts(text)
        scores = self.sharpness * (counts @ self.table / max(counts.sum(), 1) + self.bias)
        odds = np.exp(scores - scores.max())
        best = int(np.argmax(odds))
        return self.languages[best], float(odds[best] / odds.sum())


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], languages: tuple[str, ...], size: int = 16, epochs: int = 12, batch: int = 32, rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax to (buckets, shares, language) samples; a fifth of them calibrates."""
    random = np.random.default_rng(seed)
    buckets, kinds = 1 << BUCKET_BITS, len(languages)
    embeddings = random.normal(0, 0.1, (buckets, size)).astype(np.float32)
    layer, bias = random.normal(0, 0.1, (size, kinds)).astype(np.float32), np.zeros(kinds, np.float32)

    def dense(rows: np.ndarray) -> np.ndarray:
        x = np.zeros((len(rows), buckets), np.float32)
        for i, row in enumerate(rows):
            x[i, samples[row][0]] = samples[row][1]
        return x

    order = random.permutation(len(samples))
    held, learned = order[: len(order) // 5], order[len(order) // 5 :]
    truth = np.array([s[2] for s in samples], np.int64)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(random.permutation(learned), max(1, len(learned) // batch)):
            x = dense(rows)
            hidden = x @ embeddings
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(rows)), truth[rows]] -= 1
            error /= max(len(rows), 1)
            back = error @ layer.T
            layer -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            embeddings -= step * buckets**0.5 * (x.T @ back)  # shares are small; their scale makes up for it
    table = embeddings @ layer
    sharpness = 1.0
    if len(held):
        scores = np.concatenate([dense(rows) @ table for rows in np.array_split(held, -(-len(held) // 64))]) + bias
        fits = {s: -np.log(_softmax(s * scores)[np.arange(len(held)), truth[held]] + 1e-9).mean() for s in np.geomspace(0.1, 20, 60)}
        sharpness = float(min(fits, key=fits.get))
    return LanguageModel(languages, table, bias, sharpness)


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on ``text`` and non-null ``lang`` of about ``per_language`` rows of each language, chosen by a hash of ``doc_id``.

    Each chosen text counts twice, whole and as a passage of a few words, so that
    short texts are known too. Without labelled rows the model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # a row per language
    languages = tuple(sorted(totals))
    if not languages:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0, np.float32), 1.0)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / totals[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.split(maxsplit=200)[:200]
                at = len(text) % max(1, len(words) - 5)
                for part in (text, " ".join(words[at : at + 2 + len(text) % 5])):
                    if has_letter(part):
                        counts = subword_counts(part)
                        used = np.flatnonzero(counts)
                        rows.append((lang, used.astype("<u2").tobytes(), (counts[used] / counts.sum()).astype("<f4").tobytes()))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.binary()) for c in columns[1:])], names=["lang", "buckets", "shares"])

    found = chosen.select("text", "lang").mapInArrow(count, "lang string, buckets binary, shares binary").collect()
    found.sort(key=lambda r: (r["lang"], bytes(r["shares"])))
    samples = [(np.frombuffer(r["buckets"], "<u2"), np.frombuffer(r["shares"], "<f4"), languages.index(r["lang"])) for r in found]
    return train(samples, languages)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    Only ``doc_id`` and ``text`` are read. A text that is null or has no letter
    is ``und`` with score 0 and is rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            score = pa.array([s for _, s in found], pa.float64())
            accepted = pa.array([s >= MIN_PROBABILITY for _, s in found], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), score, accepted], names=["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns, whose text's language the model accepts.

    A text that is null or has no letter goes. A model that knows no language, as from
    documents without labels, has no ground to reject any other text, so all those stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def accepted(texts):
        model = shared.value
        return texts.map(lambda t: model.predict(t)[1] >= MIN_PROBABILITY if model.languages else has_letter(t)).astype(bool)

    return docs.where(accepted(F.col("text").cast("string")))
