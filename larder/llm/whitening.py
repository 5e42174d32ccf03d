"""Whitening of vectors from the exact characteristic polynomial of their scatter.

Entries become integers, so the scatter matrix is one too and sums over any partitioning
are exact. Its characteristic polynomial is found modulo many primes by reduction to
Hessenberg form, on the executors, and put together by Chinese remaindering. As the
matrix is symmetric, every root is real, and the sign changes of the shifted polynomial
count the roots above a point. Bisection by that count finds each variance to far more
than double precision, and inverse iteration on the shifted matrix its component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored
from larder.llm.vectors import matrix

SCALE = 64
SHIFT = 1_000_000
#: Scaled entries beyond this magnitude count as this large, so that doubles hold them exactly.
LARGEST = 1 << 52
#: Bits after the binary point of a root.
FRACTION = 80
PRIMES_PER_TASK = 16


@dataclass(frozen=True)
class Whitening:
    """Sums, variances (falling) and components (a column each) of vectors of one length."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def integers(vectors: np.ndarray) -> np.ndarray:
    """Entries scaled and rounded down, before the shift; covariances don't depend on it."""
    return np.clip(np.floor(vectors * SCALE), -LARGEST, LARGEST)


def exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` of whole numbers as Python integers; doubles are used while they hold every sum."""
    total = np.zeros((x.shape[1], x.shape[1]), object)
    largest = float(np.abs(x).max(initial=1))
    rows = int(2**53 // largest**2)
    if rows == 0:
        whole = x.astype(np.int64).astype(object)
        return total + whole.T @ whole
    for at in range(0, len(x), rows):
        part = x[at : at + rows]
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def scatter_sums(vectors: DataFrame) -> DataFrame:
    """Exact sums over products of entries: ``dim``, ``i``, ``j`` and ``total``; entry ``dim`` is 1 in every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            lengths = batch.column(1).to_numpy()
            for dim in np.unique(lengths).tolist():
                x = integers(matrix(batch.column(0).filter(pa.array(lengths == dim))))
                totals[dim] = totals.get(dim, 0) + exact_products(np.hstack([x, np.ones((len(x), 1))]))
        for dim, total in totals.items():
            i, j = np.triu_indices(dim + 1)
            sums = pa.array([str(v) for v in total[i, j]], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), dim), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), sums], names=["dim", "i", "j", "total"])

    partial = vectors.select("embedding", "dim").mapInArrow(run, "dim int, i int, j int, total string")
    return partial.groupBy("dim", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def primes_below(limit: int) -> Iterator[int]:
    """Primes under ``limit`` (at most 2**31), largest first."""
    small = [p for p in range(2, 46342) if all(p % q for q in range(2, int(p**0.5) + 1))]
    small = np.array(small)
    yield from (n for n in range(limit - 1, 2, -1) if (n % small[small < n]).all())


def polynomials_modulo(m: list[list[int]], primes: list[int]) -> np.ndarray:
    """Coefficients, constant first, of ``det(xI - m)`` modulo each prime (under 2**31), a row per prime."""
    d, count = len(m), len(primes)
    p = np.array(primes, np.int64)
    h = np.array([[[v % q for v in row] for row in m] for q in primes], np.int64).reshape(count, d, d)
    each, col = np.arange(count), p[:, None]

    def inverse(a: np.ndarray) -> np.ndarray:
        return np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(a, p)], np.int64)

    for k in range(d - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(axis=1)
        h[each, k + 1], h[each, pivot] = h[each, pivot], h[each, k + 1]
        h[each, :, k + 1], h[each, :, pivot] = h[each, :, pivot], h[each, :, k + 1]
        factors = h[:, k + 2 :, k] * inverse(h[:, k + 1, k])[:, None] % col
        h[:, k + 2 :] = (h[:, k + 2 :] - factors[:, :, None] * h[:, None, k + 1] % p[:, None, None]) % p[:, None, None]
        for i in range(k + 2, d):  # the inverse step on columns keeps the matrix similar
            h[:, :, k + 1] = (h[:, :, k + 1] + factors[:, i - k - 2, None] * h[:, :, i]) % col
    leading = np.zeros((d + 1, count, d + 1), np.int64)  # polynomials of the leading blocks
    leading[0, :, 0] = 1
    for k in range(d):
        new = -h[:, k, k, None] * leading[k] % col
        new[:, 1:] += leading[k][:, :-1]
        below = np.ones(count, np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            new -= (below * h[:, i, k] % p)[:, None] * leading[i] % col
        leading[k + 1] = new % col
    return leading[d]


def characteristic_polynomial(spark, m: list[list[int]]) -> list[int]:
    """Integer coefficients of ``det(xI - m)``, constant first, for a positive semidefinite integer matrix."""
    mean_root = sum(m[i][i] for i in range(len(m))) // len(m) + 1
    bound, needed = 2 * (1 + mean_root) ** len(m), []  # no coefficient is larger, as no root is negative
    product = 1
    for q in primes_below(1 << 31):
        if product > bound:
            break
        needed.append(q)
        product *= q
    groups = [(needed[i : i + PRIMES_PER_TASK],) for i in range(0, len(needed), PRIMES_PER_TASK)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for primes in batch.column(0).to_pylist():
                rows = polynomials_modulo(m, primes)
                yield pa.RecordBatch.from_arrays([pa.array(primes, pa.int64()), pa.array(rows.tolist(), pa.list_(pa.int64()))], names=["prime", "coefficients"])

    jobs = spark.createDataFrame(groups, "primes array<long>").repartition(len(groups))
    total = [0] * (len(m) + 1)
    for q, coefficients in jobs.mapInArrow(run, "prime long, coefficients array<long>").collect():
        rest = product // q
        unit = rest * pow(rest, -1, q)
        total = [t + unit * c for t, c in zip(total, coefficients)]
    return [t - product if t > product // 2 else t for t in (t % product for t in total)]


def _roots_above(p: list[int], at: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``at``: sign changes after the shift."""
    p = list(p)
    for i in range(len(p) - 1):
        for k in range(len(p) - 2, i - 1, -1):
            p[k] += at * p[k + 1]
    signs = [c > 0 for c in p if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _sign(p: list[int], at: int) -> int:
    value = 0
    for c in reversed(p):
        value = value * at + c
    return (value > 0) - (value < 0)


def largest_roots(p: list[int], count: int) -> list[int]:
    """The ``count`` largest roots, falling, repeated ones repeated, times 2**FRACTION; roots of 0 are left out."""
    p = p[next(i for i, c in enumerate(p) if c) :]
    degree = len(p) - 1
    if degree < 1:
        return []
    p = [c << (FRACTION * (degree - i)) for i, c in enumerate(p)]
    top = -p[-2] + 1  # the sum of all roots
    found, open_spans = [], [(0, degree, top, 0)]  # low end, roots above it, high end, roots above that
    while open_spans and len(found) < count:
        low, above_low, high, above_high = open_spans.pop()
        if above_low == above_high:
            continue
        if high - low <= 1:
            found += [high] * (above_low - above_high)
        elif above_low - above_high == 1:
            sign = _sign(p, high)
            while high - low > 1 and sign:
                middle = (low + high) // 2
                if _sign(p, middle) in (sign, 0):
                    high = middle
                else:
                    low = middle
            found.append(high)
        else:
            middle = (low + high) // 2
            above = _roots_above(p, middle)
            open_spans += [(low, above_low, middle, above), (middle, above, high, above_high)]
    return found[:count]


def unit_components(v: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """A unit eigenvector of ``v`` for each variance, by inverse iteration; equal variances get orthogonal ones."""
    random, size = np.random.default_rng(0), float(np.abs(v).max())
    found = np.zeros((len(v), 0))
    for e in variances:
        near = found[:, np.abs(variances[: found.shape[1]] - e) <= 1e-6 * size]
        shifted = v - (e + 4e-16 * size) * np.eye(len(v))
        x = random.normal(size=len(v))
        for _ in range(5):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):
                x -= near @ (near.T @ x)
        found = np.column_stack([found, x / np.linalg.norm(x)])
    return found


def fit_whitening(spark, sums: dict[tuple[int, int], int], dim: int, components: int) -> Whitening:
    """The whitening of vectors of ``dim`` entries with these exact sums of products."""
    n = sums[dim, dim]
    s = [sums[i, dim] for i in range(dim)]
    scatter = [[n * sums[min(i, j), max(i, j)] - s[i] * s[j] for j in range(dim)] for i in range(dim)]
    trace = sum(scatter[i][i] for i in range(dim))
    roots = largest_roots(characteristic_polynomial(spark, scatter), components) if trace else []
    variances = np.array([r / (n * n << FRACTION) for r in roots])
    v = np.array([[x / (n * n) for x in row] for row in scatter])
    return Whitening(n, np.array(s, object), variances, unit_components(v, variances), trace / (n * n))


def whiten(vectors: np.ndarray, w: Whitening) -> tuple[np.ndarray, list[int]]:
    """Whitened vectors, and the exact sum over entries of ``(n * x - sum)**2`` of each."""
    x = integers(vectors)
    far = max(w.n * int(np.abs(x).max(initial=0)), *(abs(s) for s in w.sums.tolist()), 1) * 2
    kind = np.int64 if far * far * len(w.sums) < 1 << 63 else object
    centred = x.astype(np.int64).astype(kind) * w.n - w.sums.astype(kind)
    scaled = w.components / np.sqrt(w.variances)
    return (centred / w.n).astype(np.float64) @ scaled, (centred * centred).sum(axis=1).tolist()


def whiten_vectors(table: DataFrame, work: str, components: int = 32) -> DataFrame:
    """Whitened ``embedding`` of every row of ``table`` (``vec_id``, ``embedding``), a row per vector and component.

    Returns ``vec_id``, ``component`` from 1 by falling variance, ``n`` vectors
    learned from, ``deviation`` (exact; null beyond 38 digits), ``whitened``, ``explained`` share of the variance
    and ``identity_error``, how far the covariance of all whitened vectors is from the
    identity. ``work`` is a new shared folder.

    Vectors that are null or hold null or non-finite entries are left out. Zero vectors
    and repeated rows count like others. Vectors of each length are whitened by
    themselves. Components without variance have no whitened value, so there is no row for
    them, and none at all if all vectors are equal. Other columns are not read.
    """
    spark = table.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = table.select(F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("dim")).where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
    sums: dict[int, dict[tuple[int, int], int]] = {}
    for dim, i, j, total in scatter_sums(vectors).collect():  # a square matrix for each length of vector
        sums.setdefault(dim, {})[i, j] = int(total)
    models = spark.sparkContext.broadcast({dim: fit_whitening(spark, own, dim, components) for dim, own in sums.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for dim in np.unique(lengths).tolist():
                w, own = models.value[dim], pa.array(lengths == dim)
                values, deviation = whiten(matrix(batch.column(1).filter(own)), w)
                columns = [pa.array(np.full(len(values), dim), pa.int32()), batch.column(0).filter(own), pa.array([str(d) for d in deviation]), pa.array(list(values), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["dim", "vec_id", "deviation", "whitened"])

    whitened = stored(vectors.select("vec_id", "embedding", "dim").mapInArrow(run, "dim int, vec_id long, deviation string, whitened array<double>"), f"{work}/whitened")
    errors = identity_errors(whitened, {dim: w.n for dim, w in models.value.items()})
    facts = [(dim, c + 1, w.n, float(e / w.total_variance), errors[dim]) for dim, w in models.value.items() for c, e in enumerate(w.variances)]
    known = spark.createDataFrame(facts, "dim int, component int, n long, explained double, identity_error double")
    rows = whitened.select("dim", "vec_id", F.col("deviation").try_cast("decimal(38,0)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    rows = rows.withColumn("component", F.col("at") + 1).join(F.broadcast(known), ["dim", "component"])
    return rows.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def identity_errors(whitened: DataFrame, counts: dict[int, int]) -> dict[int, float]:
    """Per length of vector, the largest entry by which the whitened covariance differs from the identity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            lengths = batch.column(0).to_numpy()
            for dim in np.unique(lengths).tolist():
                w = matrix(batch.column(1).filter(pa.array(lengths == dim)))
                w = np.hstack([w, np.ones((len(w), 1))])
                totals[dim] = totals.get(dim, 0) + w.T @ w
        for dim, total in totals.items():
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int32()) for c in (np.full(len(i), dim), i, j)), pa.array(total.ravel())], names=["dim", "i", "j", "total"])

    partial = whitened.select("dim", "whitened").mapInArrow(run, "dim int, i int, j int, total double").groupBy("dim", "i", "j").agg(F.sum("total"))
    sums: dict[int, dict[tuple[int, int], float]] = {}
    for dim, i, j, total in partial.collect():  # a small square matrix for each length of vector
        sums.setdefault(dim, {})[i, j] = total / counts[dim]
    errors = {}
    for dim, own in sums.items():
        last = max(i for i, _ in own)
        errors[dim] = max((abs(own[i, j] - own[i, last] * own[j, last] - (i == j)) for i in range(last) for j in range(last)), default=0.0)
    return errors
