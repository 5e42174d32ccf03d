"""Whitening, against numpy's own eigenvectors and exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest
from larder.llm.whitening import characteristic_polynomial, largest_roots, polynomials_modulo, whiten_vectors


@pytest.fixture(scope="module")
def points():
    random = np.random.default_rng(2)
    mixed = random.normal(size=(300, 12)) @ random.normal(size=(12, 12)) * 0.3
    return np.vstack([mixed, mixed[:40], np.zeros((2, 12))]).astype(np.float32)


def table(spark, rows):
    return spark.createDataFrame([(i, v, i) for i, v in enumerate(rows)], "vec_id long, embedding array<float>, component int").repartition(4)


def test_whitened_vectors_match_numpy(spark, points, scratch):
    odd = [None, [1.0, None] * 6, [float("nan")] * 12, [float("inf")] * 12, []]
    rows = whiten_vectors(table(spark, points.tolist() + odd), scratch, components=5).collect()
    assert len(rows) == len(points) * 5
    x = np.floor(points.astype(np.float64) * 64).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    variances, vectors = np.linalg.eigh(centred.T @ centred / n)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    expected = centred @ vectors[:, :5] / np.sqrt(variances[:5])
    found = np.zeros((n, 5))
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r["vec_id"]], sums))
        assert r["explained"] == pytest.approx(variances[r["component"] - 1] / variances.sum(), rel=1e-12)
        assert r["identity_error"] < 1e-9
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found, expected * signs, atol=1e-8)


def test_equal_and_missing_variances(spark, scratch):
    corners = [[float(a), float(b), 3.0] for a in (-1, 1) for b in (-1, 1)]
    rows = whiten_vectors(table(spark, corners * 3 + [[5.0]]), scratch + "/a").collect()
    assert {r["component"] for r in rows} == {1, 2} and len(rows) == 24
    assert all(abs(r["explained"] - 0.5) < 1e-12 and r["identity_error"] < 1e-12 for r in rows)
    assert whiten_vectors(table(spark, corners).where("vec_id < 0"), scratch + "/b").count() == 0


def test_very_large_entries_stay_exact(spark, scratch):
    values = [[1e9, 2.0], [-3e9, 5.0], [2e9, -1.0]]
    found = {r["vec_id"]: int(r["deviation"]) for r in whiten_vectors(table(spark, values), scratch).collect()}
    x = [[int(v * 64) for v in row] for row in values]
    sums = [sum(c) for c in zip(*x)]
    assert found == {i: sum((3 * a - s) ** 2 for a, s in zip(row, sums)) for i, row in enumerate(x)}


def test_polynomial_and_roots(spark):
    m = [[2, 1, 0], [1, 2, 0], [0, 0, 3]]  # roots 1, 3 and 3
    p = characteristic_polynomial(spark, m)
    assert p == [-9, 15, -7, 1]
    assert [r / 2**80 for r in largest_roots(p, 3)] == [3.0, 3.0, 1.0]
    assert largest_roots([0, 0, -5, 1], 3) == [5 << 80]
    swap = [[0, 0, 1], [0, 1, 0], [1, 0, 0]]  # needs another pivot
    assert polynomials_modulo(swap, [101]).tolist() == [[1, 100, 100, 1]]
