"""Exact polynomials, roots and whitened components against plain linear algebra."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from stratus.llm import whitening

# Extra columns are named like columns that the operator makes.
SCHEMA = "vec_id long, embedding array<float>, id string, whitened string, component string, n string, deviation string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "x", "x", "x", "x") for i, v in vectors], SCHEMA)


def determinant(matrix):
    a, value = [[Fraction(int(v)) for v in row] for row in matrix], Fraction(1)
    for k in range(len(a)):
        pivot = next((i for i in range(k, len(a)) if a[i][k]), None)
        if pivot is None:
            return 0
        if pivot != k:
            a[k], a[pivot], value = a[pivot], a[k], -value
        value *= a[k][k]
        for i in range(k + 1, len(a)):
            factor = a[i][k] / a[k][k]
            a[i] = [x - factor * y for x, y in zip(a[i], a[k])]
    return value


@pytest.mark.parametrize("d,rows", [(1, 4), (2, 1), (5, 3), (7, 40)])
def test_polynomial_equals_determinants(spark, d, rows):
    x = np.random.default_rng(d).integers(-(10**6), 10**6, (rows, d)).astype(object)
    x[:, d // 2] = x[:, 0]  # a dimension that repeats another
    scatter = x.T @ x
    polynomial = whitening.characteristic_polynomial(spark, scatter)
    for t in range(-2, d):
        at = t * 10**11
        assert sum(c * at**k for k, c in enumerate(polynomial[::-1])) == determinant(at * np.eye(d, dtype=int).astype(object) - scatter)


def test_repeated_and_close_roots():
    roots = [10**9, 10**9 - 1, 700, 700, 700, 3, 0, 0]
    polynomial = [1]
    for r in roots:
        polynomial = [a - r * b for a, b in zip(polynomial + [0], [0] + polynomial)]
    found = [(round(r / 2**whitening.ROOT_BITS, 9), times) for r, times in whitening.largest_roots(polynomial, 32)]
    assert found == [(10**9, 1), (10**9 - 1, 1), (700, 3), (3, 1)]
    assert [times for _, times in whitening.largest_roots(polynomial, 4)] == [1, 1, 2]


def test_primes_are_prime():
    found = [p for p, _ in zip(whitening.primes_below(2**31), range(200))]
    assert found == sorted(found, reverse=True) and found[0] == 2**31 - 1
    assert all(p % q for p in found for q in range(3, math.isqrt(p) + 1, 2))


def check(spark, vectors, usable, components=32):
    """Compare with the covariance's eigenvectors; repeated eigenvalues may have any basis."""
    rows = whitening.whitened_components(table(spark, vectors), components).collect()
    x = np.floor(64 * np.array([v for _, v in usable], np.float32).astype(float))
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))[::-1]
    values = values[values > 1e-9 * values.max()][:components]
    assert len(rows) == len(usable) * len(values)
    by_id = {}
    for r in sorted(rows, key=lambda r: r.component):
        by_id.setdefault(r.vec_id, []).append(r)
    for (i, _), row in zip(usable, x):
        got = by_id[i]
        assert {r.deviation for r in got} == {int(((len(x) * row - x.sum(axis=0)) ** 2).sum())}
        assert {r.n for r in got} == {len(x)} and all(0 <= r.identity_error < 1e-9 for r in got)
    shares = {r.component: r.explained for r in rows}
    assert np.allclose([shares[k + 1] for k in range(len(values))], values / np.cov(x.T, bias=True).trace(), rtol=1e-9)
    # Distances between whitened rows don't depend on signs or on the basis of equal eigenvalues.
    if len(values) == (x.std(axis=0) > 0).sum():
        whole = np.linalg.pinv(np.cov(x.T, bias=True))
        ids = [i for i, _ in usable]
        for a, b in random.Random(1).sample([(a, b) for a in range(len(ids)) for b in range(a)], 5):
            gap = np.array([p.whitened - q.whitened for p, q in zip(by_id[ids[a]], by_id[ids[b]])])
            assert gap @ gap == pytest.approx((x[a] - x[b]) @ whole @ (x[a] - x[b]), abs=1e-8)


def test_whitened_vectors_of_odd_rows(spark):
    """Made-up vectors: missing, with gaps, not finite, of another length, repeated and huge."""
    draw = random.Random(4)
    good = [(i, [draw.gauss(0, 1), draw.gauss(5, 3), draw.gauss(-2, 0.5), 1.5]) for i in range(60)]
    good += [(60, good[0][1]), (61, good[0][1]), (62, [900.0, -900.0, 2.0, 1.5])]
    bad = [(70, None), (71, []), (72, [1.0, None, 2.0, 3.0]), (73, [1.0, math.nan, 2.0, 3.0]), (74, [math.inf, 1.0, 2.0, 3.0]), (75, [1.0, 2.0])]
    check(spark, bad + good, good)
    check(spark, bad + good, good, components=2)


def test_equal_eigenvalues(spark):
    corners = [(4 * k + s, [float(s) if k == j else 0.0 for j in range(5)]) for k in range(5) for s in (-1, 1)]
    check(spark, corners, corners)


def test_tables_without_variance(spark):
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    for vectors in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        found = whitening.whitened_components(table(spark, vectors))
        assert found.columns == columns and found.count() == 0
