"""Whiten embeddings along the principal components of their exact scatter matrix.

Vectors are rounded down to a grid, so their scatter matrix is whole-numbered and its
characteristic polynomial can be had without any rounding: modulo many primes, one Spark
row each, put together by remainders. The polynomial's largest roots and their vectors are
then found to far more digits than a double holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.sources.tables import read_table

# Entries are rounded down to multiples of 1 / GRID.
GRID = 64
COMPONENTS = 32
# Bits after the point of an eigenvalue of the scatter matrix, and digits that vectors are solved with.
ROOT_BITS = 64
DIGITS = 60


class Moments(NamedTuple):
    """Number of vectors, sums by dimension and sums of products, all exact whole numbers."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    def scatter(self) -> np.ndarray:
        """n * n times the covariance matrix."""
        return self.n * self.products - np.outer(self.sums, self.sums)


class Whitening(NamedTuple):
    """What turns a vector into its whitened components; `axes` has one column for each."""

    moments: Moments
    axes: np.ndarray
    roots: np.ndarray
    explained: np.ndarray


def is_usable(vector: Column) -> Column:
    """The vector has entries and all of them are finite numbers."""
    # NaN counts as larger than any number.
    finite = F.forall(vector, lambda v: F.coalesce(F.abs(v) < F.lit(math.inf), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _on_grid(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vector: which rows have it, and their entries as whole multiples of 1 / GRID."""
    lengths = vectors.value_lengths().to_numpy()
    entries, begins = vectors.flatten().to_numpy().astype(np.float64), np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, np.floor(GRID * entries[begins[rows][:, None] + np.arange(length)])


def _whole(x: np.ndarray) -> np.ndarray:
    """Whole-numbered doubles of any size as Python integers."""
    return np.array([int(v) for v in x.ravel()], object).reshape(x.shape)


def _moments_of(x: np.ndarray) -> np.ndarray:
    """Sums of the columns of `x`, then of their products in pairs, without rounding."""
    above = np.triu_indices(x.shape[1])
    # Doubles hold whole numbers exactly up to 2 ** 53.
    exact = x if len(x) * max(np.abs(x).max(), 1) ** 2 < 2**53 else _whole(x)
    found = np.concatenate((exact.sum(axis=0), (exact.T @ exact)[above]))
    return found if found.dtype == object else _whole(found)


def measure(vectors: DataFrame, vector_col: str = "embedding") -> Moments | None:
    """Exact moments of all usable vectors; None if there are none.

    If lengths differ, the most common one counts (of equally common ones the longest).
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for rows, x in _on_grid(batch["vector"]):
                total = totals.setdefault(x.shape[1], [0, 0])
                total[0], total[1] = total[0] + len(rows), total[1] + _moments_of(x)
        for length, (n, sums) in totals.items():
            whole = pa.array([[Decimal(v) for v in (n, *sums)]], pa.list_(pa.decimal128(38, 0)))
            yield pa.RecordBatch.from_pydict({"length": pa.array([length], pa.int32()), "sums": whole})

    usable = vectors.select(F.col(vector_col).cast("array<double>").alias("vector")).where(is_usable(F.col("vector")))
    parts = usable.mapInArrow(add_up, "length int, sums array<decimal(38,0)>").select("length", F.posexplode("sums").alias("at", "value"))
    sums = parts.groupBy("length", "at").agg(F.sum("value").cast("decimal(38,0)").alias("value")).toPandas()
    if sums.empty:
        return None
    length = int(max(sums[sums["at"] == 0].itertuples(), key=lambda r: (r.value, r.length)).length)
    n, *values = (int(v) for v in sums[sums["length"] == length].sort_values("at")["value"])
    products, above = np.zeros((length, length), object), np.triu_indices(length)
    products[above] = products[above[::-1]] = values[length:]
    return Moments(n, np.array(values[:length], object), products)


def primes_below(top: int) -> Iterator[int]:
    """Primes under `top`, which must be at most 2 ** 31, largest first."""

    def is_prime(p: int) -> bool:
        # These three bases tell all primes below 4,759,123,141.
        odd = (p - 1) // ((p - 1) & -(p - 1))
        for base in (2, 7, 61):
            power, rest = pow(base, odd, p), odd
            while rest != p - 1 and power not in (1, p - 1):
                power, rest = power * power % p, rest * 2
            if power != p - 1 and rest % 2 == 0:
                return False
        return True

    return (p for p in range(top - 1 - top % 2, 61, -2) if is_prime(p))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(t - matrix) modulo the prime p, the constant first.

    Similar row and column steps bring the matrix to Hessenberg form, from which the
    polynomials of its leading blocks follow one by one.
    """
    a, d = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, d - 1):
        filled = np.flatnonzero(a[k:, k - 1])
        if not len(filled):
            continue
        swap = [k, k + filled[0]]
        a[swap] = a[swap[::-1]]
        a[:, swap] = a[:, swap[::-1]]
        factors = a[k + 1 :, k - 1] * pow(int(a[k, k - 1]), -1, p) % p
        a[k + 1 :] = (a[k + 1 :] - factors[:, None] * a[k] % p) % p
        a[:, k] = (a[:, k] + (a[:, k + 1 :] * factors % p).sum(axis=1)) % p
    leading, chain = np.zeros((d + 1, d + 1), np.int64), np.ones(0, np.int64)
    leading[0, 0] = 1
    for k in range(1, d + 1):
        chain = np.append(chain * (a[k - 1, k - 2] if k > 1 else 1) % p, 1)
        mixed = (a[:k, k - 1] * chain % p)[:, None] * leading[:k] % p
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - mixed.sum(axis=0)) % p
    return leading[d]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t - matrix), highest power first.

    `matrix` is whole-numbered and has no negative eigenvalue, so the coefficients' signs
    alternate, and the eigenvalues' mean bounds their size. Tasks reduce the matrix modulo one
    prime per row, as many primes as that bound needs.
    """
    d, trace = len(matrix), int(np.trace(matrix))
    bound = max(math.comb(d, k) * trace**k // d**k for k in range(d + 1)) + 1
    modulus, primes = 1, []
    for p in primes_below(2**31):
        if modulus > bound:
            break
        primes.append((p,))
        modulus *= p
    context = spark.sparkContext
    shared = context.broadcast(matrix)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(remainders=[polynomial_modulo(shared.value, p) for p in batch["prime"]])

    rows = spark.createDataFrame(primes, "prime long").repartition(min(len(primes), context.defaultParallelism))
    signs = np.array([(-1) ** (d - k) for k in range(d + 1)], object)
    found, modulus = np.zeros(d + 1, object), 1
    for p, remainders in rows.mapInPandas(reduce, "prime long, remainders array<long>").toLocalIterator():
        found += modulus * ((signs * np.array(remainders, object) - found) * pow(modulus, -1, p) % p)
        modulus *= p
    return (signs * found).tolist()[::-1]


def _roots_above(polynomial: list[int], at: int) -> int:
    """How many roots lie above `at`, repeated ones counted each time.

    As all roots are real, these are the sign changes of the polynomial moved there.
    """
    moved, rest = [], polynomial
    while rest:
        *rest, last = accumulate(rest, lambda high, low: high * at + low)
        moved.append(last)
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in pairwise(signs))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The `count` largest positive roots as (root * 2 ** ROOT_BITS rounded up, how often), falling.

    All roots must be real and none negative. Intervals are halved until each holds one root,
    then by the polynomial's sign; roots that ROOT_BITS bits can't tell apart count as equal.
    """
    fine = [c << (ROOT_BITS * k) for k, c in enumerate(polynomial)]
    top = abs(fine[1]) + 1 if len(fine) > 1 else 1
    roots, missing = [], count
    spans = [(0, top, _roots_above(fine, 0), 0)]
    while spans and missing > 0:
        low, high, above_low, above_high = spans.pop()
        here = above_low - above_high
        if here > 1 and high - low > 1:
            middle = (low + high) // 2
            above = _roots_above(fine, middle)
            spans += [(low, middle, above_low, above), (middle, high, above, above_high)]
        elif here:
            while high - low > 1:
                middle = (low + high) // 2
                value = 0
                for c in fine:
                    value = value * middle + c
                # Above the root the sign is that of an even or odd number of larger roots.
                if value == 0 or (value < 0) == (above_high % 2 == 1):
                    high = middle
                else:
                    low = middle
            roots.append((high, min(here, missing)))
            missing -= here
    return roots


def null_vectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """`count` orthogonal unit vectors that `matrix` stretches by root / 2 ** ROOT_BITS, as columns.

    One step of inverse iteration: so close to the root, solving for any start leaves nothing
    but the wanted vectors. It is done with DIGITS digits, so close neighbours don't blur.
    """
    d = len(matrix)
    with localcontext(prec=DIGITS):
        a = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        a[np.diag_indices(d)] -= Decimal(root) / 2**ROOT_BITS
        starts = np.random.default_rng(1).integers(1, 1000, (d, count))
        a = np.hstack((a, np.array([[Decimal(int(v)) for v in row] for row in starts], object)))
        tiny = Decimal(int(np.trace(matrix))).scaleb(-DIGITS)
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]] = a[[pivot, k]]
            a[k, k] = a[k, k] or tiny
            a[k + 1 :, k:] -= (a[k + 1 :, k] / a[k, k])[:, None] * a[k, k:]
        solved = a[:, d:]
        for k in reversed(range(d)):
            solved[k] = (solved[k] - a[k, k + 1 : d] @ solved[k + 1 :]) / a[k, k] if k < d - 1 else solved[k] / a[k, k]
        solved = solved / np.abs(solved).max(axis=0)
    return np.linalg.qr(solved.astype(np.float64))[0]


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS, vector_col: str = "embedding") -> Whitening | None:
    """Mean, principal components and their shares of the variance; None without usable vectors.

    Every usable vector counts. Directions without any variance can't be whitened and give no
    component, so there may be fewer than asked for.
    """
    spark = vectors.sparkSession
    moments = measure(vectors, vector_col)
    if moments is None:
        return None
    scatter = moments.scatter()
    roots = largest_roots(characteristic_polynomial(spark, scatter), components)
    if not roots:
        return Whitening(moments, np.zeros((len(scatter), 0)), np.zeros(0), np.zeros(0))
    shared = spark.sparkContext.broadcast(scatter)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            solved = [null_vectors(shared.value, int(r.root), r.times).ravel() for r in batch.itertuples()]
            yield pd.DataFrame({"nth": batch["nth"], "vectors": solved})

    rows = spark.createDataFrame([(k, str(root), times) for k, (root, times) in enumerate(roots)], "nth int, root string, times int")
    solved = rows.repartition(min(len(roots), spark.sparkContext.defaultParallelism)).mapInPandas(solve, "nth int, vectors array<double>")
    found = dict(solved.collect())
    axes = np.hstack([np.array(found[k]).reshape(len(scatter), -1) for k in range(len(roots))])
    each = [root for root, times in roots for _ in range(times)]
    trace = int(np.trace(scatter)) << ROOT_BITS
    return Whitening(moments, axes, np.array([r / 2**ROOT_BITS for r in each]), np.array([r / trace for r in each]))


def _centred(x: np.ndarray, moments: Moments) -> np.ndarray:
    """n times each entry less its dimension's sum, exact."""
    if np.abs(x).max() * moments.n < 2**62 and max(abs(s) for s in moments.sums) < 2**62:
        return x.astype(np.int64) * moments.n - moments.sums.astype(np.int64)
    return _whole(x) * moments.n - moments.sums


def _squares(centred: np.ndarray) -> pa.Array:
    """Sum of squares of each row; NULL where it is beyond a long."""
    fits = (centred.astype(np.float64) ** 2).sum(axis=1) < 2**63 * (1 - 1e-9)
    return pa.array(np.where(fits, (centred * centred).sum(axis=1), 0).astype(np.int64), mask=~fits)


def whiten(vectors: DataFrame, fitted: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, deviation, whitened) of every usable vector, `whitened` being an array by component.

    Vectors that are NULL, empty, of another length than the fitted ones or hold a NULL or
    non-finite entry are left out. `deviation` is the squared distance from the mean on the
    grid, times n * n; NULL where it exceeds a long. Repeated rows stay; an empty table gives none.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)
    length = len(fitted.axes)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments, axes, roots, _ = shared.value
        scaled = axes / np.sqrt(roots)
        for batch in batches:
            for rows, x in _on_grid(batch["vector"]):
                centred = _centred(x, moments)
                whitened = centred.astype(np.float64) @ scaled
                begins = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(rows)), _squares(centred), pa.ListArray.from_arrays(begins, whitened.ravel())],
                    ["id", "deviation", "whitened"],
                )

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = rows.where(is_usable(F.col("vector")) & (F.size("vector") == length))
    id_type = rows.schema["id"].dataType.simpleString()
    return usable.mapInArrow(project, f"id {id_type}, deviation long, whitened array<double>").withColumnRenamed("id", id_col)


def identity_error(whitened: DataFrame) -> float:
    """The largest entry, sign aside, of the whitened vectors' covariance less the identity."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            w = batch["whitened"].flatten().to_numpy().reshape(batch.num_rows, -1)
            ones = np.hstack((np.ones((len(w), 1)), w))
            total += ones.T @ ones
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"sums": pa.array([total.ravel()], pa.list_(pa.float64()))})

    parts = whitened.select("whitened").mapInArrow(add_up, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
    sums = parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy()
    if len(sums) < 2:
        return 0.0
    sums = sums.reshape(math.isqrt(len(sums)), -1) / sums[0]
    return float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(len(sums) - 1)).max())


def whitened_components(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component, with what the component explains and how exact it is."""
    fitted = fit_whitening(vectors, components, vector_col)
    if fitted is None:
        none = vectors.where("false")
        nothing = F.lit(None)
        return none.select(
            id_col, nothing.cast("int").alias("component"), nothing.cast("long").alias("n"), nothing.cast("long").alias("deviation"),
            *[nothing.cast("double").alias(c) for c in ("whitened", "explained", "identity_error")],
        )
    whitened = whiten(vectors, fitted, id_col, vector_col)
    error = identity_error(whitened)
    shares = F.array(*[F.lit(float(v)) for v in fitted.explained]).cast("array<double>")
    return whitened.select(id_col, "deviation", F.posexplode("whitened").alias("at", "value")).select(
        id_col,
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.moments.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.element_at(shares, F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def corpus_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Whiten the whole `embeddings` table along its 32 strongest components."""
    return whitened_components(read_table(spark, root, "embeddings"))
