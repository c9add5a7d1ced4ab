"""Whitened embeddings from an exactly known spectrum.

Components are rounded to whole numbers, so tasks can add up the scatter matrix
without any rounding, in whatever order they run. Its characteristic polynomial
is exact as well: every task reduces the matrix to Hessenberg form modulo a prime of
its own, and the remainders give the whole coefficients. The polynomial's roots, the
variances, are closed in by counting sign changes, and each component is the null
vector of the matrix less its root. Equal inputs give equal results on any cluster.

Only the matrix and the polynomial reach the session; their size depends on the length
of the vectors, not on how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import gcd, isqrt, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockaudit.session import stored

#: Steps per unit that components are rounded down to.
STEPS = 1024
#: Rounded components are kept within this range, beyond which doubles skip whole numbers.
LARGEST = 2 ** 52
#: Digits of numbers whose products a double sums exactly, over so many rows.
_DIGIT, _TOGETHER = 20, 4096
#: Bits to which roots and null vectors are known.
_BITS = 160


def _rounded(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.clip(np.floor(STEPS * values), -LARGEST, LARGEST).astype(np.int64)


def _exact_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as Python integers, by matrix products of its digits."""
    sign, rest, digits = np.sign(x), np.abs(x), []
    while rest.any() or not digits:
        digits.append((sign * (rest & ((1 << _DIGIT) - 1))).astype(np.float64))
        rest = rest >> _DIGIT
    total = np.zeros((x.shape[1],) * 2, object)
    for i, a in enumerate(digits):
        for j, b in enumerate(digits):
            total += (a.T @ b).astype(np.int64).astype(object) << (_DIGIT * (i + j))
    return total


@dataclass(frozen=True)
class Scatter:
    """Number of vectors, sums of their components, and n x the sum of products
    less the product of the sums, which is n squared times the covariance."""

    n: int
    sums: list[int]
    matrix: np.ndarray


def exact_scatter(vectors: DataFrame, length: int) -> Scatter:
    """The scatter of all ``vectors`` (``vector``), which have ``length`` components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1,) * 2, object)
        for batch in batches:
            for start in range(0, batch.num_rows, _TOGETHER):
                x = _rounded(batch.column(0).slice(start, _TOGETHER))
                total += _exact_products(np.hstack([x, np.ones((len(x), 1), np.int64)]))
        i, j = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_arrays([
            pa.array(i, pa.int32()), pa.array(j, pa.int32()),
            pa.array([Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], names=["i", "j", "total"])

    rows = (vectors.select("vector").mapInArrow(run, "i int, j int, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    products = np.zeros((length + 1,) * 2, object)
    for i, j, total in rows:
        products[i, j] = products[j, i] = int(total)
    n, sums = products[-1, -1], products[:-1, -1]
    return Scatter(n, list(sums), n * products[:-1, :-1] - np.outer(sums, sums))


def _primes(count: int) -> list[int]:
    """The largest ``count`` primes below 2 ** 31. The three bases settle such numbers."""
    def is_prime(p: int) -> bool:
        odd, twos = p - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        for base in (2, 7, 61):
            power = pow(base, odd, p)
            if power != 1 and all(pow(power, 1 << k, p) != p - 1 for k in range(twos)):
                return False
        return True

    found, p = [], 2 ** 31 - 1
    while len(found) < count:
        if is_prime(p):
            found.append(p)
        p -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """The characteristic polynomial of a matrix modulo ``p``, constant term first."""
    h, size = (matrix % p).astype(np.int64), len(matrix)
    for k in range(size - 2):
        nonzero = np.flatnonzero(h[k + 1:, k])
        if not len(nonzero):
            continue
        pivot = k + 1 + nonzero[0]
        if pivot != k + 1:
            h[[k + 1, pivot]] = h[[pivot, k + 1]]
            h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, p) % p
        h[k + 2:] = (h[k + 2:] - factor[:, None] * h[k + 1] % p) % p
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factor % p).sum(axis=1)) % p
    # Polynomials of the leading blocks, each from all smaller ones.
    blocks = np.zeros((size + 1, size + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(size):
        blocks[k + 1, 1:] = blocks[k, :-1]
        weight, below = np.empty(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weight[i] = int(h[i, k]) * below % p
            below = below * int(h[i, i - 1]) % p
        blocks[k + 1] = (blocks[k + 1] - (weight[:, None] * blocks[:k + 1] % p).sum(axis=0)) % p
    return blocks[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact characteristic polynomial of an integer matrix without negative
    eigenvalues, constant term first. Tasks work out its remainders prime by prime."""
    size, trace = len(matrix), int(np.trace(matrix))
    # The means of products of k eigenvalues are at most the k-th power of the plain mean.
    bits = size * log2(trace / size + 2) + 2
    primes = _primes(int(bits / 30.9) + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = [primes[i] for i in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(chosen, pa.int64()), pa.array(
                [polynomial_modulo(matrix, p) for p in chosen], pa.list_(pa.int64()))], names=["p", "rest"])

    whole, modulus = np.zeros(size + 1, object), 1
    for p, rest in spark.range(len(primes)).mapInArrow(run, "p long, rest array<long>").collect():
        step = (np.array(rest, object) - whole) * pow(modulus, -1, p) % p
        whole, modulus = whole + step * modulus, modulus * p
    return [int(c) - modulus if 2 * c > modulus else int(c) for c in whole]


def _roots_above(polynomial: list[int], a: int) -> int:
    """Number of roots beyond ``a``. As all roots are real, it is the number of
    sign changes in the coefficients of the polynomial moved by ``a``."""
    c = list(polynomial)
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += a * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(x != y for x, y in zip(signs, signs[1:]))


def _value(polynomial: list[int], a: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * a + c
    return value


def largest_roots(polynomial: list[int], count: int, bound: int) -> list[int]:
    """The ``count`` largest roots, rounded up, of a polynomial whose roots are
    real and lie from 0 to ``bound``. Repeated roots are repeated.

    An interval is halved by counting roots until it holds a single one, and then by
    the sign of the polynomial.
    """
    roots = []
    for k in range(1, count + 1):
        low, high, above_low, above_high = -1, bound, len(polynomial) - 1, 0
        while high - low > 1 and not (above_low == k and above_high == k - 1):
            middle = (low + high) // 2
            above = _roots_above(polynomial, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        # Beyond the k-th root the sign is that of k - 1 larger roots.
        while high - low > 1:
            middle = (low + high) // 2
            if _value(polynomial, middle) * (-1) ** (k - 1) >= 0:
                high = middle
            else:
                low = middle
        roots.append(high)
    return roots


def null_vector(matrix: np.ndarray, root: int, known: list[np.ndarray]) -> np.ndarray:
    """The unit vector that ``matrix`` less ``root`` sends nearly to zero and that is
    orthogonal to the ``known`` ones, in steps of 2 ** -_BITS, by inverse iteration."""
    size = len(matrix)
    a, order, factors = matrix - root * np.eye(size, dtype=int).astype(object), np.arange(size), []
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        for f in factors:
            f[[k, pivot]] = f[[pivot, k]]
        a[k, k] = a[k, k] or 1
        f = np.zeros(size, object)
        f[k + 1:] = (a[k + 1:, k] << _BITS) // a[k, k]
        a[k + 1:, k:] -= f[k + 1:, None] * a[k, k:] >> _BITS
        factors.append(f)
    v = np.array([((7 * i + 3 * len(known)) % 11 + 1) << _BITS for i in range(size)], object)
    for _ in range(3):
        v = v[order]
        for k in range(size):
            v[k + 1:] -= factors[k][k + 1:] * v[k] >> _BITS
        for k in range(size - 1, -1, -1):
            v[k] = ((v[k] - ((a[k, k + 1:] * v[k + 1:]).sum() >> _BITS)) << _BITS) // a[k, k]
        for u in known * 2:
            v = v - ((u * v).sum() * u >> 2 * _BITS)
        v = (v << _BITS) // isqrt(int((v * v).sum()))
    return v


@dataclass(frozen=True)
class Spectrum:
    """Components as columns, their variances, and their shares of the whole variance."""

    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def spectrum(spark: SparkSession, scatter: Scatter, count: int) -> Spectrum:
    """The ``count`` components of largest variance; those without any are left out."""
    matrix, size = scatter.matrix, len(scatter.matrix)
    common = gcd(*map(int, matrix.ravel())) if size else 0
    if not common:
        return Spectrum(np.zeros((size, 0)), np.zeros(0), np.zeros(0))
    matrix = matrix // common
    polynomial = characteristic_polynomial(spark, matrix)
    # Finer steps, so that whole numbers hold the roots to _BITS bits.
    fine = max(0, _BITS - int(np.trace(matrix)).bit_length())
    trace = int(np.trace(matrix)) << fine
    rank = size - next(i for i, c in enumerate(polynomial) if c)
    roots = largest_roots([c << fine * (size - i) for i, c in enumerate(polynomial)], min(count, rank), trace + 1)
    vectors: list[np.ndarray] = []
    for root in roots:
        vectors.append(null_vector(matrix << fine, root, vectors))
    components = np.array([[int(x) / (1 << _BITS) for x in v] for v in vectors], np.float64).reshape(-1, size).T
    share = np.array([r / trace for r in roots])
    return Spectrum(components, np.array([r * common / (scatter.n ** 2 << fine) for r in roots]), share)


def _projected(vectors: DataFrame, scatter: Scatter, found: Spectrum) -> DataFrame:
    """``vec_id``, ``deviation`` from the mean and ``whitened`` components."""
    n, size = scatter.n, len(scatter.sums)
    whole = np.array([s // n for s in scatter.sums], np.int64)
    part = np.array([s % n for s in scatter.sums], np.int64)
    scaled, squares = found.components / np.sqrt(found.variances), sum(int(r) ** 2 for r in part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _rounded(batch.column(1)) - whole
            exact = x if int(np.abs(x).max()) * max(n, int(np.abs(x).max())) * size < 2 ** 62 else x.astype(object)
            deviation = [n * n * int(a) - 2 * n * int(b) + squares
                         for a, b in zip((exact * exact).sum(axis=1), (exact * part).sum(axis=1))]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([Decimal(v) if v < 10 ** 38 else None for v in deviation], pa.decimal128(38, 0)),
                pa.array(list((x - part / n) @ scaled), pa.list_(pa.float64()))], names=["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "vector").mapInArrow(
        run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def whiten(vectors: DataFrame, count: int = 8) -> DataFrame:
    """One row per usable row of ``vectors`` (``vec_id``, ``embedding``) and component:
    ``vec_id``, ``component`` from 1 by falling variance, ``n``, ``deviation``,
    ``whitened``, ``explained`` and ``identity_error``.

    Components c become x = floor(1024 c) + 100000; as everything here is centred,
    the constant drops out. ``deviation`` is the sum over
    dimensions of (n x - sum of x) squared, exact, and null beyond 38 digits.
    ``identity_error`` says how far the covariance of the whitened rows is from
    the identity. Vectors that are null, empty or hold a null or non-finite number
    take no part, nor do those of another length than most. Repeated rows count each
    time. Components without variance are left out, so equal vectors, a single one
    and an empty table give no rows.
    """
    spark = vectors.sparkSession
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = usable.filter(sound & (F.size("vector") > 0))
    lengths = usable.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    common = lengths.orderBy(F.col("n").desc(), "length").first()
    length = common["length"] if common else 0
    usable = usable.filter(F.size("vector") == length)
    scatter = exact_scatter(usable, length)
    found = spectrum(spark, scatter, count)
    kept = len(found.variances)
    if not kept:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), "
                                         "whitened double, explained double, identity_error double")
    rows = stored(_projected(usable, scatter, found), "whitened")
    pairs = [(i, j) for i in range(kept) for j in range(i, kept)]
    covariance = rows.agg(*(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))
    each = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(scatter.n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(F.array(*map(F.lit, found.explained.tolist())), F.col("place")).alias("explained"),
                       F.lit(error).alias("identity_error"))
