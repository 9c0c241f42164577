"""Whitening of embeddings through the exact characteristic polynomial.

Entries become integers, so the scatter matrix of all vectors is one of whole
numbers, summed without any rounding.  Its characteristic polynomial is worked
out modulo many primes (each a reduction to Hessenberg form, dealt out as Spark
tasks) and put together by the Chinese remainder theorem.  All its roots are
real, so the sign changes of the shifted polynomial count the roots above any
point, repeated ones included; this isolates the largest eigenvalues, which are
then narrowed down far beyond the digits of a double.  With such an eigenvalue,
one step of inverse iteration gives its eigenvectors as a null space.

Only matrices of dimensions x dimensions reach the driver.  The work on them
grows with the fourth power of the dimensions, whatever the number of vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.rows import ship_package
from termweave.sources.tables import read_table

COMPONENTS = 32
# An entry c counts as the whole number floor(SCALE * c).  Adding a constant to all
# of them would change neither their deviations nor their covariance.
SCALE = 64
# Larger entries count as not finite: below this, sums of products fit 38 digits
# for up to 2 ** 42 vectors.
LARGEST = 2.0**36
# Eigenvalues are found to this many binary places; closer ones count as equal.
PLACES = 128


class Component(NamedTuple):
    """An eigenvalue of n ** 2 times the covariance, and its unit eigenvector."""

    value: float
    vector: list[float]


def _modular_polynomial(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo the prime p < 2 ** 31, constant term first."""
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for k in range(1, n - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        r = k + int(below[0])
        h[[k, r]] = h[[r, k]]
        h[:, [k, r]] = h[:, [r, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(1)) % p
    # The polynomial of each leading block follows from those of the smaller ones.
    found = np.zeros((n + 1, n + 1), np.int64)
    found[0, 0] = 1
    for k in range(n):
        weights, product = np.empty(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(h[i, k]) * product % p
            product = product * int(h[i, i - 1]) % p if i else 0
        found[k + 1, 1:] = found[k, :-1]
        found[k + 1] = (found[k + 1] - (weights[:, None] * found[: k + 1] % p).sum(0)) % p
    return found[n].tolist()


def _primes_below(limit: int) -> Iterator[int]:
    for number in range(limit - 1, 2, -1):
        # These four bases decide primality for all numbers below 2 ** 31.
        odd, twos = number - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        if number % 2 and all(_passes(number, base, odd, twos) for base in (2, 3, 5, 7)):
            yield number


def _passes(number: int, base: int, odd: int, twos: int) -> bool:
    x = pow(base, odd, number)
    if x in (0, 1, number - 1):
        return True
    for _ in range(twos - 1):
        x = x * x % number
        if x == number - 1:
            return True
    return False


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(x - matrix), constant term first, for a symmetric
    matrix of Python integers without negative eigenvalues."""
    ship_package(spark)
    n, mean = len(matrix), -(-sum(matrix.diagonal().tolist()) // len(matrix))
    # A coefficient is largest if all eigenvalues are equal; it may also be negative.
    bound = 2 * max(math.comb(n, k) * mean**k for k in range(n + 1)) + 1
    primes, modulus = [], 1
    for p in _primes_below(1 << 31):
        if modulus > bound:
            break
        primes.append(p)
        modulus *= p

    def residues(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_modular_polynomial(matrix, primes[i]) for i in batch["id"]]
            yield pd.DataFrame({"id": batch["id"], "residues": found})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.range(len(primes), numPartitions=tasks).mapInPandas(residues, "id long, residues array<long>").collect()
    coefficients = [0] * (n + 1)
    for row in rows:
        others = modulus // primes[row["id"]]
        unit = others * pow(others, -1, primes[row["id"]])
        coefficients = [c + unit * r for c, r in zip(coefficients, row["residues"])]
    halved = (c % modulus for c in coefficients)
    return [c - modulus if 2 * c > modulus else c for c in halved]


def _roots_above(polynomial: list[int], point: int) -> int:
    """How many roots exceed ``point``, for a polynomial with real roots only."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += point * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], point: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * point + c
    return value


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[int, int]]:
    """The largest positive roots in units of 2 ** -PLACES, with how often each
    occurs: enough of them for ``wanted`` roots, or all.

    The polynomial has real roots only, none of them negative."""
    while polynomial[0] == 0 and len(polynomial) > 1:
        polynomial = polynomial[1:]
    degree = len(polynomial) - 1
    scaled = [c << PLACES * (degree - i) for i, c in enumerate(polynomial)]
    top = 1 << (abs(scaled[-2]).bit_length() + 1) if degree else 1
    todo, found = [(0, top, degree, 0)], []
    while todo and sum(times for _, times in found) < wanted:
        low, high, above_low, above_high = todo.pop()
        inside = above_low - above_high
        if inside == 0:
            continue
        if inside == 1:
            # A single root changes the sign, which costs less than counting.
            sign = (-1) ** above_high
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if sign * _value(scaled, middle) >= 0 else (middle, high)
        if high - low <= 1:
            found.append((high, inside))
            continue
        middle = (low + high) // 2
        above = _roots_above(scaled, middle)
        todo += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_vectors(matrix: np.ndarray, value: int, times: int) -> list[list[float]]:
    """``times`` orthonormal eigenvectors of an integer matrix for an eigenvalue
    given in units of 2 ** -PLACES.

    Elimination with full pivoting leaves that many vanishing pivots.  Solving
    with a one in place of each of them is a step of inverse iteration, whose
    error the eigenvalue's many digits make negligible."""
    n = len(matrix)
    a = matrix * (1 << PLACES)
    a[np.diag_indices(n)] -= value
    a, columns = a * (1 << PLACES), np.arange(n)
    rank = n - times
    for k in range(rank):
        r, c = divmod(int(np.abs(a[k:, k:]).argmax()), n - k)
        a[[k, k + r]] = a[[k + r, k]]
        a[:, [k, k + c]] = a[:, [k + c, k]]
        columns[[k, k + c]] = columns[[k + c, k]]
        factors = a[k + 1 :, k] * (1 << 2 * PLACES) // a[k, k]
        a[k + 1 :, k + 1 :] -= np.outer(factors, a[k, k + 1 :]) >> 2 * PLACES
    found: list[np.ndarray] = []
    for free in range(rank, n):
        x = np.zeros(n, object)
        x[free] = 1 << 2 * PLACES
        for k in range(rank - 1, -1, -1):
            x[k] = -(a[k, k + 1 :] * x[k + 1 :]).sum() // a[k, k]
        for other in found:
            x = x - (other * ((x * other).sum() >> 2 * PLACES) >> 2 * PLACES)
        found.append(x * (1 << 2 * PLACES) // math.isqrt(int((x * x).sum())))
    unit = float(1 << 2 * PLACES)
    ordered = np.empty((times, n))
    ordered[:, columns] = [[float(entry) / unit for entry in x] for x in found]
    return ordered.tolist()


def principal_components(spark: SparkSession, scatter: np.ndarray, wanted: int) -> list[Component]:
    """The components of an integer scatter matrix with the largest eigenvalues
    above zero, in falling order, at most ``wanted``."""
    roots = largest_roots(characteristic_polynomial(spark, scatter), wanted)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "vectors": [null_vectors(scatter, *roots[i]) for i in batch["id"]]})

    tasks = max(1, min(len(roots), spark.sparkContext.defaultParallelism))
    rows = spark.range(len(roots), numPartitions=tasks).mapInPandas(vectors, "id long, vectors array<array<double>>").collect()
    found = {row["id"]: row["vectors"] for row in rows}
    parts = [Component(value / (1 << PLACES), v) for i, (value, _) in enumerate(roots) for v in found[i]]
    return parts[:wanted]


def _whole_numbers(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """The batch's vectors as rows of whole numbers."""
    entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return np.floor(SCALE * entries).astype(np.int64).reshape(-1, dimensions)


def _exact_products(rows: np.ndarray) -> np.ndarray:
    """rows.T @ rows as Python integers."""
    if len(rows) * int(np.abs(rows).max(initial=0)) ** 2 < 1 << 53:
        rows = rows.astype(np.float64)
        return (rows.T @ rows).astype(np.int64).astype(object)
    rows = rows.astype(object)
    return rows.T @ rows


def usable_vectors(vectors: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int]:
    """(vec_id, vector) of the rows with a vector of finite numbers, and its length.

    Where lengths differ, the most common one counts (the longest of these on a
    tie), and rows with another length are left out."""
    clean = vectors.select("vec_id", F.col(vector).cast("array<double>").alias("vector"))
    clean = clean.where(F.forall("vector", lambda c: F.abs(c) < LARGEST) & (F.size("vector") > 0))
    length = clean.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    dimensions = length["length"] if length else 0
    return clean.where(F.size("vector") == dimensions), dimensions


def scatter_sums(rows: DataFrame, dimensions: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sums by dimension and the sums of all products
    of two dimensions, exact, from partial sums of each task."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1), object)
        for batch in batches:
            if batch.num_rows:
                x = _whole_numbers(batch, dimensions)
                total += _exact_products(np.hstack([np.ones((len(x), 1), np.int64), x]))
        places = np.triu_indices(dimensions + 1)
        values = pa.array(map(Decimal, total[places].tolist()), pa.decimal128(38, 0))
        yield pa.RecordBatch.from_pydict({"a": places[0].astype(np.int32), "b": places[1].astype(np.int32), "total": values})

    ship_package(rows.sparkSession)
    parts = rows.select("vector").mapInArrow(sums, "a int, b int, total decimal(38,0)")
    total = np.zeros((dimensions + 1, dimensions + 1), object)
    for row in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect():
        total[row["a"], row["b"]] = total[row["b"], row["a"]] = int(row["total"])
    return total[0, 0], total[0, 1:], total[1:, 1:]


SCHEMA = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of each row of ``vectors`` (vec_id and a vector column):
    (vec_id, component, n, deviation, whitened, explained, identity_error).

    Rows whose vector is null, empty, or holds a null, NaN, infinite or huge
    entry (``LARGEST``) give no rows and don't count.  Components without any
    variance can't be whitened and are left out, so equal vectors give no rows.
    Rows that share a vec_id, or have none, each get their own coordinates.
    ``deviation`` is null where it needs more than 64 bits."""
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    rows, dimensions = usable_vectors(vectors, vector)
    empty = spark.createDataFrame([], f"vec_id {id_type}, {SCHEMA}")
    if not dimensions:
        return empty
    n, sums, products = scatter_sums(rows, dimensions)
    scatter = n * products - np.outer(sums, sums)
    parts = principal_components(spark, scatter, components)
    if not parts:
        return empty
    trace = sum(scatter.diagonal().tolist())
    means = np.array([int(s) / n for s in sums])
    # An eigenvalue of the covariance is that of the scatter matrix over n ** 2.
    directions = np.array([part.vector for part in parts]).T * (n / np.sqrt([part.value for part in parts]))
    explained = np.array([part.value / trace for part in parts])
    k = len(parts)

    def covariance(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            x = (_whole_numbers(batch, dimensions) - means) @ directions
            x = np.hstack([np.ones((len(x), 1)), x])
            total += x.T @ x
        a, b = np.indices(total.shape, np.int32)
        yield pa.RecordBatch.from_pydict({"a": a.ravel(), "b": b.ravel(), "total": total.ravel()})

    measured = np.zeros((k + 1, k + 1))
    found = rows.select("vector").mapInArrow(covariance, "a int, b int, total double")
    for row in found.groupBy("a", "b").agg(F.sum("total").alias("total")).collect():
        measured[row["a"], row["b"]] = row["total"] / n
    error = float(np.abs(measured[1:, 1:] - np.outer(measured[0, 1:], measured[0, 1:]) - np.eye(k)).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            # Each row becomes ``k`` rows, so a batch is taken in pieces.
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                x = _whole_numbers(batch, dimensions)
                far = max(int(np.abs(x).max()) * n, *(abs(s) for s in sums)) * 2
                exact = x if far**2 * dimensions < 1 << 63 else x.astype(object)
                deviation = ((n * exact - sums.astype(exact.dtype)) ** 2).sum(1).tolist()
                deviation = pa.array([d if d < 1 << 63 else None for d in deviation], pa.int64())
                row = np.repeat(np.arange(len(x)), k)
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": batch.column("vec_id").take(pa.array(row)),
                        "component": np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)),
                        "n": np.full(len(row), n, np.int64),
                        "deviation": deviation.take(pa.array(row)),
                        "whitened": ((x - means) @ directions).ravel(),
                        "explained": np.tile(explained, len(x)),
                        "identity_error": np.full(len(row), error),
                    }
                )

    return rows.mapInArrow(coordinates, f"vec_id {id_type}, {SCHEMA}")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened coordinates of every usable embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
