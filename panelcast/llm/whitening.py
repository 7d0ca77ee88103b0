"""Whiten embeddings: project them on their leading principal components, each scaled to variance 1.

Sums and centred products come from all vectors, one small matrix a task. The
covariance, as large as the square of a vector's length, is decomposed where
the query is built: Householder reflections make it tridiagonal, counting sign
changes brackets the leading eigenvalues, and inverse iteration finds their
vectors, kept at right angles where eigenvalues lie close together. The few
components travel with the task that projects every row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

COMPONENTS = 8
SCALE = 1024
SHIFT = 100_000
LARGEST = 2.0**40  # scaled entries beyond this count as this
CLUSTER = 1e-3
NO_VARIANCE = 1e-12


def whole_numbers(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of this length, and their entries as whole numbers (`SCALE` steps a unit, shifted)."""
    places = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), length), False).to_numpy(zero_copy_only=False))
    values = pc.list_flatten(column.take(pa.array(places))).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    finite = np.isfinite(values).all(1)
    return places[finite], np.floor(np.clip(values[finite] * SCALE, -LARGEST, LARGEST)).astype(np.int64) + SHIFT


def _summed(rows: DataFrame, column: str, length: int, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all vectors of the array that `part` makes of a batch of them."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64 if kind == "bigint" else float)
        for batch in batches:
            total += part(whole_numbers(batch.column(0), length)[1]).ravel()
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["place", "value"])

    found = rows.select(column).mapInArrow(sums, f"place bigint, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    whole = np.zeros(size, np.int64 if kind == "bigint" else float)
    whole[found["place"].to_numpy(int)] = found["value"]
    return whole


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`turned`, `diagonal` and `beside` with matrix = turned @ T @ turned.T, by Householder reflections."""
    a, turned = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        norm = np.linalg.norm(v)
        if norm > 0:
            v /= norm
            a[k + 1 :, :] -= 2 * np.outer(v, v @ a[k + 1 :, :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
            turned[:, k + 1 :] -= 2 * np.outer(turned[:, k + 1 :] @ v, v)
    return turned, a.diagonal().copy(), a.diagonal(-1).copy()


def eigenvalues_below(x: float, diagonal: np.ndarray, beside: np.ndarray, tiny: float) -> int:
    """How many eigenvalues of the tridiagonal matrix are less than x: the negative pivots of T - x."""
    count, pivot = 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *(beside**2).tolist()]):
        pivot = d - x - b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot < 0
    return count


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Of each vector, the largest entry is positive. Directions without variance are left out.
    """
    turned, diagonal, beside = tridiagonal(matrix)
    n, reach = len(diagonal), np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = float((diagonal - reach).min()), float((diagonal + reach).max())
    scale = max(abs(low), abs(high), 1e-300)
    values, vectors, whole = [], [], np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    start = np.random.default_rng(11)
    for k in range(1, min(count, n) + 1):
        a, b = low, values[-1] if values else high * (1 + 1e-12) + 1e-300
        while a < (middle := (a + b) / 2) < b:
            a, b = (middle, b) if eigenvalues_below(middle, diagonal, beside, scale * 1e-150) <= n - k else (a, middle)
        if b <= NO_VARIANCE * scale:
            break
        near = [v for value, v in zip(values, vectors) if value - b <= CLUSTER * scale]
        vector = start.normal(size=n)
        for _ in range(6):
            vector = np.linalg.solve(whole - (b + 4e-16 * scale * len(near) + 2e-16 * scale) * np.eye(n), vector)
            for _ in range(2):
                for v in near:
                    vector = vector - (v @ vector) * v
            vector /= np.linalg.norm(vector)
        values.append(b)
        vectors.append(vector)
    found = (turned @ np.array(vectors).reshape(-1, n).T).T
    signs = np.sign(found[np.arange(len(found)), np.abs(found).argmax(1)]) if len(found) else np.ones(0)
    return np.array(values), found * signs[:, None]


@dataclass(frozen=True)
class Whitening:
    """How to whiten a vector: subtract `sums` / `n`, then apply `projection`, one row for each component."""

    n: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.projection.T


def fit_whitening(rows: DataFrame, column: str = "embedding", count: int = COMPONENTS) -> Whitening | None:
    """Fit to all usable vectors of the most frequent length (of equally frequent ones, the longest); None if there are none."""
    usable = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(c.cast("double")))
    lengths = rows.where(usable & (F.size(column) > 0)).groupBy(F.size(column).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if most is None:
        return None
    length, n = most["length"], most["count"]
    sums = _summed(rows, column, length, lambda x: x.sum(0), length, "bigint")

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - sums / n
        return centred.T @ centred

    covariance = _summed(rows, column, length, products, length * length, "double").reshape(length, length) / n
    covariance = (covariance + covariance.T) / 2
    values, vectors = leading_components(covariance, count)
    return Whitening(n, sums, vectors / np.sqrt(values)[:, None], values / max(np.trace(covariance), 1e-300))


def identity_error(rows: DataFrame, fitted: Whitening, column: str = "embedding") -> float:
    """Largest difference between the whitened vectors' covariance, measured over all of them, and the identity."""
    length, k = len(fitted.sums), len(fitted.projection)
    if not k:
        return 0.0
    mean = _summed(rows, column, length, lambda x: fitted.apply(x).sum(0), k, "double") / fitted.n

    def products(x: np.ndarray) -> np.ndarray:
        centred = fitted.apply(x) - mean
        return centred.T @ centred

    found = _summed(rows, column, length, products, k * k, "double").reshape(k, k) / fitted.n
    return float(np.abs(found - np.eye(k)).max())


def deviations(x: np.ndarray, fitted: Whitening) -> list[int | None]:
    """Sum of (n x - sums)^2 of each vector, exact; None where 64 bits can't hold it."""
    spread = np.abs(x - fitted.sums / fitted.n).max(initial=0) * fitted.n + 1
    if spread**2 * x.shape[1] < 2.0**62:
        return ((fitted.n * x - fitted.sums) ** 2).sum(1).tolist()
    sums = fitted.sums.tolist()
    exact = (sum((fitted.n * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist())
    return [d if d < 2**63 else None for d in exact]


def whiten(rows: DataFrame, column: str = "embedding", count: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component: `vec_id`, `component`, `n`, `deviation`, `whitened`, `explained`, `identity_error`.

    Vectors that are null, empty or hold a null or non-finite entry are left
    out, and so are those of another length than most. There are fewer than
    `count` components if the vectors vary in fewer directions, and none if
    all are equal. Repeated rows count and are returned each for itself; other
    columns are ignored; an empty table gives no rows.
    """
    schema = StructType([rows.schema["vec_id"], StructField("component", IntegerType()), StructField("n", LongType()), StructField("deviation", LongType()), *[StructField(c, DoubleType()) for c in ("whitened", "explained", "identity_error")]])
    fitted = fit_whitening(rows, column, count)
    if fitted is None:
        return rows.sparkSession.createDataFrame([], schema)
    error = identity_error(rows, fitted, column)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow, k = to_arrow_schema(schema), len(fitted.projection)
        for batch in batches:
            places, x = whole_numbers(batch.column(1), len(fitted.sums))
            each = np.repeat(np.arange(len(x)), k)
            columns = [
                batch.column(0).take(pa.array(places[each])),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(each), fitted.n)),
                pa.array(deviations(x, fitted), pa.int64()).take(pa.array(each)),
                pa.array(fitted.apply(x).ravel()),
                pa.array(np.tile(fitted.explained, len(x))),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return rows.select("vec_id", column).mapInArrow(projected, schema)
