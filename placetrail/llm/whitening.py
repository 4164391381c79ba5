"""Whitened embeddings: principal components of unit variance.

Tasks add up the centred scatter of their vectors; only that matrix, whose size
is the square of the dimensions, reaches the driver.  Its pivoted Cholesky
factor is made orthogonal by one-sided Jacobi rotations: the norms of the
rotated columns give the eigenvalues, the normalised columns the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placetrail.llm.vectors import scaled_integers, usable_vectors

SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
# Eigenvalues below this share of the largest are rounding errors of a direction without variance.
LEAST_SHARE = 1e-12


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with ``L @ L.T`` equal to the positive semidefinite matrix, its columns by falling pivot."""
    rest, columns = np.array(matrix, np.float64), []
    least = LEAST_SHARE * 1e-3 * max(rest.diagonal().max(initial=0.0), 0.0)
    while len(columns) < len(rest) and (pivot := rest.diagonal().max()) > least:
        at = rest.diagonal().argmax()
        columns.append(rest[:, at] / np.sqrt(pivot))
        rest -= np.outer(columns[-1], columns[-1])
        rest[at], rest[:, at] = 0.0, 0.0
    return np.array(columns).T.reshape(len(rest), len(columns))


def rotate_columns(factor: np.ndarray, accuracy: float = 1e-15) -> np.ndarray:
    """The factor times rotations that make its columns orthogonal, by falling norm."""
    columns, turned = np.array(factor.T), True
    while turned:
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= accuracy * len(a) * np.sqrt(aa * bb):
                    continue
                turned = True
                half = (bb - aa) / (2 * ab)
                tangent = (1.0 if half >= 0 else -1.0) / (abs(half) + np.hypot(1.0, half))
                cosine = 1 / np.hypot(1.0, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
    return columns[np.argsort(-(columns ** 2).sum(1), kind="stable")].T


def _total(vectors: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part(x)``, an array of ``size`` numbers, over the integer matrices x of all batches."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(scaled_integers(b.column("embedding"), SCALE) + SHIFT) for b in batches if b.num_rows), np.zeros(size, kind))
        yield pa.RecordBatch.from_pydict({"place": np.arange(size), "total": total})

    rows = vectors.select("embedding").mapInArrow(add_up, f"place bigint, total {'bigint' if kind == 'i8' else 'double'}")
    out = np.zeros(size, kind)
    for place, total in rows.groupBy("place").agg(F.sum("total")).collect():
        out[place] = total
    return out


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Sum of ``(n * x - sums) ** 2`` for every row, exactly; None where it exceeds a 64-bit integer."""
    away = n * x - sums
    if float(np.abs(away).max()) ** 2 * x.shape[1] < 2.0 ** 62:
        return (away ** 2).sum(1).tolist()
    return [total if total < 1 << 63 else None for total in (away.astype(object) ** 2).sum(1)]


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Per usable vector and component: the whitened value and figures of the fit.

    Components count as ``x = floor(1024 * c) + 100000``.  n: vectors in the fit,
    which are all usable ones, repeated rows included; deviation: exact sum of
    ``(n * x - sum of x) ** 2``, NULL beyond 64 bits; whitened: the centred vector
    along the component, divided by its standard deviation; explained: the
    component's share of the variance; identity_error: the largest difference
    between the covariance of all whitened values and the identity matrix.
    Directions without variance are no components.  Rows whose vector is
    NULL, holds a NULL or non-finite number, or differs in length from that of
    the least vec_id are left out.
    """
    vectors = usable_vectors(embeddings, "vec_id")
    some = vectors.select(F.size("embedding")).first()
    size = some[0] if some else 0
    *sums, n = _total(vectors, size + 1, lambda x: np.append(x.sum(0), len(x)), "i8").tolist()
    mean = np.array(sums, np.float64) / max(n, 1)
    scatter = _total(vectors, size * size, lambda x: ((x - mean).T @ (x - mean)).ravel(), "f8").reshape(size, size)
    columns = rotate_columns(pivoted_cholesky(scatter / max(n, 1)))
    variances = (columns ** 2).sum(0)
    count = min(components, int((variances > LEAST_SHARE * variances.max(initial=0.0)).sum()))
    projection, explained = (columns / variances)[:, :count], variances[:count] / max(np.trace(scatter) / max(n, 1), 1e-300)
    covariance = _total(vectors, count * count, lambda x: (((x - mean) @ projection).T @ ((x - mean) @ projection)).ravel(), "f8")
    error = float(np.abs(covariance.reshape(count, count) / max(n, 1) - np.eye(count)).max(initial=0.0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and count:
                x = scaled_integers(batch.column("embedding"), SCALE) + SHIFT
                rows = np.repeat(np.arange(len(x)), count)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                     pa.array(_deviations(x, n, np.array(sums)), pa.int64()).take(pa.array(rows)), pa.array(((x - mean) @ projection).ravel()),
                     pa.array(np.tile(explained, len(x)))], ["vec_id", "component", "deviation", "whitened", "explained"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"vec_id {kind}, component int, deviation bigint, whitened double, explained double").select(
        "vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
