"""Whitening of vectors by shifted CholeskyQR.

The centred rows A are never gathered.  A pass over them sums the Gram matrix
of A after the triangular solves found so far; its Cholesky factor R is the
next solve.  The first factor is shifted, so that it exists however close to
singular A is; the next passes bring the rows to orthogonal columns to double
precision.  The product of the factors is the R of A = QR, and its singular
values and vectors are those of A.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.llm.columns import materialize

PASSES = 3
ROUNDING = np.finfo(float).eps


def whole_vectors(df: DataFrame, key: str, vector: str, scale: int, offset: int) -> DataFrame:
    """key and x = floor(scale * entry) + offset, for rows whose vector has only finite entries."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    bad = F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (df.filter(F.col(vector).isNotNull() & (F.size(vector) > 0)).select(F.col(key).alias("key"), entries.alias("entries"), bad.alias("bad"))
            .filter(~F.col("bad")).select("key", F.transform("entries", lambda c: F.floor(c * scale) + F.lit(offset).cast("long")).alias("x")))


def as_matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def solved(rows: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """rows times the inverse of each upper triangular factor in turn, by substitution."""
    for r in factors:
        out = np.empty_like(rows)
        for j in range(len(r)):
            out[:, j] = (rows[:, j] - out[:, :j] @ r[:j, j]) / r[j, j]
        rows = out
    return rows


def gram(vectors: DataFrame, size: int, rows_of: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all vectors of the outer products of `rows_of` them with themselves, and of the rows (last line).

    Each task sends one matrix; only their sum reaches the driver.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            rows = rows_of(as_matrix(batch.column(0), size))
            total[:-1] += rows.T @ rows
            total[-1] += rows.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "part"])

    cells = vectors.select("x").mapInArrow(partial, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("total")).toPandas()
    out = np.zeros((width + 1) * width)
    out[cells["cell"]] = cells["total"]
    return out.reshape(-1, width)


def root(matrix: np.ndarray) -> np.ndarray:
    """Symmetric square root of a matrix without negative eigenvalues but for rounding."""
    values, vectors = np.linalg.eigh(matrix)
    return (vectors * np.sqrt(np.clip(values, 0, None))) @ vectors.T


def principal_axes(vectors: DataFrame, n: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of the centred rows, falling, and their right singular vectors as lines."""
    size, factors = len(sums), []
    for step in range(PASSES):
        def orthogonal(x: np.ndarray, factors: list = factors) -> np.ndarray:
            return solved((x * n - sums) / n, factors)

        found = gram(vectors, size, orthogonal, size)[:-1]
        if step == PASSES - 1:
            # The identity but for rounding; zero along directions in which the rows do not vary.
            factors = [*factors, root(found)]
        else:
            shift = 11 * (n * size + size * (size + 1)) * ROUNDING * max(np.trace(found), 1e-300)
            factors = [*factors, np.linalg.cholesky(found + shift * np.eye(size)).T]
    r = np.eye(size)
    for factor in factors:
        r = factor @ r
    _, singular, axes = np.linalg.svd(r)
    return singular, axes


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32,
           scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Vectors along their principal components, with variance 1 in each.

    Entries c are first made whole numbers floor(scale * c) + offset; the fit
    is over all rows.  Returns per row and component: key, component (from 1,
    by falling variance), n (rows), deviation (squared distance from the mean
    times n^2, exact; null if it doesn't fit a long), whitened, explained
    (the component's share of the variance) and identity_error (how far the
    covariance of `whitened` is from the identity, one value for all).

    Rows whose vector is null, empty or has null or non-finite entries are
    left out.  Repeated rows and null keys count and return like any other.
    Directions without variance have no component, so equal vectors alone
    give no rows.  Vectors must be of one length.
    """
    kind = df.schema[key].dataType.simpleString()
    schema = (f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
    vectors = materialize(whole_vectors(df, key, vector, scale, offset), "whole-vectors")
    sizes = vectors.agg(F.count(F.lit(1)), F.min(F.size("x")), F.max(F.size("x"))).first()
    n, size = sizes[0], sizes[1]
    if not n:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    if sizes[2] != size:
        raise ValueError(f"vectors have from {size} to {sizes[2]} entries")
    sums = np.array(vectors.agg(F.array(*[F.sum(F.col("x")[i]) for i in range(size)])).first()[0], np.int64)
    singular, axes = principal_axes(vectors, n, sums)
    # A whole-number matrix varies by far more than rounding wherever it varies at all.
    varies = singular > singular[0] * size * np.sqrt(ROUNDING) * 1e-3 if singular[0] > 0 else np.zeros(size, bool)
    width = min(components, int(varies.sum()))
    scaled = (axes[:width] / singular[:width, None] * np.sqrt(n)).T
    explained = singular[:width] ** 2 / (singular ** 2).sum() if width else singular[:0]

    def white(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n @ scaled

    if not width:
        return df.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    total = gram(vectors, size, white, width)
    mean = total[-1] / n
    error = float(np.abs(total[:-1] / n - np.outer(mean, mean) - np.eye(width)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                x = as_matrix(part.column(1), size)
                away = x * n - sums
                if float(np.abs(away).max()) ** 2 * size < 2.0 ** 63:
                    deviation = pa.array((away * away).sum(1))
                else:
                    exact = [sum(int(a) ** 2 for a in row) for row in away]
                    deviation = pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())
                rows = np.repeat(np.arange(len(x)), width)
                yield pa.RecordBatch.from_arrays(
                    [pc.take(part.column(0), pa.array(rows)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))),
                     pa.array(np.full(len(rows), n)), pc.take(deviation, pa.array(rows)), pa.array(white(x).ravel()),
                     pa.array(np.tile(explained, len(x))), pa.array(np.full(len(rows), error))],
                    names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema).withColumnRenamed("key", key)
