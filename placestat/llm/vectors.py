"""Near-duplicate embeddings: every pair with a cosine at or above a threshold.

Vectors are compared tile by tile in the order of their principal components.
The leading components are multiplied first; what the rest can still add is
at most the product of the two vectors' remaining norms, so pairs that cannot
reach the threshold are dropped before the full product is known.  Equal
vectors are compared once and weighted by their number.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestat.llm.columns import materialize
from placestat.llm.simhash import Forest
from placestat.operators.graph import connected_components

STAGES = (1 / 4, 1 / 2, 1)  # shares of the components after which pairs are tested
ROWS = 256  # rows of a tile multiplied at once


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows in double precision, shorter ones padded with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def principal_axes(sample: np.ndarray) -> np.ndarray:
    """Orthonormal axes, those of the largest variance first."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    return np.linalg.eigh(unit.T @ unit)[1][:, ::-1]


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float):
    """Yield (rows of a, rows of b) of pairs whose cosine reaches the threshold."""
    width = a.shape[1]
    norms = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    x, y = a / norms[0][:, None] @ axes, b / norms[1][:, None] @ axes
    cuts = [0, *(max(1, round(width * s)) for s in STAGES)]
    rest = [(np.sqrt(np.maximum(0, (x[:, c:] ** 2).sum(1))), np.sqrt(np.maximum(0, (y[:, c:] ** 2).sum(1)))) for c in cuts[1:]]
    slack = threshold - 1e-9
    for start in range(0, len(a), ROWS):
        rows = slice(start, start + ROWS)
        first = x[rows, :cuts[1]] @ y[:, :cuts[1]].T
        i, j = np.nonzero(first + rest[0][0][rows, None] * rest[0][1] >= slack)
        so_far = first[i, j]
        i += start
        for low, high, (left, right) in zip(cuts[1:], cuts[2:], rest[1:]):
            if len(i) * 16 > ROWS * len(b):  # many are left: one product of all is quicker
                so_far = so_far + (x[rows, low:high] @ y[:, low:high].T)[i - start, j]
            else:
                so_far = so_far + np.einsum("ij,ij->i", x[i, low:high], y[j, low:high])
            open_ = so_far + left[i] * right[j] >= slack
            i, j, so_far = i[open_], j[open_], so_far[open_]
        close = np.flatnonzero(so_far < threshold + 1e-9)  # decided on the vectors as given
        exact = np.einsum("ij,ij->i", a[i[close]], b[j[close]]) / (norms[0][i[close]] * norms[1][j[close]])
        keep = np.ones(len(i), bool)
        keep[close] = exact >= threshold
        yield i[keep], j[keep]


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95,
                 part: int = 2048, sample: int = 4096) -> DataFrame:
    """(key, n_links, component) of every row.

    n_links counts the other vectors with a cosine of at least `threshold`,
    component is the smallest key reachable over such links.  Vectors that
    are null, empty or zero or hold null or non-finite components link with
    nothing; nor do vectors of different lengths.  The axes are fitted on
    `sample` vectors, which affects speed alone.
    """
    value = F.col(vector)
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    sound = value.isNotNull() & ~F.exists(value, odd) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(key).alias("id"), value.alias("vector"), F.coalesce(sound, F.lit(False)).alias("sound"))
    classes = materialize(rows.filter("sound").groupBy("vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "vector-classes")
    n, width = classes.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    if not n:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    drawn = classes.orderBy(F.xxhash64("id")).limit(sample).select("vector").toArrow()
    axes = principal_axes(matrix(drawn["vector"], width))
    parts = -(-n // part)
    own = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts)).cast("int")
    dealt = classes.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        "id", "copies", "vector", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    kind = classes.schema["id"].dataType.simpleString()

    def compare(tile: pa.Table) -> pa.Table:
        ids, copies = tile["id"], tile["copies"].to_numpy()
        points, own = matrix(tile["vector"], width), tile["own"].to_numpy()
        sizes = np.diff(tile["vector"].combine_chunks().offsets.to_numpy())
        low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
        left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
        links, forest = np.zeros(len(points), np.int64), Forest(len(points))
        for i, j in similar_pairs(points[left], points[right], axes, threshold):
            i, j = left[i], right[j]
            true = (sizes[i] == sizes[j]) & ((low != high) | (i < j))
            i, j = i[true], j[true]
            links += np.bincount(i, copies[j], len(points)).astype(np.int64) + np.bincount(j, copies[i], len(points)).astype(np.int64)
            _, once = np.unique(j, return_index=True)
            forest.join(i[once], j[once])  # most of a dense group is connected by one link each
            forest.join(i, j)
        pairs = np.array(forest.links, np.int64).reshape(-1, 2)
        some = np.flatnonzero(links)
        none = pa.nulls(len(some), ids.type)
        return pa.table({
            "id": pa.concat_arrays([ids.take(pa.array(some)).combine_chunks(), ids.take(pa.array(pairs[:, 0])).combine_chunks()]),
            "linked": pa.concat_arrays([none, ids.take(pa.array(pairs[:, 1])).combine_chunks()]),
            "n": pa.array(np.append(links[some], np.zeros(len(pairs), np.int64)))})

    found = materialize(dealt.groupBy("low", "high").applyInArrow(compare, f"id {kind}, linked {kind}, n bigint"), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    labels = connected_components(found.filter("linked is not null").select(F.col("id").alias("src"), F.col("linked").alias("dst")))
    of = (classes.join(counts, "id", "left").join(labels, classes.id == labels.node, "left")
          .select("vector", F.lit(True).alias("sound"), F.coalesce("label", "id").alias("component"),
                  (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return rows.join(of, ["vector", "sound"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component"))
