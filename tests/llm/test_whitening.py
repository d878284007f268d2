"""Whitening against numpy's eigendecomposition, on vectors made up here."""

import numpy as np
import pytest

from placestat.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component int"  # the last clashes with a result


def result(spark, vectors, **options):
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    return whiten(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).orderBy("vec_id", "component").collect()


def test_components_are_those_of_the_covariance(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) * [1, 5, 1, 1e-1, 3, 1]).astype(np.float32)
    got = result(spark, vectors.tolist(), components=4)
    x = np.floor(64 * vectors.astype(float)) + 1_000_000
    away = x - x.mean(0)
    values, axes = np.linalg.eigh(away.T @ away / len(x))
    want = (away @ axes / np.sqrt(values))[:, :1:-1]
    white = np.array([r.whitened for r in got]).reshape(-1, 4)
    signs = np.sign((white * want).sum(0))
    assert np.allclose(white * signs, want, atol=1e-9)
    assert np.allclose([r.explained for r in got[:4]], values[:1:-1] / values.sum())
    exact = [sum((len(x) * int(e) - int(s)) ** 2 for e, s in zip(row, x.sum(0), strict=True)) for row in x]
    assert [r.deviation for r in got[::4]] == exact
    assert got[0].identity_error < 1e-10 and {r.n for r in got} == {300}


def test_directions_without_variance_have_no_component(spark):
    draw = np.random.default_rng(3)
    free = draw.integers(-5, 5, (50, 2)).astype(float)
    vectors = np.column_stack([free, free.sum(1), np.ones(50)])  # two free directions in four entries
    got = result(spark, vectors.tolist())
    assert {r.component for r in got} == {1, 2} and len(got) == 100
    assert got[0].identity_error < 1e-8


def test_odd_rows(spark):
    good = [[1.0, 2.0], [1.0, 2.0], [4.0, 1.0], [0.0, 5.0]]
    bad = [None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("inf")]]
    got = result(spark, bad + good)
    assert {r.vec_id for r in got} == {5, 6, 7, 8} and {r.n for r in got} == {4}
    assert [r.whitened for r in got if r.vec_id == 5] == [r.whitened for r in got if r.vec_id == 6]
    assert result(spark, [None, None]) == [] and result(spark, [[1.0, 2.0]] * 3) == []
    with pytest.raises(ValueError):
        result(spark, [[1.0], [1.0, 2.0]])
