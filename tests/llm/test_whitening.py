"""Whitened vectors against an eigendecomposition of their exact covariance."""

from __future__ import annotations

import numpy as np
import pytest

from tradelens.llm import whitening

SCHEMA = "vec_id long, vector array<long>, whitened string, n int"


def frame(spark, rows):
    return spark.createDataFrame([(k, None if v is None else [int(x) for x in v], "other", 0) for k, v in rows], SCHEMA)


def check(spark, points, least=8):
    n, width = points.shape
    got = whitening.whiten(frame(spark, list(enumerate(points)) + [(n, None)]).repartition(5)).toPandas()
    centred = points - points.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    k = min(least, width)
    assert len(got) == n * k and set(got.n) == {n}
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    want = centred @ vectors[:, :k] / np.sqrt(values[:k])
    sign = np.sign((table * want).sum(axis=0))
    assert np.allclose(table * sign, want, atol=1e-7)
    shares = got.groupby("component").explained.first().to_numpy()
    assert np.allclose(shares, values[:k] / values.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-9
    sums = points.sum(axis=0)
    deviation = got.groupby("vec_id").deviation.first()
    assert all(deviation[i] == sum((n * int(x) - int(s)) ** 2 for x, s in zip(points[i], sums)) for i in range(n))


def test_matches_eigendecomposition(spark):
    random = np.random.default_rng(5)
    points = (random.normal(size=(400, 12)) @ np.diag(2.0 ** -np.arange(12)) * 3000).astype(np.int64) + 100000
    points[50:120] = points[50]
    check(spark, points)


def test_dependent_and_constant_columns(spark):
    random = np.random.default_rng(6)
    free = random.integers(-900, 900, (300, 3))
    points = np.column_stack([free, free[:, 0] + free[:, 1], np.full(300, 7)]) + 100000
    check(spark, points, least=3)


def test_odd_inputs(spark):
    assert whitening.whiten(frame(spark, [])).count() == 0
    assert whitening.whiten(frame(spark, [(1, [5, 6])])).count() == 0
    assert whitening.whiten(frame(spark, [(1, []), (2, [])])).count() == 0
    short = whitening.whiten(frame(spark, [(None, [4]), (2, [0, 4]), (2, [0, 4])])).collect()
    assert [(r.vec_id, r.component) for r in short] == [(None, 1), (2, 1), (2, 1)]
    assert short[0].deviation == (3 * 4 - 4) ** 2 + 8 ** 2


def test_entries_become_whole_numbers(spark):
    rows = [(1, [0.5, float("nan")]), (2, [0.5, None]), (3, None), (4, [0.5, -0.0001]), (5, [float("inf")])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [r[0] for r in table.orderBy("vec_id").select(whitening.fixed_point(table.embedding)).collect()] == [None, None, None, [100512, 99999], None]


@pytest.mark.parametrize("scale", [1, 10 ** 12])
def test_deviation_is_exact_or_null(spark, scale):
    got = whitening.whiten(frame(spark, [(1, [0]), (2, [3 * scale])])).select("deviation").distinct().collect()
    assert [r[0] for r in got] == [9 if scale == 1 else None]
