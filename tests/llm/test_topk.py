"""Top products against a search of all pairs."""

from __future__ import annotations

import numpy as np

from tradelens.llm import topk


def test_matches_brute_force_with_ties(spark):
    random = np.random.default_rng(1)
    points = random.integers(-20, 20, (600, 6)).astype(float)
    points[100:300] = points[100]
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(None, [1.0] * 6), (700, None)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = [tuple(r) for r in topk.top_products(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()]
    want = []
    for q in range(0, 600, 50):
        best = sorted((-int(points[q] @ points[k]), k) for k in range(600) if k != q)[:5]
        want += [(q, i + 1, k, -s) for i, (s, k) in enumerate(best)]
    assert got == want


def test_invalid_and_missing_vectors(spark):
    rows = [(1, [0.5, float("nan")]), (2, [0.5, None]), (3, None), (4, [0.5, -0.001])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = table.select("vec_id", topk.whole_numbers(table.embedding).alias("vector"))
    assert [r.vector for r in whole.orderBy("vec_id").collect()] == [None, None, None, [128.0, -1.0]]
    assert topk.top_products(whole, whole).count() == 0
    assert topk.top_products(whole.limit(0), whole.limit(0)).count() == 0
