"""Neighbour search against a full comparison."""

from __future__ import annotations

import numpy as np

from fulltime.llm import vectors


def test_neighbours_match_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vectors, "VECTORS_PER_BLOCK", 300)
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 20)
    rng = np.random.default_rng(3)
    table = (rng.standard_normal((40, 48))[rng.integers(0, 40, 1000)] + 0.4 * rng.standard_normal((1000, 48)))
    table *= rng.uniform(0.5, 2, (1000, 1))
    table[100:160] = table[100]  # copies tie, and the smaller id comes first
    rows = [(i, v.tolist()) for i, v in enumerate(table)]
    odd = [(2000, None), (2020, [0.0] * 48), (2040, [float("nan")] * 48), (2060, [None] * 48), (2080, []),
           (None, [1.0] * 48), (2100, [float("inf")] + [1.0] * 47)]
    index = vectors.build_index(spark.createDataFrame(rows + odd, "k long, v array<double>"), "k", "v")
    got = vectors.nearest(index, index.where("id % 20 = 0"), 10).collect()
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in got}
    right = 0
    for q in range(0, 1000, 20):
        scores = (table * table[q]).sum(axis=1)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1000), -scores))[:10]
        right += sum(found[q, i + 1] == (v, scores[v]) for i, v in enumerate(best))
    assert len(got) == 500 and right >= 0.99 * 500


def test_hardly_any_inner_product_lies_above_its_bound():
    rng = np.random.default_rng(5)
    table, queries = rng.standard_normal((2000, 64)), rng.standard_normal((100, 64))
    queries /= np.linalg.norm(queries, axis=1)[:, None]
    guesses, errors = vectors.estimates(queries, *vectors.encode(table))
    assert (queries @ table.T > guesses + errors).mean() < 0.0005


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [1.0])], "k long, v array<float>")
    index = vectors.build_index(table, "k", "v")
    assert [tuple(r) for r in vectors.nearest(index, index).orderBy("query_id").collect()] == [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]
    assert vectors.nearest(index.where("id < 0"), index).count() == 0
