"""Vector searches against brute force."""

import numpy as np
from pyspark.sql import functions as F

from copurchase.llm import search

ODD = [(901, None), (902, []), (903, [None] * 8), (904, [float("nan")] * 8), (905, [float("inf")] * 8), (906, [0.0] * 8), (None, [1.0] * 8)]


def _vectors(spark, count=400):
    values = np.random.default_rng(1).standard_normal((count, 8)).astype(np.float32)
    values[50:60] = values[40]  # equal vectors tie
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    return values.astype(float), spark.createDataFrame([*rows, *ODD], "vec_id bigint, embedding array<float>")


def _best(values, ids, query, count):
    scores = (values * values[query]).sum(1)
    order = np.lexsort((ids, -scores))
    return [(int(ids[k]), scores[k]) for k in order if k != query][:count]


def test_exact_search_equals_brute_force(spark):
    values, table = _vectors(spark)
    values = np.vstack([np.floor(1024 * values), np.zeros(8)])
    ids = np.array([*range(400), 906])
    rows = search.exact_top(table, F.col("vec_id") % 10 == 0, count=7).orderBy("query_id", "rank").collect()
    for query in range(0, 400, 10):
        own = [(r.vec_id, r.score) for r in rows if r.query_id == query]
        assert own == _best(values, ids, query, 7)
    assert {r.query_id for r in rows} == set(range(0, 400, 10))


def test_near_search_finds_most(spark):
    values, table = _vectors(spark, 2000)
    rows = search.near_top(table, F.col("vec_id") % 20 == 0, count=10).collect()
    found = 0
    for query in range(0, 2000, 20):
        best = dict(_best(values, np.arange(2000), query, 10))
        own = {r.vec_id: r.score for r in rows if r.query_id == query}
        assert len(own) == 10
        found += len(own.keys() & best.keys())
        assert all(own[k] == best[k] for k in own.keys() & best.keys())
    assert found >= 0.9 * 1000


def test_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [1.0, 2.0, 3.0])], "vec_id bigint, embedding array<double>")
    for top in (search.exact_top, search.near_top):
        assert [(r.query_id, r.vec_id) for r in top(table, F.col("vec_id") != 2).collect()] == [(1, 2)]
        assert top(table.limit(0), F.lit(True)).count() == 0


def test_large_scores_are_exact(spark):
    draw = np.random.default_rng(5)
    whole = draw.integers(-1 << 27, 1 << 27, (60, 6)) + (1 << 29)
    whole[30:] = whole[0] + draw.integers(0, 2, (30, 6))  # their scores differ by less than a double can tell
    table = spark.createDataFrame([(k, (v / 1024).tolist()) for k, v in enumerate(whole)], "vec_id bigint, embedding array<double>")
    rows = search.exact_top(table, F.col("vec_id") % 10 == 0, count=12).collect()
    for query in range(0, 60, 10):
        scores = {k: sum(int(a) * int(b) for a, b in zip(whole[k], whole[query])) for k in range(60) if k != query}
        best = sorted(scores, key=lambda k: (-scores[k], k))[:12]
        own = sorted((r["rank"], r.vec_id, r.score) for r in rows if r.query_id == query)
        assert own == [(n + 1, k, scores[k]) for n, k in enumerate(best)]
