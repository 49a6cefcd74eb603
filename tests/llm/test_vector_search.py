"""Top matches against scoring every pair."""

import math

import numpy as np

from starforge.llm import vector_search
from starforge.llm.vector_search import top_matches


def test_equals_brute_force(spark, monkeypatch):
    for name, size in (("SHARD_ROWS", 64), ("INDEX_BLOCK", 200), ("QUERY_BLOCK", 5)):
        monkeypatch.setattr(vector_search, name, size)
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.normal(0, 0.2, 12).astype("float32")], 1) for i in range(700)]
    rows += [(1000 + i, rows[50][1], 1) for i in range(8)] + [(2000, None, 1), (2050, [None] * 12, 1), (2100, [math.nan] * 12, 1), (2150, [math.inf] * 12, 1), (2200, [0.0] * 12, 1), (None, [9.0] * 12, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found = sorted(map(tuple, top_matches(vectors, vectors.where("vec_id IS NULL OR vec_id % 50 = 0")).collect()))
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert found == sorted(want)


def test_few_and_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [-1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_matches(vectors, vectors.where("vec_id = 0")).collect()] == [(0, 1, 1, -65536)]
    assert top_matches(vectors.limit(0), vectors).count() == 0 == top_matches(vectors, vectors.limit(0)).count()
