"""Top-k search against a full table of scores."""

from __future__ import annotations

import math
import random

from wordcast.llm import topk_search
from wordcast.llm.topk_search import quantized, top_k


def brute(rows, k, every):
    whole = {
        i: [math.floor(1024 * x) for x in v]
        for i, v in rows
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = set()
    for q in (i for i in whole if i % every == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        out |= {(q, n, i, -s) for n, (s, i) in enumerate(scored[:k], 1)}
    return out


def search(spark, rows, k=3, every=5):
    vectors = quantized(spark.createDataFrame(rows, "id long, v array<double>").repartition(3), "id", "v")
    return {tuple(r) for r in top_k(vectors.where(f"vec_id % {every} = 0"), vectors, k).collect()}


def test_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "ROW_BLOCK", 16)
    monkeypatch.setattr(topk_search, "QUERY_BLOCK", 4)
    rng = random.Random(1)
    rows = [(i, [rng.choice([0.0, 0.0, 0.5, -0.25, rng.random()]) for _ in range(6)]) for i in range(80)]
    rows += [(100 + i, [0.5] * 6) for i in range(20)]
    rows += [(200, None), (205, [1.0, None]), (210, [float("nan")]), (215, [float("inf")]), (None, [9.0])]
    rows += [(220, []), (225, [1.0, 2.0]), (230, [0.0] * 6)]
    assert search(spark, rows) == brute(rows, 3, 5)


def test_fewer_rows_than_k(spark):
    assert search(spark, [(0, [1.0]), (1, [2.0])]) == {(0, 1, 1, 2 * 1024 * 1024)}
    assert search(spark, [(0, [1.0])]) == set()
    assert search(spark, [(1, [1.0])]) == set()
