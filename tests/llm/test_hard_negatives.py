"""Hard negatives against all scores of small vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wordcast.llm import hard_negatives as module
from wordcast.llm.hard_negatives import hard_negatives, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def brute_force(rows, is_anchor, scale=256):
    """``rows``: (vec_id, vector, label)."""
    whole = {i: [math.floor(float(np.float32(x)) * scale) for x in v] for i, v, label in rows}
    labels = {i: label for i, _, label in rows}
    out = []
    for a in filter(is_anchor, whole):
        ranked = sorted((-sum(x * y for x, y in zip(whole[a], whole[i])), i) for i in whole if i != a)
        for p, positive in [(-s, i) for s, i in ranked if labels[i] == labels[a]][:5]:
            near = [(-s, i) for s, i in ranked if labels[i] != labels[a] and 80 * p <= -100 * s <= 100 * p]
            out += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(near[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(4096, 1024), (37, 5)])
def test_windows_equal_those_over_all_scores(spark, monkeypatch, blocks):
    monkeypatch.setattr(module, "ROW_BLOCK", blocks[0])
    monkeypatch.setattr(module, "ANCHOR_BLOCK", blocks[1])
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12)) * 0.2
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * 0.1).tolist(), int(rng.integers(4))) for i in range(600)]
    rows += [(1000 + i, rows[0][1], i % 4) for i in range(40)]  # one vector under many ids
    rows += [(2000, [0.0] * 12, 1), (2010, [0.0] * 12, 2), (2020, [-5.0, 3.0], 1), (2030, [], 3), (3000, [1.0] * 12, 9)]
    table = whole_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).repartition(4)
    got = sorted(tuple(r) for r in hard_negatives(table.where("vec_id % 10 = 0"), table).collect())
    assert got == brute_force(rows, lambda i: i % 10 == 0)


def test_unusable_rows_take_no_part(spark):
    bad = [(1, None, 1, "x"), (2, [1.0, None], 1, "x"), (3, [math.nan], 1, "x"), (4, [math.inf], 1, "x"), (5, [1.0], None, "x"), (None, [1.0], 1, "x")]
    good = [(10, [1.0], 1, "x"), (11, [1.0], 1, "x"), (12, [0.9], 2, "x")]
    rows = whole_vectors(spark.createDataFrame(bad + good, SCHEMA))
    assert sorted(r.vec_id for r in rows.collect()) == [10, 11, 12]
    again = rows.where("vec_id = 10").unionByName(rows.where("vec_id = 10"))
    assert [tuple(r) for r in hard_negatives(again, rows).collect()] == [(10, 11, 1, 12, 65536, 230 * 256)]
    assert hard_negatives(rows.where("false"), rows).collect() == []
    assert hard_negatives(rows, rows.where("false")).collect() == []
