"""Trending words against sums over all days, in one go and while posts arrive; the posts are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from wordcast.operators import text
from wordcast.operators.trends import word_heat
from wordcast.sources.ingest import clean_posts


def brute_force(counts):
    """``counts``: (day, term) to n."""
    out = {}
    for day, term in counts:
        past = [((day - d).days, n) for (d, t), n in counts.items() if t == term and d <= day]
        recent = sum(n * 0.5**k for k, n in past) / 2
        usual = (1 - 2 ** (-1 / 14)) * sum(n * 2 ** (-k / 14) for k, n in past)
        out[day, term] = (counts[day, term], recent, usual, (recent - usual) / math.sqrt(usual + 1))
    return out


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_heat_equals_sums_over_all_days(spark, batch):
    rng, start = random.Random(4), dt.date(2024, 1, 1)
    counts = {(start + dt.timedelta(d), f"w{i}"): rng.randrange(1, 60) for i in range(9) for d in range(120) if rng.random() < (i + 1) / 10}
    counts |= {(dt.date(9000, 1, 1), "w3"): 4, (dt.date(1970, 1, 1), "w3"): 9, (start, "once"): 1}
    table = spark.createDataFrame([(d, t, n) for (d, t), n in counts.items()], "day date, term string, n long")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {(r.day, r.term): tuple(r)[2:] for r in word_heat(table).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    want = brute_force(counts)
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9, abs=1e-12) for k in want)


def posts(seed=1):
    """Posts in the order they were fetched: a rush of one word, late posts, copies that change a post, a far future date."""
    rng, rows = random.Random(seed), []
    for i in range(400):
        day = dt.datetime(2024, 3, 1) + dt.timedelta(i // 10)
        body = " ".join(rng.choice(["masks", "cases", "city", "rain", "flu"]) for _ in range(4)) + (" storm storm" if 200 < i < 230 else "")
        late = dt.timedelta(rng.choice([0, 0, 0, 12]))
        rows.append((i, "u", None, 1, False, day.strftime("%Y-%m-%d %H:%M:%S"), body, None, None, False, day + late))
        if i % 50 == 7:
            rows.append((*rows[-1][:6], "storm warning", None, None, False, day + dt.timedelta(30)))
    rows.append((999, "u", None, 1, False, "2094-01-01 00:00:00", "storm " * 5, None, None, False, dt.datetime(2024, 3, 3)))
    return sorted(rows, key=lambda r: r[-1])
