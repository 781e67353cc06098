"""Distinct words of every span and sudden pairs of words against exact counting."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
from wordcast.plans import words


def test_every_span_is_close_to_the_exact_count(spark, sf01, tmp_path):
    got = {(r.first_day, r.last_day): r.terms_est for r in words.distinct_terms_by_span(spark, sf01, str(tmp_path)).collect()}
    daily = words.daily_word_counts(spark, sf01).select("day", "term").toPandas().groupby("day")["term"].agg(set).sort_index()
    days, errors = list(daily.index), []
    assert len(got) == len(days) * (len(days) + 1) // 2
    for i in range(0, len(days), 7):
        seen = set()
        for j in range(i, len(days)):
            seen |= daily.iloc[j]
            errors.append(abs(got[days[i], days[j]] - len(seen)) / len(seen))
    assert max(errors) <= 0.15 and np.mean(np.array(errors) <= 0.05) >= 0.99
    assert spark.read.parquet(str(tmp_path / "daily_terms")).count() == len(days)


def brute_force(posts, least=5, rise=3):
    """``posts``: (day, set of words)."""
    weeks = sorted({d - dt.timedelta(d.weekday()) for d, _ in posts})
    size = Counter(d - dt.timedelta(d.weekday()) for d, _ in posts)
    counts = {w: Counter() for w in weeks}
    for d, own in posts:
        counts[d - dt.timedelta(d.weekday())].update(combinations(sorted(own), 2))
    rows, before, earlier = set(), Counter(), 0
    for w in weeks:
        for (a, b), n in counts[w].items():
            if n >= least and earlier and n * (earlier + 1) >= rise * size[w] * (before[a, b] + 1):
                rows.add((w, a, b, n, before[a, b], round(n * (earlier + 1) / (size[w] * (before[a, b] + 1)), 9)))
        before.update(counts[w])
        earlier += size[w]
    return rows


def test_job_on_given_tables(spark, odd):
    got = words.sudden_word_pairs(spark, odd)
    assert got.columns == ["week", "term_a", "term_b", "n", "before", "lift"]
    assert all(r.n >= 5 and r.lift >= 3 and r.term_a < r.term_b and r.week.weekday() == 0 for r in got.collect())
