"""Phrases against plain counting of all runs of words, on posts made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from wordcast.operators import phrases
from wordcast.plans import words


def brute_force(texts, least=3, surprise=10.83):
    found = {}
    for length in (2, 3, 4):
        runs = Counter(tuple(t[i : i + length]) for t in texts for i in range(len(t) - length + 1))
        heads, lasts, total = Counter(), Counter(), sum(runs.values())
        for run, n in runs.items():
            heads[run[:-1]] += n
            lasts[run[-1]] += n
        for run, n in runs.items():
            r, c = heads[run[:-1]], lasts[run[-1]]
            cells = [(n, r, c), (r - n, r, total - c), (c - n, total - r, c), (total - r - c + n, total - r, total - c)]
            g2 = 2 * sum(k * math.log(k * total / (a * b)) for k, a, b in cells if k)
            if n >= least and n * total > r * c and g2 >= surprise:
                found[" ".join(run)] = (n, pytest.approx(g2, rel=1e-9))
    return found


def test_phrases_equal_full_counting(spark):
    rng = random.Random(3)
    stock = ["stay", "home", "save", "lives", "wash", "hands", "now", "and", "mask", "news"]
    texts = [[rng.choice(stock[: rng.choice([3, 10])]) for _ in range(rng.randrange(0, 12))] for _ in range(300)]
    texts += [["free", "test", "site", "open"] * 3] * 4 + [["one"]]
    day = dt.date(2024, 5, 1)
    # Positions have gaps, as words that were left out leave them.
    rows = [(i, day + dt.timedelta(i % 3), p * 2, w) for i, t in enumerate(texts) for p, w in enumerate(t)]
    rng.shuffle(rows)
    tokens = spark.createDataFrame(rows, "post_id long, day date, pos int, term string").repartition(4)
    runs = phrases.word_runs(tokens, ["post_id", "day"])
    got = phrases.bound_phrases(runs)
    want = brute_force(texts)
    assert {r.phrase: (r.n, r.g2) for r in got.collect()} == want and len(want) > 10
    daily = Counter()
    for i, t in enumerate(texts):
        for length in (2, 3, 4):
            for at in range(len(t) - length + 1):
                if (p := " ".join(t[at : at + length])) in want:
                    daily[day + dt.timedelta(i % 3), p] += 1
    assert {(r.day, r.term): r.x for r in phrases.daily_phrases(runs, got).collect()} == daily


def test_job_scores_its_phrases(spark, odd):
    got = words.predictive_phrases(spark, odd).collect()
    assert got and all(r.n >= 3 and r.g2 >= 10.83 and 2 <= len(r.phrase.split(" ")) <= 4 for r in got)
    assert any(r.f_value is not None and 0 <= r.p_value <= 1 for r in got)
