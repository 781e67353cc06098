"""Bursts against all choices of burst days, and breaks against an unpruned search, on series made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import product

import numpy as np
import pytest

from wordcast.operators import bursts, segments

START = dt.date(2024, 3, 1)


def best_bursts(own, totals, days):
    """Try every set of burst days."""
    q, price = sum(own) / sum(totals), math.log(len(days))
    if q >= 0.5:
        return []
    gains = [n * math.log(2) + (N - n) * math.log((1 - 2 * q) / (1 - q)) for n, N in zip(own, totals)]
    best = (0.0, 0, ())
    for choice in product((0, 1), repeat=len(days)):
        starts = [i for i, on in enumerate(choice) if on and not (i and choice[i - 1])]
        worth = sum(g for g, on in zip(gains, choice) if on) - price * len(starts)
        best = max(best, (round(worth, 9), -sum(choice), choice))
    found, i = [], 0
    while i < len(days) and best[2]:
        j = i
        while j < len(days) and best[2][j]:
            j += 1
        if j > i:
            found.append((days[i], days[j - 1], sum(own[i:j]), pytest.approx(sum(gains[i:j]) - price)))
        i = j + 1
    return found


def test_bursts_equal_the_best_choice_of_days(spark):
    rng = random.Random(8)
    days = [START + dt.timedelta(i + i // 4) for i in range(9)]
    table = {"common": [rng.randrange(40, 60) for _ in days], "two bursts": [60, 50, 0, 0, 0, 0, 1, 70, 60], "once": [0, 0, 0, 0, 1, 0, 0, 0, 0]}
    table |= {f"w{i}": [rng.choice([0, 0, 1, 2, rng.randrange(25)]) for _ in days] for i in range(25)}
    totals = [sum(own[i] for own in table.values()) for i in range(len(days))]
    rows = [(d, t, n) for t, own in table.items() for d, n in zip(days, own) if n]
    got = {}
    for r in bursts.word_bursts(spark.createDataFrame(rows, "day date, term string, n long").repartition(3)).collect():
        got.setdefault(r.term, []).append((r.first_day, r.last_day, r.n, r.weight))
    want = {t: found for t, own in table.items() if any(own) and (found := best_bursts(own, totals, days))}
    assert {t: sorted(b) for t, b in got.items()} == want and len(want["two bursts"]) == 2
    assert bursts.word_bursts(spark.createDataFrame([], "day date, term string, n long")).collect() == []


def unpruned(x, y, price):
    """The cheapest cut by trying every last segment."""
    best = {0: (0.0, 0, ())}
    for end in range(7, len(x) + 1):
        options = []
        for s in filter(best.get, range(end - 6)):
            rest = np.polynomial.polynomial.polyfit(x[s:end], y[s:end], 1, full=True)[1][0].sum()
            options.append((best[s][0] + float(rest) + price, best[s][1] + 1, (*best[s][2], s)))
        best[end] = min(options, key=lambda o: (round(o[0], 6), o[1]))
    return list(best[len(x)][2])


def test_cuts_equal_an_unpruned_search():
    rng = np.random.default_rng(5)
    for case in range(25):
        n = int(rng.integers(14, 60))
        x = np.cumsum(rng.integers(1, 3, n)).astype(float)
        y = np.cumsum(rng.choice([-3.0, 0.0, 4.0], n) * (rng.random(n) < 0.1)).cumsum() + rng.normal(0, [0.5, 3, 20][case % 3], n)
        price = 3 * np.log(n) * (np.diff(y) ** 2).mean() / 2 * rng.choice([0.1, 1])
        cuts = segments.best_cuts(x, y, price)
        assert cuts == segments.best_cuts(x, y, price, prune=False) == unpruned(x, y, price)


def test_regions_are_cut_apart(spark):
    ramp = [("AA", START + dt.timedelta(i), v) for i, v in enumerate([10 * i for i in range(20)] + [190 - 7 * i for i in range(20)])]
    flat = [("BB", START + dt.timedelta(2 * i), 5) for i in range(30)]
    few = [("CC", START, 4), ("DD", START, None), ("EE", START, 1), ("EE", START + dt.timedelta(4), 9)]
    table = spark.createDataFrame(ramp + flat + few + [("AA", START + dt.timedelta(99), None)], "state string, day date, value long")
    got = sorted(tuple(r) for r in segments.series_breaks(table).collect())
    assert [r[0] for r in got] == ["AA", "AA", "BB", "CC", "EE"]
    assert [round(r[4], 6) for r in got if r[0] in "AABB"] == [10.0, -7.0, 0.0]
    assert got[3] == ("CC", START, START, 1, None) and got[4][3:] == (2, 2.0)
    larger = segments.series_breaks(table.selectExpr("state", "day", "value * 3 as value"))
    for one, three in zip(got, sorted(tuple(r) for r in larger.collect()), strict=True):
        assert one[:4] == three[:4] and (one[4] is three[4] is None or round(three[4] / 3 - one[4], 6) == 0)
