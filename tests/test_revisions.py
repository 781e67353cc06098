"""The backtest on published figures against a plain replay of all publications."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from wordcast.plans import series

CASES = (
    "date long, state string, positive long, positiveIncrease long, totalTestResultsIncrease long, deathIncrease long, "
    "hospitalizedCurrently long, lastModified timestamp_ntz"
)
FLOOR = dt.date(2024, 3, 1)


def replay(rows, tests):
    """``rows``: (state, day, published, value); ``tests``: (state, day) to its actual."""
    out = {}
    for (state, t), actual in tests.items():
        own = [r for r in rows if r[0] == state]
        known_at = min(p for _, d, p, v in own if d == t and v is not None)
        known = {d: v for _, d, p, v in sorted(own, key=lambda r: r[2]) if p <= known_at}
        later = {d: known.get(d + dt.timedelta(1)) for d in known}
        pairs = [(known[d], later[d]) for d in known if FLOOR <= d < t and known[d] is not None and later[d] is not None]
        predicted = None
        if pairs and len({x for x, _ in pairs}) > 1:
            slope, intercept = np.polyfit(*zip(*pairs), 1)
            predicted = intercept + slope * known[t]
        out[state, t] = (known_at, len(pairs), known[t], actual, predicted)
    return out


def made_up_publications(seed=4):
    """Two regions with corrections, withdrawn figures, early and late publications and repeated rows."""
    rng, rows = random.Random(seed), []
    for state in ("AA", "BB"):
        for i in range(70):
            day = FLOOR + dt.timedelta(i - 10)
            at = dt.datetime.combine(day, dt.time(18)) + dt.timedelta(1)
            for _ in range(rng.choice([1, 1, 1, 2, 4])):
                value = None if rng.random() < 0.15 else rng.randrange(-5, 400)
                rows.append((state, day, at, value))
                at += dt.timedelta(hours=rng.choice([1, 24, 24, 200, 900]))
    for i in range(12):  # a region whose figures never change, and one published backwards in time
        day = FLOOR + dt.timedelta(i)
        rows.append(("CC", day, dt.datetime.combine(day, dt.time(9)), 7))
        rows.append(("DD", day, dt.datetime(2024, 6, 1) - dt.timedelta(i), i * i))
    return rows + rng.sample(rows, 30)


@pytest.fixture
def tables(spark, tmp_path):
    def write(rows):
        full = [(int(d.strftime("%Y%m%d")), s, None, v, None, 0, None, p) for s, d, p, v in rows]
        spark.createDataFrame(full, CASES).repartition(3).write.parquet(str(tmp_path / "daily_cases.parquet"))
        return str(tmp_path)

    return write


def check(spark, folder, rows):
    tests = {(r.state, r.day): r.actual for r in series.ar1_forecast_by_state(spark, folder).collect()}
    got = {(r[0], r[1]): tuple(r)[2:] for r in series.forecast_as_published(spark, folder).collect()}
    want = replay(rows, tests)
    assert got.keys() == want.keys() and got
    for key, row in want.items():
        assert got[key][:4] == row[:4], key
        assert (got[key][4] is None) == (row[4] is None) and (row[4] is None or math.isclose(got[key][4], row[4], rel_tol=1e-6, abs_tol=1e-6)), key


def test_figures_as_known_at_the_time(spark, tables):
    rows = made_up_publications()
    check(spark, tables(rows), rows)


def test_given_tables(spark, odd):
    raw = spark.read.parquet(f"{odd}/daily_cases.parquet").toPandas()
    rows = []
    for r in raw.itertuples():
        try:
            day = dt.datetime.strptime(str(r.date), "%Y%m%d").date()
        except ValueError:
            continue
        rows.append((r.state, day, r.lastModified.to_pydatetime(), None if r.positiveIncrease != r.positiveIncrease else int(r.positiveIncrease)))
    check(spark, odd, rows)
