"""Forecast ranges and shifted scores against plain versions, on series made up for the test and on the given tables."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from wordcast.operators import evaluation
from wordcast.operators.series import labelled_days
from wordcast.plans import counts, forecasts
from wordcast.plans.inputs import Inputs


def ranges(rows):
    """``rows``: (state, day, value, actual, predicted)."""
    out = {}
    for state, day, value, actual, predicted in rows:
        unit = max(value, 1)
        past = sorted((a - p) / max(v, 1) for _, d, v, a, p in rows if d < day and p is not None)
        m = len(past)
        if m < 9 or predicted is None:
            out[state, day] = (None, None, None)
            continue
        low = predicted + past[math.floor((m + 1) / 10) - 1] * unit
        high = predicted + past[math.ceil(9 * (m + 1) / 10) - 1] * unit
        out[state, day] = (low, high, low <= actual <= high)
    return out


def test_ranges_come_from_earlier_errors(spark):
    rng = random.Random(6)
    days = [dt.date(2024, 5, 1) + dt.timedelta(i) for i in range(14)]
    rows = [(s, d, float(rng.randrange(-3, 90)), float(rng.randrange(100)), rng.uniform(0, 100)) for s in "ABCD" for d in days if rng.random() < 0.9]
    rows.append(("E", days[9], 5.0, 3.0, None))
    table = spark.createDataFrame(rows, "state string, day date, value double, actual double, predicted double")
    got = evaluation.prediction_intervals(table)
    found = {(r.state, r.day): (r.lower, r.upper, r.inside) for r in got.collect()}
    want = ranges(rows)
    assert found.keys() == want.keys()
    for key, row in want.items():
        assert found[key] == (row if row[0] is None else pytest.approx(row)), key
    inside = [row[2] for row in want.values() if row[2] is not None]
    assert tuple(evaluation.interval_coverage(got).first()) == (len(inside), sum(inside), pytest.approx(sum(inside) / len(inside)))


def test_job_keeps_its_ranges(spark, sf01, tmp_path):
    got = forecasts.forecast_intervals(spark, sf01, str(tmp_path)).toPandas()
    base = forecasts.linear_forecast_by_state(spark, sf01).collect()
    want = ranges([(r.state, r.day, r.value, r.actual, r.predicted) for r in base])
    assert len(got) == len(want)
    for r in got.itertuples():
        low, high, _ = want[r.state, r.day]
        assert (low is None and r.lower != r.lower) or (r.lower, r.upper) == pytest.approx((low, high), rel=1e-6)
    share = spark.read.parquet(str(tmp_path / "coverage")).first()["share"]
    assert 0.6 < share < 0.95


def test_chance_equals_scoring_every_shift(spark, sf01):
    inp = Inputs(spark, sf01)
    labels = labelled_days(inp.national).join(inp.count_days, "day").toPandas().sort_values("day")
    y, n = labels["label"].to_numpy(float), len(labels)
    totals = counts.daily_term_totals(spark, sf01).toPandas().pivot_table(index="day", columns="term", values="n", aggfunc="sum")
    wide = totals.reindex(labels["day"]).fillna(0.0)
    got = counts.words_beyond_chance(spark, sf01).toPandas().set_index("term")
    terms = [t for t in got.index if t in wide and wide[t].std() > 0]
    assert got["p_word"].notna().sum() == len(terms) == got["f_value"].notna().sum()
    x = wide[terms].to_numpy()
    x = (x - x.mean(0)) / x.std(0)
    scores = []
    for shift in range(n):
        later = np.roll(y, -shift)
        r2 = (x.T @ ((later - y.mean()) / y.std()) / n) ** 2
        scores.append((n - 2) * r2 / (1 - r2))
    scores = np.array(scores)
    assert got.loc[terms, "f_value"].to_numpy(float) == pytest.approx(scores[0], rel=1e-6, abs=1e-9)
    near = 1 + 1e-9
    word = (1 + (scores[1:] * near >= scores[0]).sum(0)) / n
    everyone = (1 + (scores[1:].max(1)[:, None] * near >= scores[0]).sum(0)) / n
    assert np.mean(np.abs(got.loc[terms, "p_word"] - word) < 1e-9) > 0.999
    assert np.mean(np.abs(got.loc[terms, "p_any"] - everyone) < 1e-9) > 0.999
