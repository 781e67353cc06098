"""Whole jobs on small tables made up for the tests, against values worked out in plain Python and numpy."""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from made_tables import SELECTED, WORDS, Made
from pyspark.sql import functions as F

from wordcast.plans import counts, forecasts, words
from wordcast.sources.sinks import read_vocabulary


@pytest.fixture(scope="module")
def made():
    return Made()


@pytest.fixture(scope="module")
def folder(spark, made, tmp_path_factory):
    return made.write(spark, tmp_path_factory.mktemp("tables"))


def sampled(key: str, fraction: float, seed: int = 42) -> bool:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) < fraction * 2**32


def f_score(xs, ys):
    n = len(xs)
    vx, vy = n * sum(x * x for x in xs) - sum(xs) ** 2, n * sum(y * y for y in ys) - sum(ys) ** 2
    fit = (n * sum(x * y for x, y in zip(xs, ys)) - sum(xs) * sum(ys)) ** 2
    return None if n < 3 or not vx or not vy else Fraction((n - 2) * fit, vx * vy - fit)


def best_words(made, rows, days, most):
    """The words with the best scores on ``days``; a word below 5 on a day counts 0 there. Ties go by word, backwards."""
    labels, totals = made.labelled(), made.daily_totals(rows)
    days = [d for d in days if d in labels]
    scores = {t: f_score([totals[d][t] if totals[d][t] >= 5 else 0 for d in days], [labels[d][1] for d in days]) for t in WORDS}
    return sorted(((s, t) for t, s in scores.items() if s is not None), reverse=True)[:most]


def test_word_selection_on_a_sample(spark, made, folder, tmp_path):
    rows = [r for r in made.counts if sampled(f"{r[0]}:{r[1]}", 0.6)]
    want = best_words(made, rows, {r[3] for r in rows}, 5)
    got = counts.select_predictive_terms(spark, folder, n=5, fraction=0.6, out_dir=str(tmp_path)).orderBy("idx").collect()
    assert [(r.idx, r.term) for r in got] == [(i, t) for i, (_, t) in enumerate(want)]
    assert [r.f_value for r in got] == pytest.approx([float(s) for s, _ in want])
    saved = read_vocabulary(spark, str(tmp_path / "selected")).orderBy("idx").collect()
    assert [tuple(r) for r in saved] == [tuple(r) for r in got]
    assert spark.read.parquet(str(tmp_path / "candidate_scores")).count() == len(WORDS) + 1


def test_predictive_post_words(spark, tmp_path):
    made = Made()
    labels = made.labelled()
    wordless = sorted(labels)[30]
    made.posts = {i: (day, [] if day == wordless else own) for i, (day, own) in made.posts.items()}
    totals = made.daily_words()
    days = [d for d in totals if d in labels]
    assert wordless in days and not totals[wordless]
    got = words.predictive_words_from_posts(spark, made.write(spark, tmp_path)).collect()
    assert {r.term: r.total for r in got} == sum(totals.values(), Counter())
    for r in got:
        want = f_score([totals[d][r.term] for d in days], [labels[d][1] for d in days])
        assert r.f_value == pytest.approx(float(want))


def test_word_selection_before_the_cutoff(spark, made, folder):
    days = sorted(made.labelled())
    before = [d for d in made.daily_totals() if d < days[len(days) * 4 // 5]]
    got = counts.select_terms_before_cutoff(spark, folder, n=6).orderBy("idx").collect()
    assert [r.term for r in got] == [t for _, t in best_words(made, None, before, 6)]


def test_bags_and_vectors(spark, made, folder):
    bags = {r.day: r.bag for r in words.daily_bags(spark, folder).collect()}
    assert bags == {d: {t: n for t, n in c.items() if n >= 5} for d, c in made.daily_words().items()}
    assert any(not bag for bag in words.daily_bags(spark, folder, min_count=10**6).toPandas()["bag"])
    vectors = {r.day: r.features for r in counts.daily_vectors(spark, folder).collect()}
    assert vectors == {d: [c[t] for t in SELECTED] for d, c in made.daily_totals().items() if any(c[t] for t in SELECTED)}


def min_norm(x, y):
    coef = np.linalg.pinv(x - x.mean(0), rcond=1e-12) @ (y - y.mean())
    return y.mean() - x.mean(0) @ coef, coef


def ensemble(days, x, y, train, k=4):
    """The mean of the shards' least-squares lines, for all ``days``."""
    shard = np.array([(d - dt.date(1970, 1, 1)).days % k for d in days])
    fits = [min_norm(x[train & (shard == s)], y[train & (shard == s)]) for s in range(k) if (train & (shard == s)).any()]
    return np.mean([a + x @ b for a, b in fits], axis=0)


def table_of(made, state="ALL", m=len(SELECTED)):
    """``(days, features, labels, train)`` of the linear job."""
    labels, totals = made.labelled(state), made.daily_totals()
    days = [d for d in sorted(labels) if any(totals[d][t] for t in SELECTED[:m])]
    x = np.array([[totals[d][t] for t in SELECTED[:m]] + [labels[d][0]] for d in days], float)
    return days, x, np.array([labels[d][1] for d in days], float), np.arange(len(days)) < len(days) * 4 // 5


def check(got, days, predicted, train):
    want = {d: p for d, p, t in zip(days, predicted, train) if not t}
    assert {r.day: r.predicted for r in got} == pytest.approx(want, rel=1e-8)


def test_linear_jobs(spark, made, folder):
    days, x, y, train = table_of(made)
    predicted = ensemble(days, x, y, train)
    check(forecasts.average_predictions(spark, folder).collect(), days, predicted, train)
    check(forecasts.linear_forecast(spark, folder).collect(), days, predicted, train)
    by_state = forecasts.linear_forecast_by_state(spark, folder)
    for state in ("ALL", "AA"):
        own = table_of(made, state)
        check(by_state.where(F.col("state") == state).collect(), own[0], ensemble(*own), own[3])
    for r in forecasts.shard_count_sweep(spark, folder, max_k=3).collect():
        assert r.rmse == pytest.approx(np.sqrt(((ensemble(days, x, y, train, r.k) - y)[~train] ** 2).mean()))
    for r in forecasts.vocabulary_size_sweep(spark, folder, sizes=(2, 5)).collect():
        own = table_of(made, m=r.m)
        assert r.rmse == pytest.approx(np.sqrt(((ensemble(*own) - own[2])[~own[3]] ** 2).mean()))


def test_each_day_is_forecast_from_the_days_before(spark, made, folder):
    days, x, y, train = table_of(made)
    got = {r.day: (r.n_train, r.predicted) for r in forecasts.rolling_origin_linear(spark, folder).collect()}
    assert len(got) == (~train).sum()
    for i in np.flatnonzero(~train)[::5]:
        known = np.arange(len(days)) < i
        assert got[days[i]] == (i, pytest.approx(ensemble(days, x, y, known)[i], rel=1e-7))


def test_text_only_forecast(spark, made, folder):
    kept = made.daily_words(lambda post_id: sampled(str(post_id), 0.2))
    labels = made.labelled()
    days = sorted(d for d in kept if d in labels)
    x = np.array([[kept[d][t] if kept[d][t] >= 5 else 0 for t in SELECTED] for d in days], float)
    train = np.array([d < dt.date(2024, 9, 15) for d in days])
    got = forecasts.text_only_forecast(spark, folder).collect()
    assert len(got) > 10 and x.any()
    check(got, days, ensemble(days, x, np.array([labels[d][1] for d in days], float), train), train)


def test_forests_and_trees_learn_what_one_word_tells(spark, tmp_path):
    """Tomorrow's value depends on one word alone, so every tree finds it and forecasts it exactly."""
    made = Made()
    totals = made.daily_totals()
    for day in sorted(totals):
        made.values["ALL", day + dt.timedelta(1)] = 700 if totals[day]["word7"] >= 7 else 100
    folder = made.write(spark, tmp_path)
    days, _, y, train = table_of(made)
    for job in (forecasts.forest_forecast, lambda *a: forecasts.ensemble_with_learner(*a, "decision_tree", maxDepth=4)):
        got = job(spark, folder).collect()
        assert {r.day: r.actual for r in got} == {d: v for d, v, t in zip(days, y, train) if not t}
        errors = [abs(r.predicted - r.actual) for r in got]
        assert np.mean(np.array(errors) < 1e-6) > 0.7 and len(set(y)) == 2
