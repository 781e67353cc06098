"""Jobs without an exact SQL statement, checked against brute-force numpy versions on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from wordcast.plans import counts, forecasts, words


def min_norm_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, np.ndarray]:
    """Least squares with an unpenalised intercept and the minimum-norm slope vector."""
    xm, ym = x.mean(axis=0), y.mean()
    coef = np.linalg.pinv(x - xm) @ (y - ym)
    return float(ym - xm @ coef), coef


def test_linear_members_predict_as_numpy_does(spark, sf01):
    ex = forecasts.training_examples(spark, sf01).toPandas()
    ex["shard"] = ex["day"].map(lambda d: (d - pd.Timestamp("1970-01-01").date()).days % 4)
    train, test = ex[ex["split"] == "train"], ex[ex["split"] == "test"]
    x_test = np.vstack(test["features"].to_list())
    preds = []
    for _, shard in train.groupby("shard"):
        b0, b = min_norm_fit(np.vstack(shard["features"].to_list()), shard["label"].to_numpy(float))
        preds.append(b0 + x_test @ b)
    want = dict(zip(test["day"], np.mean(preds, axis=0)))
    got = forecasts.linear_forecast(spark, sf01).toPandas()
    assert len(got) == len(want)
    scale = float(np.abs(test["label"]).mean())
    for day, predicted in zip(got["day"], got["predicted"]):
        assert abs(predicted - want[day]) <= 1e-6 * scale, day


def test_f_scores_match_pearson_brute_force(spark, sf01):
    from wordcast.plans.inputs import Inputs
    from wordcast.operators.series import labelled_days

    inp = Inputs(spark, sf01)
    totals = counts.daily_term_totals(spark, sf01).toPandas()
    labels = labelled_days(inp.national).toPandas().set_index("day")["label"]
    days = sorted(set(totals["day"]) & set(labels.index))
    y = labels.loc[days].to_numpy(float)
    wide = totals.pivot_table(index="day", columns="term", values="n", aggfunc="sum").reindex(days).fillna(0)
    got = counts.term_f_scores(spark, sf01).toPandas().set_index("term")
    checked = 0
    for term, row in got.iterrows():
        x = wide[term].to_numpy(float) if term in wide else np.zeros(len(days))
        assert row["n"] == len(days)
        if x.std() == 0 or len(days) < 3:
            assert pd.isna(row["f_value"])
            continue
        r = np.corrcoef(x, y)[0, 1]
        f = (len(days) - 2) * r * r / (1 - r * r)
        assert row["f_value"] == pytest.approx(f, rel=1e-6, abs=1e-9)
        checked += 1
    assert checked > 0


def test_approx_top_terms_within_the_sketch_error(spark, sf01):
    exact = words.word_counts(spark, sf01).toPandas().set_index("term")["n"]
    est = words.approx_top_terms(spark, sf01).toPandas()
    assert len(est) == min(100, len(exact))
    bound = 3.5 / 10_000 * exact.sum()
    for term, n_est in zip(est["term"], est["n_est"]):
        assert abs(n_est - exact[term]) <= bound, term
    kth = exact.sort_values(ascending=False).iloc[len(est) - 1]
    must = set(exact[exact > kth + 2 * bound].index)
    assert must <= set(est["term"])
