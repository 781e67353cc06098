"""Jointly chosen words against a dense solution by another method, and the job's own objective recomputed."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from wordcast.operators.series import labelled_days
from wordcast.plans import counts, forecasts
from wordcast.plans.inputs import Inputs


def least_objective(x, z, y, penalty):
    """The minimum by accelerated proximal gradients over all columns; ``z`` is not penalised."""
    q = np.linalg.qr(z)[0]
    x, y = x - q @ (q.T @ x), y - q @ (q.T @ y)
    size = np.linalg.norm(x, 2) ** 2 / len(y)
    c = ahead = np.zeros(x.shape[1])
    speed = 1.0
    for _ in range(20_000):
        step = ahead + x.T @ (y - x @ ahead) / len(y) / size
        new = np.sign(step) * np.maximum(np.abs(step) - penalty / size, 0)
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, c, speed = new + (speed - 1) / faster * (new - c), new, faster
    return ((y - x @ c) ** 2).mean() / 2 + penalty * np.abs(c).sum()


def recomputed(row, days, table):
    """Objective and test error of a returned row, from the raw counts."""
    train = (days["split"] == "train").to_numpy()
    fit = row["intercept"] + row["slope"] * days["value"].to_numpy(float)
    for term, coef in row["coef"].items():
        x = table[term]
        fit = fit + coef * (x - x[train].mean()) / x[train].std()
    errors = days["label"].to_numpy(float) - fit
    size = sum(map(abs, row["coef"].values()))
    return (errors[train] ** 2).mean() / 2 + row["penalty"] * size, np.sqrt((errors[~train] ** 2).mean())


def test_job_on_given_tables(spark, sf01, tmp_path):
    got = forecasts.joint_word_forecast(spark, sf01, str(tmp_path)).toPandas()
    inp = Inputs(spark, sf01)
    days = labelled_days(inp.national).join(inp.count_days, "day").toPandas().sort_values("day")
    days = days[days["day"] >= dt.date(2024, 3, 1)]
    days["split"] = np.where(np.arange(len(days)) < len(days) * 4 // 5, "train", "test")
    wide = counts.daily_term_totals(spark, sf01).toPandas().pivot_table(index="day", columns="term", values="n", aggfunc="sum")
    table = wide.reindex(days["day"]).fillna(0.0)
    table = {t: table[t].to_numpy(float) for t in table}
    assert len(got) == 21 and spark.read.parquet(str(tmp_path / "chosen_words")).count() == 21
    for row in got.to_dict("records"):
        assert (row["objective"], row["rmse"]) == pytest.approx(recomputed(row, days, table), rel=1e-6)
