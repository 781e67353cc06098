"""Topic factors against a dense decomposition."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from wordcast.operators import factors
from wordcast.plans import counts


def check(got, table, terms):
    """``table``: days by terms, centred."""
    singular = np.linalg.svd(table, compute_uv=False)
    wide = got.pivot(index="term", columns="factor", values="weight").loc[terms].to_numpy()
    strength = got.groupby("factor")["strength"].first().to_numpy()
    assert strength == pytest.approx(singular[: len(strength)], rel=1e-6)
    assert np.sqrt(((table @ wide) ** 2).sum(0)) == pytest.approx(strength, rel=1e-6)
    assert wide.T @ wide == pytest.approx(np.eye(len(strength)), abs=1e-7)
    return strength


def test_given_tables(spark, sf01, tmp_path):
    got = counts.topic_factors(spark, sf01, out_dir=str(tmp_path)).toPandas()
    wide = counts.daily_term_totals(spark, sf01).toPandas().pivot_table(index="day", columns="term", values="n", aggfunc="sum")
    table = np.log1p(wide.fillna(0.0).to_numpy(float))
    table -= table.mean(0)
    assert len(got) == 10 * wide.shape[1]
    strength = check(got, table, list(wide.columns))
    days = spark.read.parquet(str(tmp_path / "factor_days")).toPandas().pivot(index="day", columns="factor", values="value")
    assert np.sqrt((days.to_numpy() ** 2).sum(0)) == pytest.approx(strength, rel=1e-6) and len(days) == len(wide)


def test_fewer_factors_than_asked_for(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(4)]
    numbered = spark.createDataFrame([(d, i) for i, d in enumerate(days)], "day date, step int")
    rows = [(d, t, n) for t, own in {"a": (1, 5, 0, 2), "b": (1, 5, 0, 2), "same": (3, 3, 3, 3)}.items() for d, n in zip(days, own) if n]
    columns = factors.log_counts(spark.createDataFrame(rows, "day date, term string, n long"), numbered)
    got, values = factors.principal_factors(columns, 4)
    assert {(r.factor, r.term): round(abs(r.weight), 6) for r in got.collect()} == {(1, "a"): 0.707107, (1, "b"): 0.707107, (1, "same"): 0.0}
    assert values.shape == (1, 4)
    flat, values = factors.principal_factors(columns.where("term = 'same'"), 4)
    assert flat.collect() == [] and values.shape == (0, 4)
