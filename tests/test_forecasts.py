"""Ensembles and plans: repeatable forests, saved ones, many members, and word lists applied before any shuffle."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wordcast.operators import ensembles, linear
from wordcast.plans import counts, forecasts

START = dt.date(2024, 3, 1)
ROWS = "shard int, day date, features array<double>, value double, label double"


@pytest.fixture
def days(spark):
    draw = random.Random(8)
    made = [
        (i % 2, START + dt.timedelta(i), [float(draw.randrange(9)), float(i)], float(i), float(draw.randrange(100)))
        for i in range(40)
    ]
    return spark.createDataFrame(made, ROWS)


def forest_rows(days, test):
    models = ensembles.fit_members(days, ensembles.forest(5, seed=3))
    return sorted(tuple(r) for r in ensembles.ensemble_forecast(test, models).collect())


def test_the_same_seed_gives_the_same_forests_under_other_settings(spark, days):
    first = forest_rows(days, days)
    assert all(0 <= r[3] <= 99 for r in first)
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert forest_rows(days.repartition(5), days) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_saved_forests_score_as_the_fitted_ones(days, tmp_path):
    models = ensembles.fit_members(days, ensembles.forest(5, seed=3))
    for shard, model in models.items():
        model.write().overwrite().save(f"{tmp_path}/{shard}")
    loaded = forecasts.score_forests(days, {s: f"{tmp_path}/{s}" for s in models})
    fitted = ensembles.ensemble_forecast(days, models).select("day", "predicted")
    assert sorted(map(tuple, loaded.select("day", "predicted").collect())) == sorted(map(tuple, fitted.collect()))


def test_more_than_256_members_predict(spark, days):
    members = spark.createDataFrame(
        [(s, 1, float(s), [1.0, 0.0]) for s in range(300)], "shard int, n_rows bigint, intercept double, coef array<double>"
    )
    found = linear.member_predictions(days.limit(2), members)
    assert found.count() == 600
    first = days.limit(1).first()
    one = found.where((F.col("day") == F.lit(first.day)) & (F.col("shard") == 299)).first()
    assert one.predicted == 299 + first.features[0]


def test_a_region_without_train_days_keeps_its_test_days(spark, days):
    model = linear.mean_model(linear.fit_linear(days.withColumn("state", F.lit("AA")), ["state", "shard"]), ["state"])
    scored = linear.score_mean_model(days.withColumn("state", F.lit("BB")), model, ["state"])
    assert scored.count() == 40 and scored.where("predicted is not null").count() == 0


def test_word_lists_are_applied_before_the_first_shuffle(spark, sf001):
    plan = counts.daily_vectors(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("term_counts.parquet")]
    assert "LeftSemi" in above[above.rindex("Exchange hashpartitioning") :]
    assert plan.count("term_counts.parquet") == 1


def test_contributions_add_up_to_the_forecast(spark, sf01):
    parts = forecasts.forecast_contributions(spark, sf01).groupBy("day").agg(F.sum("contribution").alias("sum"))
    both = parts.join(forecasts.linear_forecast(spark, sf01), "day")
    assert both.count() == parts.count() > 0
    assert both.where("abs(sum - predicted) > 1e-6 * abs(predicted) + 1e-6").count() == 0
