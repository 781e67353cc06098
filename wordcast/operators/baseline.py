"""The text-free baseline: least squares of tomorrow's value on today's value (AR(1) with intercept)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.operators.scalars import attach
from wordcast.operators.series import exclusive_prefix_sums


def fit_ar1(train: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """``(n_train, slope, intercept)`` per key of ``label = intercept + slope * value``; NULL slope and
    intercept when every value is equal."""
    return train.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_train"),
        F.regr_slope("label", "value").alias("slope"),
        F.regr_intercept("label", "value").alias("intercept"),
    )


def ar1_predict(rows: DataFrame, model: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """``(keys, day, value, actual, predicted)`` with ``predicted = intercept + slope * value``."""
    scored = attach(rows, model.select(*keys, "slope", "intercept"), keys)
    return scored.select(
        *keys,
        "day",
        "value",
        F.col("label").alias("actual"),
        (F.col("intercept") + F.col("slope") * F.col("value")).alias("predicted"),
    )


def rolling_ar1(rows: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """One step ahead backtest: for every test row, the AR(1) fit on all rows of its key strictly before it.

    Running sums of the centred moments come from a two-level scan (see ``exclusive_prefix_sums``), so each
    refit costs O(1) and no row is paired with its predecessors. ``(keys, day, n_train, actual, predicted)``.
    """
    keys = list(keys)
    centres = rows.groupBy(*keys).agg(F.avg("value").alias("_cx"), F.avg("label").alias("_cy"))
    shifted = attach(rows, centres, keys).select(
        *keys,
        "day",
        "split",
        "value",
        "label",
        F.lit(1).cast("bigint").alias("c"),
        (F.col("value") - F.col("_cx")).alias("x"),
        (F.col("label") - F.col("_cy")).alias("y"),
        "_cx",
        "_cy",
    )
    moments = shifted.withColumn("xx", F.col("x") * F.col("x")).withColumn("xy", F.col("x") * F.col("y"))
    run = exclusive_prefix_sums(moments, ["c", "x", "y", "xx", "xy"], keys).where(F.col("split") == "test")
    n = F.col("cum_c")
    sxx = F.col("cum_xx") - F.col("cum_x") * F.col("cum_x") / n
    sxy = F.col("cum_xy") - F.col("cum_x") * F.col("cum_y") / n
    slope = F.when((n > 1) & (sxx > F.lit(1e-12) * F.col("cum_xx")), sxy / sxx)
    mean_x = F.col("cum_x") / n + F.col("_cx")
    mean_y = F.col("cum_y") / n + F.col("_cy")
    return run.select(
        *keys,
        "day",
        n.alias("n_train"),
        F.col("label").alias("actual"),
        (mean_y + slope * (F.col("value") - mean_x)).alias("predicted"),
    )
