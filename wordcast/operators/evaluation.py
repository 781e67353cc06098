"""Forecast evaluation: errors, RMSE, tolerance counts and the tables behind the charts.

A forecast is a DataFrame with ``day``, ``value`` (today), ``actual`` (tomorrow) and ``predicted``,
plus optional key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.operators.scalars import attach
from wordcast.operators.series import positions
from wordcast.session import materialize

TOLERANCES = (0.1, 0.4, 0.5)


def forecast_errors(forecast: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Add ``diff = predicted - actual`` and ``ratio = predicted / actual`` (NULL when actual is 0)."""
    return forecast.select(
        *keys,
        "day",
        "actual",
        "predicted",
        (F.col("predicted") - F.col("actual")).alias("diff"),
        F.try_divide(F.col("predicted"), F.col("actual")).alias("ratio"),
    )


def within(t: float):
    """Counts a forecast within share ``t`` of the truth: |predicted - actual| <= t * |actual|."""
    return F.count_if(F.abs(F.col("predicted") - F.col("actual")) <= F.lit(t) * F.abs(F.col("actual")))


def rmse(forecast: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """``(n, rmse)``: root mean squared error over the forecast days."""
    return forecast.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("rmse"),
    )


def accuracy(forecast: DataFrame, keys: list[str] | tuple = (), tolerances=TOLERANCES) -> DataFrame:
    """One row per key: n_test, rmse and ``within_<pct>`` counts."""
    return forecast.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("rmse"),
        *[within(t).alias(f"within_{round(t * 100)}") for t in tolerances],
    )


def within_tolerance(forecast: DataFrame, tolerances=TOLERANCES) -> DataFrame:
    """``(tolerance, n_within, n_test, share)`` per tolerance."""
    counts = forecast.agg(F.count(F.lit(1)).alias("n_test"), *[within(t).alias(f"w{i}") for i, t in enumerate(tolerances)])
    rows = F.explode(
        F.array(*[F.struct(F.lit(float(t)).alias("tolerance"), F.col(f"w{i}").alias("n_within")) for i, t in enumerate(tolerances)])
    )
    return counts.select("n_test", rows.alias("r")).select(
        "r.tolerance",
        "r.n_within",
        "n_test",
        F.try_divide(F.col("r.n_within").cast("double"), F.col("n_test").cast("double")).alias("share"),
    )


def ratio_histogram(errors: DataFrame, bins: int = 10) -> DataFrame:
    """``(bin, lo, hi, n)``: equal-width bins from the least to the greatest ratio, the last bin closed.

    All ratios equal to v span v - 0.5 to v + 0.5. No ratio gives no rows."""
    ratios = errors.where(F.col("ratio").isNotNull()).select("ratio")
    edges = ratios.agg(F.min("ratio").alias("lo"), F.max("ratio").alias("hi")).first()
    spark = errors.sparkSession
    if edges is None or edges["lo"] is None:
        return spark.createDataFrame([], "bin int, lo double, hi double, n bigint")
    lo, hi = float(edges["lo"]), float(edges["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    bucket = F.least(F.floor((F.col("ratio") - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)), F.lit(bins - 1))
    counts = ratios.groupBy(bucket.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return (
        spark.range(bins)
        .select(F.col("id").cast("int").alias("bin"))
        .join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def calibration_points(forecast: DataFrame) -> DataFrame:
    """``(day, actual, predicted, line_lo, line_hi)``: the identity line runs from the least to the greatest
    actual."""
    line = forecast.agg(F.min("actual").alias("line_lo"), F.max("actual").alias("line_hi"))
    return attach(forecast.select("day", "actual", "predicted"), line)


def persistence_points(forecast: DataFrame) -> DataFrame:
    """``(day, series, value, next_value)``: today's value against tomorrow's actual and predicted values."""
    return forecast.select(
        "day",
        "value",
        F.explode(
            F.array(
                F.struct(F.lit("actual").alias("series"), F.col("actual").alias("next_value")),
                F.struct(F.lit("predicted").alias("series"), F.col("predicted").alias("next_value")),
            )
        ).alias("p"),
    ).select("day", "p.series", "value", "p.next_value")


def trend_series(forecast: DataFrame) -> DataFrame:
    """``(step, day, series, y)``: actual and predicted in day order against the zero-based step."""
    stepped = positions(forecast.select("day", "actual", "predicted"))
    return stepped.select(
        "step",
        "day",
        F.explode(
            F.array(
                F.struct(F.lit("actual").alias("series"), F.col("actual").alias("y")),
                F.struct(F.lit("predicted").alias("series"), F.col("predicted").alias("y")),
            )
        ).alias("p"),
    ).select("step", "day", "p.series", "p.y")


def split_summary(split_rows: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """``(train, test, train_pct)``: split sizes and 100 * train / total truncated to an integer."""
    counts = split_rows.groupBy(*keys).agg(
        F.count_if(F.col("split") == "train").alias("train"), F.count_if(F.col("split") == "test").alias("test")
    )
    return counts.select(
        *keys,
        "train",
        "test",
        F.floor(F.col("train") * 100 / (F.col("train") + F.col("test"))).cast("int").alias("train_pct"),
    )


def label_stats(rows: DataFrame, scope: str | None = "test", keys: list[str] | tuple = ()) -> DataFrame:
    """``(n, mean, std)`` of the labels of one split (``None`` for all rows); std divides by n."""
    chosen = rows if scope is None else rows.where(F.col("split") == scope)
    return chosen.groupBy(*keys).agg(
        F.count("label").alias("n"), F.avg("label").alias("mean"), F.stddev_pop("label").alias("std")
    )


def pooled_label_stats(train: DataFrame, test: DataFrame) -> DataFrame:
    """``(n, mean, std)`` over train and test labels together; a label on several days counts each time."""
    pooled = train.select("label").unionByName(test.select("label"))
    return label_stats(pooled, scope=None)


def prediction_intervals(forecast: DataFrame) -> DataFrame:
    """``(state, day, predicted, lower, upper, actual, inside)``: a range that should hold eight of ten true values.

    ``forecast``: ``(state, day, value, actual, predicted)``. Errors are taken relative to today's value, 1 at least. A
    day's range spans the inner eight tenths of the errors of all states' earlier days; with fewer than nine of them, or
    without a prediction, it is null. Each error is ranked once for every later test day; these are few."""
    unit = F.greatest("value", F.lit(1.0))
    rows = materialize(forecast.withColumn("unit", unit).withColumn("error", (F.col("actual") - F.col("predicted")) / F.col("unit")))
    days = rows.agg(F.array_sort(F.collect_set("day")).alias("days"))
    later = F.explode(F.filter("days", lambda d: d > F.col("day"))).alias("of")
    past = attach(rows.where("error is not null").select("day", "error"), days).select(later, "error")
    own = Window.partitionBy("of")
    ranked = past.withColumn("m", F.count(F.lit(1)).over(own)).withColumn("place", F.row_number().over(own.orderBy("error")))
    low, high = F.floor((F.col("m") + 1) / 10), F.ceil(9 * (F.col("m") + 1) / 10)
    bounds = ranked.where("m >= 9").groupBy(F.col("of").alias("day")).agg(
        F.max(F.when(F.col("place") == low, F.col("error"))).alias("a"), F.max(F.when(F.col("place") == high, F.col("error"))).alias("b")
    )
    lower, upper = (F.col("predicted") + F.col(c) * F.col("unit") for c in ("a", "b"))
    ranged = rows.join(bounds, "day", "left").withColumn("lower", lower).withColumn("upper", upper)
    inside = (F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper"))
    return ranged.select("state", "day", "predicted", "lower", "upper", "actual", inside.alias("inside"))


def interval_coverage(intervals: DataFrame) -> DataFrame:
    """``(n, inside, share)``: how many true values lie in their ranges, of the rows that have one."""
    return intervals.where("inside is not null").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("inside").alias("inside"), F.avg(F.col("inside").cast("int")).alias("share")
    )
