"""Jobs over the daily series: labels, gaps, coverage, the chronological split and the AR(1) baseline,
plus the evaluation tables of the baseline forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.dates import day_from_yyyymmdd
from wordcast.operators import baseline, evaluation, revisions, segments, series, text
from wordcast.plans.inputs import FLOOR, POST_SPAN, Inputs
from wordcast.session import materialize
from wordcast.sources.sinks import write_report


def national_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current national daily value series ``(day, value)``."""
    return Inputs(spark, tables_dir).national


def next_day_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's value with the next calendar day's value and the next row's value as labels."""
    return series.next_day_labels(Inputs(spark, tables_dir).series)


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days inside each region's span that have no figure or a null value."""
    return series.series_gaps(Inputs(spark, tables_dir).series)


def series_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches between the days on which each region's trend changed, with their slopes."""
    return segments.series_breaks(Inputs(spark, tables_dir).series)


def day_coverage(spark: SparkSession, tables_dir: str, start: str = POST_SPAN[0], end: str = POST_SPAN[1]) -> DataFrame:
    """For every calendar day of the posting span: posts, pre-counted words, value and label present?"""
    inp = Inputs(spark, tables_dir)
    cal = text.calendar(inp.national, start, end)
    return series.day_coverage(
        cal, text.posting_days(inp.clean_posts), inp.clean_counts.select("day").distinct(), inp.national
    )


def labelled_from(values: DataFrame, start: str = FLOOR, keys: list[str] | tuple = ()) -> DataFrame:
    """Days with a value and a next-calendar-day label, on or after ``start``."""
    return series.labelled_days(values, keys).where(F.col("day") >= F.lit(start).cast("date"))


def national_split(inp: Inputs, start: str = FLOOR, train_fraction: float = 0.8) -> DataFrame:
    """``(day, value, label, step, split)`` of the labelled national days from ``start``."""
    return series.split_by_fraction(labelled_from(inp.national, start), train_fraction=train_fraction)


def split_by_fraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chronological 80/20 split of the labelled national days: ``(day, step, split)``."""
    return national_split(Inputs(spark, tables_dir)).select("day", "step", "split")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test sizes and the truncated train percentage."""
    return evaluation.split_summary(national_split(Inputs(spark, tables_dir)))


def label_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population standard deviation of the test labels."""
    return evaluation.label_stats(national_split(Inputs(spark, tables_dir)), "test")


def pooled_label_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population standard deviation of all labels, train and test together."""
    rows = national_split(Inputs(spark, tables_dir))
    return evaluation.pooled_label_stats(rows.where("split = 'train'"), rows.where("split = 'test'"))


def fit_ar1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares of tomorrow's value on today's over the training days: ``(n_train, slope, intercept)``."""
    return baseline.fit_ar1(national_split(Inputs(spark, tables_dir)).where("split = 'train'"))


def ar1_rows(inp: Inputs) -> DataFrame:
    rows = national_split(inp)
    model = baseline.fit_ar1(rows.where("split = 'train'"))
    return baseline.ar1_predict(rows.where("split = 'test'"), model)


def ar1_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The baseline forecast of every test day ``(day, value, actual, predicted)``.

    With ``out_dir`` it also writes the split sizes, RMSE, test label statistics and the chart tables."""
    inp = Inputs(spark, tables_dir)
    forecast = ar1_rows(inp)
    if out_dir:
        rows = national_split(inp)
        write_report(report_tables(forecast, rows), out_dir)
    return forecast


def report_tables(forecast: DataFrame, split_rows: DataFrame) -> dict[str, DataFrame]:
    """The tables a forecast job writes beside its forecast."""
    errors = evaluation.forecast_errors(forecast)
    return {
        "forecast": forecast,
        "split_summary": evaluation.split_summary(split_rows),
        "rmse": evaluation.rmse(forecast),
        "label_stats": evaluation.label_stats(split_rows, "test"),
        "errors": errors,
        "ratio_histogram": evaluation.ratio_histogram(errors),
        "calibration_points": evaluation.calibration_points(forecast),
        "persistence_points": evaluation.persistence_points(forecast),
        "trend_series": evaluation.trend_series(forecast),
    }


def ar1_forecast_by_state(spark: SparkSession, tables_dir: str, start: str = FLOOR) -> DataFrame:
    """The baseline fitted and evaluated separately for every region and the national figure, in one job."""
    inp = Inputs(spark, tables_dir)
    values = inp.series.select("state", "day", F.col("value").cast("double").alias("value"))
    rows = series.split_by_fraction(labelled_from(values, start, ["state"]), ["state"])
    model = baseline.fit_ar1(rows.where("split = 'train'"), ["state"])
    return baseline.ar1_predict(rows.where("split = 'test'"), model, ["state"])


def forecast_as_published(spark: SparkSession, tables_dir: str, start: str = FLOOR) -> DataFrame:
    """The regional baseline as it could have run: each test day from the figures published by then.

    A day is forecast at ``known_at``, when its own figure first came out. Later corrections change neither the fit
    nor the value that it starts from, only the ``actual`` that it is compared with."""
    figures = Inputs(spark, tables_dir).raw("daily_cases").select(
        "state",
        day_from_yyyymmdd(F.col("date")).alias("day"),
        F.col("lastModified").cast("timestamp_ntz").alias("at"),
        F.col("positiveIncrease").alias("value"),
    )
    # Copies of a publication are equal.
    published = materialize(figures.where("day is not null").dropDuplicates(["state", "day", "at"]))
    first = published.where("value is not null").groupBy("state", "day").agg(F.min(F.struct("at", "value")).alias("first"))
    tests = ar1_forecast_by_state(spark, tables_dir, start).select("state", "day", "actual")
    asked = materialize(tests.join(first, ["state", "day"]).select("state", "day", "first.at", "first.value", "actual"))
    fits = revisions.fits_as_published(published, asked.select("state", "day", "at"), start)
    value = F.col("value").cast("double")
    return asked.join(fits, ["state", "day"]).select(
        "state", "day", F.col("at").alias("known_at"), "n_train", value.alias("value"), "actual",
        (F.col("intercept") + F.col("slope") * value).alias("predicted"),
    )


def rolling_origin_ar1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step-ahead backtest: each test day predicted from a fit on all earlier kept days."""
    return baseline.rolling_ar1(national_split(Inputs(spark, tables_dir)))


def forecast_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Difference and ratio of prediction to truth for every baseline forecast day."""
    return evaluation.forecast_errors(ar1_rows(Inputs(spark, tables_dir)))


def forecast_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root mean squared error of the baseline forecast."""
    return evaluation.rmse(ar1_rows(Inputs(spark, tables_dir)))


def within_tolerance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline forecasts within 10%, 40% and 50% of the truth."""
    return evaluation.within_tolerance(ar1_rows(Inputs(spark, tables_dir)))


def ratio_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-bin histogram of the baseline's predicted-to-actual ratios."""
    return evaluation.ratio_histogram(evaluation.forecast_errors(ar1_rows(Inputs(spark, tables_dir))))


def calibration_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual against predicted with the identity line's end points."""
    return evaluation.calibration_points(ar1_rows(Inputs(spark, tables_dir)))


def persistence_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's value against tomorrow's actual and predicted values."""
    return evaluation.persistence_points(ar1_rows(Inputs(spark, tables_dir)))


def trend_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual and predicted in day order against a step number."""
    return evaluation.trend_series(ar1_rows(Inputs(spark, tables_dir)))
