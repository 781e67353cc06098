"""Next-day forecasts kept up to date as posts and case figures arrive, from a linear ensemble trained beforehand.

The stream maintains the daily counts of the listed words, as the streamed word count does for all words. After each
micro-batch every posting day that has a case figure is scored from them: late posts change the forecast of their day,
and a day whose figure isn't published yet waits for it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordcast.operators import linear, series, terms, text
from wordcast.streaming.tables import BatchTable, newest, summed
from wordcast.streaming.word_counts import MIN_LEN, post_changes, signed_counts, start

SHARDS = 4
#: A posting day has a row with a null term that counts its posts.
COUNTS = "day date, term string, n bigint"
FORECASTS = "day date, target_day date, value double, members int, predicted double, scored bigint"


def with_value(vectors: DataFrame, national: DataFrame) -> DataFrame:
    """``(day, features, value)``: listed counts followed by today's value, for days that have one."""
    value = F.col("value").cast("double")
    return vectors.join(national, "day").select(
        "day", F.concat(F.col("features").cast("array<double>"), F.array(value)).alias("features"), value.alias("value")
    )


def fit_post_model(clean_posts: DataFrame, stop_words: DataFrame, words: DataFrame, national: DataFrame,
                   k: int = SHARDS, train_fraction: float = 0.8) -> DataFrame:
    """``(members, intercept, coef)``: the averaged linear ensemble over post-count features, fitted on the
    chronologically first ``train_fraction`` of labelled days."""
    counts = text.daily_word_counts(clean_posts, stop_words, MIN_LEN, words)
    vectors = terms.daily_vectors(counts, words, words.count())
    labels = series.labelled_days(national).select("day", "label")
    rows = with_value(vectors, national).join(labels, "day")
    train = linear.assign_shards(series.split_by_fraction(rows, [], train_fraction).where("split = 'train'"), k)
    return linear.mean_model(linear.fit_linear(train, ["shard"]))


def score_days(counts: DataFrame, words: DataFrame, national: DataFrame, model: DataFrame) -> DataFrame:
    """``(day, target_day, value, members, predicted)`` for every posting day of ``counts`` that has a case figure.

    ``counts`` is ``(day, term, n)`` with a row of null term for each posting day, so that days without a listed word
    are scored too."""
    vectors = terms.vectors_of_days(counts.select("day").distinct(), counts, words, words.count())
    scored = linear.score_mean_model(with_value(vectors, national), model)
    return scored.select("day", F.date_add("day", 1).alias("target_day"), "value", "members", "predicted")


def forecast_table(spark: SparkSession, root: str) -> BatchTable:
    """The latest forecast of each day, with the number of the micro-batch that scored it."""
    return BatchTable(spark, f"{root.rstrip('/')}/forecasts", FORECASTS, newest("scored", "day"))


def start_forecast_stream(posts_stream: DataFrame, stop_words: DataFrame, words: DataFrame,
                          national: Callable[[], DataFrame], model: DataFrame, root: str, checkpoint: str,
                          available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start scoring; :func:`forecast_table` reads the result. ``national`` gives the case figures as they are at the
    time of each micro-batch."""
    spark = posts_stream.sparkSession
    counts = BatchTable(spark, f"{root.rstrip('/')}/counts", COUNTS, summed("day", "term"))
    forecasts = forecast_table(spark, root)

    def score(batch: DataFrame, batch_id: int) -> None:
        listed = signed_counts(batch, stop_words, words)
        posts = batch.groupBy("day").agg(F.sum("sign").cast("bigint").alias("n"))
        counts.add(listed.unionByName(posts.select("day", F.lit(None).cast("string").alias("term"), "n")), batch_id)
        scored = score_days(counts.rows(), words, national(), model)
        forecasts.add(scored.withColumn("scored", F.lit(batch_id).cast("bigint")), batch_id)

    return start(post_changes(posts_stream), score, checkpoint, available_now, processing_time)
