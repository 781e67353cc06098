"""Trending words, reported while posts arrive.

The stream maintains the daily counts, as the streamed word count does. After each micro-batch the words whose counts
changed are rated again over all their days, since a late post changes the days after its own. The newest rating of a
word replaces all its earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordcast.operators.trends import word_heat
from wordcast.streaming.tables import BatchTable
from wordcast.streaming.word_counts import daily_counts, post_changes, signed_counts, start

LEAST_HEAT = 1.0
#: A rated word that doesn't trend on any day has one row without a day.
TRENDS = "day date, term string, n bigint, recent double, usual double, heat double, rated bigint"


def _newest_rating(parts: DataFrame) -> DataFrame:
    newest = F.max("rated").over(Window.partitionBy("term"))
    return parts.withColumn("newest", newest).where("rated = newest").drop("newest")


def trend_table(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root.rstrip('/')}/trends", TRENDS, _newest_rating)


def trending_words(spark: SparkSession, root: str) -> DataFrame:
    """``(day, term, n, recent, usual, heat)`` of the words that trend as of the last micro-batch."""
    return trend_table(spark, root).rows().where("day is not null").drop("rated")


def start_trend_stream(posts_stream: DataFrame, stop_words: DataFrame, root: str, checkpoint: str,
                       available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Start reporting; :func:`trending_words` reads the result at any time.

    A micro-batch that comes again after a stop changes neither table."""
    spark = posts_stream.sparkSession
    counts, trends = daily_counts(spark, root), trend_table(spark, root)

    def rate(batch: DataFrame, batch_id: int) -> None:
        counts.add(signed_counts(batch, stop_words), batch_id)
        words = counts.latest().select("term").distinct()
        rated = word_heat(counts.rows().join(words, "term", "left_semi")).where(F.col("heat") >= LEAST_HEAT)
        mark = F.lit(batch_id).cast("bigint")
        trends.add(words.withColumn("rated", mark).join(rated, "term", "left").select(*[part.split()[0] for part in TRENDS.split(", ")]), batch_id)

    return start(post_changes(posts_stream), rate, checkpoint, available_now, processing_time)
