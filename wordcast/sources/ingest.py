"""Cleaning ingest of the three raw sources: validate, quarantine with a reason, deduplicate.

Each ``clean_*`` function returns ``Ingested(clean, quarantine)``; ``write_ingested`` persists both,
the clean rows partitioned by day with dynamic partition overwrite so a rerun replaces the days it
writes instead of appending to them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.dates import day_from_yyyymmdd, parse_post_time, parse_term_day

# A count is one or more ASCII digits, optionally padded with spaces.
COUNT_PATTERN = r"^ *[0-9]+ *\z"


class Ingested(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame
    #: The clean rows of pre-counted files before exact repeats are put together; for what needs no counts.
    valid: DataFrame | None = None


def latest_copy(df: DataFrame, key: list[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_col`` (rows tied there are identical copies)."""
    w = Window.partitionBy(*key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def clean_posts(posts: DataFrame) -> Ingested:
    """One row per post_id (its latest-fetched copy) with a valid post time.

    Clean columns: post_id, day, posted_at, user_name, text, fetched_at. The text is kept byte for byte.
    Quarantine: the chosen copy's raw columns plus ``reason`` ('null_date' or 'invalid_date').
    """
    chosen = latest_copy(posts.where(F.col("post_id").isNotNull()), ["post_id"], "fetched_at")
    parsed = chosen.withColumn("posted_at", parse_post_time(F.col("date")))
    clean = parsed.where(F.col("posted_at").isNotNull()).select(
        "post_id",
        F.to_date("posted_at").alias("day"),
        "posted_at",
        "user_name",
        "text",
        "fetched_at",
    )
    quarantine = parsed.where(F.col("posted_at").isNull()).select(
        *posts.columns,
        F.when(F.col("date").isNull(), F.lit("null_date")).otherwise(F.lit("invalid_date")).alias("reason"),
    )
    return Ingested(clean, quarantine)


def clean_term_counts(term_counts: DataFrame) -> Ingested:
    """Strictly parsed pre-counted rows, each distinct valid row once.

    Clean columns: batch_id, term, n, day. A count must be digits (space padding allowed) and fit in 64
    bits; the day is the leading 'yyyy-MM-dd' of the file date, time part dropped with no zone shift.
    """
    n_text = F.col("n")
    n_value = F.when(n_text.rlike(COUNT_PATTERN), F.trim(n_text).try_cast("bigint"))
    day = parse_term_day(F.col("date"))
    reason = (
        F.when(F.col("word1").isNull(), F.lit("null_term"))
        .when(n_text.isNull(), F.lit("null_count"))
        .when(n_value.isNull(), F.lit("bad_count"))
        .when(F.col("date").isNull(), F.lit("null_date"))
        .when(day.isNull(), F.lit("bad_date"))
    )
    tagged = term_counts.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(
        "batch_id", F.col("word1").alias("term"), n_value.alias("n"), day.alias("day")
    )
    return Ingested(valid.distinct(), tagged.where(F.col("reason").isNotNull()), valid)


def clean_daily_cases(daily_cases: DataFrame) -> Ingested:
    """The current figure per (state, day): the latest publication, with a real calendar day.

    Clean columns: state, day, value, positive, tests, deaths, hospitalized, last_modified.
    """
    day = day_from_yyyymmdd(F.col("date"))
    tagged = daily_cases.withColumn("day", day)
    latest = latest_copy(tagged.where(F.col("day").isNotNull()), ["state", "day"], "lastModified")
    clean = latest.select(
        "state",
        "day",
        F.col("positiveIncrease").alias("value"),
        "positive",
        F.col("totalTestResultsIncrease").alias("tests"),
        F.col("deathIncrease").alias("deaths"),
        F.col("hospitalizedCurrently").alias("hospitalized"),
        F.col("lastModified").cast("timestamp_ntz").alias("last_modified"),
    )
    quarantine = tagged.where(F.col("day").isNull()).drop("day").withColumn("reason", F.lit("invalid_date"))
    return Ingested(clean, quarantine)


def write_ingested(result: Ingested, out_dir: str, partition_col: str = "day") -> None:
    """Write clean rows partitioned by ``partition_col`` (replacing only the partitions written) and the
    quarantine rows beside them."""
    # Each day has one file, or a few if it is large: Spark splits partitions that grow too big.
    (
        result.clean.hint("rebalance", partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(f"{out_dir}/clean")
    )
    result.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
