"""Ingest jobs: clean each raw source, quarantine bad rows with a reason, write clean rows by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.plans.inputs import Inputs
from wordcast.session import fresh_dir
from wordcast.sources.ingest import Ingested, write_ingested


def _written(spark: SparkSession, result: Ingested, out_dir: str | None) -> DataFrame:
    """Write both tables, by default to a new shared folder, and give the clean one as written."""
    folder = out_dir or fresh_dir(spark, "ingested")
    write_ingested(result, folder)
    return spark.read.schema(result.clean.schema).parquet(f"{folder}/clean").select(result.clean.columns)


def ingest_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean posts: one row per post_id (latest-fetched copy) with a valid post time; text kept as is.

    Like the other two sources they are written by day to ``<out_dir>/clean``, beside ``<out_dir>/quarantine``."""
    return _written(spark, Inputs(spark, tables_dir).posts, out_dir)


def ingest_term_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean pre-counted rows: strict counts, day from the file date, exact repeats once."""
    return _written(spark, Inputs(spark, tables_dir).term_counts, out_dir)


def ingest_daily_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current series: latest publication per (state, day) with a real calendar day."""
    return _written(spark, Inputs(spark, tables_dir).daily_cases, out_dir)
