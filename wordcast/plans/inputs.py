"""The cleaned inputs of one folder of raw tables, built lazily and shared by the jobs of one run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators.series import national_series
from wordcast.sources import ingest, readers

# Defaults of the deployment: the first modelled day, the posting span and the raw-text cutoff.
FLOOR = "2024-03-01"
POST_SPAN = ("2024-01-20", "2024-11-04")
TEXT_CUTOFF = "2024-09-15"
SEED = 42


class Inputs:
    """Raw and cleaned tables of ``tables_dir`` (each ``<name>.parquet``)."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def raw(self, name: str) -> DataFrame:
        return readers.table(self.spark, self.tables_dir, name)

    @cached_property
    def posts(self) -> ingest.Ingested:
        return ingest.clean_posts(self.raw("posts"))

    @cached_property
    def latest_posts(self) -> DataFrame:
        """One copy per post_id (the latest fetched), dated or not."""
        return ingest.latest_copy(self.raw("posts").where("post_id is not null"), ["post_id"], "fetched_at")

    @property
    def clean_posts(self) -> DataFrame:
        return self.posts.clean

    @cached_property
    def stop_words(self) -> DataFrame:
        return readers.english_stop_words(self.raw("stop_words"))

    @cached_property
    def term_counts(self) -> ingest.Ingested:
        return ingest.clean_term_counts(self.raw("term_counts"))

    @property
    def clean_counts(self) -> DataFrame:
        return self.term_counts.clean

    def listed_counts(self, words: DataFrame) -> DataFrame:
        """Clean pre-counted rows of the listed words only; other rows go before anything is shuffled."""
        listed = words.select(F.col("term").alias("word1"))
        return ingest.clean_term_counts(self.raw("term_counts").join(listed, "word1", "left_semi")).clean

    @cached_property
    def count_days(self) -> DataFrame:
        """The days that have pre-counted words, listed or not."""
        return self.valid_counts.select("day").distinct()

    @property
    def valid_counts(self) -> DataFrame:
        """Clean pre-counted rows in which exact repeats still stand."""
        return self.term_counts.valid

    @cached_property
    def daily_cases(self) -> ingest.Ingested:
        return ingest.clean_daily_cases(self.raw("daily_cases"))

    @property
    def series(self) -> DataFrame:
        return self.daily_cases.clean

    @property
    def national(self) -> DataFrame:
        return national_series(self.series)

    def word_list(self, list_name: str) -> DataFrame:
        return readers.word_list(self.raw("term_lists"), list_name)
