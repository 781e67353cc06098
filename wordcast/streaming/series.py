"""The current daily series kept up to date as figures are published and revised.

A newer publication replaces an older one of the same region and day. Publications that come late or twice change
nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordcast.functions.dates import day_from_yyyymmdd
from wordcast.sources import schemas
from wordcast.streaming.tables import BatchTable, newest
from wordcast.streaming.word_counts import start

SERIES = (
    "state string, day date, value bigint, positive bigint, tests bigint, deaths bigint, hospitalized bigint, "
    "last_modified timestamp_ntz"
)


def series_rows(raw: DataFrame) -> DataFrame:
    """The latest publication of each region and day in ``raw``, with the columns of the current series."""
    rows = raw.select(
        "state",
        day_from_yyyymmdd(F.col("date")).alias("day"),
        F.col("positiveIncrease").alias("value"),
        "positive",
        F.col("totalTestResultsIncrease").alias("tests"),
        F.col("deathIncrease").alias("deaths"),
        F.col("hospitalizedCurrently").alias("hospitalized"),
        F.col("lastModified").cast("timestamp_ntz").alias("last_modified"),
    )
    return newest("last_modified", "state", "day")(rows.where(F.col("day").isNotNull()))


class SeriesRevisions:
    """The current series under ``root``, merged from batches of publications with rising ids."""

    def __init__(self, spark: SparkSession, root: str):
        self.stored = BatchTable(spark, root, SERIES, newest("last_modified", "state", "day"))

    def last_applied(self) -> int:
        return self.stored.last()

    def merge(self, raw_batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of raw publications; applying it again changes nothing."""
        self.stored.add(series_rows(raw_batch), batch_id)

    def table(self) -> DataFrame:
        return self.stored.rows()


def read_publications_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1000) -> DataFrame:
    """Publication files arriving in ``folder`` as a stream with the declared schema."""
    return spark.readStream.schema(schemas.DAILY_CASES).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def start_series_stream(publications: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start merging a stream of publications into the series that ``SeriesRevisions(spark, root)`` reads."""
    job = SeriesRevisions(publications.sparkSession, root)
    return start(publications, job.merge, checkpoint, available_now, processing_time)
