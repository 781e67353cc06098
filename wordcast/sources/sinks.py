"""Writers for vocabularies, reports and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_vocabulary(vocab: DataFrame, path: str) -> None:
    """Save an ordered word list ``(idx, term, ...)``, replacing any earlier one; order lives in ``idx``."""
    write_table(vocab, path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved word list for a later stage."""
    return spark.read.parquet(path)


def write_report(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Save each named report table as ``<out_dir>/<name>``."""
    for name, df in tables.items():
        write_table(df, f"{out_dir}/{name}")


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
