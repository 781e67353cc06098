"""Session helpers: the shared work folder and tables kept in it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, the home of every table this library keeps.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a local
    session without one gets a private folder; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    made = tempfile.mkdtemp(prefix="wordcast-")
    sc.setCheckpointDir(made)
    return (sc.getCheckpointDir() or made).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder, one per run."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for the small modelling tables that several fits and scorings reuse: it cuts the lineage back to
    the text, so a lost executor re-reads the checkpoint instead of recounting words."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from the written copy.

    Unlike a checkpoint the copy is columnar, so later reads prune columns, and Spark knows its size: a small
    one is broadcast in joins by Spark's own threshold, a large one is shuffled."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
