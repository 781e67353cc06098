"""Readers for the raw inputs, always with a declared schema.

Parquet folders are read with ``table``; CSV exports (quoted fields may hold newlines and doubled
quotes) with the ``*_csv`` readers. Both give the same column names and types.
"""

from __future__ import annotations

import csv
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordcast.sources import schemas


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` (``<tables_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Stands for a quoted empty field while a file is read, so that it isn't taken for a missing one.
EMPTY = "\0empty"


class Imported(NamedTuple):
    rows: DataFrame
    rejected: DataFrame


def _by_header(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files at ``path``, a file, folder or glob, grouped by the columns of their first line."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.globStatus(at) or []
    listed = [f for s in found for f in (files.listStatus(s.getPath()) if s.isDirectory() else [s])]
    groups: dict[tuple[str, ...], list[str]] = {}
    for status in listed:
        name = status.getPath().getName()
        if status.isFile() and status.getLen() and name[0] not in "_.":
            stream = files.open(status.getPath())
            try:
                columns = next(csv.reader([stream.readLine()]))
            finally:
                stream.close()
            groups.setdefault(tuple(columns), []).append(str(status.getPath()))
    return groups


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> Imported:
    """Headed CSV files as a typed table. Columns are found by name, in whatever order a file has them.

    Fields may be quoted and hold line breaks; an empty field is null, a quoted empty one is empty text. A record with
    a value that doesn't fit its column's type is in ``rejected``, all as text, with the names of those columns in
    ``reason``. Raises ValueError if a file lacks a column."""
    names, parts = schema.fieldNames(), []
    for header, files in _by_header(spark, path).items():
        if missing := set(names) - set(header):
            raise ValueError(f"{files[0]} lacks the columns {sorted(missing)}")
        texts = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "emptyValue": EMPTY}
        read = spark.read.schema(texts).options(**options).csv(files)
        given = {name: F.when(F.col(f"c{i}") == EMPTY, "").otherwise(F.col(f"c{i}")) for i, name in enumerate(header)}
        parts.append(read.select(*[given[name].alias(name) for name in names]))
    if not parts:
        raise ValueError(f"no CSV files at {path}")
    every = reduce(DataFrame.unionByName, parts)
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema]
    misfits = [F.when(F.col(f.name).isNotNull() & t.isNull(), F.lit(f.name)) for f, t in zip(schema, typed)]
    checked = every.withColumn("reason", F.concat_ws(", ", *misfits))
    return Imported(checked.where("reason = ''").select(*typed), checked.where("reason <> ''"))


def posts_csv(spark: SparkSession, path: str) -> Imported:
    """Posts exported as headed CSV with multi-line quoted text."""
    return read_csv(spark, path, schemas.POSTS)


def term_counts_csv(spark: SparkSession, path: str) -> Imported:
    """Pre-counted unigram files as one table; every column but the file's id stays text."""
    return read_csv(spark, path, schemas.TERM_COUNTS)


def daily_cases_csv(spark: SparkSession, path: str) -> Imported:
    """Published daily figures as headed CSV."""
    return read_csv(spark, path, schemas.DAILY_CASES)


def word_list(term_lists: DataFrame, list_name: str) -> DataFrame:
    """One supplied word list as ``(idx, term)``; repeated copies of a position count once."""
    return (
        term_lists.where((F.col("list_name") == list_name) & F.col("idx").isNotNull() & F.col("term").isNotNull())
        .select("idx", "term")
        .dropDuplicates(["idx"])
    )


def english_stop_words(stop_words: DataFrame, lang: str = "en") -> DataFrame:
    """Stop words of one language, trimmed and lower-cased, one row per word."""
    return (
        stop_words.where(F.col("lang") == lang)
        .select(F.lower(F.trim(F.col("word"))).alias("term"))
        .where(F.col("term").isNotNull() & (F.col("term") != ""))
        .distinct()
    )
