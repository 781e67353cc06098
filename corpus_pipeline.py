"""Prepare a document corpus for training a language model, stage by stage.

Each stage takes the documents that the one before kept, and its result is written before the next one reads it:

1. documents whose language can't be told go,
2. of equal texts one stays,
3. of near copies one stays,
4. sources are repeated or thinned to their target weights,
5. texts are encoded, which adds a ``tokens`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.llm import exact_dedup, language_id, mixing, piece_encoding, simhash
from wordcast.session import stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language_id.keep_identified(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return piece_encoding.encode_pieces(docs, piece_encoding.model_file())


STAGES = [
    ("identify languages", identify_languages),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``; every stage's result is kept in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
