"""Principal factors of the day-by-word table, whose words never meet in one task.

Days are few and words are many. So the table A of logarithmic counts is reduced to its day-by-day products, which Spark
adds up over the words. Their eigenvectors give each factor's course over the days, and these give every word's weight.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words whose products are formed at once, and the strength below which a factor is rounding, beside the first one.
BLOCK, LEAST = 2000, 1e-6


def log_counts(counts: DataFrame, days: DataFrame) -> DataFrame:
    """``(term, steps, logs)``: ln(1 + n) of ``counts (day, term, n)`` at the ``step`` of each day."""
    cells = counts.join(days, "day").select("term", "step", F.log1p("n").alias("log"))
    listed = cells.groupBy("term").agg(F.sort_array(F.collect_list(F.struct("step", "log"))).alias("at"))
    return listed.select("term", F.col("at.step").alias("steps"), F.col("at.log").alias("logs"))


def _centred(words: pd.DataFrame, n_days: int) -> np.ndarray:
    table = np.zeros((len(words), n_days))
    lengths = words["steps"].map(len).to_numpy()
    table[np.repeat(np.arange(len(words)), lengths), np.concatenate(words["steps"].to_list())] = np.concatenate(words["logs"].to_list())
    return table - table.mean(1, keepdims=True)


def day_products(columns: DataFrame, n_days: int) -> np.ndarray:
    """A times its transpose: each task adds up its words, then each day's rows are added up."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((n_days, n_days))
        for words in batches:
            for at in range(0, len(words), BLOCK):
                table = _centred(words[at : at + BLOCK], n_days)
                total += table.T @ table
        yield pd.DataFrame({"step": range(n_days), "products": total.tolist()})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"step": rows["step"][:1], "products": [np.sum(np.vstack(rows["products"]), axis=0).tolist()]})

    schema = "step int, products array<double>"
    summed = columns.mapInPandas(run, schema).groupBy("step").applyInPandas(add, schema).orderBy("step").toPandas()
    return np.array(summed["products"].to_list()).reshape(-1, n_days)


def principal_factors(columns: DataFrame, n_days: int, most: int = 10) -> tuple[DataFrame, np.ndarray]:
    """``(factor, term, weight, strength)``, and the factors' values with one row per factor and one column per day.

    Factors come by falling strength, at most ``most``; those of strength 0 are left out."""
    schema = "factor int, term string, weight double, strength double"
    products = day_products(columns, n_days)
    if not products.any():
        return columns.sparkSession.createDataFrame([], schema), np.zeros((0, n_days))
    squares, courses = np.linalg.eigh((products + products.T) / 2)
    strengths, courses = np.sqrt(squares[::-1][:most].clip(0)), courses.T[::-1][:most]
    real = strengths > LEAST * strengths[0]
    strengths, courses = strengths[real], courses[real]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words in batches:
            for at in range(0, len(words), BLOCK):
                part = words[at : at + BLOCK]
                weights = _centred(part, n_days) @ (courses / strengths[:, None]).T
                yield pd.DataFrame({
                    "factor": np.tile(np.arange(1, len(strengths) + 1), len(part)),
                    "term": np.repeat(part["term"].to_numpy(), len(strengths)),
                    "weight": weights.ravel(),
                    "strength": np.tile(strengths, len(part)),
                })

    return columns.mapInPandas(run, schema), courses * strengths[:, None]
