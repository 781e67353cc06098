"""Exact top-k search by inner product, one term after another.

Queries and rows are dealt into blocks of fixed size, and every block of queries meets every block of rows in one
task. There each dimension is a term: the rows that have it form its postings, and a query adds its weight times the
postings to a dense array of scores. The best of each block are selected by partition, and Spark merges them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows and queries of a block. They bound a task's memory: the vectors of both and one array of scores.
ROW_BLOCK = 4096
QUERY_BLOCK = 1024


def quantized(vectors: DataFrame, vec_id: str, embedding: str, scale: int = 1024) -> DataFrame:
    """``(vec_id, weights)`` with each component x as floor(scale * x), x taken as a double.

    Rows without an id or a vector, and vectors with a null or non-finite component, are left out."""
    x = F.col(embedding)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (
        vectors.where(F.col(vec_id).isNotNull() & x.isNotNull())
        .where(finite)
        .select(
            F.col(vec_id).cast("long").alias("vec_id"),
            F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("weights"),
        )
    )


def _terms(weights: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and weight of every component that isn't zero."""
    lengths = np.diff(weights.offsets.to_numpy())
    values = weights.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    term = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    some = values != 0
    return row[some], term[some], values[some]


def best_of_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows for each query, ties to the smaller vec_id; rows with the query's own id don't count."""
    query_ids, row_ids = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    row, term, weight = _terms(rows["weights"].combine_chunks())
    order = np.argsort(term, kind="stable")
    row, weight = row[order], weight[order]
    ends = np.cumsum(np.bincount(term))
    postings = [(row[a:b], weight[a:b]) for a, b in zip([0, *ends[:-1]], ends)]
    postings = [(slice(None) if len(r) == len(row_ids) else r, w) for r, w in postings]
    of, terms, weights = _terms(queries["weights"].combine_chunks())
    starts = np.searchsorted(of, np.arange(len(query_ids) + 1))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i, query_id in enumerate(query_ids):
        scores = np.zeros(len(row_ids), np.int64)
        for t, w in zip(terms[starts[i] : starts[i + 1]].tolist(), weights[starts[i] : starts[i + 1]].tolist()):
            if t < len(postings):
                at, posted = postings[t]
                scores[at] += w * posted
        others = np.flatnonzero(row_ids != query_id)
        if len(others) > k:
            own = scores[others]
            others = others[own >= np.partition(own, -k)[-k]]
        best = others[np.lexsort((row_ids[others], -scores[others]))][:k]
        found.append((np.full(len(best), query_id), row_ids[best], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best rows by inner product, all if there are fewer.

    Both inputs are ``(vec_id, weights)`` with whole numbers; a component that one side lacks counts as zero. Of
    queries that repeat an id one is searched. Blocks are dealt by a hash of the
    id, so a rerun of a lost task deals them alike."""
    queries = queries.groupBy("vec_id").agg(F.min("weights").alias("weights"))
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    row_blocks = max(1, -(-rows.count() // ROW_BLOCK))
    number = F.xxhash64("vec_id")

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return side.withColumn(own, F.pmod(number, F.lit(blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))
        )

    left = dealt(queries, "query_block", query_blocks, "row_block", row_blocks)
    right = dealt(rows, "row_block", row_blocks, "query_block", query_blocks)
    keys = ["query_block", "row_block"]
    best = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(
        lambda q, r: best_of_block(q, r, k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors, by inner product, of every hundredth embedding."""
    vectors = quantized(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_k(vectors.where("vec_id % 100 = 0"), vectors)
