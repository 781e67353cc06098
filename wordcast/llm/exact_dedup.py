"""Exact deduplication of texts with the frequent ones split off.

A Misra-Gries summary (Spark's frequent-items sketch) names the digests that may be frequent. Their groups are
counted exactly, and the few resulting winners are broadcast, so their copies are settled where they lie. Only
the other digests, none of which can have many rows, take the ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.session import stored

#: Entries of the summary. A digest with more than about 3.5 / TRACKED of all rows is always found.
TRACKED = 8192
#: Digests broadcast at most: a fixed bound of some 300 KB.
FREQUENT = 2048


def text_digest(text: str = "text"):
    """SHA-256 of the unchanged text in UTF-8; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def frequent_groups(rows: DataFrame) -> DataFrame:
    """``(digest, keep, size)`` for up to FREQUENT digests of ``rows (digest, place)``, counted exactly.

    ``keep`` is the greatest ``place`` of the digest. An empty input gives no rows."""
    sketch = rows.agg(F.expr(f"approx_top_k(digest, {FREQUENT}, {TRACKED})").alias("top"))
    likely = sketch.select(F.explode("top").alias("e")).where("e.count > 1").select(F.col("e.item").alias("digest"))
    groups = rows.join(F.broadcast(likely), "digest").groupBy("digest")
    return groups.agg(F.max("place").alias("keep"), F.count(F.lit(1)).alias("size")).where("size > 1")


def label_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs (doc_id, text)`` with the decision on it.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``. Of equal texts the row with the largest doc_id
    stays. A null id is smaller than any other; of repeated rows with the winning id exactly one is kept."""
    rows = stored(
        docs.select(
            F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("place"),
            text_digest().alias("digest"),
        ),
        "digests",
    )
    frequent = stored(frequent_groups(rows), "frequent-digests")
    split = rows.join(F.broadcast(frequent), "digest", "left")
    same = Window.partitionBy("digest")
    rest = (
        split.where("size is null")
        .withColumn("keep", F.max("place").over(same))
        .withColumn("size", F.count(F.lit(1)).over(same))
    )
    return (
        split.where("size is not null")
        .unionByName(rest)
        .select(
            F.col("place.doc_id").alias("doc_id"),
            F.col("keep.doc_id").alias("keep_id"),
            F.col("size").alias("group_size"),
            (F.col("place") == F.col("keep")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without repeated texts, all columns unchanged; the largest doc_id of each text stays.

    Copies of frequent texts are removed before the shuffle, so a text that a third of the rows share sends only
    its winner. Of repeated rows with the winning id one is kept."""
    columns = docs.columns
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), text_digest().alias("digest"))
    ids = stored(docs.select(F.struct("doc_id").alias("place"), text_digest().alias("digest")), "digests")
    frequent = stored(frequent_groups(ids), "frequent-digests").select("digest", "keep")
    left = own.join(F.broadcast(frequent), "digest", "left").where(
        F.col("keep").isNull() | F.col("doc.doc_id").eqNullSafe(F.col("keep.doc_id"))
    )
    newest = Window.partitionBy("digest").orderBy(F.col("doc.doc_id").desc_nulls_last())
    return left.withColumn("nth", F.row_number().over(newest)).where("nth = 1").select("doc.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decide for every document whether it stays or repeats a text that another document keeps."""
    return label_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
