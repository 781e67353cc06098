"""Mix sources to target weights by repeating or thinning their documents.

Sizes are summed per source, each source gets a target share, and its repetition rate is target over size. A
document is emitted floor(rate) times, plus once more with a probability equal to the fraction. The coin is a hash of
a seed and the document's id, so reruns agree. Each source uses the seed, out of a fixed number, whose coins bring it
nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordcast.session import stored

#: Weights of the sources in their order, repeated when there are more sources.
WEIGHTS = (1, 2, 3)
#: No source is taken more often than this.
MOST_REPEATS = 3
#: Seeds that are tried for each source.
SEEDS = 48


def word_count(text: str = "text") -> Column:
    """Number of runs of characters other than space, tab, newline, vertical tab, form feed and return."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes (source, source_size)``, one row per source.

    The total size is shared by weight. A target stops at ``most`` times its source's size and the excess goes to
    the others by weight. In order of ``most * size / weight`` the stopped sources come first, so running sums give
    the level that the rest reach. Sources are few, so the unpartitioned windows see one small table. A source
    without words has target 0."""
    by_source = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    at = (F.row_number().over(by_source) - 1) % len(weights) + 1
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), at.cast("int")))
        .withColumn("most", F.col("source_size") * most)
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target"),
        )
    )


def _coin(seed: Column | int, doc_id: str) -> Column:
    """A number from 0 to below 1."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(seed, F.col(doc_id)), F.lit(1 << 40)) / F.lit(float(1 << 40))


def source_rates(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``(source, source_size, target, rate, seed)`` from ``docs (doc_id, source, text)``, one row per source.

    All seeds from ``seed`` on are tried in one pass over ids and sizes; the first of the nearest ones is taken."""
    sized = stored(docs.select("doc_id", "source", word_count().alias("size")), "document-sizes")
    share = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = stored(share.withColumn("rate", rate), "mix-targets")
    fraction = F.col("rate") - F.floor("rate")
    own = share.select(F.col("source").alias("of"), fraction.alias("fraction"))
    drawn = [F.sum(F.when(_coin(seed + i, "doc_id") < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"s{i}") for i in range(SEEDS)]
    tried = sized.join(own, F.col("source").eqNullSafe(F.col("of"))).groupBy("of", "fraction").agg(*drawn)
    misses = [F.struct(F.abs(F.col(f"s{i}") - F.col("fraction") * F.col("source_size")), F.lit(seed + i).alias("seed")) for i in range(SEEDS)]
    chosen = share.join(tried, F.col("source").eqNullSafe(F.col("of")))
    return chosen.select("source", "source_size", "target", "rate", F.array_min(F.array(*misses))["seed"].alias("seed"))


def repetitions(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``(doc, mix)``: each row of ``docs`` as a struct, with how often the mix takes it.

    ``mix`` holds ``size, source_size, target, copies``. A null source is a source of its own, a null text has size
    0, and rows with the same id share their coin. The rates are written first, one row per source, so Spark
    knows their size and broadcasts them only while they are small."""
    share = stored(source_rates(docs, seed), "mix-rates").withColumnRenamed("source", "of")
    more = _coin(F.col("seed"), "doc.doc_id") < F.col("rate") - F.floor("rate")
    copies = F.floor("rate") + more.cast("long")
    return (
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
        .join(share, F.col("doc.source").eqNullSafe(F.col("of")), "left")
        .select(
            "doc",
            F.struct(word_count("doc.text").alias("size"), "source_size", "target", copies.alias("copies")).alias("mix"),
        )
    )


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as many times as the mix takes it, columns unchanged."""
    again = F.explode(F.array_repeat(F.lit(0), F.col("mix.copies").cast("int")))
    return repetitions(docs, seed).select("doc", again.alias("copy")).select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with the size and the target of its source."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return repetitions(docs).select(
        "doc.doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"),
    )
