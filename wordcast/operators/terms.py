"""Pre-counted unigrams: totals, daily totals, vocabularies and dense daily vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def term_totals(clean_counts: DataFrame) -> DataFrame:
    """``(term, n)``: each word's counts summed over all files and days; terms compared exactly."""
    return clean_counts.groupBy("term").agg(F.sum("n").alias("n"))


def daily_term_totals(clean_counts: DataFrame) -> DataFrame:
    """``(day, term, n)``: rows of the many files of one day summed per word."""
    return clean_counts.groupBy("day", "term").agg(F.sum("n").alias("n"))


def restrict_to_list(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Counts of the listed words only, with the word's ``idx``."""
    return counts.join(words.select("term", "idx"), "term", "inner")


def top_terms(totals: DataFrame, n: int) -> DataFrame:
    """``(idx, term, n)``: the ``n`` most frequent words, ties by term ascending; ``idx`` is the rank from 0.

    The top-k runs as one ordered limit (no full sort); numbering happens on the ``n`` kept rows."""
    top = totals.orderBy(F.col("n").desc(), F.col("term").asc()).limit(n)
    w = Window.orderBy(F.col("n").desc(), F.col("term").asc())
    return top.select((F.row_number().over(w) - 1).cast("int").alias("idx"), "term", "n")


def daily_vectors(daily_totals: DataFrame, words: DataFrame, length: int) -> DataFrame:
    """``(day, features)``: per day, the listed words' counts at their ``idx`` (0 when absent).

    Only days where some listed word has a count get a row. ``length`` is the list length."""
    return _dense(_cells_by_day(daily_totals, words), length)


def vectors_of_days(days: DataFrame, daily_totals: DataFrame, words: DataFrame, length: int) -> DataFrame:
    """``(day, features)`` as :func:`daily_vectors`, but for every row of ``days (day)``; zeros where no listed word
    has a count."""
    return _dense(days.join(_cells_by_day(daily_totals, words), "day", "left"), length)


def _cells_by_day(daily_totals: DataFrame, words: DataFrame) -> DataFrame:
    cells = restrict_to_list(daily_totals, words)
    return cells.groupBy("day").agg(F.map_from_entries(F.collect_list(F.struct("idx", "n"))).alias("cells"))


def _dense(rows: DataFrame, length: int) -> DataFrame:
    count = lambda i: F.coalesce(F.col("cells")[i], F.lit(0).cast("bigint"))
    return rows.select("day", F.transform(F.sequence(F.lit(0), F.lit(length - 1)), count).alias("features"))


def vocabulary_coverage(term_lists: DataFrame, post_counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``(list_name, idx, term, in_posts, in_counts)`` for every supplied list row; 0 where a word never occurs.

    Pass corpora that hold the listed words only; they are summed per word here."""
    listed = term_lists.select("term").distinct()
    in_posts = post_counts.join(listed, "term", "inner").groupBy("term").agg(F.sum("n").alias("in_posts"))
    in_counts = totals.join(listed, "term", "inner").select("term", F.col("n").alias("in_counts"))
    zero = F.lit(0).cast("bigint")
    return (
        term_lists.select("list_name", "idx", "term")
        .join(in_posts, "term", "left")
        .join(in_counts, "term", "left")
        .select(
            "list_name",
            "idx",
            "term",
            F.coalesce(F.col("in_posts").cast("bigint"), zero).alias("in_posts"),
            F.coalesce(F.col("in_counts").cast("bigint"), zero).alias("in_counts"),
        )
    )
