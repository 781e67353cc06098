"""Word counting over post text.

The working form is the long table of token occurrences; every count is a keyed ``groupBy`` with
map-side partial aggregation, so a hot word or a heavy day is combined before the shuffle. Stop words
are removed with an anti-join, which Spark broadcasts while they are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.text import DELIMITER, EDGE_PATTERN, normalize_token, split_pieces


def tokens(posts: DataFrame, keep: list[str], delimiter: str = DELIMITER, edge_pattern: str = EDGE_PATTERN) -> DataFrame:
    """One row per non-empty token occurrence: ``keep`` columns, ``pos`` (index of the piece, empty pieces
    counted) and ``token``. Posts with null text give no rows."""
    # Normalised before the rows are made: as a column of them it would be worked out anew by each filter on it.
    normal = F.transform(split_pieces(F.col("text"), delimiter), lambda piece: normalize_token(piece, edge_pattern))
    pieces = posts.where(F.col("text").isNotNull()).select(*keep, F.posexplode(normal).alias("pos", "token"))
    return pieces.where(F.col("token") != "")


def post_tokens(latest_posts: DataFrame) -> DataFrame:
    """``(post_id, pos, token)`` for every post copy chosen per post_id; no length or stop-word filter."""
    return tokens(latest_posts, ["post_id"])


def counted_terms(token_rows: DataFrame, stop_words: DataFrame, min_len: int) -> DataFrame:
    """Tokens of at least ``min_len`` code points that are not stop words, renamed ``term``."""
    kept = token_rows.where(F.length("token") >= min_len).withColumnRenamed("token", "term")
    return kept.join(stop_words, "term", "left_anti")


def word_counts(latest_posts: DataFrame, stop_words: DataFrame, min_len: int = 3) -> DataFrame:
    """``(term, n)``: occurrences of each word over all posts, dated or not."""
    terms = counted_terms(tokens(latest_posts, []), stop_words, min_len)
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def daily_word_counts(clean_posts: DataFrame, stop_words: DataFrame, min_len: int = 2,
                      words: DataFrame | None = None) -> DataFrame:
    """``(day, term, n)``: occurrences of each word per posting day over dated posts.

    With ``words (term)`` only those are counted; the others go before anything is shuffled."""
    terms = counted_terms(tokens(clean_posts, ["day"]), stop_words, min_len)
    if words is not None:
        terms = terms.join(words.select("term"), "term", "left_semi")
    return terms.groupBy("day", "term").agg(F.count(F.lit(1)).alias("n"))


def posting_days(clean_posts: DataFrame) -> DataFrame:
    """Days with at least one dated post whose text is not null (an empty text still makes its day)."""
    return clean_posts.where(F.col("text").isNotNull()).select("day").distinct()


def drop_rare_terms(counts: DataFrame, min_count: int = 5) -> DataFrame:
    """Drop a word from a day when its count on that day is below ``min_count``."""
    return counts.where(F.col("n") >= min_count)


def daily_bags(counts: DataFrame, days: DataFrame, min_count: int = 5) -> DataFrame:
    """``(day, bag)``: one word-to-count map per day of ``days``; a day whose words are all dropped keeps an
    empty map."""
    bags = (
        drop_rare_terms(counts, min_count)
        .groupBy("day")
        .agg(F.map_from_entries(F.collect_list(F.struct("term", "n"))).alias("bag"))
    )
    empty = F.create_map().cast("map<string,bigint>")
    return days.join(bags, "day", "left").select("day", F.coalesce(F.col("bag"), empty).alias("bag"))


def top_terms_by_day(counts: DataFrame, k: int = 10) -> DataFrame:
    """``(day, rank, term, n)``: the ``k`` most frequent words of each day, ties by term ascending.

    The rank filter lets Spark apply a per-day limit before the shuffle (window group limit)."""
    w = Window.partitionBy("day").orderBy(F.col("n").desc(), F.col("term").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("day", F.col("rank").cast("int").alias("rank"), "term", "n")
    )


def calendar(spark_df: DataFrame, start: str, end: str) -> DataFrame:
    """Every calendar day from ``start`` to ``end`` inclusive, as ``(day)``; derived from any DataFrame's session."""
    spark = spark_df.sparkSession
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("interval 1 day"))).alias("day")
    )


def daily_post_volume(clean_posts: DataFrame, counts: DataFrame, start: str, end: str) -> DataFrame:
    """``(day, posts, with_text, tokens, terms)`` for every calendar day from ``start`` to ``end``; zeros on
    days without posts."""
    in_span = (F.col("day") >= F.lit(start).cast("date")) & (F.col("day") <= F.lit(end).cast("date"))
    volume = (
        clean_posts.where(in_span)
        .groupBy("day")
        .agg(F.count("post_id").alias("posts"), F.count("text").alias("with_text"))
    )
    words = counts.where(in_span).groupBy("day").agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("terms"))
    zero = F.lit(0).cast("bigint")
    return (
        calendar(clean_posts, start, end)
        .join(volume, "day", "left")
        .join(words, "day", "left")
        .select(
            "day",
            *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("posts", "with_text", "tokens", "terms")],
        )
    )


def approx_top_terms(latest_posts: DataFrame, stop_words: DataFrame, k: int = 100, max_items: int = 10_000,
                     min_len: int = 3) -> DataFrame:
    """``(term, n_est)``: the ``k`` most frequent words estimated with a mergeable frequent-items sketch.

    Memory per task is bounded by ``max_items``; the estimate error is about 3.5 / max_items of all counted
    tokens. No per-word shuffle happens: partial sketches merge in one final aggregate.
    """
    terms = counted_terms(tokens(latest_posts, []), stop_words, min_len)
    top = terms.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(max_items)})").alias("top"))
    return top.select(F.explode("top").alias("e")).select(
        F.col("e.item").alias("term"), F.col("e.count").cast("bigint").alias("n_est")
    )


def approx_distinct_terms_per_day(clean_posts: DataFrame, stop_words: DataFrame, rsd: float = 0.01,
                                  min_len: int = 2) -> DataFrame:
    """``(day, terms_est)``: distinct counted words per day by HyperLogLog++, without a (day, term) shuffle."""
    terms = counted_terms(tokens(clean_posts, ["day"]), stop_words, min_len)
    return terms.groupBy("day").agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("terms_est"))
