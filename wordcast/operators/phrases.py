"""Phrases of two to four words that belong together.

All phrases that begin with the same two words are counted in one place, so the words of the posts move once and no
list of phrases is needed to look them up. A likelihood-ratio test then tells whether the last word follows the others
more often than it follows anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.operators import selection, terms
from wordcast.session import stored

LONGEST = 4
#: So many of the most frequent words get short names while phrases are counted.
NAMED = 50_000


def word_runs(tokens: DataFrame, keys: list[str]) -> DataFrame:
    """``(day, place, w1 ... w4)`` for each row of ``tokens (keys, day, pos, term)``: a word and the next ones of its text.

    ``place`` counts the kept words of a text from 0. Texts are already together by their keys, so nothing moves."""
    text = Window.partitionBy(*keys).orderBy("pos")
    following = [F.lead("term", i).over(text).alias(f"w{i + 1}") for i in range(1, LONGEST)]
    return tokens.select("day", (F.row_number().over(text) - 1).alias("place"), F.col("term").alias("w1"), *following)


def _short_names(words: DataFrame) -> DataFrame:
    """``(term, short)`` of the most frequent of ``words (w1, n)``. Words begin with a letter or a digit, short names don't."""
    top = terms.top_terms(words.select(F.col("w1").alias("term"), "n"), NAMED)
    return top.select("term", F.concat(F.lit("#"), F.conv(F.col("idx").cast("string"), 10, 36)).alias("short"))


def _renamed(rows: DataFrame, names: DataFrame, old: str, new: str) -> DataFrame:
    """``rows`` with the words ``w1 ... w4`` replaced by their new names, if they have one."""
    for i in range(1, LONGEST + 1):
        name = F.broadcast(names.select(F.col(old).alias(f"w{i}"), F.col(new).alias("new")))
        rows = rows.join(name, f"w{i}", "left").withColumn(f"w{i}", F.coalesce("new", f"w{i}")).drop("new")
    return rows


def _counted_days(runs: DataFrame) -> DataFrame:
    """``(pair, term, day, x, followed)``: how often each phrase occurs on a day, and how often with a further word
    behind it. ``pair`` is its first two words; the rows of a pair are together."""
    # Only the words move, and each of them once; the phrases are made where they arrive.
    moved = runs.where("w2 is not null").select(
        "day", F.concat_ws(" ", "w1", "w2").alias("pair"), *[f"w{i}" for i in range(3, LONGEST + 1)]
    ).repartition("pair")
    phrases = []
    for length in range(2, LONGEST + 1):
        further = F.col(f"w{length + 1}").isNotNull() if length < LONGEST else F.lit(False)
        made = F.struct(F.concat_ws(" ", "pair", *[f"w{i}" for i in range(3, length + 1)]).alias("term"), further.alias("further"))
        phrases.append(made if length == 2 else F.when(F.col(f"w{length}").isNotNull(), made))
    places = moved.select("pair", "day", F.explode(F.array_compact(F.array(*phrases))).alias("phrase"))
    return places.groupBy("pair", F.col("phrase.term").alias("term"), "day").agg(
        F.count(F.lit(1)).alias("x"), F.count_if("phrase.further").alias("followed")
    )


def likelihood_ratio(n: Column, r: Column, c: Column, total: Column) -> Column:
    """G-squared of the 2 x 2 table with the cell ``n``, its row sum ``r`` and its column sum ``c``."""
    rows, columns = (r, r, total - r, total - r), (c, total - c, c, total - c)
    cells = (n, r - n, c - n, total - r - c + n)
    expected = [a.cast("double") * b.cast("double") / total for a, b in zip(rows, columns)]
    parts = [F.when(k > 0, k * F.log(k / e)).otherwise(0.0) for k, e in zip(cells, expected)]
    return 2 * reduce(lambda one, two: one + two, parts)


def bound_phrases(runs: DataFrame, least: int = 3, surprise: float = 10.83, labels: DataFrame | None = None) -> DataFrame:
    """``(phrase, n, g2)`` of phrases that occur ``least`` times, more often than by chance and with such a ratio.

    With ``labels (day, y)``, one row a day, come the :func:`selection.cell_sums` that score a phrase as a predictor."""
    ends = [F.count_if(F.col("place") >= i) for i in range(1, LONGEST)]
    single = runs.groupBy("w1").agg(F.count(F.lit(1)).alias("n"), F.count("w2").alias("followed"), F.array(*ends).alias("ends"))
    single = stored(single, "words-of-runs")
    short = stored(_short_names(single), "short-names")
    days, totals, sums = _counted_days(_renamed(runs, short, "term", "short")), [], []
    if labels is not None:
        days = days.join(F.broadcast(labels.withColumn("labelled", F.lit(True))), "day", "left")
        totals, sums = selection.cell_sums(F.when(F.col("labelled"), F.col("x"))), ["sx", "sxx", "sxy"]
    counted = days.groupBy("pair", "term").agg(F.sum("x").alias("n"), F.sum("followed").alias("followed"), *totals)
    words = F.split("term", " ")
    split = counted.where(F.col("n") >= least).select(
        *[F.get(words, F.lit(i)).alias(f"w{i + 1}") for i in range(LONGEST)], F.size(words).alias("length"), "n", "followed", *sums
    )
    spelled = F.array_compact(F.array(*[f"w{i}" for i in range(1, LONGEST + 1)]))
    frequent = _renamed(split, short, "short", "term").select(
        F.array_join(spelled, " ").alias("phrase"),
        F.array_join(F.slice(spelled, 1, F.col("length") - 1), " ").alias("head"),
        F.element_at(spelled, -1).alias("last"),
        "length", "n", "followed", *sums,
    )
    frequent = stored(frequent, "frequent-phrases")
    # A frequent phrase begins with a frequent one and ends in a frequent word, so none is missing here.
    heads = single.select(F.col("w1").alias("head"), F.col("followed").alias("r")).unionByName(
        frequent.where(F.col("length") < LONGEST).select(F.col("phrase").alias("head"), F.col("followed").alias("r"))
    )
    sizes = F.array(*[F.lit(n) for n in runs.agg(*[F.count(f"w{i}") for i in range(2, LONGEST + 1)]).first()])
    both = frequent.join(heads, "head").join(single.select(F.col("w1").alias("last"), "ends"), "last")
    both = both.withColumns({"c": F.col("ends")[F.col("length") - 2], "total": sizes[F.col("length") - 2]})
    n, r, c, total = (F.col(name) for name in ("n", "r", "c", "total"))
    more = n.cast("decimal(19,0)") * total > r.cast("decimal(19,0)") * c
    found = both.where(more).select("phrase", "n", likelihood_ratio(n, r, c, total).alias("g2"), *sums)
    return found.where(F.col("g2") >= surprise)


def daily_phrases(runs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(day, term, x)``: how often each of ``phrases (phrase)`` occurs on a day."""
    listed = phrases.select(F.col("phrase").alias("term"))
    return _counted_days(runs).join(listed, "term", "left_semi").select("day", "term", "x")
