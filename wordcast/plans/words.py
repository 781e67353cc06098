"""Jobs over raw post text: tokens, word counts, daily bags, vocabularies and word scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.sampling import md5_keep
from wordcast.operators import bursts, pairs, phrases, selection, spans, terms, text
from wordcast.operators.series import labelled_days
from wordcast.plans.inputs import POST_SPAN, SEED, Inputs
from wordcast.session import fresh_dir, materialize, stored
from wordcast.sources.sinks import write_report, write_table, write_vocabulary


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's normalised tokens with their piece position; no length or stop-word filter."""
    return text.post_tokens(Inputs(spark, tables_dir).latest_posts)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word (3+ code points, not an English stop word) over all posts."""
    inp = Inputs(spark, tables_dir)
    return text.word_counts(inp.latest_posts, inp.stop_words, min_len=3)


def _daily_counts(inp: Inputs) -> DataFrame:
    return text.daily_word_counts(inp.clean_posts, inp.stop_words, min_len=2)


def _post_words(inp: Inputs) -> DataFrame:
    """``(post_id, day, pos, term)``: the counted words of each dated post, in their place."""
    return text.counted_terms(text.tokens(inp.clean_posts, ["post_id", "day"]), inp.stop_words, min_len=2)


def daily_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word (2+ code points, not a stop word) per posting day over dated posts."""
    return _daily_counts(Inputs(spark, tables_dir))


def daily_bags(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """One bag of frequent words (count >= min_count that day) per posting day; empty bags kept."""
    inp = Inputs(spark, tables_dir)
    return text.daily_bags(_daily_counts(inp), text.posting_days(inp.clean_posts), min_count)


def top_terms_by_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent words of each posting day."""
    return text.top_terms_by_day(_daily_counts(Inputs(spark, tables_dir)), k)


def daily_post_volume(spark: SparkSession, tables_dir: str, start: str = POST_SPAN[0], end: str = POST_SPAN[1]) -> DataFrame:
    """Posts, posts with text, counted tokens and distinct terms for every calendar day of the span."""
    inp = Inputs(spark, tables_dir)
    return text.daily_post_volume(inp.clean_posts, _daily_counts(inp), start, end)


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The 100 most frequent post words from a bounded-memory frequent-items sketch."""
    inp = Inputs(spark, tables_dir)
    return text.approx_top_terms(inp.latest_posts, inp.stop_words, k)


def approx_distinct_terms_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct counted words per posting day (HyperLogLog++, 1% relative standard error)."""
    inp = Inputs(spark, tables_dir)
    return text.approx_distinct_terms_per_day(inp.clean_posts, inp.stop_words)


def sampled_posts(clean_posts: DataFrame, seed: int = SEED, fraction: float = 0.2) -> DataFrame:
    """Posts kept by the MD5 rule on '<seed>:<post_id>'."""
    return clean_posts.where(md5_keep(F.col("post_id").cast("string"), seed, fraction))


def sample_posts(spark: SparkSession, tables_dir: str, seed: int = SEED, fraction: float = 0.2) -> DataFrame:
    """The post_ids of a repeatable 20% Bernoulli sample of clean posts."""
    return sampled_posts(Inputs(spark, tables_dir).clean_posts, seed, fraction).select("post_id")


def vocabulary_from_posts(spark: SparkSession, tables_dir: str, n: int = 2000, out_dir: str | None = None) -> DataFrame:
    """The ranked 2,000 most frequent post words ``(idx, term, n)``; saved (and the counts reported) when
    ``out_dir`` is given."""
    inp = Inputs(spark, tables_dir)
    counts = text.word_counts(inp.latest_posts, inp.stop_words, min_len=3)
    vocab = terms.top_terms(counts, n)
    if out_dir:
        write_vocabulary(vocab, f"{out_dir}/vocabulary")
        write_report({"word_counts": counts}, out_dir)
    return vocab


def predictive_words_from_posts(spark: SparkSession, tables_dir: str, n_terms: int = 200) -> DataFrame:
    """F-scores of the 200 most frequent post words against the next day's national value.

    Scored days are posting days with a label; no date floor and no count threshold."""
    inp = Inputs(spark, tables_dir)
    # Counted once and reused by the ranking and the scoring. A posting day is kept as a row without a term, so both
    # come from one shuffle of the posts.
    days = text.posting_days(inp.clean_posts).select("day", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"))
    kept = stored(_daily_counts(inp).unionByName(days), "post-word-counts")
    counts = kept.where("term is not null")
    totals = counts.groupBy("term").agg(F.sum("n").alias("total"))
    top = terms.top_terms(totals.withColumnRenamed("total", "n"), n_terms).select("term", F.col("n").alias("total"))
    top = materialize(top)
    posting_days = kept.where("term is null").select("day")
    labels = labelled_days(inp.national).join(posting_days, "day", "inner").select("day", F.col("label").alias("y"))
    cells = counts.join(top.select("term"), "term", "left_semi").select("day", "term", F.col("n").alias("x"))
    scores = selection.f_scores(cells, materialize(labels), top.select("term"))
    return top.join(scores, "term", "inner").select("term", "total", "f_value", "p_value")


def predictive_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases of two to four words that belong together, scored as predictors of the next day's national value.

    A phrase's words follow each other once short words and stop words are gone."""
    inp = Inputs(spark, tables_dir)
    runs = phrases.word_runs(_post_words(inp), ["post_id", "day"])
    # A posting day is kept as a row without words, so both come from one shuffle of the posts.
    kept = stored(runs.unionByName(text.posting_days(inp.clean_posts), allowMissingColumns=True), "word-runs")
    days = kept.where("w1 is null").select("day")
    labels = stored(labelled_days(inp.national).join(days, "day", "left_semi").select("day", F.col("label").alias("y")), "labels")
    bound = phrases.bound_phrases(kept.where("w1 is not null"), labels=labels).withColumnRenamed("n", "occurrences")
    return selection.score_sums(bound, labels).select("phrase", F.col("occurrences").alias("n"), "g2", "f_value", "p_value")


def word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which each word of the posts was used far more than usual."""
    return bursts.word_bursts(stored(_daily_counts(Inputs(spark, tables_dir)), "post-word-counts"))


def distinct_terms_by_span(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many distinct words the posts of any span of days use, from one stored summary a day.

    The summaries are written as ``daily_terms``, under ``out_dir`` or in a fresh folder of the shared work folder;
    spans are answered from them alone."""
    path = f"{out_dir or fresh_dir(spark, 'term-summaries')}/daily_terms"
    write_table(spans.daily_summaries(_post_words(Inputs(spark, tables_dir)).select("day", "term")), path)
    return spans.distinct_by_span(spark.read.parquet(path))


def sudden_word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of words that suddenly appear together in the posts of a week."""
    inp = Inputs(spark, tables_dir)
    words = stored(pairs.weekly_words(_post_words(inp)), "weekly-words")
    posts = inp.clean_posts.where("text is not null").groupBy(F.trunc("day", "week").alias("week")).agg(F.count(F.lit(1)).alias("p"))
    return pairs.sudden_pairs(words, posts)
