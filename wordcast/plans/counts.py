"""Jobs over the pre-counted unigram files: totals, vectors, vocabularies and word selection."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.sampling import md5_keep
from wordcast.operators import factors, lasso, rotation, selection, terms, text
from wordcast.operators.series import cutoff_days, labelled_days, next_day_labels
from wordcast.plans.inputs import SEED, Inputs
from wordcast.session import fresh_dir, materialize, stored
from wordcast.sources.sinks import write_report, write_vocabulary


def term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's clean counts summed over all files and days."""
    return terms.term_totals(Inputs(spark, tables_dir).clean_counts)


def daily_term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean counts summed per day and word over the many files of a day."""
    return terms.daily_term_totals(Inputs(spark, tables_dir).clean_counts)


def list_vectors(inp: Inputs, list_name: str = "selected") -> DataFrame:
    """``(day, features)`` over a supplied list, for days where some listed word has a count."""
    words = inp.word_list(list_name)
    return terms.daily_vectors(terms.daily_term_totals(inp.listed_counts(words)), words, words.count())


def daily_vectors(spark: SparkSession, tables_dir: str, list_name: str = "selected") -> DataFrame:
    """One count vector per day over the supplied 'selected' list, in idx order."""
    return list_vectors(Inputs(spark, tables_dir), list_name)


def sampled_counts(clean_counts: DataFrame, seed: int = SEED, fraction: float = 0.05) -> DataFrame:
    """Clean rows kept by the MD5 rule on '<seed>:<batch_id>:<term>'; counts are not scaled up."""
    key = F.concat(F.col("batch_id").cast("string"), F.lit(":"), F.col("term"))
    return clean_counts.where(md5_keep(key, seed, fraction))


def sample_term_counts(spark: SparkSession, tables_dir: str, seed: int = SEED, fraction: float = 0.05) -> DataFrame:
    """A repeatable 5% Bernoulli sample of the clean pre-counted rows."""
    return sampled_counts(Inputs(spark, tables_dir).clean_counts, seed, fraction)


def vocabulary_from_counts(spark: SparkSession, tables_dir: str, n: int = 5000, out_dir: str | None = None) -> DataFrame:
    """The ranked 5,000 most frequent pre-counted words ``(idx, term, n)``; saved when ``out_dir`` is given."""
    vocab = terms.top_terms(terms.term_totals(Inputs(spark, tables_dir).clean_counts), n)
    if out_dir:
        write_vocabulary(vocab, f"{out_dir}/vocabulary")
    return vocab


def vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each supplied list word's occurrences in the post counts and in the pre-counted totals."""
    inp = Inputs(spark, tables_dir)
    lists = inp.raw("term_lists").dropDuplicates(["list_name", "idx"])
    words = lists.select("term").distinct()
    post_counts = text.daily_word_counts(inp.clean_posts, inp.stop_words, 2, words)
    return terms.vocabulary_coverage(lists, post_counts, terms.term_totals(inp.listed_counts(words)))


def scored_days(inp: Inputs, days: DataFrame) -> DataFrame:
    """``(day, value, y)``: the days that word scores use, written once. One row per day, so it stays small."""
    labels = labelled_days(inp.national).select("day", "value", F.col("label").alias("y"))
    return materialize(labels.join(days, "day", "left_semi"))


def _cells(inp: Inputs) -> DataFrame:
    daily = terms.daily_term_totals(inp.listed_counts(inp.word_list("candidates")))
    return daily.select("day", "term", F.col("n").alias("x"))


def term_f_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F-score of every candidate word's daily count against the next day's national value."""
    inp = Inputs(spark, tables_dir)
    labels = scored_days(inp, inp.count_days).select("day", "y")
    return selection.f_scores(_cells(inp), labels, inp.word_list("candidates"))


def covariate_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F-score of today's national value against tomorrow's, on the word-scoring days."""
    inp = Inputs(spark, tables_dir)
    return selection.covariate_score(scored_days(inp, inp.count_days).select(F.col("value").alias("x"), "y"))


def words_beyond_chance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often chance would score a candidate word as well, although thousands are tried and all series drift.

    Every word is scored again with the labels shifted along the scored days, for all shifts."""
    inp = Inputs(spark, tables_dir)
    days = scored_days(inp, inp.count_days).select("day", "y").orderBy("day").collect()  # one row per day
    labels = spark.createDataFrame([(r["day"], r["y"], i) for i, r in enumerate(days)], "day date, y double, step int")
    cells = stored(_cells(inp), "candidate-counts")
    scores = selection.f_scores(cells, labels.select("day", "y"), inp.word_list("candidates"))
    columns = lasso.word_columns(cells.withColumnRenamed("x", "n"), labels)
    chances = rotation.chance_of_scores(columns, np.array([r["y"] for r in days]))
    return scores.join(chances, "term", "left").select("term", "f_value", "p_word", "p_any")


def term_f_scores_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F-score of every candidate word against each region's next-day value, in one job."""
    inp = Inputs(spark, tables_dir)
    labels = (
        next_day_labels(inp.series)
        .where(F.col("label").isNotNull())
        .join(inp.count_days, "day", "left_semi")
        .select("state", "day", F.col("label").alias("y"))
    )
    regions = inp.series.select("state")
    return selection.f_scores(_cells(inp), materialize(labels), inp.word_list("candidates"), ["state"], regions)


def thresholded_selection(inp: Inputs, fraction: float = 1.0, seed: int = SEED, n: int = 100, min_count: int = 5,
                          before=None, candidates: DataFrame | None = None) -> dict[str, DataFrame]:
    """Word selection over the clean rows or a sample of them.

    Per day the counts are summed per word and a word below ``min_count`` that day is dropped; every day with a row in
    the sample stays scored (as zeros) if it has a label. ``before`` limits scored days to those before a day. The
    table is read once for its days and once for the candidates' counts. Returns the ``selected`` list, all candidate
    ``scores`` and the ``covariate`` score."""
    candidates = inp.word_list("candidates") if candidates is None else candidates

    def sample(rows: DataFrame) -> DataFrame:
        return sampled_counts(rows, seed, fraction) if fraction < 1 else rows

    days = inp.count_days if fraction == 1 else sample(inp.valid_counts).select("day").distinct()
    labels = scored_days(inp, days)
    if before is not None:
        labels = labels.where(F.col("day") < F.lit(before).cast("date"))
    kept = text.drop_rare_terms(terms.daily_term_totals(sample(inp.listed_counts(candidates))), min_count)
    cells = kept.select("day", "term", F.col("n").alias("x"))
    scores = selection.f_scores(cells, labels.select("day", "y"), candidates)
    return {
        "selected": selection.select_terms(scores, n),
        "scores": scores,
        "covariate": selection.covariate_score(labels.select(F.col("value").alias("x"), "y")),
    }


def select_predictive_terms(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = SEED,
                            fraction: float = 0.05, out_dir: str | None = None) -> DataFrame:
    """The 100 best candidate words by F-score on a 5% sample of the pre-counted rows.

    With ``out_dir`` the list is saved (replacing the previous one) beside the candidate scores and the
    covariate score."""
    inp = Inputs(spark, tables_dir)
    result = thresholded_selection(inp, fraction, seed, n)
    if out_dir:
        write_vocabulary(result["selected"], f"{out_dir}/selected")
        write_report({"candidate_scores": result["scores"], "covariate_score": result["covariate"]}, out_dir)
    return result["selected"]


def topic_factors(spark: SparkSession, tables_dir: str, n: int = 10, out_dir: str | None = None) -> DataFrame:
    """The daily counts of all words condensed into ten factors: every word's weight and each factor's strength.

    The factors' daily values are written as ``factor_days``, under ``out_dir`` or in a fresh folder of the shared work
    folder."""
    counts = stored(terms.daily_term_totals(Inputs(spark, tables_dir).clean_counts), "daily-term-totals")
    order = [r["day"] for r in counts.select("day").distinct().orderBy("day").collect()]  # the calendar: few
    days = spark.createDataFrame([(d, i) for i, d in enumerate(order)], "day date, step int")
    weights, values = factors.principal_factors(stored(factors.log_counts(counts, days), "log-counts"), len(order), n)
    rows = [(k, d, float(v)) for k, own in enumerate(values, 1) for d, v in zip(order, own)]
    root = out_dir or fresh_dir(spark, "topic-factors")
    write_report({"factor_days": spark.createDataFrame(rows, "factor int, day date, value double")}, root)
    return weights


def selection_before_cutoff(inp: Inputs, n: int = 100) -> DataFrame:
    """The 100 best words scored only on days before the chronological forecast cutoff (no sampling)."""
    from wordcast.plans.series import national_split

    cutoff = cutoff_days(national_split(inp)).first()
    before = cutoff["cutoff"] if cutoff is not None else None
    return thresholded_selection(inp, n=n, before=before)["selected"]


def select_terms_before_cutoff(spark: SparkSession, tables_dir: str, n: int = 100, out_dir: str | None = None) -> DataFrame:
    """Word selection that never sees the test period; saved under its own name with ``out_dir``."""
    selected = selection_before_cutoff(Inputs(spark, tables_dir), n)
    if out_dir:
        write_vocabulary(selected, f"{out_dir}/selected_before_cutoff")
    return selected
