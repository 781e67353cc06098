"""Forecast jobs: the daily modelling table, sharded linear and MLlib ensembles, backtests and sweeps."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators import baseline, ensembles, evaluation, lasso, linear, series, terms, text
from wordcast.operators.scalars import attach
from wordcast.plans.counts import selection_before_cutoff, thresholded_selection
from wordcast.plans.inputs import FLOOR, SEED, TEXT_CUTOFF, Inputs
from wordcast.plans.series import labelled_from, report_tables
from wordcast.plans.words import sampled_posts
from wordcast.session import fresh_dir, materialize, stored
from wordcast.sources.sinks import read_vocabulary, write_partitions, write_report, write_vocabulary

SHARDS = 4


def as_features(counts, value=None):
    """Counts as doubles, then today's value as the last feature when given."""
    doubles = F.transform(counts, lambda x: x.cast("double"))
    return F.concat(doubles, F.array(value.cast("double"))) if value is not None else doubles


def examples_from(vectors: DataFrame, values: DataFrame, start: str | None = FLOOR, keys: list[str] | tuple = (),
                  train_fraction: float = 0.8, with_value: bool = True) -> DataFrame:
    """``(keys, day, features, value, label, step, split)``: vector days that have a value and a label,
    on or after ``start``, split chronologically per key."""
    keys = list(keys)
    labelled = labelled_from(values, start, keys) if start else series.labelled_days(values, keys)
    rows = vectors.join(labelled, "day", "inner").select(
        *keys, "day", as_features(F.col("features"), F.col("value") if with_value else None).alias("features"),
        "value", "label",
    )
    return series.split_by_fraction(rows, keys, train_fraction)


def selected_vectors(inp: Inputs, words: DataFrame | None = None) -> DataFrame:
    words = inp.word_list("selected") if words is None else words
    return terms.daily_vectors(terms.daily_term_totals(inp.listed_counts(words)), words, words.count())


def national_examples(inp: Inputs, words: DataFrame | None = None) -> DataFrame:
    """The modelling table of the national series, written once to the checkpoint folder and reused."""
    return materialize(examples_from(selected_vectors(inp, words), inp.national))


def examples_and_recent_days(inp: Inputs) -> tuple[DataFrame, DataFrame]:
    """The modelling table, and ``(day, features)`` for every day from its cutoff on that has a value, labelled or not."""
    vectors = materialize(selected_vectors(inp))
    ex = materialize(examples_from(vectors, inp.national))
    days = vectors.join(inp.national, "day")
    cutoff = series.cutoff_days(ex).first()
    if cutoff is not None:
        days = days.where(F.col("day") >= F.lit(cutoff["cutoff"]))
    return ex, days.select("day", as_features(F.col("features"), F.col("value")).alias("features"))


def training_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected word counts plus today's value as features, tomorrow's value as label, with the split."""
    ex = examples_from(selected_vectors(Inputs(spark, tables_dir)), Inputs(spark, tables_dir).national)
    return ex.select("day", "features", "value", "label", "split")


def sharded_train(examples: DataFrame, k: int = SHARDS) -> DataFrame:
    return linear.assign_shards(examples.where("split = 'train'"), k)


def assign_shards(spark: SparkSession, tables_dir: str, k: int = SHARDS) -> DataFrame:
    """Each training day's shard: days since 1970-01-01 modulo 4."""
    return sharded_train(national_examples(Inputs(spark, tables_dir)), k).select("day", "shard")


def shard_sizes(spark: SparkSession, tables_dir: str, k: int = SHARDS) -> DataFrame:
    """Training rows per ensemble member."""
    return linear.shard_sizes(sharded_train(national_examples(Inputs(spark, tables_dir)), k))


def linear_members(examples: DataFrame, k: int = SHARDS, keys: list[str] | tuple = ()) -> DataFrame:
    return linear.fit_linear(sharded_train(examples, k), list(keys) + ["shard"])


def fit_linear_ensemble(spark: SparkSession, tables_dir: str, k: int = SHARDS) -> DataFrame:
    """One minimum-norm least-squares member per non-empty shard: ``(shard, n_rows, intercept, coef)``."""
    return linear_members(national_examples(Inputs(spark, tables_dir)), k)


def member_predictions(spark: SparkSession, tables_dir: str, k: int = SHARDS) -> DataFrame:
    """Every test day scored by every linear member."""
    ex = national_examples(Inputs(spark, tables_dir))
    return linear.member_predictions(ex.where("split = 'test'"), linear_members(ex, k))


def average_predictions(spark: SparkSession, tables_dir: str, k: int = SHARDS) -> DataFrame:
    """The unweighted mean of the members' predictions per test day."""
    ex = national_examples(Inputs(spark, tables_dir))
    return linear.average_predictions(linear.member_predictions(ex.where("split = 'test'"), linear_members(ex, k)))


def linear_forecast_of(examples: DataFrame, k: int = SHARDS, keys: list[str] | tuple = ()) -> DataFrame:
    """``(keys, day, value, actual, predicted)`` of the averaged linear members on the test rows."""
    keys = list(keys)
    model = linear.mean_model(linear_members(examples, k, keys), keys)
    scored = linear.score_mean_model(examples.where("split = 'test'"), model, keys)
    return scored.select(*keys, "day", "value", F.col("label").alias("actual"), "predicted")


def linear_forecast(spark: SparkSession, tables_dir: str, k: int = SHARDS, out_dir: str | None = None) -> DataFrame:
    """The linear job: selected counts plus today's value, 80/20 split, four averaged minimum-norm members.

    With ``out_dir`` it writes the forecast, split and shard sizes, RMSE, label statistics and chart tables."""
    ex = national_examples(Inputs(spark, tables_dir))
    forecast = linear_forecast_of(ex, k)
    if out_dir:
        tables = report_tables(forecast, ex)
        tables["shard_sizes"] = linear.shard_sizes(sharded_train(ex, k))
        write_report(tables, out_dir)
    return forecast


def forecast_from_post_counts(spark: SparkSession, tables_dir: str, k: int = SHARDS, out_dir: str | None = None) -> DataFrame:
    """The linear job with the words counted in the posts themselves.

    With ``out_dir`` it also writes the fitted members, for scoring posts as they come, and the reports."""
    inp = Inputs(spark, tables_dir)
    words = inp.word_list("selected")
    counts = text.daily_word_counts(inp.clean_posts, inp.stop_words, 2, words)
    ex = materialize(examples_from(terms.daily_vectors(counts, words, words.count()), inp.national))
    forecast = linear_forecast_of(ex, k)
    if out_dir:
        shards = linear.shard_sizes(sharded_train(ex, k))
        write_report(report_tables(forecast, ex) | {"shard_sizes": shards, "members": linear_members(ex, k)}, out_dir)
    return forecast


def forecast_contributions(spark: SparkSession, tables_dir: str, k: int = SHARDS) -> DataFrame:
    """What every selected word, today's value and the constant part add to each test day's linear forecast.

    Returns ``(day, idx, term, x, contribution)``; the value and the constant follow the words, without a term."""
    inp = Inputs(spark, tables_dir)
    words = inp.word_list("selected")
    ex = national_examples(inp, words)
    model = linear.mean_model(linear_members(ex, k))
    parts = F.arrays_zip(
        F.concat("features", F.array(F.lit(1.0))).alias("x"), F.concat("coef", F.array("intercept")).alias("weight")
    )
    rows = attach(ex.where("split = 'test'").select("day", "features"), model).select("day", F.posexplode(parts).alias("idx", "part"))
    return rows.join(words, "idx", "left").select(
        "day", "idx", "term", "part.x", (F.col("part.x") * F.col("part.weight")).alias("contribution")
    )


def full_forecast_run(spark: SparkSession, tables_dir: str, k: int = SHARDS, out_dir: str | None = None) -> DataFrame:
    """Vocabulary, word selection and linear forecast in a row, each stage on what the one before saved."""
    inp, root = Inputs(spark, tables_dir), out_dir or fresh_dir(spark, "forecast-run")
    write_vocabulary(terms.top_terms(terms.term_totals(inp.clean_counts), 5000), f"{root}/vocabulary")
    candidates = read_vocabulary(spark, f"{root}/vocabulary")
    write_vocabulary(thresholded_selection(inp, 0.05, candidates=candidates)["selected"], f"{root}/selected")
    ex = national_examples(inp, read_vocabulary(spark, f"{root}/selected").select("idx", "term"))
    forecast = linear_forecast_of(ex, k)
    write_report(report_tables(forecast, ex) | {"shard_sizes": linear.shard_sizes(sharded_train(ex, k))}, root)
    return forecast


def joint_word_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Candidate words chosen together, so that each adds to today's value and to the other words.

    One row per penalty, from the one that leaves all words out to a hundredth of it, with the test days' error. The
    rows are written as ``chosen_words``, under ``out_dir`` or in a fresh folder of the shared work folder."""
    inp = Inputs(spark, tables_dir)
    words = inp.word_list("candidates")
    days = materialize(series.split_by_fraction(labelled_from(inp.national).join(inp.count_days, "day", "left_semi")))
    columns = stored(lasso.word_columns(terms.daily_term_totals(inp.listed_counts(words)), days), "word-columns")
    # One row per day: small, however large the corpus is.
    path = lasso.penalty_path(columns, days.select("step", "value", "label", "split").orderBy("step").toPandas())
    schema = "step int, penalty double, intercept double, slope double, coef map<string,double>, objective double, rmse double"
    chosen = spark.createDataFrame(path.to_dict("records"), schema)
    root = out_dir or fresh_dir(spark, "joint-words")
    write_report({"chosen_words": chosen}, root)
    return chosen


def predict_next_day(spark: SparkSession, tables_dir: str, k: int = SHARDS, out_dir: str | None = None) -> DataFrame:
    """Tomorrow's forecast for every day from the cutoff on that has a national value, labelled or not.

    With ``out_dir`` the forecasts are written partitioned by target day, replacing earlier ones."""
    ex, rows = examples_and_recent_days(Inputs(spark, tables_dir))
    model = linear.mean_model(linear_members(ex, k))
    out = linear.score_mean_model(rows, model).select("day", F.date_add("day", 1).alias("target_day"), "predicted")
    if out_dir:
        write_partitions(out, f"{out_dir}/next_day_forecast", "target_day")
    return out


def leak_free_linear_forecast(spark: SparkSession, tables_dir: str, k: int = SHARDS, out_dir: str | None = None) -> DataFrame:
    """The linear job on words selected only from days before the cutoff."""
    inp = Inputs(spark, tables_dir)
    words = materialize(selection_before_cutoff(inp))
    ex = national_examples(inp, words.select("idx", "term"))
    forecast = linear_forecast_of(ex, k)
    if out_dir:
        write_vocabulary(words, f"{out_dir}/selected_before_cutoff")
        write_report({"forecast": forecast, "accuracy": evaluation.accuracy(forecast)}, out_dir)
    return forecast


def linear_forecast_by_state(spark: SparkSession, tables_dir: str, k: int = SHARDS) -> DataFrame:
    """The linear job for every region at once: shared word counts, each region's own value and label."""
    inp = Inputs(spark, tables_dir)
    values = inp.series.select("state", "day", F.col("value").cast("double").alias("value"))
    ex = materialize(examples_from(selected_vectors(inp), values, keys=["state"]))
    return linear_forecast_of(ex, k, ["state"])


def forecast_intervals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every region's linear forecast with a range learnt from the errors of earlier days.

    The ranges and the share of true values inside them are written as ``intervals`` and ``coverage``, under ``out_dir``
    or in a fresh folder of the shared work folder."""
    intervals = materialize(evaluation.prediction_intervals(linear_forecast_by_state(spark, tables_dir)))
    tables = {"intervals": intervals, "coverage": evaluation.interval_coverage(intervals)}
    write_report(tables, out_dir or fresh_dir(spark, "forecast-intervals"))
    return intervals


def rolling_origin_linear(spark: SparkSession, tables_dir: str, k: int = SHARDS) -> DataFrame:
    """One-step-ahead backtest: each test day predicted by members refitted on all earlier example days."""
    ex = national_examples(Inputs(spark, tables_dir))
    rows = linear.assign_shards(ex, k)
    test = ex.where("split = 'test'")
    asks = test.select("day", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("shard"))
    members = linear.rolling_members(rows, asks, ["shard"])
    scored = test.select("day", "features", F.col("label").alias("actual")).join(members, "day", "inner")
    per_member = scored.select(
        "day", "actual", "n_rows", (F.col("intercept") + linear.dot(F.col("features"), F.col("coef"))).alias("p")
    )
    return per_member.groupBy("day").agg(
        F.sum("n_rows").alias("n_train"), F.first("actual").alias("actual"), F.avg("p").alias("predicted")
    )


def shard_count_sweep(spark: SparkSession, tables_dir: str, max_k: int = 8) -> DataFrame:
    """Accuracy of the linear job for 1 to 8 shards, fitted together as one keyed job."""
    ex = national_examples(Inputs(spark, tables_dir))
    ks = F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k")
    train = ex.where("split = 'train'").select(ks, "*").withColumn("shard", linear.shard_of(F.col("day"), F.col("k")))
    members = linear.fit_linear(train, ["k", "shard"])
    model = linear.mean_model(members, ["k"])
    test = ex.where("split = 'test'").select(ks, "*")
    forecast = linear.score_mean_model(test, model, ["k"]).select("k", "members", F.col("label").alias("actual"), "predicted")
    return forecast.groupBy("k").agg(
        F.first("members").alias("members"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("rmse"),
        evaluation.within(0.1).alias("within_10"),
    )


def vocabulary_size_sweep(spark: SparkSession, tables_dir: str, sizes=(10, 25, 50, 100), k: int = SHARDS) -> DataFrame:
    """Accuracy of the linear job using only the first m selected words, for each m, as one keyed job."""
    inp = Inputs(spark, tables_dir)
    words = inp.word_list("selected")
    cells = terms.restrict_to_list(terms.daily_term_totals(inp.listed_counts(words)), words)
    ms = F.explode(F.array(*[F.lit(int(m)) for m in sizes])).alias("m")
    per_m = cells.select(ms, "day", "idx", "n").where(F.col("idx") < F.col("m"))
    vectors = per_m.groupBy("m", "day").agg(F.map_from_entries(F.collect_list(F.struct("idx", "n"))).alias("cells"))
    vectors = vectors.select(
        "m", "day",
        F.transform(F.sequence(F.lit(0), F.col("m") - 1), lambda i: F.coalesce(F.col("cells")[i], F.lit(0).cast("bigint"))).alias(
            "features"
        ),
    )
    labelled = labelled_from(inp.national)
    rows = vectors.join(labelled, "day", "inner").select(
        "m", "day", as_features(F.col("features"), F.col("value")).alias("features"), "value", "label"
    )
    ex = materialize(series.split_by_fraction(rows, ["m"]))
    forecast = linear_forecast_of(ex, k, ["m"])
    return forecast.groupBy("m").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("rmse"),
        evaluation.within(0.1).alias("within_10"),
    )


def text_examples(inp: Inputs, m: int = 50, seed: int = SEED, fraction: float = 0.2, min_count: int = 5,
                  cutoff: str = TEXT_CUTOFF) -> DataFrame:
    """The raw-text modelling table: daily frequent-word counts of the first ``m`` selected words over
    sampled posts (all-zero days kept), national labels, fixed-date split, no date floor."""
    posts = sampled_posts(inp.clean_posts, seed, fraction)
    words = inp.word_list("selected").where(F.col("idx") < m)
    counts = text.drop_rare_terms(text.daily_word_counts(posts, inp.stop_words, 2, words), min_count)
    vectors = terms.vectors_of_days(text.posting_days(posts), counts, words, m)
    labelled = series.labelled_days(inp.national)
    rows = vectors.join(labelled, "day", "inner").select(
        "day", as_features(F.col("features")).alias("features"), "value", "label"
    )
    return materialize(series.split_at_day(rows, cutoff))


def text_only_forecast(spark: SparkSession, tables_dir: str, k: int = SHARDS, out_dir: str | None = None) -> DataFrame:
    """The raw-text job: sampled posts, daily bags of frequent words, first 50 selected words, fixed split."""
    ex = text_examples(Inputs(spark, tables_dir))
    forecast = linear_forecast_of(ex, k)
    if out_dir:
        write_report(
            {
                "forecast": forecast,
                "split_summary": evaluation.split_summary(ex),
                "rmse": evaluation.rmse(forecast),
                "pooled_label_stats": evaluation.pooled_label_stats(ex.where("split = 'train'"), ex.where("split = 'test'")),
            },
            out_dir,
        )
    return forecast


def forest_forecast_of(examples: DataFrame, k: int = SHARDS, seed: int = SEED, trees: int = 50) -> DataFrame:
    models = ensembles.fit_members(sharded_train(examples, k), ensembles.forest(trees, seed))
    return ensembles.ensemble_forecast(examples.where("split = 'test'"), models)


def forest_forecast(spark: SparkSession, tables_dir: str, k: int = SHARDS, seed: int = SEED,
                    out_dir: str | None = None) -> DataFrame:
    """The forest job: the linear job's examples, split and shards, one 50-tree forest per shard."""
    ex = national_examples(Inputs(spark, tables_dir))
    forecast = forest_forecast_of(ex, k, seed)
    if out_dir:
        tables = report_tables(forecast, ex)
        tables["shard_sizes"] = linear.shard_sizes(sharded_train(ex, k))
        write_report(tables, out_dir)
    return forecast


def fit_forest_ensemble(spark: SparkSession, tables_dir: str, k: int = SHARDS, seed: int = SEED,
                        out_dir: str | None = None) -> DataFrame:
    """Fit the per-shard forests and save each under ``<out_dir>/shard=<s>`` for later scoring.

    Returns ``(shard, n_rows, trees, nodes, path)``. Without ``out_dir`` a fresh folder under the shared
    checkpoint folder is used."""
    ex = national_examples(Inputs(spark, tables_dir))
    train = sharded_train(ex, k)
    models = ensembles.fit_members(train, ensembles.forest(50, seed))
    root = out_dir or fresh_dir(spark, "forest-ensemble")
    rows = []
    for s, model in models.items():
        path = f"{root}/shard={s}"
        model.write().overwrite().save(path)
        rows.append((s, model.getNumTrees, model.totalNumNodes, path))
    saved = spark.createDataFrame(rows, "shard int, trees int, nodes int, path string")
    return linear.shard_sizes(train).join(saved, "shard", "inner").select("shard", "n_rows", "trees", "nodes", "path")


def score_saved_forests(spark: SparkSession, tables_dir: str, k: int = SHARDS, seed: int = SEED,
                        out_dir: str | None = None) -> DataFrame:
    """Forecasts for every recent day from a saved forest ensemble.

    The forests are saved under ``out_dir`` and loaded from there; only the loaded ones score. The forecasts are written
    beside them by target day, replacing earlier ones."""
    root = out_dir or fresh_dir(spark, "forest-ensemble")
    saved = fit_forest_ensemble(spark, tables_dir, k, seed, root).select("shard", "path").collect()
    _, rows = examples_and_recent_days(Inputs(spark, tables_dir))
    out = score_forests(rows, {r["shard"]: r["path"] for r in saved})
    write_partitions(out, f"{root}/forecasts", "target_day")
    return out


def score_forests(rows: DataFrame, paths: dict[int, str]) -> DataFrame:
    """``(day, target_day, predicted)`` for ``rows (day, features)`` from saved forests; nothing is fitted."""
    members = ensembles.member_predictions(rows, {s: RandomForestRegressionModel.load(p) for s, p in paths.items()})
    mean = members.groupBy("day").agg(F.avg("predicted").alias("predicted"))
    return mean.select("day", F.date_add("day", 1).alias("target_day"), "predicted")


def ensemble_with_learner(spark: SparkSession, tables_dir: str, learner: str = "gbt", k: int = SHARDS,
                          **params) -> DataFrame:
    """The sharded ensemble with any named MLlib regressor, member predictions averaged per test day."""
    ex = national_examples(Inputs(spark, tables_dir))
    models = ensembles.fit_members(sharded_train(ex, k), ensembles.learner(learner, **params))
    return ensembles.ensemble_forecast(ex.where("split = 'test'"), models)


def model_comparison(spark: SparkSession, tables_dir: str, k: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Baseline, linear and forest accuracy on the linear job's test days."""
    inp = Inputs(spark, tables_dir)
    ex = national_examples(inp)
    lin = linear_forecast_of(ex, k)
    forest = forest_forecast_of(ex, k, seed)
    cutoff = series.cutoff_days(ex).first()
    history = labelled_from(inp.national)
    if cutoff is not None:
        history = history.where(F.col("day") < F.lit(cutoff["cutoff"]))
    ar1 = baseline.ar1_predict(ex.where("split = 'test'"), baseline.fit_ar1(history))
    parts = [
        evaluation.accuracy(f.select("day", "actual", "predicted")).select(F.lit(name).alias("model"), "*")
        for name, f in (("ar1", ar1), ("linear", lin), ("forest", forest))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
