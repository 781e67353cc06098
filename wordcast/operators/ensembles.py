"""Sharded ensembles of any MLlib regressor: one member per non-empty shard, predictions averaged.

Every member fit is a distributed MLlib job over its shard's rows; the loop runs over the few shard
ids (a parameter), never over data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    FMRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Partitions of the training rows, whatever the session's settings.
PARTITIONS = 8

LEARNERS = {
    "random_forest": RandomForestRegressor,
    "decision_tree": DecisionTreeRegressor,
    "gbt": GBTRegressor,
    "linear_regression": LinearRegression,
    "generalized_linear": GeneralizedLinearRegression,
    "factorization_machine": FMRegressor,
}


def forest(trees: int = 50, seed: int = 42, max_depth: int = 30, max_bins: int = 256) -> RandomForestRegressor:
    """A regression forest grown like a classic CART forest: bootstrap samples, all features at every split,
    depth up to ``max_depth`` (MLlib's limit is 30) and no minimum gain, so leaves grow until pure."""
    return RandomForestRegressor(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="all",
        bootstrap=True,
        subsamplingRate=1.0,
        minInstancesPerNode=1,
        minInfoGain=0.0,
        maxBins=max_bins,
        seed=seed,
    )


def learner(name: str, **params: Any):
    """An MLlib regressor by name (see ``LEARNERS``) with the given parameters."""
    if name not in LEARNERS:
        raise ValueError(f"unknown learner {name!r}; choose one of {sorted(LEARNERS)}")
    return LEARNERS[name](**params)


def as_vectors(rows: DataFrame, features: str = "features") -> DataFrame:
    return rows.withColumn("_vec", array_to_vector(F.col(features)))


def fit_members(train: DataFrame, estimator, shard_col: str = "shard") -> dict[int, Model]:
    """Fit a copy of ``estimator`` on each non-empty shard's rows. Returns ``{shard: model}``.

    Learners draw their samples by partition and place, so rows are dealt and sorted by day: the same rows and seed
    give the same models under any cluster settings. The shards are fitted side by side."""
    shards = sorted(r[0] for r in train.select(shard_col).distinct().collect())
    vec = as_vectors(train).repartition(PARTITIONS, "day").sortWithinPartitions("day").persist()

    def fit(s: int) -> Model:
        est = estimator.copy().setFeaturesCol("_vec").setLabelCol("label").setPredictionCol("_pred")
        seed_param = est.getParam("seed") if est.hasParam("seed") else None
        if seed_param is not None and est.isDefined(seed_param):
            est = est.copy({seed_param: int(est.getOrDefault(seed_param)) + int(s)})
        return est.fit(vec.where(F.col(shard_col) == s))

    try:
        with ThreadPoolExecutor(max(1, min(8, len(shards)))) as pool:
            return dict(zip(map(int, shards), pool.map(inheritable_thread_target(train.sparkSession)(fit), shards)))
    finally:
        vec.unpersist()


def member_predictions(rows: DataFrame, models: dict[int, Model]) -> DataFrame:
    """``(shard, day, predicted)`` for every row and member."""
    vec = as_vectors(rows).select("day", "_vec")
    parts = [m.transform(vec).select(F.lit(s).alias("shard"), "day", F.col("_pred").alias("predicted")) for s, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ensemble_forecast(test: DataFrame, models: dict[int, Model]) -> DataFrame:
    """``(day, value, actual, predicted)``: the unweighted member mean per test day."""
    mean = member_predictions(test, models).groupBy("day").agg(F.avg("predicted").alias("predicted"))
    return test.select("day", "value", F.col("label").alias("actual")).join(mean, "day", "inner")
