"""Sharded minimum-norm least-squares ensembles.

Each member is the least-squares fit with an intercept on its shard's rows whose coefficient vector has
the smallest Euclidean norm (features are not rescaled). The fit is a tall-skinny QR (TSQR):

1. ``mapInPandas`` reduces every partition's rows of a key to the R factor of ``[1, X, y]`` - at most
   p + 2 rows per key and partition, however many input rows there are.
2. ``groupBy(key).applyInPandas`` stacks those small R blocks, factors them again and solves.

With ``A = [1, B]`` the trailing block of R is the R factor of the centred ``B``, so one pass gives the
means (first row of R) and the centred problem ``min |S beta - z|`` whose singular values are those of
the centred features. ``beta = pinv(S, rcond) z`` drops directions below ``rcond`` times the largest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The per-partition and per-group functions below run in Python workers; ship them by value so the
# workers need only NumPy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RCOND = 1e-12


def shard_of(day: Column, k: int | Column) -> Column:
    """Deterministic shard of a day: days since 1970-01-01 modulo ``k``."""
    return F.pmod(F.unix_date(day), k if isinstance(k, Column) else F.lit(k)).cast("int")


def assign_shards(train: DataFrame, k: int = 4) -> DataFrame:
    """Add ``shard`` in 0..k-1 to each training row; every day lands in exactly one shard."""
    return train.withColumn("shard", shard_of(F.col("day"), k))


def shard_sizes(sharded: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """``(keys, shard, n_rows)`` for every non-empty shard."""
    return sharded.groupBy(*keys, "shard").agg(F.count(F.lit(1)).alias("n_rows"))


def _field(df: DataFrame, name: str) -> T.StructField:
    return df.schema[name]


def _r_factor(blocks: list[np.ndarray]) -> np.ndarray:
    stacked = blocks[0] if len(blocks) == 1 else np.vstack(blocks)
    return np.linalg.qr(stacked, mode="r")


def _partial_r(keys: list[str], features: str, label: str):
    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, list] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            groups = pdf.groupby(keys, sort=False) if keys else [((), pdf)]
            for key, g in groups:
                key = key if isinstance(key, tuple) else (key,)
                x = np.vstack([np.asarray(v, dtype=float) for v in g[features]])
                a = np.column_stack([np.ones(len(g)), x, g[label].to_numpy(dtype=float)])
                if key in acc:
                    n_prev, r_prev = acc[key]
                    acc[key] = [n_prev + len(g), _r_factor([r_prev, a])]
                else:
                    acc[key] = [len(g), _r_factor([a])]
        out = []
        for key, (n, r) in acc.items():
            row = dict(zip(keys, key))
            row.update(_n=n, _rows=r.shape[0], _cols=r.shape[1], _r=r.ravel().tolist())
            out.append(row)
        if out:
            yield pd.DataFrame(out)

    return reduce_partition


def _solve(keys: list[str], rcond: float):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks = [np.asarray(r, dtype=float).reshape(int(h), int(w)) for r, h, w in zip(pdf["_r"], pdf["_rows"], pdf["_cols"])]
        r = _r_factor(blocks)
        n = int(pdf["_n"].sum())
        p = r.shape[1] - 2
        means = r[0, 1:] / r[0, 0]
        coef = np.zeros(p)
        if r.shape[0] > 1 and p > 0:
            s = r[1:, 1 : p + 1]
            z = r[1:, p + 1]
            coef = np.linalg.pinv(s, rcond=rcond) @ z
            coef[~s.any(axis=0)] = 0.0  # a feature that never varies has no part in the fit
        intercept = float(means[p] - means[:p] @ coef)
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(n_rows=n, intercept=intercept, coef=coef.tolist())
        return pd.DataFrame([row])

    return solve


def fit_linear(train: DataFrame, keys: list[str] | tuple = ("shard",), features: str = "features",
               label: str = "label", rcond: float = RCOND) -> DataFrame:
    """``(keys, n_rows, intercept, coef)``: one minimum-norm least-squares member per non-empty key."""
    keys = list(keys)
    key_fields = [_field(train, k) for k in keys]
    partial_schema = T.StructType(
        key_fields
        + [
            T.StructField("_n", T.LongType()),
            T.StructField("_rows", T.IntegerType()),
            T.StructField("_cols", T.IntegerType()),
            T.StructField("_r", T.ArrayType(T.DoubleType())),
        ]
    )
    member_schema = T.StructType(
        key_fields
        + [
            T.StructField("n_rows", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coef", T.ArrayType(T.DoubleType())),
        ]
    )
    rows = train.where(F.col(label).isNotNull()).select(*keys, features, label)
    partials = rows.mapInPandas(_partial_r(keys, features, label), partial_schema)
    grouped = partials.groupBy(*keys) if keys else partials.groupBy(F.lit(0).alias("_all"))
    solved = grouped.applyInPandas(_solve(keys, rcond), member_schema)
    return solved


def dot(features: Column, coef: Column) -> Column:
    """Dot product of two equally long double arrays."""
    return F.aggregate(F.zip_with(features, coef, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def mean_model(members: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """``(keys, members, intercept, coef)``: the member average as one linear model.

    The mean of linear predictions equals the prediction of the mean coefficients, so scoring the
    ensemble costs one dot product per row. A group holds one key's members only."""
    keys = list(keys)
    grouped = members.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("members"),
        F.avg("intercept").alias("intercept"),
        F.collect_list("coef").alias("_coefs"),
    )
    return grouped.select(
        *keys,
        "members",
        "intercept",
        F.transform(
            F.sequence(F.lit(0), F.size(F.element_at("_coefs", 1)) - 1),
            lambda i: F.aggregate("_coefs", F.lit(0.0), lambda acc, c: acc + c[i]) / F.size("_coefs"),
        ).alias("coef"),
    )


def score_mean_model(rows: DataFrame, model: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """Add ``predicted`` (and ``members``) from the per-key mean model."""
    keys = list(keys)
    if keys:
        # A key without a train day has no model; its rows stay, without a prediction.
        scored = rows.join(model.select(*keys, "members", "intercept", F.col("coef").alias("_coef")), keys, "left")
        return scored.withColumn("predicted", F.col("intercept") + dot(F.col("features"), F.col("_coef"))).drop(
            "intercept", "_coef"
        )
    found = model.first()
    if found is None:
        return rows.limit(0).withColumn("members", F.lit(0)).withColumn("predicted", F.lit(None).cast("double"))
    coef = F.array(*[F.lit(float(c)) for c in found["coef"]])
    return rows.withColumn("members", F.lit(int(found["members"]))).withColumn(
        "predicted", F.lit(float(found["intercept"])) + dot(F.col("features"), coef)
    )


def member_predictions(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``(shard, day, predicted)``: every row scored by every member of an unkeyed ensemble.

    The shards are listed on each row, which then joins its members' models."""
    shards = F.array(*[F.lit(r["shard"]) for r in members.select("shard").distinct().collect()]).cast("array<int>")
    asked = rows.select("day", "features", F.explode(shards).alias("shard")).join(members, "shard")
    return asked.select("shard", "day", (F.col("intercept") + dot(F.col("features"), F.col("coef"))).alias("predicted"))


def average_predictions(member_rows: DataFrame, keys: list[str] | tuple = ()) -> DataFrame:
    """``(keys, day, members, predicted)``: the unweighted mean of the members' predictions per day."""
    return member_rows.groupBy(*keys, "day").agg(
        F.count(F.lit(1)).cast("int").alias("members"), F.avg("predicted").alias("predicted")
    )


def _rolling(keys: list[str], rcond: float):
    solve_one = _solve([], rcond)

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["day", "is_query"], ascending=[True, False], kind="mergesort")
        r = None
        n = 0
        out = []
        for row in pdf.itertuples(index=False):
            if row.is_query:
                if n > 0:
                    fit = solve_one(pd.DataFrame({"_r": [r.ravel()], "_rows": [r.shape[0]], "_cols": [r.shape[1]], "_n": [n]}))
                    rec = {k: getattr(row, k) for k in keys}
                    rec.update(day=row.day, n_rows=n, intercept=float(fit["intercept"].iloc[0]), coef=fit["coef"].iloc[0])
                    out.append(rec)
                continue
            a = np.concatenate([[1.0], np.asarray(row.features, dtype=float), [float(row.label)]])[None, :]
            r = _r_factor([a] if r is None else [r, a])
            n += 1
        cols = keys + ["day", "n_rows", "intercept", "coef"]
        return pd.DataFrame(out, columns=cols)

    return scan


def rolling_members(examples: DataFrame, query_days: DataFrame, keys: list[str] | tuple = ("shard",),
                    rcond: float = RCOND) -> DataFrame:
    """``(keys, day, n_rows, intercept, coef)``: for every query day and key, the member fitted on that key's
    example rows strictly before the day.

    Each group is one key's rows in day order (one shard of one series, never text); the R factor is
    updated one row at a time, so each refit costs one small QR and one solve."""
    keys = list(keys)
    key_fields = [_field(examples, k) for k in keys]
    base = examples.select(*keys, "day", "features", "label", F.lit(False).alias("is_query"))
    asks = query_days.select(
        *keys, "day", F.lit(None).cast("array<double>").alias("features"), F.lit(None).cast("double").alias("label"),
        F.lit(True).alias("is_query"),
    )
    schema = T.StructType(
        key_fields
        + [
            T.StructField("day", T.DateType()),
            T.StructField("n_rows", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("coef", T.ArrayType(T.DoubleType())),
        ]
    )
    return base.unionByName(asks).groupBy(*keys).applyInPandas(_rolling(keys, rcond), schema)
