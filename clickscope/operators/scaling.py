"""Standardisation: fitting mean / population deviation and applying it.

Fits are single aggregations (count, sum, sum of squares per feature) with
map-side combine, optionally weighted so that one row can stand for many
identical events. Running fits keep the same per-chunk moments and merge
them with bucketed running totals, so they agree with a one-pass fit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.functions.cleaning import finite_or_zero
from clickscope.functions.linalg import standardize
from clickscope.operators.prefix import running_totals
from clickscope.sources.params import Scaler


def sanitized(df: DataFrame, features: list) -> DataFrame:
    """Replace null, NaN and infinite values of ``features`` by 0.0 (as doubles)."""
    return df.withColumns({f: finite_or_zero(F.col(f)) for f in features})


def standardized(df: DataFrame, scaler: Scaler, features: list, prefix: str = "z_") -> DataFrame:
    """Add ``z_<f>`` = (x - mean) / std for each feature, std 0 counting as 1.

    Inputs are sanitised first (null, NaN, infinities as 0).
    """
    return df.withColumns({
        f"{prefix}{f}": standardize(finite_or_zero(F.col(f)), scaler.mean[f], scaler.std[f]) for f in features
    })


def standardized_by_chunk(df: DataFrame, scalers: dict, features: list, prefix: str = "z_") -> DataFrame:
    """As ``standardized``, each row with its chunk's scaler; rows of other chunks are left out.

    The scalers are a small table and not part of the query, so that any chunks run the same compiled plan.
    """
    scale = lambda s: s if s and s == s else 1.0
    rows = [(b, *(float(s.mean[f]) for f in features), *(float(scale(s.std[f])) for f in features)) for b, s in scalers.items()]
    names = [*(f"_mean{i}" for i in range(len(features))), *(f"_std{i}" for i in range(len(features)))]
    table = df.sparkSession.createDataFrame(rows, "batch_id long, " + ", ".join(f"{n} double" for n in names))
    return df.join(F.broadcast(table), "batch_id").withColumns({
        f"{prefix}{f}": (finite_or_zero(F.col(f)) - F.col(f"_mean{i}")) / F.col(f"_std{i}") for i, f in enumerate(features)}).drop(*names)


def moments(df: DataFrame, features: list, weight: str | None = None, by: tuple = ()) -> DataFrame:
    """Weighted count, sums and sums of squares of the sanitised features per group."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    aggs = [F.sum(w).alias("_w")]
    for f in features:
        x = finite_or_zero(F.col(f))
        aggs += [F.sum(w * x).alias(f"_s_{f}"), F.sum(w * x * x).alias(f"_q_{f}")]
    return df.groupBy(*by).agg(*aggs)


def _std_from(n: float, s: float, q: float) -> tuple:
    mean = s / n
    var = max(q / n - mean * mean, 0.0)
    return mean, math.sqrt(var)


def fit_scaler(df: DataFrame, features: list, weight: str | None = None) -> tuple:
    """Mean and population deviation of each sanitised feature; returns (Scaler, rows).

    Only 2d + 1 numbers reach the driver. A constant feature gets std 0.
    The deviation is computed around a first-pass mean estimate to avoid
    cancellation in the sum of squares.
    """
    first = moments(df, features, weight).first()
    n = first["_w"] or 0.0
    if n == 0:
        return Scaler(tuple(features), {f: 0.0 for f in features}, {f: 0.0 for f in features}), 0
    mean = {f: first[f"_s_{f}"] / n for f in features}
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    centred = df.agg(*[
        F.sum(w * (finite_or_zero(F.col(f)) - F.lit(mean[f])) * (finite_or_zero(F.col(f)) - F.lit(mean[f])))
        .alias(f) for f in features]).first()
    std = {f: math.sqrt(max(centred[f] / n, 0.0)) for f in features}
    # A constant feature leaves only the rounding error of its mean.
    std = {f: s if s > 1e-12 * abs(mean[f]) else 0.0 for f, s in std.items()}
    return Scaler(tuple(features), mean, std), int(round(n))


def scaler_table(df: DataFrame, features: list, weight: str | None = None) -> DataFrame:
    """One row per feature: mean, std (population) and rows, as a DataFrame."""
    scaler, n = fit_scaler(df, features, weight)
    spark = df.sparkSession
    return spark.createDataFrame(
        [(f, float(scaler.mean[f]), float(scaler.std[f]), int(n)) for f in features],
        "feature string, mean double, std double, rows bigint")


def running_scaler(df: DataFrame, features: list, key: str = "batch_id", weight: str | None = None) -> DataFrame:
    """For each ``key`` value, mean / population std / rows over all rows with key <= it.

    Per-key moments are merged by running totals; the result equals a fresh
    fit over the prefix whatever the grouping of chunks.
    """
    per = moments(df, features, weight, (key,))
    cols = ["_w"] + [f"_s_{f}" for f in features] + [f"_q_{f}" for f in features]
    cum = running_totals(per, key, cols)
    n = F.col("cum__w")
    rows = []
    for f in features:
        mean = F.col(f"cum__s_{f}") / n
        var = F.col(f"cum__q_{f}") / n - mean * mean
        var = F.when(var > 1e-14 * mean * mean, var).otherwise(F.lit(0.0))  # below that it is rounding error
        rows.append(F.struct(F.lit(f).alias("feature"), mean.alias("mean"), F.sqrt(var).alias("std")))
    return cum.select(key, F.round(n).cast("long").alias("rows"), F.inline(F.array(*rows))) \
        .select(key, "feature", "mean", "std", "rows")
