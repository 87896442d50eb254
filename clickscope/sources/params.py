"""Stored model parameters: loading the latest version and saving new ones.

Parameters live in one long table (model, version, param, idx, feature,
value). A model version is small -- at most k x d numbers -- so loading one
brings only parameters to the driver, never data rows. Jobs then turn those
numbers into literal Column expressions that run inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.sources.tables import PARAMS

# Refuse to pull more than this many parameter rows for one model version.
MAX_PARAM_ROWS = 100_000


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population deviation."""
    features: tuple
    mean: dict
    std: dict


@dataclass(frozen=True)
class Centroids:
    """k-means centres, row i is cluster i, columns follow ``features``."""
    features: tuple
    centers: tuple


@dataclass(frozen=True)
class Projection:
    """PCA centre and unit axes (component 1 first)."""
    features: tuple
    center: dict
    axes: tuple


@dataclass(frozen=True)
class Logit:
    """Logistic regression weights over standardised features."""
    features: tuple
    coef: dict
    intercept: float
    extra: dict = field(default_factory=dict)


def latest_version(params: DataFrame, model: str) -> DataFrame:
    """Rows of the highest stored version of ``model``."""
    rows = params.where(F.col("model") == model)
    top = rows.agg(F.max("version").alias("version"))
    return rows.join(top, "version", "left_semi")


class ParamSet:
    """Latest stored version of several models, fetched with one query.

    Accepted anywhere a parameter DataFrame is, so a job that needs five
    models pays for one small collect instead of five.
    """

    def __init__(self, rows: dict):
        self.rows = rows

    @classmethod
    def load(cls, params: DataFrame, models: list) -> "ParamSet":
        wanted = params.where(F.col("model").isin(*models))
        top = wanted.groupBy("model").agg(F.max("version").alias("version"))
        got = (wanted.join(top, ["model", "version"], "left_semi")
               .select("model", "version", "param", "idx", "feature", "value")
               .limit(MAX_PARAM_ROWS + 1).collect())
        if len(got) > MAX_PARAM_ROWS:
            raise ValueError(f"more than {MAX_PARAM_ROWS} parameter rows for {models}")
        rows = {m: [] for m in models}
        for r in got:
            rows[r.model].append(r)
        return cls(rows)


def _collect(params, model: str, version: int | None) -> list:
    if isinstance(params, ParamSet):
        if not params.rows.get(model):
            raise ValueError(f"no stored parameters for model {model!r}")
        return params.rows[model]
    rows = latest_version(params, model) if version is None else params.where(
        (F.col("model") == model) & (F.col("version") == version))
    got = rows.select("version", "param", "idx", "feature", "value").limit(MAX_PARAM_ROWS + 1).collect()
    if len(got) > MAX_PARAM_ROWS:
        raise ValueError(f"{model}: more than {MAX_PARAM_ROWS} parameter rows in one version")
    if not got:
        raise ValueError(f"no stored parameters for model {model!r}")
    return got


def _ordered(found: set, order: list | None) -> tuple:
    if order is None:
        return tuple(sorted(found))
    missing = [f for f in order if f not in found]
    if missing:
        raise ValueError(f"stored parameters lack features {missing}")
    return tuple(order)


def load_scaler(params: DataFrame, model: str, features: list | None = None,
                version: int | None = None) -> Scaler:
    rows = _collect(params, model, version)
    mean = {r.feature: r.value for r in rows if r.param == "mean"}
    std = {r.feature: r.value for r in rows if r.param == "std"}
    return Scaler(_ordered(set(mean) & set(std), features), mean, std)


def load_centroids(params: DataFrame, model: str, features: list | None = None,
                   version: int | None = None) -> Centroids:
    rows = [r for r in _collect(params, model, version) if r.param == "centroid"]
    feats = _ordered({r.feature for r in rows}, features)
    k = max(r.idx for r in rows) + 1
    centers = [[0.0] * len(feats) for _ in range(k)]
    pos = {f: i for i, f in enumerate(feats)}
    for r in rows:
        if r.feature in pos:
            centers[r.idx][pos[r.feature]] = r.value
    return Centroids(feats, tuple(tuple(c) for c in centers))


def load_projection(params: DataFrame, model: str, features: list | None = None,
                    version: int | None = None) -> Projection:
    rows = _collect(params, model, version)
    center = {r.feature: r.value for r in rows if r.param == "center"}
    axis_rows = [r for r in rows if r.param == "axis"]
    feats = _ordered(set(center), features)
    n_comp = max(r.idx for r in axis_rows)
    axes = [dict() for _ in range(n_comp)]
    for r in axis_rows:
        axes[r.idx - 1][r.feature] = r.value
    return Projection(feats, center, tuple(axes))


def load_logit(params: DataFrame, model: str, features: list | None = None,
               version: int | None = None) -> Logit:
    rows = _collect(params, model, version)
    coef = {r.feature: r.value for r in rows if r.param == "coef"}
    intercept = next((r.value for r in rows if r.param == "intercept"), 0.0)
    return Logit(_ordered(set(coef), features), coef, intercept)


def param_rows(model: str, version: int, fitted) -> list:
    """Long-form rows (model, version, param, idx, feature, value) for a fitted model."""
    out = []
    if isinstance(fitted, Scaler):
        for f in fitted.features:
            out.append((model, version, "mean", None, f, float(fitted.mean[f])))
            out.append((model, version, "std", None, f, float(fitted.std[f])))
    elif isinstance(fitted, Centroids):
        for i, c in enumerate(fitted.centers):
            for f, v in zip(fitted.features, c):
                out.append((model, version, "centroid", i, f, float(v)))
    elif isinstance(fitted, Projection):
        for f in fitted.features:
            out.append((model, version, "center", None, f, float(fitted.center[f])))
        for k, axis in enumerate(fitted.axes, start=1):
            for f in fitted.features:
                out.append((model, version, "axis", k, f, float(axis[f])))
    elif isinstance(fitted, Logit):
        for f in fitted.features:
            out.append((model, version, "coef", None, f, float(fitted.coef[f])))
        out.append((model, version, "intercept", None, None, float(fitted.intercept)))
    else:
        raise TypeError(type(fitted))
    return out


def params_frame(spark: SparkSession, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, PARAMS)


def save_params(spark: SparkSession, rows: list, path: str) -> None:
    """Write parameter rows under ``path``, one folder per (model, version).

    Saving the same version again replaces it (dynamic partition overwrite),
    so a retried save never duplicates a version.
    """
    (params_frame(spark, rows).repartition(1).write
     .mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model", "version").parquet(path))


def read_saved_params(spark: SparkSession, path: str) -> DataFrame:
    from clickscope.sources.tables import conform
    return conform(spark.read.parquet(path), PARAMS)


def save_next_version(spark: SparkSession, fitted: dict, path: str) -> None:
    """Save each model of ``fitted`` under ``path`` with the version after its latest one there."""
    try:
        latest = next_versions(read_saved_params(spark, path), list(fitted))
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        latest = dict.fromkeys(fitted, 1)
    save_params(spark, [row for name, model in fitted.items() for row in param_rows(name, latest[name], model)], path)


def next_version(params: DataFrame, model: str) -> int:
    return next_versions(params, [model])[model]


def next_versions(params: DataFrame, models: list) -> dict:
    """The version number each named model's next save gets, from one query."""
    top = {r.model: r.v for r in params.where(F.col("model").isin(*models))
           .groupBy("model").agg(F.max("version").alias("v")).collect()}
    return {m: 1 if top.get(m) is None else int(top[m]) + 1 for m in models}
