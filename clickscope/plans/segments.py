"""Segment jobs that apply the stored segment models (scaler, k-means, PCA).

The stored models are read from ``model_params`` (highest version of each).
Enrichment is a pure per-row projection -- standardise, nearest centroid,
dot products -- so it adds no shuffle to the feature plan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import profiles
from clickscope.operators.scaling import standardized
from clickscope.operators.segments import assign_clusters, project
from clickscope.plans.common import features_at
from clickscope.plans.ingest import EVENT_FEATURES_SQL, read_features, run_feature_ingest
from clickscope.schemas import (
    CLUSTER_FEATURES, ENRICHED_COLUMNS, FEATURE_COLUMNS, PROFILE_COLUMNS, PROFILE_SCHEMA, RADAR_FEATURES,
)
from clickscope.session import job_dir
from clickscope.sources.params import ParamSet, load_centroids, load_projection, load_scaler
from clickscope.sources.tables import params_at, read_chunked, segment_names_at

ZCOLS = [f"z_{f}" for f in CLUSTER_FEATURES]
K_SEGMENTS = 5
SEGMENT_MODELS = ["segment_scaler", "segment_kmeans", "segment_pca"]
ALL_MODELS = SEGMENT_MODELS + ["purchase_scaler", "purchase_logit"]


def _sanitized_sql(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR isnan({col}::DOUBLE) OR isinf({col}::DOUBLE) THEN 0.0 ELSE {col}::DOUBLE END)"


def _param_sql(name: str, model: str, param: str, feature: str, idx: int | None = None) -> str:
    cond = f"model = '{model}' AND param = '{param}' AND feature = '{feature}'"
    if idx is not None:
        cond += f" AND idx = {idx}"
    return f"max(CASE WHEN {cond} THEN value END) AS {name}"


def _segment_params_sql() -> str:
    items = []
    for f in CLUSTER_FEATURES:
        items += [_param_sql(f"mu_{f}", "segment_scaler", "mean", f), _param_sql(f"sd_{f}", "segment_scaler", "std", f),
                  _param_sql(f"ce_{f}", "segment_pca", "center", f)]
        items += [_param_sql(f"c{i}_{f}", "segment_kmeans", "centroid", f, i) for i in range(K_SEGMENTS)]
        items += [_param_sql(f"ax{k}_{f}", "segment_pca", "axis", f, k) for k in (1, 2, 3)]
    return ",\n       ".join(items)


def _distance_sql(i: int) -> str:
    return " + ".join(f"(z_{f} - c{i}_{f}) * (z_{f} - c{i}_{f})" for f in CLUSTER_FEATURES)


def _argmin_sql() -> str:
    cases = []
    for i in range(K_SEGMENTS - 1):
        cond = " AND ".join(f"d{i} <= d{j}" for j in range(i + 1, K_SEGMENTS))
        cases.append(f"WHEN {cond} THEN {i}")
    return "CASE " + " ".join(cases) + f" ELSE {K_SEGMENTS - 1} END"


# Latest version of every stored model.
LATEST_PARAMS_SQL = r"""
SELECT p.* FROM model_params p
JOIN (SELECT model, max(version) AS version FROM model_params GROUP BY model) m
  ON p.model = m.model AND p.version = m.version
"""

# Feature rows with the stored segment (nearest centroid of standardised features,
# lowest id on ties) and three PCA coordinates.
# CTEs that end in "a": feature rows with the stored scaler, centroid and PCA parameters
# (k), standardised features z_*, distances d0..d4 and the nearest segment.
SEGMENT_ASSIGN_CTES = "WITH f AS (" + EVENT_FEATURES_SQL + "),\nlp AS (" + LATEST_PARAMS_SQL + "),\n" + \
    "k AS (SELECT " + _segment_params_sql() + " FROM lp),\n" + \
    "z AS (SELECT f.*, k.*, " + ", ".join(
        f"({_sanitized_sql('f.' + c)} - mu_{c}) / (CASE WHEN sd_{c} = 0 THEN 1.0 ELSE sd_{c} END) AS z_{c}"
        for c in CLUSTER_FEATURES) + " FROM f CROSS JOIN k),\n" + \
    "d AS (SELECT *, " + ", ".join(f"{_distance_sql(i)} AS d{i}" for i in range(K_SEGMENTS)) + " FROM z),\n" + \
    "a AS (SELECT *, (" + _argmin_sql() + ")::INTEGER AS cluster FROM d)\n"

# Feature rows with the stored segment (nearest centroid of standardised features,
# lowest id on ties) and three PCA coordinates.
SEGMENT_ENRICHMENT_SQL = SEGMENT_ASSIGN_CTES + "SELECT " + ", ".join(FEATURE_COLUMNS) + ", cluster, " + ", ".join(
    "(" + " + ".join(f"(z_{c} - ce_{c}) * ax{k}_{c}" for c in CLUSTER_FEATURES) + f") AS pca{k}"
    for k in (1, 2, 3)) + " FROM a"

# One k-means step from the stored centroids with prior count 0: each centroid
# becomes the mean of its assigned points; an empty one stays.
KMEANS_UPDATE_SQL = SEGMENT_ASSIGN_CTES + ", ids AS (SELECT * FROM range(" + str(K_SEGMENTS) + ") t(cluster)),\n" + \
    "g AS (SELECT cluster, count(*) AS m, " + ", ".join(f"sum(z_{c}) AS s_{c}" for c in CLUSTER_FEATURES) + \
    " FROM a GROUP BY cluster),\nw AS (SELECT ids.cluster::INTEGER AS cluster, coalesce(g.m, 0) AS m, " + ", ".join(
        f"CASE WHEN g.m > 0 THEN g.s_{c} / g.m ELSE " +
        " ".join(f"CASE WHEN ids.cluster = {i} THEN (SELECT c{i}_{c} FROM k) ELSE" for i in range(K_SEGMENTS)) +
        " NULL" + " END" * K_SEGMENTS + f" END AS v_{c}" for c in CLUSTER_FEATURES) + \
    " FROM ids LEFT JOIN g ON g.cluster = ids.cluster)\n" + " UNION ALL ".join(
        f"SELECT cluster, '{c}' AS feature, v_{c} AS value, m::BIGINT AS rows FROM w" for c in CLUSTER_FEATURES)

_ENRICHED_CTE = "WITH e AS (" + SEGMENT_ENRICHMENT_SQL + ")\n"

# Per chunk and segment: rows and sums of the sanitised profile columns.
CLUSTER_SUMS_SQL = _ENRICHED_CTE + "SELECT batch_id, cluster, count(*) AS rows, " + ", ".join(
    f"sum({_sanitized_sql(c)}) AS sum_{c}" for c in PROFILE_COLUMNS) + " FROM e GROUP BY batch_id, cluster"

# Segment profile over enriched events.
SEGMENT_PROFILE_REPORT_SQL = _ENRICHED_CTE + "SELECT cluster, " + ", ".join(
    f"avg({_sanitized_sql(c)}) AS {c}" for c in PROFILE_COLUMNS) + \
    ", count(*) AS count, count(*) * 100.0 / sum(count(*)) OVER () AS perc_total FROM e GROUP BY cluster"

# Purchase rate per segment.
CLUSTER_PURCHASE_RATE_SQL = _ENRICHED_CTE + r"""
SELECT cluster, count(*) AS rows, count(*) FILTER (WHERE is_purchase = 1) AS purchases,
       count(*) FILTER (WHERE is_purchase = 1) * 100.0 / count(*) AS purchase_rate
FROM e GROUP BY cluster
"""

_COMPACT = [c for c in PROFILE_COLUMNS if c not in ("hour_span", "is_purchase")]

# Rounded display profile (half away from zero).
COMPACT_PROFILE_SQL = "WITH p AS (" + SEGMENT_PROFILE_REPORT_SQL + ")\nSELECT cluster, " + ", ".join(
    f"round({c}, 4) AS {c}" for c in _COMPACT) + ", count, round(perc_total, 2) AS perc_total FROM p"

# Radar values: each segment mean over the largest mean of the feature.
SEGMENT_RADAR_PROFILE_SQL = "WITH p AS (" + SEGMENT_PROFILE_REPORT_SQL + "),\nl AS (" + " UNION ALL ".join(
    f"SELECT cluster, '{f}' AS feature, {f} AS value FROM p" for f in RADAR_FEATURES) + ")\n" + \
    "SELECT cluster, feature, value, CASE WHEN max(value) OVER (PARTITION BY feature) <> 0 " + \
    "THEN value / max(value) OVER (PARTITION BY feature) END AS normalized FROM l"

# Named overview per segment.
SEGMENT_PURCHASE_SUMMARY_SQL = _ENRICHED_CTE + r"""
, s AS (SELECT cluster, count(*) AS rows, count(DISTINCT user_id) AS users,
               count(*) FILTER (WHERE is_purchase = 1) AS purchases FROM e GROUP BY cluster)
SELECT s.cluster, coalesce(n.segment_name, s.cluster::VARCHAR) AS segment_name, rows,
       rows * 100.0 / sum(rows) OVER () AS share, users, purchases, purchases * 100.0 / rows AS purchase_rate
FROM s LEFT JOIN segment_names n ON n.cluster = s.cluster
"""

# Segment of each user within each chunk.
USER_SEGMENT_MEMBERSHIP_SQL = _ENRICHED_CTE + r"""
SELECT batch_id, user_id, min(cluster) AS cluster, count(*) AS rows,
       count(*) FILTER (WHERE is_purchase = 1) AS purchases
FROM e WHERE user_id IS NOT NULL GROUP BY batch_id, user_id
"""

# This export's segment sums added to the latest saved profile's totals.
MERGE_PROFILE_TOTALS_SQL = "WITH cs AS (" + CLUSTER_SUMS_SQL + "),\n" + \
    "new AS (SELECT cluster, sum(rows) AS rows, " + ", ".join(f"sum(sum_{c}) AS s_{c}" for c in PROFILE_COLUMNS) + \
    " FROM cs GROUP BY cluster),\n" + \
    "old AS (SELECT cluster, round(count)::BIGINT AS rows, " + ", ".join(
        f"{c} * count AS s_{c}" for c in PROFILE_COLUMNS) + \
    " FROM profile_runs WHERE run_id = (SELECT max(run_id) FROM profile_runs))\n" + \
    "SELECT coalesce(old.cluster, new.cluster) AS cluster, (coalesce(old.rows, 0) + coalesce(new.rows, 0))::BIGINT " + \
    "AS rows, " + ", ".join(
        f"CASE WHEN old.cluster IS NULL THEN 0.0 ELSE old.s_{c} END + coalesce(new.s_{c}, 0.0) AS total_{c}"
        for c in PROFILE_COLUMNS) + " FROM old FULL OUTER JOIN new ON old.cluster = new.cluster"


def stored_models(spark: SparkSession, folder: str, models: list = ALL_MODELS) -> ParamSet:
    """Latest stored version of the named models in ``folder``'s parameter table."""
    return ParamSet.load(params_at(spark, folder), models)


def enrich(features: DataFrame, params: DataFrame) -> DataFrame:
    """Add cluster and pca1..pca3 to feature rows with the latest stored segment models."""
    scaler = load_scaler(params, "segment_scaler", CLUSTER_FEATURES)
    cents = load_centroids(params, "segment_kmeans", CLUSTER_FEATURES)
    proj = load_projection(params, "segment_pca", CLUSTER_FEATURES)
    z = standardized(features, scaler, CLUSTER_FEATURES)
    out = project(assign_clusters(z, cents, ZCOLS), proj, ZCOLS)
    extras = [c for c in features.columns if c not in ENRICHED_COLUMNS]
    return out.select(*ENRICHED_COLUMNS, *extras)


def enriched_at(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched feature rows of the export in ``folder`` (not stored)."""
    return enrich(features_at(spark, folder), stored_models(spark, folder, SEGMENT_MODELS))


def write_enriched(spark: SparkSession, features_path: str, params: DataFrame, out_path: str) -> DataFrame:
    """Read the stored feature table, enrich it and store it at a different path.

    Writing over the input while reading it would destroy it, so the same
    path is refused. A rerun replaces the chunks it writes.
    """
    if os.path.normpath(features_path) == os.path.normpath(out_path):
        raise ValueError("the enriched table must be written to a path other than its input")
    stored = read_features(spark, features_path)
    (enrich(stored, params).sortWithinPartitions("batch_id", "line_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("batch_id").parquet(out_path))
    return read_chunked(spark, out_path, ENRICHED_COLUMNS)


def segment_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Store the feature table, then store it again with segment and PCA columns."""
    out = job_dir(spark, "segment_enrichment", folder)
    run_feature_ingest(spark, folder, f"{out}/ingest")
    return write_enriched(spark, f"{out}/ingest/features", stored_models(spark, folder, SEGMENT_MODELS),
                          f"{out}/enriched")


def write_profile_csv(profile: DataFrame, path: str) -> None:
    """One CSV file with a header, cluster first (the profile has one row per cluster)."""
    profile.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a profile CSV back; ``count`` may be stored as a float and is rounded."""
    from pyspark.sql import types as T
    loose = T.StructType([f if f.name != "count" else T.StructField("count", T.DoubleType())
                          for f in PROFILE_SCHEMA.fields])
    df = spark.read.schema(loose).option("header", True).csv(path)
    return df.withColumn("count", F.round("count").cast("long")).orderBy("cluster")


def segment_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every enriched event per segment, written as CSV and read back."""
    out = job_dir(spark, "segment_profile_report", folder)
    run_feature_ingest(spark, folder, f"{out}/ingest")
    enriched = write_enriched(spark, f"{out}/ingest/features", stored_models(spark, folder, SEGMENT_MODELS),
                              f"{out}/enriched")
    write_profile_csv(profiles.cluster_profile(enriched), f"{out}/profile")
    return read_profile_csv(spark, f"{out}/profile")


def cluster_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per chunk and segment: rows and sums of the profile columns, for later merging."""
    return profiles.cluster_sums(enriched_at(spark, folder)).select(
        "batch_id", F.col("cluster").cast("int"), "rows", *[f"sum_{c}" for c in profiles.PROFILE_COLUMNS])


def cluster_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase rate of each segment in percent."""
    return profiles.purchase_rate(enriched_at(spark, folder))


def compact_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded display profile without hour span and purchase flag."""
    return profiles.compact(profiles.cluster_profile(enriched_at(spark, folder)))


def segment_radar_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Radar values: each segment's mean of seven features over that feature's largest mean."""
    return profiles.normalized(profiles.cluster_profile(enriched_at(spark, folder)))


def segment_purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Named segment overview: events, share, distinct users, purchases, purchase rate."""
    return profiles.segment_summary(enriched_at(spark, folder), segment_names_at(spark, folder))


def user_segment_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Segment of each user within each chunk, with the user's events and purchases there."""
    return profiles.membership(enriched_at(spark, folder))


def merge_profile_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Add this export's segment sums and counts to the totals of the latest saved profile."""
    from clickscope.plans.saved_profiles import runs_at
    stored = profiles.stored_totals(runs_at(spark, folder))
    return profiles.merge_totals(stored, profiles.cluster_sums(enriched_at(spark, folder)))


def kmeans_update(spark: SparkSession, folder: str, prior_count: float = 0.0) -> DataFrame:
    """One mini-batch k-means step of the stored centroids over all feature rows.

    Points are assigned to the stored centroids; each centroid moves to
    (n c + s) / (n + m) with prior count n; a cluster with no points stays.
    """
    from clickscope.operators.segments import cluster_moments, update_centroids
    params = stored_models(spark, folder, ["segment_scaler", "segment_kmeans"])
    scaler = load_scaler(params, "segment_scaler", CLUSTER_FEATURES)
    cents = load_centroids(params, "segment_kmeans", CLUSTER_FEATURES)
    points = standardized(features_at(spark, folder), scaler, CLUSTER_FEATURES)
    rows = cluster_moments(points, cents, ZCOLS)
    new, counts = update_centroids(cents, rows, ZCOLS, [prior_count] * len(cents.centers))
    return centroid_table(spark, new, counts)


def centroid_table(spark: SparkSession, cents, counts: list) -> DataFrame:
    """One row per cluster and feature: coordinate and rows."""
    data = [(i, f, float(v), int(round(counts[i]))) for i, c in enumerate(cents.centers)
            for f, v in zip(cents.features, c)]
    return spark.createDataFrame(data, "cluster int, feature string, value double, rows bigint")
