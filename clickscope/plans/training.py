"""Model-fitting jobs: standardiser, k-means segments, PCA and purchase classifiers.

Segment fits run on *weighted group points*: every event of one scope
group carries the same nine clustering features, so one row per group,
weighted by its event count, has exactly the event-level means, deviations,
k-means objective and covariance. Rows without a user all carry zero
features and collapse to one more weighted point. The row count therefore
shrinks from events to groups before any iterative work starts.

Classifier fits are row-level (the hour bucket varies within a group) and
use Spark ML's distributed L-BFGS; only coefficients reach the driver.
Held-out chunks are split off before any fit and never enter training,
rebalancing or scaling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import balance, chunks, metrics, neighbors
from clickscope.operators.features import BATCH_SCOPE, HISTORY_SCOPE, event_features, group_features
from clickscope.operators.logistic import coefficient_table, fit_logistic, margin, prediction, probability
from clickscope.operators import scaling
from clickscope.operators.scaling import fit_scaler, sanitized, standardized
from clickscope.operators.segments import assign_clusters, fit_kmeans, fit_pca, project, running_pca
from clickscope.plans.common import clean_at
from clickscope.plans.ingest import EVENT_FEATURES_SQL
from clickscope.plans.segments import SEGMENT_MODELS, centroid_table, enrich, stored_models
from clickscope.schemas import CLUSTER_FEATURES, ENRICHED_COLUMNS, MODEL_FEATURES, PROFILE_COLUMNS
from clickscope.session import job_dir, materialize
from clickscope.sources.params import Logit, next_versions, param_rows, save_params
from clickscope.sources.tables import params_at

ZCOLS = [f"z_{f}" for f in CLUSTER_FEATURES]
MZCOLS = [f"m_{f}" for f in MODEL_FEATURES]


def _sanitized_sql(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR isnan({col}::DOUBLE) OR isinf({col}::DOUBLE) THEN 0.0 ELSE {col}::DOUBLE END)"


# Mean and population deviation of each sanitised clustering feature over event rows.
SCALER_FIT_SQL = "WITH f AS (" + EVENT_FEATURES_SQL + ")\n" + " UNION ALL ".join(
    f"SELECT '{c}' AS feature, avg({_sanitized_sql(c)}) AS mean, coalesce(stddev_pop({_sanitized_sql(c)}), 0) AS std, "
    f"count(*) AS rows FROM f" for c in CLUSTER_FEATURES)

# The same statistics over all rows of chunks up to each chunk.
RUNNING_SCALER_SQL = "WITH f AS (" + EVENT_FEATURES_SQL + "),\nids AS (SELECT DISTINCT batch_id AS b FROM f)\n" + \
    " UNION ALL ".join(
        f"SELECT b AS batch_id, '{c}' AS feature, avg({_sanitized_sql(c)}) AS mean, "
        f"coalesce(stddev_pop({_sanitized_sql(c)}), 0) AS std, count(*) AS rows "
        f"FROM ids JOIN f ON f.batch_id <= ids.b GROUP BY b" for c in CLUSTER_FEATURES)

# Balanced weights over the rows of the training chunks.
CLASS_WEIGHTS_SQL = "WITH f AS (" + EVENT_FEATURES_SQL + r"""),
per AS (SELECT batch_id, row_number() OVER (ORDER BY batch_id) - 1 AS k, count(*) OVER () AS n
        FROM (SELECT DISTINCT batch_id FROM f)),
t AS (SELECT f.* FROM f JOIN per USING (batch_id) WHERE per.k < floor(0.8 * per.n)),
c AS (SELECT lab, (SELECT count(*) FROM t WHERE is_purchase = lab) AS rows, (SELECT count(*) FROM t) AS n
      FROM (VALUES (0), (1)) v(lab))
SELECT lab::INTEGER AS is_purchase, rows, CASE WHEN rows > 0 THEN n / (2.0 * rows) END AS weight FROM c
"""


# ---------------------------------------------------------------- segment points

def segment_points(clean: DataFrame, scope: tuple = BATCH_SCOPE) -> DataFrame:
    """Weighted points: one row per scope group with its nine sanitised features,
    ``rows`` (events) and ``purchases``; rows without a user form zero-feature
    points (one per chunk under chunk scope), in the same single aggregation.
    Checkpointed: fits read it many times."""
    groups = group_features(clean, scope, with_counts=True, keep_null_users=True)
    pts = groups.select(*[c for c in scope if c != "user_id"], "user_id",
                        *[F.col(f).cast("double") for f in CLUSTER_FEATURES], "rows", "purchases")
    return materialize(sanitized(pts, CLUSTER_FEATURES))


def weighted_profile(assigned: DataFrame) -> DataFrame:
    """Segment profile from weighted points that carry ``cluster``: event-weighted means,
    count and share, ascending cluster order."""
    from pyspark.sql import Window
    per = assigned.groupBy("cluster").agg(
        F.sum("rows").alias("_n"),
        *[F.sum(F.col(f) * F.col("rows")).alias(f) for f in CLUSTER_FEATURES],
        F.sum("purchases").alias("_buys"))
    return per.select(
        F.col("cluster").cast("int"),
        *[(F.col(f) / F.col("_n")).alias(f) for f in CLUSTER_FEATURES],
        (F.col("_buys") / F.col("_n")).alias("is_purchase"),
        F.col("_n").cast("long").alias("count"),
        (F.col("_n") / F.sum("_n").over(Window.partitionBy()) * 100).alias("perc_total"),
    ).select("cluster", *PROFILE_COLUMNS, "count", "perc_total").orderBy("cluster")


def _fit_segments(points: DataFrame, k: int = 5, seed: int = 42):
    scaler, _ = fit_scaler(points, CLUSTER_FEATURES, weight="rows")
    z = materialize(standardized(points, scaler, CLUSTER_FEATURES))
    cents, counts = fit_kmeans(z, ZCOLS, CLUSTER_FEATURES, k=k, seed=seed, weight="rows")
    return scaler, z, cents, counts


# ---------------------------------------------------------------- segment jobs

def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of the nine clustering features over all event rows."""
    points = segment_points(clean_at(spark, folder))
    scaler, n = fit_scaler(points, CLUSTER_FEATURES, weight="rows")
    return spark.createDataFrame([(f, float(scaler.mean[f]), float(scaler.std[f]), int(n)) for f in CLUSTER_FEATURES],
                                 "feature string, mean double, std double, rows bigint")


def running_scaler(spark: SparkSession, folder: str) -> DataFrame:
    """Per chunk, mean / population deviation / rows over all rows of chunks up to it."""
    points = segment_points(clean_at(spark, folder))
    return scaling.running_scaler(points, CLUSTER_FEATURES, "batch_id", weight="rows")


def kmeans_fit(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five segment centroids of standardised event rows, numbered by ascending coordinates."""
    _, _, cents, counts = _fit_segments(segment_points(clean_at(spark, folder)), k, seed)
    return centroid_table(spark, cents, counts)


def pca_fit(spark: SparkSession, folder: str, n_components: int = 3) -> DataFrame:
    """Top principal axes of the standardised clustering features with explained variance."""
    points = segment_points(clean_at(spark, folder))
    scaler, _ = fit_scaler(points, CLUSTER_FEATURES, weight="rows")
    z = standardized(points, scaler, CLUSTER_FEATURES)
    proj, kept, every = fit_pca(z, ZCOLS, CLUSTER_FEATURES, n_components, weight="rows")
    total = sum(every)
    data = [(k + 1, f, float(axis[f]), kept[k], (kept[k] / total) if total else None)
            for k, axis in enumerate(proj.axes) for f in CLUSTER_FEATURES]
    return spark.createDataFrame(data, "component int, feature string, loading double, variance double, "
                                       "variance_ratio double")


def incremental_pca_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Top principal axes after every chunk, each chunk standardised as known when it arrived."""
    return running_pca(segment_points(clean_at(spark, folder)), CLUSTER_FEATURES)


def segment_users(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Fit fresh segments (scaler, k-means) on the export and profile them.

    Saves the fitted scaler, centroids and PCA axes as a new parameter
    version and writes the enriched event table under the job's folder.
    """
    out = job_dir(spark, "segment_users", folder)
    clean = clean_at(spark, folder)
    points = segment_points(clean)
    scaler, z, cents, counts = _fit_segments(points, k, seed)
    proj, _, _ = fit_pca(z, ZCOLS, CLUSTER_FEATURES, 3, weight="rows")
    fitted = {"segment_scaler": scaler, "segment_kmeans": cents, "segment_pca": proj}
    versions = next_versions(params_at(spark, folder), list(fitted))
    saved = []
    for model, model_fit in fitted.items():
        saved += param_rows(model, versions[model], model_fit)
    save_params(spark, saved, f"{out}/params")
    rows = standardized(event_features(clean), scaler, CLUSTER_FEATURES)
    enriched = project(assign_clusters(rows, cents, ZCOLS), proj, ZCOLS).select(*ENRICHED_COLUMNS)
    (enriched.repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("batch_id").parquet(f"{out}/enriched"))
    return weighted_profile(assign_clusters(z, cents, ZCOLS))


def history_segment_profile(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Segments from each user's whole-month behaviour, profiled over events."""
    points = segment_points(clean_at(spark, folder), HISTORY_SCOPE)
    _, z, cents, _ = _fit_segments(points, k, seed)
    return weighted_profile(assign_clusters(z, cents, ZCOLS))


# ---------------------------------------------------------------- classifier helpers

def split_rows(spark: SparkSession, folder: str, train: float = 0.8):
    """(train feature rows, test feature rows), both enriched with the stored segments.

    Chunks are split on clean rows first, so each side computes features only
    for its own chunks.
    """
    clean = clean_at(spark, folder)
    cut = chunks.test_cutoff(chunks.chunk_split(clean, train))
    params = stored_models(spark, folder, SEGMENT_MODELS)
    train_rows = enrich(event_features(chunks.chunk_between(clean, None, cut)), params)
    test_part = clean.where(F.lit(False)) if cut is None else chunks.chunk_between(clean, cut, None)
    test_rows = enrich(event_features(test_part), params)
    return train_rows, test_rows


def _scored(rows: DataFrame, scaler, logit: Logit | None) -> DataFrame:
    z = standardized(rows, scaler, MODEL_FEATURES, prefix="m_")
    if logit is None:
        return z.select(F.col("is_purchase").cast("int").alias("label"),
                        F.lit(None).cast("double").alias("score"), F.lit(None).cast("int").alias("prediction"))
    m = margin(logit, MZCOLS)
    return z.select(F.col("is_purchase").cast("int").alias("label"), probability(m).alias("score"),
                    prediction(m).alias("prediction"))


def evaluate(test: DataFrame, scaler, logit: Logit | None) -> DataFrame:
    """Pooled metric rows on test rows; learned metrics are null when nothing was trained."""
    scored = _scored(test, scaler, logit)
    return metrics.support_rows(scored) if logit is None else metrics.metric_rows(scored)


def _save_classifier(spark: SparkSession, folder: str, job: str, scaler, logit: Logit | None) -> None:
    if logit is None:
        return
    versions = next_versions(params_at(spark, folder), ["purchase_scaler", "purchase_logit"])
    rows = param_rows("purchase_scaler", versions["purchase_scaler"], scaler) + \
        param_rows("purchase_logit", versions["purchase_logit"], logit)
    save_params(spark, rows, f"{job_dir(spark, job, folder)}/params")


# ---------------------------------------------------------------- classifier jobs

def logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """L2-penalised logistic regression on standardised model features of the training chunks."""
    train, _ = split_rows(spark, folder)
    train = materialize(train.select("batch_id", "is_purchase", *MODEL_FEATURES))
    scaler, _ = fit_scaler(train, MODEL_FEATURES)
    z = standardized(train, scaler, MODEL_FEATURES, prefix="m_")
    return coefficient_table(spark, fit_logistic(z, MZCOLS, MODEL_FEATURES), MODEL_FEATURES)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Balanced class weights over the training chunks."""
    clean = clean_at(spark, folder)
    split = chunks.chunk_split(clean)
    rows = chunks.train_rows(clean, split).select(
        F.when(F.col("event_type") == "purchase", 1).otherwise(0).alias("is_purchase"))
    return balance.class_weights(rows)


def class_weighted_logistic_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier trained on every training row with balanced class weights; test metrics."""
    train, test = split_rows(spark, folder)
    train = materialize(train.select("batch_id", "is_purchase", *MODEL_FEATURES))
    scaler, _ = fit_scaler(train, MODEL_FEATURES)
    weighted = balance.with_class_weight(standardized(train, scaler, MODEL_FEATURES, prefix="m_"),
                                         balance.class_weights(train))
    logit = fit_logistic(weighted, MZCOLS, MODEL_FEATURES, weight="_w")
    return evaluate(test, scaler, logit)


def purchase_model_undersampled(spark: SparkSession, folder: str) -> DataFrame:
    """Undersample training chunks, then fit the scaler and classifier; evaluate on test chunks."""
    train, test = split_rows(spark, folder)
    kept = materialize(balance.undersample(train.select("line_no", "batch_id", "is_purchase", *MODEL_FEATURES)))
    scaler, _ = fit_scaler(kept, MODEL_FEATURES)
    logit = fit_logistic(standardized(kept, scaler, MODEL_FEATURES, prefix="m_"), MZCOLS, MODEL_FEATURES)
    _save_classifier(spark, folder, "purchase_model_undersampled", scaler, logit)
    return evaluate(test, scaler, logit)


def smote_training_set(train: DataFrame, seed: int = 42, k: int = 5):
    """Standardise training rows (mean / deviation of all of them), then add SMOTE
    positives per chunk. Returns (scaler, balanced rows with m_ columns)."""
    base = materialize(neighbors.number_copies(
        train.select("line_no", "batch_id", "is_purchase", *MODEL_FEATURES)))
    scaler, _ = fit_scaler(base, MODEL_FEATURES)
    z = materialize(standardized(base, scaler, MODEL_FEATURES, prefix="m_")
                    .select("batch_id", "line_no", "copy", "is_purchase", *MZCOLS))
    nb = neighbors.exact_neighbors(z.where(F.col("is_purchase") == 1), MZCOLS, k)
    return scaler, balance.smote(z, nb, MZCOLS, seed=seed, k=k)


def purchase_model_smote(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Scale training chunks, oversample purchases with SMOTE per chunk, fit; evaluate on test chunks."""
    train, test = split_rows(spark, folder)
    scaler, balanced = smote_training_set(train, seed)
    logit = fit_logistic(materialize(balanced), MZCOLS, MODEL_FEATURES)
    _save_classifier(spark, folder, "purchase_model_smote", scaler, logit)
    return evaluate(test, scaler, logit)
