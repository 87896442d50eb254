"""Purchase-classifier jobs that apply the stored classifier (``purchase_scaler``, ``purchase_logit``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import chunks, metrics
from clickscope.operators.logistic import coefficient_table, gradient_step, margin, prediction, probability
from clickscope.operators.scaling import standardized
from clickscope.plans.segments import LATEST_PARAMS_SQL, SEGMENT_ENRICHMENT_SQL, enrich, stored_models
from clickscope.operators.features import event_features
from clickscope.plans.common import clean_at, features_at
from clickscope.schemas import MODEL_FEATURES, SCORED_COLUMNS
from clickscope.session import job_dir
from clickscope.sources.params import Logit, load_logit, load_scaler
from clickscope.sources.tables import params_at, read_chunked

MZCOLS = [f"m_{f}" for f in MODEL_FEATURES]


def _model_params_sql() -> str:
    items = []
    for f in MODEL_FEATURES:
        for name, param in (("pm", "mean"), ("ps", "std")):
            items.append(f"max(CASE WHEN model = 'purchase_scaler' AND param = '{param}' AND feature = '{f}' "
                         f"THEN value END) AS {name}_{f}")
        items.append(f"max(CASE WHEN model = 'purchase_logit' AND param = 'coef' AND feature = '{f}' "
                     f"THEN value END) AS w_{f}")
    items.append("max(CASE WHEN model = 'purchase_logit' AND param = 'intercept' THEN value END) AS w0")
    return ", ".join(items)


def _sanitized(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR isnan({col}::DOUBLE) OR isinf({col}::DOUBLE) THEN 0.0 ELSE {col}::DOUBLE END)"


# CTEs ending in "s": enriched rows with standardised model features m_* and the margin.
SCORE_CTES = "WITH e AS (" + SEGMENT_ENRICHMENT_SQL + "),\nlp2 AS (" + LATEST_PARAMS_SQL + "),\n" + \
    "q AS (SELECT " + _model_params_sql() + " FROM lp2),\n" + \
    "mz AS (SELECT e.*, q.*, " + ", ".join(
        f"({_sanitized('e.' + f)} - pm_{f}) / (CASE WHEN ps_{f} = 0 THEN 1.0 ELSE ps_{f} END) AS m_{f}"
        for f in MODEL_FEATURES) + " FROM e CROSS JOIN q),\n" + \
    "s AS (SELECT *, w0 + " + " + ".join(f"m_{f} * w_{f}" for f in MODEL_FEATURES) + " AS margin FROM mz)\n"

# Purchase probability and predicted label of every event with the stored classifier.
SCORE_WITH_SAVED_MODEL_SQL = SCORE_CTES + r"""
SELECT line_no, batch_id, user_id, is_purchase AS label, 1.0 / (1.0 + exp(-margin)) AS score,
       (CASE WHEN margin > 0 THEN 1 ELSE 0 END)::INTEGER AS prediction
FROM s
"""

# One gradient step (step 1, L2 1e-4 on coefficients only) on the last chunk.
LOGISTIC_UPDATE_SQL = SCORE_CTES + r""", l AS (
  SELECT *, 1.0 / (1.0 + exp(-margin)) - is_purchase AS err FROM s WHERE batch_id = (SELECT max(batch_id) FROM s)
)
""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, any_value(w_{f}) - (avg(err * m_{f}) + 1e-4 * any_value(w_{f})) AS coefficient FROM l"
    for f in MODEL_FEATURES) + " UNION ALL SELECT 'intercept', any_value(w0) - avg(err) FROM l"

# The ten stored coefficients ranked by absolute value (ties by name).
FEATURE_IMPORTANCE_SQL = "WITH lp AS (" + LATEST_PARAMS_SQL + r""")
SELECT * FROM (
  SELECT (row_number() OVER (ORDER BY abs(value) DESC, feature))::INTEGER AS rank, feature,
         value AS coefficient, abs(value) AS abs_coefficient
  FROM lp WHERE model = 'purchase_logit' AND param = 'coef'
) WHERE rank <= 10
"""


def score(enriched: DataFrame, params: DataFrame) -> DataFrame:
    """Purchase probability and predicted label of each enriched row with the latest stored classifier."""
    scaler = load_scaler(params, "purchase_scaler", MODEL_FEATURES)
    logit = load_logit(params, "purchase_logit", MODEL_FEATURES)
    z = standardized(enriched, scaler, MODEL_FEATURES, prefix="m_")
    m = margin(logit, MZCOLS)
    return z.select("line_no", "batch_id", "user_id", F.col("is_purchase").cast("int").alias("label"),
                    probability(m).alias("score"), prediction(m).alias("prediction"))


def scored_at(spark: SparkSession, folder: str) -> DataFrame:
    params = stored_models(spark, folder)
    return score(enrich(features_at(spark, folder), params), params)


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every event with the stored classifier; the scored table is stored and read back."""
    out = job_dir(spark, "score_with_saved_model", folder)
    (scored_at(spark, folder).repartition("batch_id").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("batch_id").parquet(out))
    return read_chunked(spark, out, SCORED_COLUMNS)


def holdout_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored classifier on the held-out tail of chunks, pooled: metric rows."""
    clean = clean_at(spark, folder)
    params = stored_models(spark, folder)
    test = score(enrich(event_features(chunks.test_rows(clean, chunks.chunk_split(clean))), params), params)
    return metrics.metric_rows(test)


def purchase_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stored classifier on the last chunk: confusion counts and headline metrics.

    The ROC curve, precision-recall curve and feature ranking of the same
    rows are written alongside, under the job's folder.
    """
    out = job_dir(spark, "purchase_model_report", folder)
    params = stored_models(spark, folder)
    last = metrics.summarize(score(enrich(event_features(chunks.last_chunk(clean_at(spark, folder))), params), params))
    metrics.roc_curve(last).write.mode("overwrite").parquet(f"{out}/roc_curve")
    metrics.pr_curve(last).write.mode("overwrite").parquet(f"{out}/pr_curve")
    importance(params_at(spark, folder)).write.mode("overwrite").parquet(f"{out}/feature_importance")
    c = metrics.confusion_counts(last)
    base = metrics.metric_rows(last).where(F.col("metric").isin("accuracy", "precision", "recall", "f1", "roc_auc"))
    counts = c.select(F.inline(F.array(*[metrics.kv(k, F.col(k)) for k in ("tp", "fp", "fn", "tn")])))
    ap = metrics.average_precision(last).select(F.lit("average_precision").alias("metric"),
                                                F.col("average_precision").alias("value"))
    return counts.unionByName(base).unionByName(ap)


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Stored classifier per chunk: rows, positives, headline metrics and AUC."""
    by = ("batch_id",)
    scored = metrics.summarize(scored_at(spark, folder), by)
    head = metrics.classification_metrics(scored, by)
    auc = metrics.roc_auc(scored, by)
    return head.join(auc, "batch_id", "left").select(
        "batch_id", "rows", F.col("positives"), "accuracy", "precision", "recall", "f1", "roc_auc")


def importance(params: DataFrame, k: int = 10) -> DataFrame:
    """Stored coefficients ranked by absolute value (ties by feature name), top ``k``."""
    from clickscope.sources.params import latest_version
    from pyspark.sql import Window
    coefs = latest_version(params, "purchase_logit").where(F.col("param") == "coef")
    w = Window.partitionBy().orderBy(F.abs("value").desc(), F.col("feature").asc())
    ranked = coefs.select(F.row_number().over(w).alias("rank"), "feature",
                          F.col("value").alias("coefficient"), F.abs("value").alias("abs_coefficient"))
    return ranked.where(F.col("rank") <= k).select(F.col("rank").cast("int"), "feature", "coefficient",
                                                   "abs_coefficient")


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Top ten features of the stored classifier by absolute coefficient."""
    return importance(params_at(spark, folder))


def logistic_update(spark: SparkSession, folder: str) -> DataFrame:
    """One gradient step (step 1, L2 1e-4) of the stored classifier on the last chunk."""
    params = stored_models(spark, folder)
    scaler = load_scaler(params, "purchase_scaler", MODEL_FEATURES)
    logit: Logit = load_logit(params, "purchase_logit", MODEL_FEATURES)
    last = enrich(event_features(chunks.last_chunk(clean_at(spark, folder))), params)
    z = standardized(last, scaler, MODEL_FEATURES, prefix="m_")
    return coefficient_table(spark, gradient_step(z, logit, MZCOLS), MODEL_FEATURES)
