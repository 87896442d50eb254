"""Evaluation reports over the stored classifier scores (``model_scores``).

Each line scored by a stored model carries a purchase probability; the
prediction is score > 0.5. Reports are per model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import metrics
from clickscope.operators.calibration import calibrate, fit_calibration
from clickscope.session import job_dir
from clickscope.sources.tables import scores_at

BY_MODEL = ("model",)
COMPARED = ("undersampled", "smote")

_COUNTS_CTE = r"""
WITH s AS (SELECT model, label, CASE WHEN score > 0.5 THEN 1 ELSE 0 END AS prediction, score FROM model_scores),
c AS (
  SELECT model,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) AS n
  FROM s GROUP BY model
)
"""

# Four confusion cells per model, empty ones as 0.
CONFUSION_MATRIX_SQL = _COUNTS_CTE + r"""
SELECT model, label::INTEGER AS label, prediction::INTEGER AS prediction, rows::BIGINT AS rows FROM (
  SELECT model, 0 AS label, 0 AS prediction, tn AS rows FROM c UNION ALL
  SELECT model, 0, 1, fp FROM c UNION ALL
  SELECT model, 1, 0, fn FROM c UNION ALL
  SELECT model, 1, 1, tp FROM c)
"""

# Accuracy, precision, recall, F1 at threshold 0.5 per model.
CLASSIFICATION_METRICS_SQL = _COUNTS_CTE + r"""
SELECT model,
       coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0) AS accuracy,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       n AS rows
FROM c
"""

# Per-class precision, recall, F1, support with accuracy and averages.
CLASSIFICATION_REPORT_SQL = _COUNTS_CTE + r"""
, k AS (
  SELECT model, n,
    coalesce(tn::DOUBLE / nullif(tn + fn, 0), 0) AS p0, coalesce(tn::DOUBLE / nullif(tn + fp, 0), 0) AS r0,
    coalesce(2.0 * tn / nullif(2 * tn + fn + fp, 0), 0) AS f0, tn + fp AS s0,
    coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS p1, coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS r1,
    coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1, tp + fn AS s1,
    coalesce((tp + tn)::DOUBLE / nullif(n, 0), 0) AS acc
  FROM c
)
SELECT model, '0' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM k UNION ALL
SELECT model, '1', p1, r1, f1, s1 FROM k UNION ALL
SELECT model, 'accuracy', NULL, NULL, acc, n FROM k UNION ALL
SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM k UNION ALL
SELECT model, 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0),
       coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n FROM k
"""

_POINTS_CTE = r"""
WITH p AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM model_scores GROUP BY model, score
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS i
  FROM p WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
), tot AS (
  SELECT model, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label <> 1) AS N
  FROM model_scores GROUP BY model
)
"""

# Exact AUC per model: positive-negative pairs ranked right, ties half.
ROC_AUC_SQL = _POINTS_CTE + r"""
, a AS (SELECT model, sum(neg * (tp - pos + pos * 0.5)) AS a FROM cum GROUP BY model)
SELECT tot.model, CASE WHEN P > 0 AND N > 0 THEN a / (P::DOUBLE * N) END AS roc_auc, P AS positives, N AS negatives
FROM tot LEFT JOIN a USING (model)
"""

# Precision-recall points at each distinct score plus the end point.
PR_CURVE_SQL = _POINTS_CTE + r"""
SELECT cum.model, score AS threshold, tp::DOUBLE / (tp + fp) AS precision,
       CASE WHEN P = 0 THEN 1.0 ELSE tp::DOUBLE / P END AS recall
FROM cum JOIN tot USING (model)
UNION ALL
SELECT model, NULL, 1.0, 0.0 FROM tot
"""

# Step-wise average precision per model.
AVERAGE_PRECISION_SQL = _POINTS_CTE + r"""
SELECT model, CASE WHEN sum(pos) > 0 THEN sum(pos * tp::DOUBLE / (tp + fp)) / sum(pos) END AS average_precision
FROM cum GROUP BY model
"""

# ROC points with collinear inner points dropped, after a start point at +inf.
ROC_CURVE_SQL = _POINTS_CTE + r"""
, nb AS (
  SELECT *, lag(tp) OVER o AS tp_p, lag(fp) OVER o AS fp_p, lead(tp) OVER o AS tp_n, lead(fp) OVER o AS fp_n
  FROM cum WINDOW o AS (PARTITION BY model ORDER BY score DESC)
), kept AS (
  SELECT model, score, tp, fp FROM nb
  WHERE tp_p IS NULL OR tp_n IS NULL OR tp_n - 2 * tp + tp_p <> 0 OR fp_n - 2 * fp + fp_p <> 0
), pts AS (
  SELECT model, 0 AS point, 'inf'::DOUBLE AS threshold, 0 AS tp, 0 AS fp FROM tot
  UNION ALL
  SELECT model, row_number() OVER (PARTITION BY model ORDER BY score DESC), score, tp, fp FROM kept
)
SELECT pts.model, point::INTEGER AS point, threshold,
       CASE WHEN N > 0 THEN fp::DOUBLE / N END AS fpr, CASE WHEN P > 0 THEN tp::DOUBLE / P END AS tpr
FROM pts JOIN tot USING (model)
"""

# Headline metrics of the two models side by side with their difference.
COMPARE_MODELS_SQL = "WITH m AS (" + CLASSIFICATION_METRICS_SQL + r"""),
long AS (
  SELECT model, 'accuracy' AS metric, accuracy AS value FROM m UNION ALL
  SELECT model, 'precision', precision FROM m UNION ALL
  SELECT model, 'recall', recall FROM m UNION ALL
  SELECT model, 'f1', f1 FROM m
), names AS (SELECT * FROM (VALUES ('accuracy'), ('precision'), ('recall'), ('f1')) t(metric))
SELECT names.metric, u.value AS undersampled, o.value AS smote, o.value - u.value AS difference
FROM names
LEFT JOIN long u ON u.metric = names.metric AND u.model = 'undersampled'
LEFT JOIN long o ON o.metric = names.metric AND o.model = 'smote'
"""


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.threshold_predictions(scores_at(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of each stored model at threshold 0.5."""
    return metrics.confusion_matrix(_scored(spark, folder), BY_MODEL)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each stored model."""
    return metrics.classification_metrics(_scored(spark, folder), BY_MODEL)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class report with accuracy and macro / weighted averages per model."""
    return metrics.classification_report(_scored(spark, folder), BY_MODEL)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Thinned ROC curve per model."""
    return metrics.roc_curve(_scored(spark, folder), BY_MODEL)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC per model."""
    return metrics.roc_auc(scores_at(spark, folder), BY_MODEL)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Binned ROC AUC per model, for very large score tables."""
    return metrics.approx_roc_auc(scores_at(spark, folder), BY_MODEL)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall curve per model, unthinned, with its end point."""
    return metrics.pr_curve(scores_at(spark, folder), BY_MODEL)


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Average precision per model."""
    return metrics.average_precision(scores_at(spark, folder), BY_MODEL)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Headline metrics of the undersampled and SMOTE models with smote - undersampled."""
    m = metrics.classification_metrics(_scored(spark, folder), BY_MODEL)
    names = ["accuracy", "precision", "recall", "f1"]
    long = m.select("model", F.explode(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(k).alias("value")) for k in names])).alias("m")) \
        .select("model", "m.metric", "m.value")
    wide = long.groupBy("metric").agg(*[
        F.first(F.when(F.col("model") == name, F.col("value")), ignorenulls=True).alias(name) for name in COMPARED])
    metric_list = m.sparkSession.createDataFrame([(k,) for k in names], "metric string")
    out = metric_list.join(wide, "metric", "left")
    return out.select("metric", F.col(COMPARED[0]).alias("undersampled"), F.col(COMPARED[1]).alias("smote"),
                      (F.col(COMPARED[1]) - F.col(COMPARED[0])).alias("difference"))


def calibrated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored score with the true purchase probability it stands for; each model's mapping is stored for new scores."""
    scores, path = scores_at(spark, folder), f"{job_dir(spark, 'calibrated_scores', folder)}/mapping"
    fit_calibration(scores).write.mode("overwrite").parquet(path)
    return calibrate(scores, spark.read.parquet(path))
