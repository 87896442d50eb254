"""Watching the stored purchase classifier: how far its inputs and scores drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.cleaning import utc_week
from clickscope.operators.drift import weekly_drift
from clickscope.operators.logistic import margin, probability
from clickscope.operators.scaling import sanitized, standardized
from clickscope.plans.common import features_at
from clickscope.plans.purchase import MZCOLS
from clickscope.plans.segments import enrich, stored_models
from clickscope.schemas import MODEL_FEATURES
from clickscope.sources.params import load_logit, load_scaler


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between each week and the next for the classifier's ten inputs and its score."""
    params = stored_models(spark, folder)
    scaler, logit = load_scaler(params, "purchase_scaler", MODEL_FEATURES), load_logit(params, "purchase_logit", MODEL_FEATURES)
    rows = standardized(enrich(features_at(spark, folder), params), scaler, MODEL_FEATURES, prefix="m_")
    watched = sanitized(rows.withColumn("score", probability(margin(logit, MZCOLS))), MODEL_FEATURES)
    return weekly_drift(watched.withColumn("week_start", utc_week(F.col("event_time"))), [*MODEL_FEATURES, "score"])
