"""Shared steps of the jobs: loading the export and building the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickscope.operators.features import clean_events, event_features
from clickscope.sources.tables import events_at


def clean_at(spark: SparkSession, folder: str) -> DataFrame:
    return clean_events(events_at(spark, folder))


def features_at(spark: SparkSession, folder: str) -> DataFrame:
    """Per-event feature table of the export in ``folder`` (chunk scope)."""
    return event_features(clean_at(spark, folder))
