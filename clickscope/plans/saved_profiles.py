"""Reading and comparing the segment profiles saved by earlier runs (``profile_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscope.operators import profiles
from clickscope.schemas import PROFILE_COLUMNS
from clickscope.sources.tables import conform, segment_names_at, table_path

PROFILE_RUNS = T.StructType(
    [T.StructField("run_id", T.LongType()), T.StructField("run_at", T.TimestampType()),
     T.StructField("cluster", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in PROFILE_COLUMNS]
    + [T.StructField("count", T.DoubleType()), T.StructField("perc_total", T.DoubleType())]
)

# Saved profiles with integer counts.
PROFILE_SCAN_SQL = """
SELECT run_id, run_at, cluster, user_event_count, events_per_user, cart_view_ratio, hour_span, events_per_hour,
       avg_price_per_user, unique_brands, unique_categories, purchase_ratio, is_purchase,
       round(count)::BIGINT AS count, perc_total
FROM profile_runs
"""

# Radar normalisation of each saved run.
NORMALIZED_PROFILE_SQL = "WITH l AS (" + " UNION ALL ".join(
    f"SELECT run_id, cluster, '{f}' AS feature, {f}::DOUBLE AS value FROM profile_runs"
    for f in ("user_event_count", "cart_view_ratio", "avg_price_per_user", "unique_brands", "unique_categories",
              "purchase_ratio", "is_purchase")) + """)
SELECT run_id, cluster, feature, value,
       CASE WHEN max(value) OVER (PARTITION BY run_id, feature) <> 0
            THEN value / max(value) OVER (PARTITION BY run_id, feature) END AS normalized
FROM l
"""

# Saved profile rows with display names or the id as text.
NAME_SEGMENTS_SQL = """
SELECT p.run_id, p.cluster, coalesce(n.segment_name, p.cluster::VARCHAR) AS segment_name,
       round(p.count)::BIGINT AS count, p.perc_total
FROM profile_runs p LEFT JOIN segment_names n ON n.cluster = p.cluster
"""

PROFILE_SCAN_COLUMNS = ["run_id", "run_at", "cluster", *PROFILE_COLUMNS, "count", "perc_total"]


def runs_at(spark: SparkSession, folder: str) -> DataFrame:
    """Saved profiles as stored: count is a float."""
    return conform(spark.read.parquet(table_path(folder, "profile_runs")), PROFILE_RUNS)


def typed_profiles(runs: DataFrame) -> DataFrame:
    """Saved profiles with count as a whole number (the stored float rounded)."""
    return runs.withColumn("count", F.round("count").cast("long")).select(*PROFILE_SCAN_COLUMNS)


def profile_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Saved profiles keyed by run and cluster, with integer counts."""
    return typed_profiles(runs_at(spark, folder))


def normalized_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved run: each cluster mean over the largest mean of that feature in the run."""
    return profiles.normalized(runs_at(spark, folder), by=("run_id",))


def name_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Saved profile rows with display names, falling back to the cluster id as text."""
    rows = typed_profiles(runs_at(spark, folder)).select("run_id", "cluster", "count", "perc_total")
    named = profiles.attach_names(rows, segment_names_at(spark, folder))
    return named.select("run_id", "cluster", "segment_name", "count", "perc_total")
