"""Column lists and declared schemas shared by the jobs."""

from pyspark.sql import types as T

CHUNK_SIZE = 50_000
TARGET_MONTH = 11
PLACEHOLDER = "unknown"

# The nine behaviour features used for segmentation, in model order.
CLUSTER_FEATURES = [
    "user_event_count", "events_per_user", "cart_view_ratio", "hour_span", "events_per_hour",
    "avg_price_per_user", "unique_brands", "unique_categories", "purchase_ratio",
]

# The ten inputs of the purchase classifier, in model order.
MODEL_FEATURES = [
    "user_event_count", "hour_bucket", "events_per_user", "cart_view_ratio", "hour_span",
    "events_per_hour", "avg_price_per_user", "unique_brands", "unique_categories", "cluster",
]

# Columns averaged in a segment profile: the clustering features and the purchase flag.
PROFILE_COLUMNS = CLUSTER_FEATURES + ["is_purchase"]

# Features drawn on the segment radar chart.
RADAR_FEATURES = [
    "user_event_count", "cart_view_ratio", "avg_price_per_user", "unique_brands",
    "unique_categories", "purchase_ratio", "is_purchase",
]

# Raw export as delivered: event_time is text and gets parsed during cleaning.
RAW_EVENTS = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

CLEAN_COLUMNS = [
    "line_no", "batch_id", "event_time", "event_type", "product_id", "category_id",
    "category_code", "brand", "price", "user_id", "user_session",
]

GROUP_FEATURE_COLUMNS = [
    "user_event_count", "events_per_user", "cart_view_ratio", "hour_span", "events_per_hour",
    "avg_price_per_user", "unique_brands", "unique_categories", "purchase_ratio",
]

FEATURE_COLUMNS = CLEAN_COLUMNS + [
    "user_event_count", "hour_bucket", "is_purchase", "events_per_user", "cart_view_ratio",
    "hour_span", "events_per_hour", "avg_price_per_user", "unique_brands", "unique_categories",
    "purchase_ratio",
]

ENRICHED_COLUMNS = FEATURE_COLUMNS + ["cluster", "pca1", "pca2", "pca3"]

PROFILE_SCHEMA = T.StructType(
    [T.StructField("cluster", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in PROFILE_COLUMNS]
    + [T.StructField("count", T.LongType()), T.StructField("perc_total", T.DoubleType())]
)

SCORED_COLUMNS = ["line_no", "batch_id", "user_id", "label", "score", "prediction"]
