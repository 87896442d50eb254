"""Ingest jobs: cleaning, validation counts, behaviour features and chunk selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.operators import chunks
from clickscope.operators.features import BATCH_SCOPE, HISTORY_SCOPE, event_features, group_features
from clickscope.operators.features import clean_events as clean_rows
from clickscope.plans.common import clean_at, features_at
from clickscope.schemas import FEATURE_COLUMNS
from clickscope.session import job_dir
from clickscope.sources.tables import events_at, read_chunked, task_count

# Clean rows of the export in DuckDB: strict time text, month 11 of any year,
# 50,000-line chunks, 'unknown' for missing labels.
CLEAN_EVENTS_SQL = r"""
SELECT line_no, batch_id, ts AS event_time, event_type, product_id, category_id,
       coalesce(category_code, 'unknown') AS category_code, coalesce(brand, 'unknown') AS brand,
       price, user_id, coalesce(user_session, 'unknown') AS user_session
FROM (
  SELECT *, floor(line_no / 50000)::BIGINT AS batch_id,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')
              THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') END AS ts
  FROM shop_events
) WHERE ts IS NOT NULL AND month(ts) = 11
"""

# Per (chunk, user) behaviour features over clean rows with a user.
BATCH_USER_FEATURES_SQL = r"""
WITH clean AS (""" + CLEAN_EVENTS_SQL + r""")
SELECT batch_id, user_id,
       count(event_type) AS user_event_count,
       count(event_type) AS events_per_user,
       sum(CASE WHEN event_type = 'cart' THEN 1 ELSE 0 END) / count(*) AS cart_view_ratio,
       (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 3.6e9 AS hour_span,
       count(event_type) / ((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 3.6e9 + 1) AS events_per_hour,
       avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS avg_price_per_user,
       count(DISTINCT brand) AS unique_brands,
       count(DISTINCT category_code) AS unique_categories,
       sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) / count(*) AS purchase_ratio
FROM clean WHERE user_id IS NOT NULL
GROUP BY batch_id, user_id
"""

# The same features over each user's whole month.
USER_HISTORY_FEATURES_SQL = BATCH_USER_FEATURES_SQL.replace(
    "SELECT batch_id, user_id,", "SELECT user_id,").replace("GROUP BY batch_id, user_id", "GROUP BY user_id")

# Per-event feature table: clean rows plus hour bucket, purchase flag and the
# chunk-user features (null for rows without a user).
EVENT_FEATURES_SQL = r"""
WITH clean AS (""" + CLEAN_EVENTS_SQL + r"""),
grp AS (""" + BATCH_USER_FEATURES_SQL.split("WITH clean AS (" + CLEAN_EVENTS_SQL + ")", 1)[1] + r""")
SELECT c.line_no, c.batch_id, c.event_time, c.event_type, c.product_id, c.category_id, c.category_code,
       c.brand, c.price, c.user_id, c.user_session,
       g.user_event_count, (hour(c.event_time) // 4)::INTEGER AS hour_bucket,
       (CASE WHEN c.event_type = 'purchase' THEN 1 ELSE 0 END)::INTEGER AS is_purchase,
       g.events_per_user, g.cart_view_ratio, g.hour_span, g.events_per_hour, g.avg_price_per_user,
       g.unique_brands, g.unique_categories, g.purchase_ratio
FROM clean c LEFT JOIN grp g ON c.batch_id = g.batch_id AND c.user_id = g.user_id
"""

_VALID = r"regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} UTC')"
_TS = r"try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC')"

# Per-chunk validation counts over the raw export.
EVENT_QUALITY_SUMMARY_SQL = r"""
WITH r AS (
  SELECT floor(line_no / 50000)::BIGINT AS batch_id, line_no, event_type, price, user_id,
         CASE WHEN """ + _VALID + " THEN " + _TS + r""" END AS ts
  FROM shop_events
)
SELECT batch_id, count(*) AS rows, count(*) - count(DISTINCT line_no) AS repeated,
       count(*) FILTER (WHERE ts IS NULL) AS bad_time,
       count(*) FILTER (WHERE ts IS NOT NULL AND month(ts) <> 11) AS off_month,
       count(*) FILTER (WHERE ts IS NOT NULL AND month(ts) = 11) AS kept,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE event_type IS NULL) AS null_type,
       count(*) FILTER (WHERE event_type IS NOT NULL
                        AND event_type NOT IN ('view', 'cart', 'remove_from_cart', 'purchase')) AS odd_type,
       count(*) FILTER (WHERE price IS NULL OR isnan(price) OR isinf(price)) AS bad_price
FROM r GROUP BY batch_id
"""

# Rows kept per chunk and the running total, every chunk of the export included.
INGEST_LEDGER_SQL = r"""
WITH r AS (
  SELECT floor(line_no / 50000)::BIGINT AS batch_id,
         CASE WHEN """ + _VALID + " THEN " + _TS + r""" END AS ts
  FROM shop_events
), per AS (
  SELECT batch_id, count(*) FILTER (WHERE ts IS NOT NULL AND month(ts) = 11) AS rows FROM r GROUP BY batch_id
)
SELECT batch_id, rows, sum(rows) OVER (ORDER BY batch_id)::BIGINT AS total_rows FROM per
"""

_FEATS_CTE = "WITH f AS (" + EVENT_FEATURES_SQL + ")\n"

# Feature rows of the last chunk.
LAST_BATCH_SQL = _FEATS_CTE + r"""
SELECT line_no, batch_id, user_id, event_type, is_purchase, user_event_count, purchase_ratio
FROM f WHERE batch_id = (SELECT max(batch_id) FROM f)
"""

# Feature rows of the ten smallest chunk ids of the raw export.
FIRST_BATCHES_SQL = _FEATS_CTE + r"""
, ids AS (SELECT DISTINCT floor(line_no / 50000)::BIGINT AS batch_id FROM shop_events ORDER BY 1 LIMIT 10)
SELECT line_no, batch_id, user_id, event_type, is_purchase, user_event_count, purchase_ratio
FROM f WHERE batch_id IN (SELECT batch_id FROM ids)
"""

# Train head / test tail of whole chunks.
BATCH_SPLIT_SQL = _FEATS_CTE + r"""
, per AS (SELECT batch_id, count(*) AS rows, sum(is_purchase)::BIGINT AS purchases FROM f GROUP BY batch_id),
num AS (SELECT *, row_number() OVER (ORDER BY batch_id) - 1 AS k, count(*) OVER () AS n FROM per)
SELECT batch_id, CASE WHEN k < floor(0.8 * n) THEN 'train' ELSE 'test' END AS split, rows, purchases FROM num
"""

# Purchase / non-purchase rows of the last chunk with their share.
LABEL_DISTRIBUTION_SQL = _FEATS_CTE + r"""
, l AS (SELECT * FROM f WHERE batch_id = (SELECT max(batch_id) FROM f)),
lab AS (SELECT * FROM (VALUES (0), (1)) t(is_purchase))
SELECT lab.is_purchase::INTEGER AS is_purchase, count(l.line_no) AS rows,
       count(l.line_no) * 100.0 / (SELECT count(*) FROM l) AS share
FROM lab LEFT JOIN l ON l.is_purchase = lab.is_purchase GROUP BY lab.is_purchase
"""

# Purchase and other rows per chunk.
CLASS_COUNTS_SQL = _FEATS_CTE + r"""
SELECT batch_id, count(*) FILTER (WHERE is_purchase = 1) AS positives,
       count(*) FILTER (WHERE is_purchase = 0) AS negatives,
       count(*) FILTER (WHERE is_purchase = 1) > 0 AS rebalance
FROM f GROUP BY batch_id
"""

SLICE_COLUMNS = ["line_no", "batch_id", "user_id", "event_type", "is_purchase", "user_event_count", "purchase_ratio"]


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events of the target month with chunk ids and filled labels."""
    return clean_at(spark, folder)


def event_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Validation report: per chunk, raw lines and what each cleaning rule drops or flags."""
    return chunks.quality_summary(events_at(spark, folder))


def batch_user_features(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour features per (chunk, user)."""
    return group_features(clean_at(spark, folder), BATCH_SCOPE)


def user_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour features per user over the whole month."""
    return group_features(clean_at(spark, folder), HISTORY_SCOPE)


def ingest_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept per chunk and the running total."""
    return chunks.ingest_ledger(events_at(spark, folder))


def first_batches(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Trial-run input: feature rows of the first ``n`` chunks of the export."""
    raw = events_at(spark, folder)
    return event_features(chunks.first_chunks(clean_at(spark, folder), raw, n)).select(*SLICE_COLUMNS)


def last_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of the last chunk, the evaluation slice."""
    return event_features(chunks.last_chunk(clean_at(spark, folder))).select(*SLICE_COLUMNS)


def batch_split(spark: SparkSession, folder: str, train: float = 0.8) -> DataFrame:
    """Whole chunks split into a training head and a test tail."""
    return chunks.chunk_split(clean_at(spark, folder), train)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Class balance of the last chunk."""
    return chunks.label_distribution(event_features(chunks.last_chunk(clean_at(spark, folder))))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per chunk purchase and other rows, and whether to rebalance."""
    return chunks.class_counts(features_at(spark, folder))


def write_features(features: DataFrame, path: str, tasks: int) -> None:
    """Store the feature table with one folder per chunk.

    The write replaces the whole table, so chunks that left the export go. Each
    chunk is written by one task (a chunk is bounded by the chunk size), so
    a chunk folder holds one file sorted by line number rather than one
    file per task.
    """
    (features.repartition(tasks, "batch_id").sortWithinPartitions("batch_id", "line_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("batch_id").parquet(path))


def chunk_clustered(clean: DataFrame, tasks: int) -> DataFrame:
    """Hash-partition clean rows by chunk to ``tasks`` tasks. The feature window (by chunk and user)
    and the per-chunk write both accept this partitioning, so the feature
    plan shuffles the events once instead of twice."""
    return clean.repartition(tasks, "batch_id")


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Store the ledger as a plain table: a row for each chunk, in as many files as its partitions."""
    ledger.write.mode("overwrite").parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    return read_chunked(spark, path, FEATURE_COLUMNS)


def run_feature_ingest(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Export -> cleaned per-event feature table at ``out_dir/features`` and ledger at ``out_dir/ledger``."""
    raw = events_at(spark, source)
    tasks = task_count(raw)
    clean = chunk_clustered(clean_rows(raw, keys=("batch_id",)), tasks)
    write_features(event_features(clean), f"{out_dir}/features", tasks)
    stored = read_features(spark, f"{out_dir}/features")
    kept = stored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    write_ledger(chunks.ledger_from_counts(raw, kept), f"{out_dir}/ledger")
    return stored


def event_feature_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the feature table and ledger; returns the stored features."""
    return run_feature_ingest(spark, folder, job_dir(spark, "event_feature_ingest", folder))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("batch_id", "rows", "total_rows")

