"""What users do over time: carts left behind, routes through the shop and moves between segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickscope.functions.cleaning import nan_to_null, utc_week
from clickscope.operators.features import group_features, hours_between
from clickscope.operators.paths import frequent_paths
from clickscope.operators.scaling import standardized
from clickscope.operators.segments import assign_clusters
from clickscope.plans.common import clean_at
from clickscope.plans.ingest import BATCH_USER_FEATURES_SQL, CLEAN_EVENTS_SQL, EVENT_FEATURES_SQL
from clickscope.plans.segments import SEGMENT_ASSIGN_CTES, ZCOLS, stored_models
from clickscope.schemas import CLUSTER_FEATURES, PLACEHOLDER
from clickscope.session import materialize
from clickscope.sources.params import load_centroids, load_scaler

WEEK_SCOPE = ("week_start", "user_id")
#: Stands for a week in which the user did nothing.
AWAY = -1

# Products whose latest cart event no purchase or removal follows, with the highest price at that moment.
ABANDONED_CARTS_SQL = "WITH c AS (" + CLEAN_EVENTS_SQL + r"""),
k AS (SELECT user_id, product_id, max(event_time) AS carted_at
      FROM c WHERE event_type = 'cart' AND user_id IS NOT NULL GROUP BY user_id, product_id)
SELECT k.user_id, k.product_id, k.carted_at,
       max(c.price) FILTER (WHERE c.event_type = 'cart' AND c.event_time = k.carted_at AND isfinite(c.price)) AS price
FROM k JOIN c ON c.user_id = k.user_id AND c.product_id IS NOT DISTINCT FROM k.product_id
GROUP BY k.user_id, k.product_id, k.carted_at
HAVING count(*) FILTER (WHERE c.event_type IN ('purchase', 'remove_from_cart') AND c.event_time >= k.carted_at) = 0
"""

# Behaviour features of each user and week, which starts on Monday.
WEEK_FEATURES_SQL = BATCH_USER_FEATURES_SQL.replace(
    "SELECT batch_id, user_id,", "SELECT date_trunc('week', event_time)::DATE AS week_start, user_id,").replace(
    "GROUP BY batch_id, user_id", "GROUP BY week_start, user_id")

# Users by their segment in one week and in the next; -1 where they were away.
SEGMENT_MIGRATION_SQL = SEGMENT_ASSIGN_CTES.replace(EVENT_FEATURES_SQL, WEEK_FEATURES_SQL) + r"""
, m AS (SELECT week_start, user_id, cluster FROM a),
moves AS (SELECT coalesce(x.week_start, y.week_start - 7) AS week_start, coalesce(x.cluster, -1) AS from_cluster,
                 coalesce(y.cluster, -1) AS to_cluster
          FROM m x FULL JOIN m y ON y.week_start = x.week_start + 7 AND y.user_id = x.user_id)
SELECT week_start, from_cluster, to_cluster, count(*) AS users FROM moves
WHERE week_start IN (SELECT week_start FROM m) AND week_start + 7 IN (SELECT week_start FROM m)
GROUP BY week_start, from_cluster, to_cluster
"""


# Every purchase with the user's latest cart event of that product up to then.
CART_ATTRIBUTION_SQL = "WITH c AS (" + CLEAN_EVENTS_SQL + r"""),
a AS (SELECT *, max(CASE WHEN event_type = 'cart' THEN event_time END) OVER (
        PARTITION BY user_id, product_id ORDER BY event_time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS carted_at
      FROM c WHERE user_id IS NOT NULL)
SELECT line_no, user_id, product_id, event_time AS purchased_at, carted_at,
       (epoch_us(event_time) - epoch_us(carted_at)) / 3.6e9 AS hours_between
FROM a WHERE event_type = 'purchase'
"""

# Users who view, cart and buy, and revenue, for each part of the dotted category path.
CONVERSION_FUNNEL_SQL = "WITH c AS (SELECT DISTINCT ON (line_no) * FROM (" + CLEAN_EVENTS_SQL + r""")),
l AS (SELECT *, 0 AS level, 'all' AS category FROM c
      UNION ALL
      SELECT c.*, k AS level, array_to_string(string_split(category_code, '.')[1:k], '.') AS category
      FROM c, unnest(range(1, len(string_split(category_code, '.')) + 1)) AS t(k))
SELECT level::INTEGER AS level, category, count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'cart') AS carters,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase' AND isfinite(price)), 0) AS revenue
FROM l GROUP BY level, category
"""


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products that users put in the cart and then neither bought nor removed."""
    kind, price = F.col("event_type"), nan_to_null(F.col("price"))
    finite = F.when(F.abs(price) < float("inf"), price)
    touched = clean_at(spark, folder).where(
        F.col("user_id").isNotNull() & kind.isin("cart", "purchase", "remove_from_cart"))
    # The latest cart event and, among those of the same second, the highest price.
    pairs = touched.groupBy("user_id", "product_id").agg(
        F.max(F.when(kind == "cart", F.struct("event_time", finite.alias("price")))).alias("cart"),
        F.max(F.when(kind != "cart", F.col("event_time"))).alias("closed_at"))
    left = F.col("closed_at").isNull() | (F.col("closed_at") < F.col("cart.event_time"))
    return pairs.where(F.col("cart").isNotNull() & left).select(
        "user_id", "product_id", F.col("cart.event_time").alias("carted_at"), F.col("cart.price").alias("price"))


def weekly_moves(placed: DataFrame) -> DataFrame:
    """Users by segment in one week and in the next, from one row ``(week_start, user_id, cluster)`` per user and week.

    Only weeks whose next week has users too are reported.
    """
    a_week_ago = F.date_sub("week_start", 7).alias("week_start")
    weeks = placed.select("week_start").distinct()
    followed = weeks.join(weeks.select(a_week_ago), "week_start")
    moves = placed.select(*WEEK_SCOPE, F.col("cluster").alias("_from")).join(
        placed.select(a_week_ago, "user_id", F.col("cluster").alias("_to")), list(WEEK_SCOPE), "full")
    return moves.join(followed, "week_start", "left_semi").groupBy(
        "week_start", F.coalesce("_from", F.lit(AWAY)).alias("from_cluster"),
        F.coalesce("_to", F.lit(AWAY)).alias("to_cluster")).agg(F.count(F.lit(1)).alias("users"))


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """How users move between the stored segments from one week to the next."""
    models = stored_models(spark, folder, ["segment_scaler", "segment_kmeans"])
    week = utc_week(F.col("event_time"))
    features = group_features(clean_at(spark, folder).withColumn("week_start", week), WEEK_SCOPE)
    z = standardized(features, load_scaler(models, "segment_scaler", CLUSTER_FEATURES), CLUSTER_FEATURES)
    placed = assign_clusters(z, load_centroids(models, "segment_kmeans", CLUSTER_FEATURES), ZCOLS)
    return weekly_moves(materialize(placed.select(*WEEK_SCOPE, "cluster")))


def session_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Routes through the shop's categories that at least one in a hundred sessions share, and how many of those sessions buy."""
    visits = clean_at(spark, folder).where(F.col("user_session") != PLACEHOLDER).select(
        F.col("user_session").alias("visit"), F.col("category_code").alias("place"), F.unix_seconds("event_time").alias("at"), "event_type")
    goals = materialize(visits.groupBy("visit").agg(F.coalesce(F.bool_or(F.col("event_type") == "purchase"), F.lit(False)).alias("reached")))
    found = frequent_paths(visits.where(F.col("place") != PLACEHOLDER), goals)
    return found.select("path", F.col("visits").alias("sessions"), F.col("reached").alias("buying_sessions"))


def cart_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """For every purchase the cart event that led to it, and the hours in between."""
    kind = F.col("event_type")
    rows = clean_at(spark, folder).where(F.col("user_id").isNotNull() & kind.isin("cart", "purchase")).select(
        "line_no", "user_id", "product_id", "event_time", kind)
    # Carts of the same second are one, so that repeated lines add nothing to a busy product's window.
    carts = rows.where(kind == "cart").groupBy("user_id", "product_id", "event_time").agg(F.lit(None).cast("long").alias("line_no"), F.lit("cart").alias("event_type"))
    so_far = Window.partitionBy("user_id", "product_id").orderBy("event_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = F.max(F.when(kind == "cart", F.col("event_time"))).over(so_far)
    both = rows.where(kind == "purchase").unionByName(carts).withColumn("carted_at", latest)
    return both.where(kind == "purchase").select(
        "line_no", "user_id", "product_id", F.col("event_time").alias("purchased_at"), "carted_at",
        hours_between(F.col("event_time"), F.col("carted_at")).alias("hours_between"))


def conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How many users view, cart and buy in each category and subcategory, and the revenue there.

    Rows are first reduced to what each user did in each category, so the levels multiply
    users and not events.
    """
    clean, kind, price = clean_at(spark, folder), F.col("event_type"), nan_to_null(F.col("price"))
    steps = {"viewers": "view", "carters": "cart", "buyers": "purchase"}
    did = clean.groupBy("category_code", "user_id").agg(*(F.coalesce(F.bool_or(kind == t), F.lit(False)).alias(c) for c, t in steps.items()))
    paid = clean.where(kind == "purchase").dropDuplicates(["line_no"]).groupBy("category_code").agg(
        F.sum(F.when(F.abs(price) < float("inf"), price)).alias("revenue"))

    def levels(df: DataFrame) -> DataFrame:
        parts = F.split("category_code", r"\.")
        groups = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(
            k.alias("level"), F.when(k == 0, "all").otherwise(F.array_join(F.slice(parts, 1, k), ".")).alias("category")))
        return df.select("*", F.inline(groups))

    users = levels(did).groupBy("level", "category", "user_id").agg(*(F.bool_or(c).alias(c) for c in steps))
    counts = users.groupBy("level", "category").agg(*(F.count_if(F.col(c) & F.col("user_id").isNotNull()).alias(c) for c in steps))
    revenue = levels(paid).groupBy("level", "category").agg(F.sum("revenue").alias("revenue"))
    return counts.join(revenue, ["level", "category"], "left").select("level", "category", *steps, F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
