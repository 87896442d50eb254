"""Segment profiles: per-cluster sums, means, shares, purchase rates and radar values.

Profiles weight by event: every stored row counts once, repeated export
lines included. Sums are computed with partial aggregation and merged,
so a profile can be built chunk by chunk and combined later with the same
result as one pass. Tables with one row per cluster are tiny (k rows), so
the grand total for shares is a window over that k-row table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.cleaning import finite_or_zero
from clickscope.schemas import PROFILE_COLUMNS, RADAR_FEATURES

PROFILE_OUT = ["cluster", *PROFILE_COLUMNS, "count", "perc_total"]


def cluster_sums(enriched: DataFrame, by: tuple = ("batch_id", "cluster"), columns: list = PROFILE_COLUMNS) -> DataFrame:
    """Row count and sums of the sanitised profile columns per group."""
    return enriched.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(finite_or_zero(F.col(c))).alias(f"sum_{c}") for c in columns],
    )


def merge_sums(sums: DataFrame, columns: list = PROFILE_COLUMNS, by: tuple = ()) -> DataFrame:
    """Combine partial sums to one row per cluster (and ``by`` group)."""
    return sums.groupBy(*by, "cluster").agg(
        F.sum("rows").cast("long").alias("rows"), *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in columns])


def _share(count: Column, by: tuple = ()) -> Column:
    return count.cast("double") / F.sum(count).over(Window.partitionBy(*by)) * 100


def profile_from_sums(sums: DataFrame, columns: list = PROFILE_COLUMNS, by: tuple = ()) -> DataFrame:
    """Means per cluster, count and share of all rows (of the same ``by`` group), ascending cluster order."""
    per = merge_sums(sums, columns, by)
    return per.select(
        *by,
        F.col("cluster").cast("int"),
        *[(F.col(f"sum_{c}") / F.col("rows")).alias(c) for c in columns],
        F.col("rows").alias("count"),
        _share(F.col("rows"), by).alias("perc_total"),
    ).orderBy(*by, "cluster")


def cluster_profile(enriched: DataFrame, columns: list = PROFILE_COLUMNS) -> DataFrame:
    """Segment profile of enriched rows: the mean of each sanitised column, count, share."""
    return profile_from_sums(cluster_sums(enriched, ("cluster",), columns), columns)


def purchase_rate(enriched: DataFrame) -> DataFrame:
    """Rows, purchases and purchase rate in percent per cluster."""
    return enriched.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("is_purchase") == 1, 1).otherwise(0)).cast("long").alias("purchases"),
    ).select(F.col("cluster").cast("int"), "rows", "purchases",
             (F.col("purchases") / F.col("rows") * 100).alias("purchase_rate"))


def normalized(profile: DataFrame, features: list = RADAR_FEATURES, by: tuple = ()) -> DataFrame:
    """Long form (by, cluster, feature, value, normalized): each mean divided by that
    feature's largest mean over the clusters of the same ``by`` group; null for a
    null value or a largest value of 0."""
    long = profile.select(*by, "cluster", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])))
    top = F.max("value").over(Window.partitionBy(*by, "feature"))
    return long.select(*by, F.col("cluster").cast("int"), "feature", "value",
                       F.when(top != 0, F.col("value") / top).alias("normalized"))


def compact(profile: DataFrame) -> DataFrame:
    """Display profile: no hour span or purchase flag, means to 4 decimals, share to 2."""
    keep = [c for c in PROFILE_COLUMNS if c not in ("hour_span", "is_purchase")]
    return profile.select("cluster", *[F.round(c, 4).alias(c) for c in keep], "count",
                          F.round("perc_total", 2).alias("perc_total"))


def attach_names(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``segment_name``: the stored display name, or the cluster id as text."""
    j = df.join(names.select("cluster", F.col("segment_name").alias("_name")), "cluster", "left")
    return j.withColumn("segment_name", F.coalesce(F.col("_name"), F.col("cluster").cast("string"))).drop("_name")


def segment_summary(enriched: DataFrame, names: DataFrame) -> DataFrame:
    """Per cluster: name, events, share of events, distinct users, purchases, purchase rate."""
    per = enriched.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.sum(F.when(F.col("is_purchase") == 1, 1).otherwise(0)).cast("long").alias("purchases"),
    )
    named = attach_names(per, names)
    return named.select(F.col("cluster").cast("int"), "segment_name", "rows", _share(F.col("rows")).alias("share"),
                        "users", "purchases", (F.col("purchases") / F.col("rows") * 100).alias("purchase_rate"))


def membership(enriched: DataFrame) -> DataFrame:
    """Per (chunk, user): the group's cluster, rows and purchases."""
    return enriched.where(F.col("user_id").isNotNull()).groupBy("batch_id", "user_id").agg(
        F.min("cluster").cast("int").alias("cluster"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("is_purchase") == 1, 1).otherwise(0)).cast("long").alias("purchases"),
    )


def stored_totals(runs: DataFrame, columns: list = PROFILE_COLUMNS) -> DataFrame:
    """Totals of the latest saved profile: rows = rounded count, total = mean x count."""
    latest = runs.join(runs.agg(F.max("run_id").alias("run_id")), "run_id", "left_semi")
    return latest.select(
        F.col("cluster").cast("int"), F.round("count").cast("long").alias("rows"),
        *[(F.col(c) * F.col("count")).alias(f"sum_{c}") for c in columns])


def merge_totals(stored: DataFrame, new_sums: DataFrame, columns: list = PROFILE_COLUMNS) -> DataFrame:
    """Add new per-cluster sums to stored totals; clusters on one side only get 0 from the other.

    A null stored mean keeps that total null.
    """
    new = merge_sums(new_sums, columns).select(
        "cluster", F.col("rows").alias("_nr"), *[F.col(f"sum_{c}").alias(f"_n_{c}") for c in columns])
    old = stored.select("cluster", F.col("rows").alias("_or"), *[F.col(f"sum_{c}").alias(f"_o_{c}") for c in columns],
                        F.lit(True).alias("_has_old"))
    j = old.join(new, "cluster", "full")
    has_old = F.col("_has_old").isNotNull()
    return j.select(
        F.col("cluster").cast("int"),
        (F.coalesce(F.col("_or"), F.lit(0)) + F.coalesce(F.col("_nr"), F.lit(0))).cast("long").alias("rows"),
        *[(F.when(has_old, F.col(f"_o_{c}")).otherwise(F.lit(0.0)) + F.coalesce(F.col(f"_n_{c}"), F.lit(0.0)))
          .alias(f"total_{c}") for c in columns],
    )
