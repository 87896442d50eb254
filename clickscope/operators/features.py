"""Cleaning and behaviour features of the event export.

Features are computed per *scope group*: by default one user within one
chunk of 50,000 export lines, ``(batch_id, user_id)``, or one user over the
whole month with ``scope=("user_id",)``.

Two physical forms are used, chosen by what the caller needs:

* ``event_features`` repeats each group's features on every event row. Its
  windows are partitioned by the chunk-scoped key, so a single exchange
  feeds all nine aggregates, and no window partition can exceed one chunk
  (the crawler account is split across chunks by construction).
* ``group_features`` returns one row per group with its row count. Spark's
  partial (map-side) aggregation combines a hot key before the shuffle, so a
  user holding a third of all rows costs one small partial row per task.
  Distinct counts go through an exact two-phase aggregation on
  ``(group, value)`` pairs, which never holds one group's values in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickscope.functions.cleaning import (
    chunk_of, fill_placeholder, hour_bucket, is_purchase, nan_to_null, parse_event_time, text_month,
)
from clickscope.schemas import CHUNK_SIZE, CLEAN_COLUMNS, FEATURE_COLUMNS, PLACEHOLDER, TARGET_MONTH
from clickscope.sources.tables import spread

BATCH_SCOPE = ("batch_id", "user_id")
HISTORY_SCOPE = ("user_id",)


def with_batches(raw: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Number chunks of consecutive export lines: batch_id = floor(line_no / chunk_size).

    Fixed from the line number alone, before any filter, so a chunk is the
    same set of lines however the export is split into files.
    """
    return raw.withColumn("batch_id", chunk_of("line_no", chunk_size))


def clean_events(raw: DataFrame, month: int = TARGET_MONTH, chunk_size: int = CHUNK_SIZE,
                 placeholder: str = PLACEHOLDER, keys: tuple = BATCH_SCOPE) -> DataFrame:
    """Valid events of the target month, any year, with chunk numbers.

    Rows whose time text does not parse, and rows of other months, are
    dropped; repeated export lines stay repeated. Null brand, category and
    session become ``placeholder``; everything else passes unchanged. Where
    the lines are dealt out to more tasks, ``keys`` decide which ones stay together.
    """
    text = F.col("event_time")
    # The parsed time sits behind a one-element explode: the filter on it then
    # cannot be pushed below (and duplicated into) the scan-side filter, so each
    # line is parsed once, after any repartitioning of the scan.
    parsed = (spread(with_batches(raw, chunk_size).where(text_month(text) == month), keys)
              .select("*", F.explode(F.array(parse_event_time(text))).alias("_t"))
              .where(F.col("_t").isNotNull()))
    extras = [c for c in raw.columns if c not in CLEAN_COLUMNS]
    return parsed.select(
        "line_no", "batch_id", F.col("_t").alias("event_time"), "event_type", "product_id",
        "category_id",
        fill_placeholder(F.col("category_code"), placeholder).alias("category_code"),
        fill_placeholder(F.col("brand"), placeholder).alias("brand"),
        "price", "user_id",
        fill_placeholder(F.col("user_session"), placeholder).alias("user_session"),
        *extras,
    )


def hours_between(latest: Column, earliest: Column) -> Column:
    return (F.unix_micros(latest) - F.unix_micros(earliest)) / F.lit(3.6e9)


def behaviour_columns(n_typed: Column, n: Column, carts: Column, purchases: Column, span: Column,
            avg_price: Column, brands: Column, categories: Column) -> list:
    """The nine behaviour features from a group's partial results, as (name, column) in output order."""
    return [
        ("user_event_count", n_typed),
        ("events_per_user", n_typed),
        ("cart_view_ratio", carts / n),
        ("hour_span", span),
        ("events_per_hour", n_typed / (span + F.lit(1.0))),
        ("avg_price_per_user", avg_price),
        ("unique_brands", brands.cast("long")),
        ("unique_categories", categories.cast("long")),
        ("purchase_ratio", purchases / n),
    ]


def event_features(clean: DataFrame, scope: tuple = BATCH_SCOPE) -> DataFrame:
    """Per-event feature table: clean rows plus hour_bucket, is_purchase and the nine group features.

    Features see the whole group, later rows included. Rows with a null
    user get nulls in the nine group features.
    """
    # The user comes first because it tells most rows apart: sorting then mostly compares one number.
    keys = scope[::-1]
    w = Window.partitionBy(*keys)
    no_user = F.col("user_id").isNull()
    typed = F.count("event_type").over(w)
    n = F.count(F.lit(1)).over(w)
    carts = F.sum(F.when(F.col("event_type") == "cart", 1).otherwise(0)).over(w)
    buys = F.sum(F.when(F.col("event_type") == "purchase", 1).otherwise(0)).over(w)
    span = hours_between(F.max("event_time").over(w), F.min("event_time").over(w))
    avg_price = F.avg(nan_to_null(F.col("price"))).over(w)
    brands, cats = F.sum("_new_brand").over(w), F.sum("_new_category").over(w)
    feats = behaviour_columns(typed, n, carts, buys, span, avg_price, brands, cats)
    masked = [F.when(~no_user, c).alias(name) for name, c in feats]

    def first_of(c: str) -> Column:
        """1 in one row of each value of ``c`` within the group. Their sum counts the values; a set of them would be copied to every row."""
        copies = Window.partitionBy(*keys, c).orderBy(c)
        return ((F.row_number().over(copies) == 1) & F.col(c).isNotNull()).cast("int")

    marked = clean.withColumn("_new_category", first_of("category_code")).withColumn("_new_brand", first_of("brand"))
    out = marked.select(
        "*",
        hour_bucket(F.col("event_time")).alias("hour_bucket"),
        is_purchase(F.col("event_type")).alias("is_purchase"),
        *masked,
    )
    extras = [c for c in clean.columns if c not in FEATURE_COLUMNS]
    return out.select(*FEATURE_COLUMNS, *extras)


def group_features(clean: DataFrame, scope: tuple = BATCH_SCOPE, with_counts: bool = False,
                   keep_null_users: bool = False) -> DataFrame:
    """One row per scope group with a non-null user: the nine behaviour features.

    With ``with_counts`` the result also carries ``rows`` (events in the
    group) and ``purchases`` (rows typed exactly 'purchase'), which lets
    row-weighted statistics run on groups instead of events. With
    ``keep_null_users`` rows without a user form one more group per scope
    (user_id null) in the same aggregation, with null features.
    """
    keyed = clean if keep_null_users else clean.where(F.col("user_id").isNotNull())
    if "batch_id" in scope:
        # A chunk-scoped group holds at most one chunk's rows, so its distinct
        # values fit a set; this avoids the row expansion of distinct aggregation.
        brands = F.size(F.collect_set("brand"))
        cats = F.size(F.collect_set("category_code"))
    else:
        # Whole-history groups are unbounded (one account can hold a large share of
        # all rows): exact distinct counts shuffle (group, value) pairs instead.
        brands = F.count_distinct("brand")
        cats = F.count_distinct("category_code")
    agg = keyed.groupBy(*scope).agg(
        F.count("event_type").alias("_typed"),
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("event_type") == "cart", 1).otherwise(0)).alias("_carts"),
        F.sum(F.when(F.col("event_type") == "purchase", 1).otherwise(0)).alias("_buys"),
        F.max("event_time").alias("_last"),
        F.min("event_time").alias("_first"),
        F.avg(nan_to_null(F.col("price"))).alias("_price"),
        brands.alias("_brands"),
        cats.alias("_cats"),
    )
    span = hours_between(F.col("_last"), F.col("_first"))
    feats = behaviour_columns(F.col("_typed"), F.col("_n"), F.col("_carts"), F.col("_buys"), span,
                    F.col("_price"), F.col("_brands"), F.col("_cats"))
    counts = [F.col("_n").alias("rows"), F.col("_buys").cast("long").alias("purchases")] if with_counts else []
    has_user = F.col("user_id").isNotNull()
    return agg.select(*scope, *[F.when(has_user, c).alias(name) for name, c in feats], *counts)
