"""Running totals over an ordered key without a single-task window.

A cumulative ``sum(...) over (order by key)`` with no partitioning runs in
one task. Here the key range is cut into buckets at approximate quantiles
(so buckets hold similar row counts), each bucket computes its local
running sum in its own task, and a table with one total per bucket -- at
most ``buckets`` rows per group, a proven bound -- supplies the offset that
earlier buckets add. Only the bucket boundaries reach the driver.
"""

from __future__ import annotations

from math import isfinite

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Buckets are at least this many, and more where they would hold over ROWS_PER_BUCKET rows, up to MOST_BUCKETS.
DEFAULT_BUCKETS, ROWS_PER_BUCKET, MOST_BUCKETS = 64, 250_000, 4096


def _boundaries(df: DataFrame, key: str, buckets: int) -> list:
    """Ascending finite bucket boundaries; a second pass finds more of them where ``buckets`` would be too full."""
    def quantiles(count: int) -> tuple:
        probs = [i / count for i in range(1, count)]
        return df.agg(F.count(key), F.percentile_approx(F.col(key).cast("double"), probs, max(10_000, 4 * count))).first()

    rows, found = quantiles(buckets)
    wanted = min(rows // ROWS_PER_BUCKET, MOST_BUCKETS)
    if wanted > buckets:
        rows, found = quantiles(wanted)
    return sorted({q for q in found or [] if isfinite(q)})


def with_bucket(df: DataFrame, key: str, bounds: list, name: str) -> DataFrame:
    """Add the bucket of ``key`` between ascending ``bounds``; without bounds (few or no rows) there is one bucket."""
    if not bounds:
        return df.withColumn(name, F.lit(0.0))
    splits = [float("-inf"), *bounds, float("inf")]
    return Bucketizer(splits=splits, inputCol=key, outputCol=name, handleInvalid="keep").transform(df)


def running_totals(df: DataFrame, key: str, values: list, by: tuple = (), descending: bool = False,
                   buckets: int = DEFAULT_BUCKETS, width: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<v>``: the sum of ``v`` over rows of the same ``by`` group whose key
    comes at or before this row's key in the given direction.

    ``(by, key)`` must be unique. The result is exact; bucketing only decides
    which task does the work. With an empty ``prefix`` the totals replace the
    values. With ``width`` (integer keys such as chunk ids) buckets are ``key div width`` -- at most ``width`` rows each, found
    without a sampling pass; otherwise they are cut at approximate quantiles.
    """
    order_key = F.col(key).cast("double")
    if descending:
        order_key = -order_key
    keyed = df.withColumn("_ok", order_key)
    if width:
        bucketed = keyed.withColumn("_b", F.floor(F.col("_ok") / F.lit(float(width))))
    else:
        bucketed = with_bucket(keyed, "_ok", _boundaries(keyed, "_ok", buckets), "_b")
    local_w = (Window.partitionBy(*by, "_b").orderBy("_ok")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.select("*", *[F.sum(v).over(local_w).alias(f"_l_{v}") for v in values])
    totals = bucketed.groupBy(*by, "_b").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    off_w = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_b", *[F.coalesce(F.sum(f"_t_{v}").over(off_w), F.lit(0)).alias(f"_o_{v}")
                                         for v in values])
    joined = local.join(offsets, [*by, "_b"], "left")
    return joined.select(
        *[c for c in df.columns if prefix or c not in values],
        *[(F.col(f"_l_{v}") + F.col(f"_o_{v}")).alias(f"{prefix}{v}") for v in values],
    )
