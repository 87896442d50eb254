"""How far the distributions of numbers move from one week to the next.

The distance between two weeks is the largest difference between their shares of rows up
to any value. Exact counts are taken at cut points, and those are quantiles of
each week, so at most a known share of a week's rows lies between two
neighbours. That share bounds the error, whatever the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickscope.session import materialize

#: Quantiles of each week, and the accuracy of their search: the error stays below 1 / CUTS + 2 / ACCURACY.
CUTS, ACCURACY = 400, 10_000
#: Values this close, relative to their size, count as equal.
EQUAL = 1e-9


def _cut_points(rows: DataFrame, features: list) -> dict:
    """Ascending cut points of each feature over all weeks: at most CUTS + 1 for each week of the calendar."""
    probs = [i / CUTS for i in range(CUTS + 1)]
    weeks = rows.groupBy("week_start").agg(*(F.percentile_approx(f, probs, ACCURACY).alias(f) for f in features)).collect()
    points = {f: np.unique(np.concatenate([np.array(w[f], float) for w in weeks] or [np.zeros(0)])) for f in features}
    return {f: p + np.abs(p) * EQUAL for f, p in points.items()}


def weekly_drift(rows: DataFrame, features: list) -> DataFrame:
    """Distance of each feature's distribution between every week and the next, from ``rows(week_start, *features)``.

    Returns (week_start, feature, distance, rows, next_rows) for weeks that are followed
    by one with rows. Features must be finite numbers.
    """
    rows = materialize(rows.select("week_start", *features))
    cuts = _cut_points(rows, features)

    def count(frames):
        for frame in frames:
            for week, part in frame.groupby("week_start"):
                for f in features:
                    n = np.bincount(np.searchsorted(cuts[f], part[f].to_numpy()))
                    at = np.flatnonzero(n)
                    yield pd.DataFrame({"week_start": week, "feature": f, "cut": at, "n": n[at]})

    counts = materialize(rows.mapInPandas(count, "week_start date, feature string, cut long, n long")
                         .groupBy("week_start", "feature", "cut").agg(F.sum("n").alias("n")))
    sizes = counts.where(F.col("feature") == features[0]).groupBy("week_start").agg(F.sum("n").alias("rows"))
    pairs = materialize(sizes.join(sizes.select(F.date_sub("week_start", 7).alias("week_start"), F.col("rows").alias("next_rows")), "week_start"))
    share = counts.join(pairs, "week_start").select("week_start", "feature", "cut", (F.col("n") / F.col("rows")).alias("more"))
    later = (counts.withColumn("week_start", F.date_sub("week_start", 7)).join(pairs, "week_start")
             .select("week_start", "feature", "cut", (-F.col("n") / F.col("next_rows")).alias("more")))
    steps = share.union(later).groupBy("week_start", "feature", "cut").agg(F.sum("more").alias("more"))
    up_to = Window.partitionBy("week_start", "feature").orderBy("cut").rowsBetween(Window.unboundedPreceding, 0)
    gaps = steps.select("week_start", "feature", F.abs(F.sum("more").over(up_to)).alias("gap"))
    # Sums of shares can miss 0 and 1 by their rounding error.
    distance = F.when(F.max("gap") < 1e-12, 0.0).otherwise(F.least(F.max("gap"), F.lit(1.0)))
    return gaps.groupBy("week_start", "feature").agg(distance.alias("distance")).join(pairs, "week_start").select(
        "week_start", "feature", "distance", "rows", "next_rows")
