"""Carts left behind and weekly moves between segments, on small cases worked out by hand."""

import datetime

from pyspark.sql import functions as F

from clickscope.functions.cleaning import utc_week
from clickscope.plans import journeys
from clickscope.schemas import RAW_EVENTS


def export(spark, folder, events):
    """An export made up for the test: (time of day on 3 November, type, product, price, user)."""
    rows = [dict(line_no=i, event_time=f"2025-11-03 {t} UTC", event_type=kind, product_id=product, price=price, user_id=user)
            for i, (t, kind, product, price, user) in enumerate(events)]
    names = [f.name for f in RAW_EVENTS.fields]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], RAW_EVENTS).write.parquet(f"{folder}/shop_events.parquet")


def test_abandoned_carts(spark, scratch):
    nan, inf = float("nan"), float("inf")
    export(spark, scratch, [
        ("10:00:00", "cart", 1, 5.0, 7), ("10:00:00", "cart", 1, 6.0, 7), ("10:00:00", "cart", 1, inf, 7),
        ("09:59:59", "purchase", 1, 5.0, 7),                                    # bought before, put in again
        ("10:00:00", "cart", 2, 5.0, 7), ("10:00:00", "purchase", 2, 5.0, 7),   # bought in the same second
        ("10:00:00", "cart", 3, nan, 7), ("10:00:01", "Purchase", 3, 5.0, 7),   # another type: case counts
        ("10:00:00", "cart", 4, 5.0, 7), ("11:00:00", "remove_from_cart", 4, 5.0, 7),
        ("10:00:00", "cart", 5, 5.0, None), ("10:00:00", "view", 6, 5.0, 7),
    ])
    got = {(r.user_id, r.product_id): r.price for r in journeys.abandoned_carts(spark, scratch).collect()}
    assert got == {(7, 1): 6.0, (7, 3): None}


def test_weekly_moves(spark):
    day = datetime.date
    placed = [(day(2025, 11, 3), 1, 0), (day(2025, 11, 3), 2, 4), (day(2025, 11, 10), 1, 3), (day(2025, 11, 10), 5, 0),
              (day(2025, 11, 24), 1, 2)]
    got = journeys.weekly_moves(spark.createDataFrame(placed, "week_start date, user_id long, cluster int")).collect()
    assert sorted(map(tuple, got)) == [(day(2025, 11, 3), -1, 0, 1), (day(2025, 11, 3), 0, 3, 1), (day(2025, 11, 3), 4, -1, 1)]


def test_weeks_start_on_monday_in_utc(spark):
    times = spark.sql("SELECT timestamp_seconds(1762732800 + h * 3600) AS t, h FROM VALUES (-1), (0) AS v(h)")  # Monday, 10 November 2025, 0:00 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("America/Los_Angeles", "Asia/Tokyo", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert [str(r.w) for r in times.select(utc_week(F.col("t")).alias("w")).orderBy("h").collect()] == ["2025-11-03", "2025-11-10"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
