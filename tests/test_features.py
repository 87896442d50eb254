"""Cleaning and behaviour features on hand-built edge rows."""

import math

import pytest
from pyspark.sql import functions as F

from clickscope.functions.cleaning import parse_event_time
from clickscope.operators.features import HISTORY_SCOPE, clean_events, event_features, group_features
from clickscope.schemas import RAW_EVENTS
from clickscope.sources.tables import TASKS_PER_SLOT, spread

# Made-up export lines for the test: junk time, an October line, another year,
# null brand / category / session / type / user, NaN and null prices.
ROWS = [
    (0, "2019-11-01 00:00:00 UTC", "view", 1, 1, "a.x", "acme", 100.0, 1, "s1"),
    (1, "2019-11-01 00:30:00 UTC", "cart", 1, 1, "a.x", None, 200.0, 1, "s1"),
    (2, "junk", "view", 1, 1, "a.x", "acme", 10.0, 1, "s1"),
    (3, "2019-11-01 04:00:00 UTC", "purchase", 1, 1, None, "acme", float("nan"), 1, None),
    (4, "2019-10-31 23:59:59 UTC", "view", 1, 1, "b.y", "zeta", 20.0, 2, "s2"),
    (5, "2020-11-15 23:59:59 UTC", "view", 1, 1, "b.y", "zeta", 50.0, 2, "s2"),
    (6, "2019-11-01 09:00:00 UTC", "view", 1, 1, "b.y", "zeta", 300.0, 1, "s3"),
    (7, "2019-11-02 12:00:00 UTC", None, 1, 1, "a.x", "acme", None, 3, "s4"),
    (8, "2019-11-02 13:00:00 UTC", "cart", 1, 1, "a.x", "acme", None, 3, "s4"),
    (9, "2019-11-03 16:00:00 UTC", "purchase", 1, 1, "a.x", "acme", 70.0, None, "s5"),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_EVENTS)


def test_cleaning_keeps_valid_november_rows(raw):
    clean = clean_events(raw, month=11, chunk_size=6)
    got = {r.line_no: r for r in clean.collect()}
    assert sorted(got) == [0, 1, 3, 5, 6, 7, 8, 9]
    assert got[1].brand == "unknown" and got[3].category_code == "unknown" and got[3].user_session == "unknown"
    assert [got[i].batch_id for i in (0, 5, 6, 9)] == [0, 0, 1, 1]
    assert math.isnan(got[3].price)


@pytest.mark.parametrize("text,ok", [
    ("2025-11-30 23:59:59 UTC", True), ("2025-11-31 10:00:00 UTC", False), ("2025-11-05 24:00:00 UTC", False),
    ("2025-11-05 10:00:00", False), ("2025-11-05 10:00:00 UTC ", False), ("1762300000", False), ("", False),
    ("N/A", False), (None, False), ("2025-11-0T 12:00:00 UTC", False), ("05/11/2025 10:00", False),
])
def test_time_parsing_is_strict(spark, text, ok):
    row = (1, text, "view", 1, 1, "c", "b", 1.0, 7, "s")
    assert (clean_events(spark.createDataFrame([row], RAW_EVENTS)).count() == 1) == ok


def test_parsing_ignores_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = (1, "2025-11-01 02:00:00 UTC", "view", 1, 1, "c", "b", 1.0, 7, "s")
        out = event_features(clean_events(spark.createDataFrame([row], RAW_EVENTS)))
        r = out.select(F.unix_seconds("event_time").alias("s"), "hour_bucket").first()
        assert r.s == 1761962400 and r.hour_bucket == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def _sanitized(v):
    return 0.0 if v is None or (isinstance(v, float) and (math.isnan(v) or math.isinf(v))) else float(v)


EXPECTED = {
    (0, 1): (3, 1 / 3, 4.0, 0.6, 150.0, 2, 2, 1 / 3),
    (0, 2): (1, 0.0, 0.0, 1.0, 50.0, 1, 1, 0.0),
    (1, 1): (1, 0.0, 0.0, 1.0, 300.0, 1, 1, 0.0),
    (1, 3): (1, 0.5, 1.0, 0.5, 0.0, 1, 1, 0.0),
}
NAMES = ["user_event_count", "cart_view_ratio", "hour_span", "events_per_hour", "avg_price_per_user",
         "unique_brands", "unique_categories", "purchase_ratio"]


def test_chunk_user_features(raw):
    got = group_features(clean_events(raw, month=11, chunk_size=6)).collect()
    assert len(got) == 4
    for r in got:
        exp = EXPECTED[(r.batch_id, r.user_id)]
        assert r.events_per_user == r.user_event_count
        assert [_sanitized(r[n]) for n in NAMES] == pytest.approx(exp)


def test_history_features(raw):
    got = {r.user_id: r for r in group_features(clean_events(raw, chunk_size=6), HISTORY_SCOPE).collect()}
    assert [_sanitized(got[1][n]) for n in NAMES] == pytest.approx((4, 0.25, 9.0, 0.4, 200.0, 3, 3, 0.25))
    assert got[3].avg_price_per_user is None


def test_event_features_repeat_group_values(raw):
    rows = event_features(clean_events(raw, chunk_size=6)).collect()
    by_line = {r.line_no: r for r in rows}
    assert [by_line[i].hour_bucket for i in (0, 1, 3, 5, 6, 7, 8, 9)] == [0, 0, 1, 5, 2, 3, 3, 4]
    assert by_line[9].user_event_count is None and by_line[9].is_purchase == 1
    assert by_line[0].user_event_count == by_line[3].user_event_count == 3
    for r in rows:
        if r.user_id is not None:
            assert r.cart_view_ratio + r.purchase_ratio <= 1


def test_infinite_prices(spark):
    # Made-up rows: one user with +inf, another with both infinities.
    rows = [(i, "2025-11-01 01:00:00 UTC", "view", 1, 1, "c", "b", p, u, "s")
            for i, (p, u) in enumerate([(float("inf"), 1), (5.0, 1), (float("inf"), 2), (float("-inf"), 2)])]
    got = {r.user_id: r.avg_price_per_user for r in group_features(clean_events(spark.createDataFrame(rows, RAW_EVENTS))).collect()}
    assert got[1] == float("inf") and math.isnan(got[2])


def test_features_do_not_depend_on_partitioning(raw):
    a = event_features(clean_events(raw, chunk_size=6)).collect()
    b = event_features(clean_events(raw.repartition(7, "user_id"), chunk_size=6)).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_times_with_second_60_or_a_line_feed_are_rejected(spark):
    texts = ["2025-11-03 10:00:59 UTC", "2025-11-03 10:00:60 UTC", "2025-11-03 10:00:00 UTC\n", "2025-11-03 24:00:00 UTC"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_event_time(F.col("t")).isNotNull()).collect()
    assert [r[0] for r in got] == [True, False, False, False]


def test_event_features_count_values_without_copying_them_to_every_row(spark):
    # Made-up rows: values repeat within a group and across groups, and some are missing.
    rows = [(i, 0, u, b, c) for i, (u, b, c) in enumerate(
        [(1, "x", "p"), (1, "x", "q"), (1, "y", "p"), (1, None, "p"), (2, "x", None), (None, "z", "p")])]
    clean = spark.createDataFrame(rows, "line_no long, batch_id long, user_id long, brand string, category_code string").selectExpr(
        "*", "timestamp '2025-11-01 00:00:00' AS event_time", "'view' AS event_type", "1L AS product_id", "1L AS category_id",
        "1.0D AS price", "'s' AS user_session")
    found = event_features(clean)
    assert [(r.unique_brands, r.unique_categories) for r in found.orderBy("line_no").collect()] == [(2, 2)] * 4 + [(1, 0), (None, None)]
    assert "collect_set" not in found._jdf.queryExecution().toString()


def test_tasks_grow_with_the_scan(spark):
    # Twelve scan partitions are more than the test session's task slots.
    rows = spark.range(0, 1200, 1, 12).withColumnRenamed("id", "line_no")
    assert spread(rows).rdd.getNumPartitions() == TASKS_PER_SLOT * 12
    assert spread(rows.repartition(40)).rdd.getNumPartitions() == 40
