"""Visits followed over a stream equal those found in the whole export at once."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickscope.streaming import visits
from tests.helpers import assert_same_rows, duckdb_for, run_sql


def write_events(path, rows):
    """Events (user, time, type) made up for the test, as an export file."""
    pq.write_table(pa.table({
        "line_no": pa.array(range(len(rows)), pa.int64()), "event_time": pa.array([r[1] for r in rows], pa.string()),
        "event_type": pa.array([r[2] for r in rows], pa.string()), "user_id": pa.array([r[0] for r in rows], pa.int64()),
    }), path)


def found(df):
    return sorted((r.user_id, r.started_at.strftime("%d %H:%M"), r.ended_at.strftime("%d %H:%M"), r.events, r.carts, r.purchases)
                  for r in df.collect())


def test_late_event_joins_two_reported_visits(spark, scratch):
    source, out = f"{scratch}/events", f"{scratch}/out"
    os.makedirs(source)
    write_events(f"{source}/1.parquet", [
        (1, "2025-11-03 10:00:00 UTC", "view"), (1, "2025-11-03 10:50:00 UTC", "cart"), (1, "2025-11-03 11:20:00 UTC", "purchase"),
        (2, "2025-11-03 15:00:00 UTC", None), (None, "2025-11-03 15:00:00 UTC", "view"), (2, "noon", "view")])
    visits.follow_visits(spark, source, out)
    # The pause of exactly half an hour doesn't end a visit; the newest visit is still open.
    first = [(1, "03 10:00", "03 10:00", 1, 0, 0), (1, "03 10:50", "03 11:20", 2, 1, 1)]
    assert found(visits.finished_visits(spark, out)) == first
    assert found(visits.visits_so_far(spark, out)) == [*first, (2, "03 15:00", "03 15:00", 1, 0, 0)]
    write_events(f"{source}/2.parquet", [(1, "2025-11-03 10:25:00 UTC", "Cart"), (2, "2025-11-03 14:40:00 UTC", "cart")])
    visits.follow_visits(spark, source, out)
    visits.follow_visits(spark, source, out)
    assert found(visits.visits_so_far(spark, out)) == [(1, "03 10:00", "03 11:20", 4, 1, 1), (2, "03 14:40", "03 15:00", 2, 1, 0)]


@pytest.mark.parametrize("files_per_step", [1, 1000])
def test_any_portions_give_the_visits_of_the_whole_export(spark, data_dir, scratch, files_per_step):
    folder, source, out = f"{data_dir}/sf0.01", f"{scratch}/events", f"{scratch}/out"
    os.makedirs(source)
    events = pq.read_table(f"{folder}/shop_events.parquet")
    for part in range(3):  # every third line, so that each part has late events for the others
        pq.write_table(events.take(list(range(part, events.num_rows, 3))), f"{source}/{part}.parquet")
        if part != 1:
            visits.follow_visits(spark, source, out, files_per_step=files_per_step)
    expected = run_sql(duckdb_for(folder), visits.LIVE_SESSIONS_SQL)
    assert_same_rows(visits.visits_so_far(spark, out).toArrow(), expected)


def test_no_events(spark, scratch):
    os.makedirs(f"{scratch}/events")
    write_events(f"{scratch}/events/1.parquet", [])
    visits.follow_visits(spark, f"{scratch}/events", f"{scratch}/out")
    assert visits.visits_so_far(spark, f"{scratch}/out").count() == 0


def test_users_are_followed_together(spark, scratch):
    """Visits of many users cost no Python call for each of them."""
    spans = spark.range(6).select((F.col("id") % 2).alias("user_id"), (F.col("id") * 1000).alias("first"), (F.col("id") * 1000).alias("last"),
                                  *(F.lit(1).cast("long").alias(c) for c in visits.COUNTS))
    found = visits.join_spans(spans, spans.limit(0), 2000)
    assert "Python" not in found._jdf.queryExecution().toString() and "Pandas" not in found._jdf.queryExecution().toString()
    assert sorted(tuple(r) for r in found.collect()) == [(0, 0, 4000, 3, 3, 3, False), (1, 1000, 5000, 3, 3, 3, False)]
