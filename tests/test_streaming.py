"""Restartable streams end equal to the batch jobs, whatever the stop points."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickscope.plans import ingest
from clickscope.streaming import jobs
from pyspark.sql import functions as F

from clickscope.operators.features import clean_events
from clickscope.sources.tables import params_at
from tests.helpers import assert_same_rows


def split_export(src: str, dst: str, chunk_size: int = 50_000, pieces: int = 3) -> list:
    """Write the export as several files, each holding whole chunks, in arrival order."""
    t = pq.read_table(src)
    batches = sorted(set(x // chunk_size for x in t.column("line_no").to_pylist()))
    groups = [batches[i::pieces] for i in range(pieces)]
    paths = []
    for i, g in enumerate(g for g in groups if g):
        mask = [x // chunk_size in g for x in t.column("line_no").to_pylist()]
        path = f"{dst}/part-{i}.parquet"
        pq.write_table(t.filter(mask), path)
        paths.append(path)
    return paths


def test_resumed_ingest_equals_batch(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.1"
    src = f"{scratch}/src"
    os.makedirs(src)
    staged = f"{scratch}/staged"
    os.makedirs(staged)
    parts = split_export(f"{folder}/shop_events.parquet", staged)
    out = f"{scratch}/out"
    # First run sees part of the export, the second run the rest.
    os.link(parts[0], f"{src}/{os.path.basename(parts[0])}")
    jobs.resumable_ingest(spark, src, out)
    for p in parts[1:]:
        os.link(p, f"{src}/{os.path.basename(p)}")
    got = jobs.resumable_ingest(spark, src, out)
    again = jobs.resumable_ingest(spark, src, out)
    expected = ingest.features_at(spark, folder)
    assert got.schema.simpleString() == expected.schema.simpleString()
    assert got.count() == again.count() == expected.count()
    assert_same_rows(got.toArrow(), expected.toArrow())
    led = {r.batch_id: r for r in jobs.ledger(spark, out).collect()}
    ref = {r.batch_id: r for r in ingest.ingest_ledger(spark, folder).collect()}
    assert led == ref


def test_stopped_ingest_goes_on_within_a_file(spark, data_dir, scratch, monkeypatch):
    source, out, written = f"{data_dir}/sf0.1/shop_events.parquet", f"{scratch}/out", []
    plain = jobs.overwrite_chunks

    def overwrite(df, path):
        if path.endswith("features"):
            if len(written) == 3:
                written.append(None)
                raise RuntimeError("stopped by the test")
            written.append({r.batch_id for r in df.select("batch_id").distinct().collect()})
        plain(df, path)

    monkeypatch.setattr(jobs, "CHUNKS_PER_STEP", 2)
    monkeypatch.setattr(jobs, "overwrite_chunks", overwrite)
    with pytest.raises(Exception, match="stopped by the test"):
        jobs.resumable_ingest(spark, source, out)
    got = jobs.resumable_ingest(spark, source, out)
    before, after = set().union(*written[:3]), set().union(*written[4:])
    assert before == set(range(6)) and not before & after
    assert_same_rows(got.toArrow(), ingest.features_at(spark, f"{data_dir}/sf0.1").toArrow())


def test_quality_stream_matches_batch(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert_same_rows(jobs.streaming_quality_counts(spark, folder).toArrow(),
                     ingest.event_quality_summary(spark, folder).toArrow())


def write_events(path, day, lines):
    """A small export file made up for the test."""
    names = ["line_no", "event_time", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session"]
    rows = [(i, f"2025-{day} 10:00:00 UTC", "view", 1, 1, "a", "b", 1.0, 7, "s") for i in lines]
    pq.write_table(pa.table(dict(zip(names, map(list, zip(*rows))))), path)


def test_a_replaced_export_file_starts_a_stream_afresh(spark, scratch):
    os.makedirs(f"{scratch}/shop_events.parquet")
    rows = lambda: {r.batch_id: r.rows for r in jobs.streaming_quality_counts(spark, scratch).collect()}
    write_events(f"{scratch}/shop_events.parquet/a.parquet", "11-03", range(9))
    assert rows() == {0: 9}
    write_events(f"{scratch}/shop_events.parquet/b.parquet", "11-03", range(50_000, 50_004))
    assert rows() == {0: 9, 1: 4}
    write_events(f"{scratch}/shop_events.parquet/a.parquet", "11-03", range(5))
    assert rows() == {0: 5, 1: 4}


def test_profile_totals_start_with_a_file_without_rows_of_the_month(spark, data_dir, scratch):
    os.makedirs(f"{scratch}/src")
    params = params_at(spark, f"{data_dir}/sf0.001")
    run = lambda: jobs.profile_totals_stream(spark, f"{scratch}/src", params, f"{scratch}/out").collect()
    write_events(f"{scratch}/src/a.parquet", "10-31", range(5))
    assert run() == []
    write_events(f"{scratch}/src/b.parquet", "11-03", range(50_000, 50_004))
    assert [r["count"] for r in run()] == [4]


def split_chunk(scratch):
    """Two export files made up for the test; the second chunk's lines lie in both."""
    os.makedirs(f"{scratch}/src")
    write_events(f"{scratch}/src/a.parquet", "11-03", [*range(5), *range(50_000, 50_003)])
    write_events(f"{scratch}/src/b.parquet", "11-03", range(50_003, 50_010))
    return f"{scratch}/src"


def test_quality_counts_of_a_chunk_in_two_files(spark, scratch):
    got = jobs.quality_counts_stream(spark, split_chunk(scratch), f"{scratch}/out")
    assert {r.batch_id: r.rows for r in got.collect()} == {0: 5, 1: 10}


def test_profile_after_every_chunk(spark, data_dir, scratch):
    params = params_at(spark, f"{data_dir}/sf0.001")
    source = split_chunk(scratch)
    run = lambda: [r["count"] for r in jobs.profile_totals_stream(spark, source, params, f"{scratch}/out").collect()]
    assert run() == [15]
    write_events(f"{source}/c.parquet", "11-03", range(100_000, 100_004))
    assert run() == run() == [19]
    after = spark.read.parquet(f"{scratch}/out/profiles").groupBy("batch_id").agg(F.sum("count"), F.sum("perc_total"))
    assert {tuple(r) for r in after.collect()} == {(0, 5, 100.0), (1, 15, 100.0), (2, 19, 100.0)}


def test_every_line_of_a_chunk_in_two_files_is_assigned(spark, data_dir, scratch):
    got = jobs.cluster_assignment_stream(spark, split_chunk(scratch), params_at(spark, f"{data_dir}/sf0.001"), f"{scratch}/out")
    assert sorted(r.line_no for r in got.collect()) == [*range(5), *range(50_000, 50_010)]


def test_every_line_of_a_chunk_in_two_files_is_scored(spark, data_dir, scratch):
    got = jobs.purchase_scoring_stream(spark, split_chunk(scratch), params_at(spark, f"{data_dir}/sf0.001"), f"{scratch}/out")
    assert sorted(r.line_no for r in got.collect()) == [*range(5), *range(50_000, 50_010)]


def test_a_large_export_takes_few_ingest_steps(spark, scratch):
    raw = spark.range(100).select((F.col("id") * 50_000).alias("line_no"))
    steps = jobs._unfinished_steps(raw, scratch, 0)
    assert len(steps) <= jobs.MOST_STEPS and [b for step in steps for b in step] == list(range(100))
