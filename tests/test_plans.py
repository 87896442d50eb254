"""Physical plan shapes the jobs rely on for scale."""

import re

from clickscope.operators import metrics
from clickscope.operators.chunks import last_chunk
from clickscope.operators.features import HISTORY_SCOPE, clean_events, event_features, group_features
from clickscope.plans import ingest, reports
from clickscope.sources.tables import conform, events_at
from clickscope.schemas import RAW_EVENTS


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_chunk_features_use_one_exchange_and_no_python(spark, data_dir):
    raw = conform(spark.read.parquet(f"{data_dir}/sf0.01/shop_events.parquet"), RAW_EVENTS)
    plan = physical(event_features(clean_events(raw)))
    assert plan.count("Exchange") == 1
    assert "Window" in plan
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas)", plan)


def test_history_features_aggregate_without_window(spark, data_dir):
    plan = physical(group_features(clean_events(events_at(spark, f"{data_dir}/sf0.01")), HISTORY_SCOPE))
    assert "Window" not in plan
    assert "HashAggregate" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = physical(ingest.ingest_ledger(spark, f"{data_dir}/sf0.01"))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) <= {"line_no:bigint", "event_time:string"} for s in schemas)


def test_last_chunk_is_pushed_to_the_scan(spark, data_dir):
    clean = clean_events(events_at(spark, f"{data_dir}/sf0.1"))
    plan = physical(event_features(last_chunk(clean)))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(line_no", plan)


def test_metric_summary_is_checkpointed_once(spark, data_dir):
    scored = metrics.threshold_predictions(reports.scores_at(spark, f"{data_dir}/sf0.01"))
    summary = metrics.summarize(scored, ("model",))
    plan = physical(metrics.roc_auc(summary, ("model",)))
    assert "FileScan" not in plan
