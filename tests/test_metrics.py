"""Evaluation metrics against hand-computed values and brute-force computations."""

import numpy as np
import pytest

from clickscope.operators import metrics

TIED = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0), (0.5, 1), (0.3, 0), (0.3, 0), (0.1, 0)]


def scored(spark, pairs, threshold=0.5):
    df = spark.createDataFrame([(float(s), int(y)) for s, y in pairs], "score double, label int")
    return metrics.threshold_predictions(df, threshold)


def test_tied_scores(spark):
    s = scored(spark, TIED)
    c = metrics.confusion_counts(s).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (2, 2, 1, 3)
    m = metrics.classification_metrics(s).first()
    assert (m.accuracy, m.precision, m.recall, m.f1) == pytest.approx((0.625, 0.5, 2 / 3, 0.571429), abs=1e-6)
    assert metrics.roc_auc(s).first().roc_auc == pytest.approx(0.833333, abs=1e-6)
    assert metrics.average_precision(s).first().average_precision == pytest.approx(0.755556, abs=1e-6)


def test_no_predicted_positives_and_one_class(spark):
    m = metrics.classification_metrics(scored(spark, [(0.1, 1), (0.2, 0)])).first()
    assert m.precision == 0.0 and m.recall == 0.0 and m.f1 == 0.0
    auc = metrics.roc_auc(scored(spark, [(0.1, 1), (0.7, 1)])).first()
    assert auc.roc_auc is None and auc.positives == 2 and auc.negatives == 0


def brute_auc(s, y):
    pos, neg = s[y == 1], s[y == 0]
    return ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))


def brute_roc(s, y):
    ts = np.unique(s)[::-1]
    tp = np.array([((s >= t) & (y == 1)).sum() for t in ts])
    fp = np.array([((s >= t) & (y == 0)).sum() for t in ts])
    keep = np.r_[True, np.logical_or(np.diff(fp, 2) != 0, np.diff(tp, 2) != 0), True]
    pts = [(np.inf, 0.0, 0.0)] + [(t, f / (y == 0).sum(), p / (y == 1).sum())
                                  for t, f, p, k in zip(ts, fp, tp, keep) if k]
    return pts


def test_curves_match_brute_force(spark):
    rng = np.random.default_rng(7)
    s = np.round(rng.random(3000), 2)
    y = (rng.random(3000) < 0.3 + 0.4 * s).astype(int)
    df = scored(spark, list(zip(s, y)))
    got_auc = metrics.roc_auc(df).first().roc_auc
    assert got_auc == pytest.approx(brute_auc(s, y), abs=1e-12)
    approx = metrics.approx_roc_auc(df).first().roc_auc
    assert abs(approx - got_auc) < 0.005
    roc = sorted((r.point, r.threshold, r.fpr, r.tpr) for r in metrics.roc_curve(df).collect())
    exp = brute_roc(s, y)
    assert len(roc) == len(exp)
    for (point, t, f, p), (et, ef, ep) in zip(roc, exp):
        assert t == et and f == pytest.approx(ef) and p == pytest.approx(ep)
    pr = metrics.pr_curve(df).collect()
    assert len(pr) == len(np.unique(s)) + 1
    ends = [r for r in pr if r.threshold is None]
    assert ends[0].precision == 1.0 and ends[0].recall == 0.0


def test_report_rows(spark):
    rep = {r.row_label: r for r in metrics.classification_report(scored(spark, TIED)).collect()}
    assert set(rep) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rep["1"].precision == pytest.approx(0.5) and rep["0"].support == 5 and rep["1"].support == 3
    assert rep["accuracy"].precision is None and rep["accuracy"].f1 == pytest.approx(0.625)
    assert rep["macro avg"].recall == pytest.approx((rep["0"].recall + rep["1"].recall) / 2)


def test_approximate_auc_holds_on_crowded_scores(spark):
    rng = np.random.default_rng(3)
    y = (rng.random(20_000) < 0.02).astype(int)
    crowded = np.append(rng.random(20_000) * 1e-7 * (1 + y), 1.0)
    tied = np.append(np.where(y == 1, 0.5, np.where(rng.random(20_000) < 0.5, 0.5 + 1e-9, 0.5)), 0.0)
    for s in (crowded, tied):
        df = scored(spark, list(zip(s.tolist(), [*y.tolist(), 0])))
        assert abs(metrics.approx_roc_auc(df).first().roc_auc - metrics.roc_auc(df).first().roc_auc) < 0.002


def test_approx_auc_sorts_no_model_in_one_task(spark, capsys):
    rows = spark.createDataFrame([("m", i % 2, i / 10) for i in range(10)], "model string, label int, score double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table
    try:
        found = metrics.approx_roc_auc(rows, ("model",))
        found.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out and abs(found.first().roc_auc - 0.6) < 0.005
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
