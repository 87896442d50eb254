"""Stored-classifier reports against NumPy over the scored rows."""

import numpy as np
import pytest

from clickscope.plans import purchase


def brute(y, s, pred):
    tp = int(((y == 1) & (pred == 1)).sum())
    fp = int(((y == 0) & (pred == 1)).sum())
    fn = int(((y == 1) & (pred == 0)).sum())
    tn = int(((y == 0) & (pred == 0)).sum())
    pos, neg = s[y == 1], s[y == 0]
    order = np.sort(neg)
    greater = np.searchsorted(order, pos, side="left").sum()
    ties = (np.searchsorted(order, pos, side="right") - np.searchsorted(order, pos, side="left")).sum()
    auc = (greater + 0.5 * ties) / (len(pos) * len(neg)) if len(pos) and len(neg) else None
    ap = 0.0
    for t in np.unique(s)[::-1]:
        at = s >= t
        ap += ((y == 1) & (s == t)).sum() / max(len(pos), 1) * ((y == 1) & at).sum() / at.sum()
    return dict(tp=tp, fp=fp, fn=fn, tn=tn, accuracy=(tp + tn) / len(y),
                precision=tp / (tp + fp) if tp + fp else 0.0, recall=tp / (tp + fn) if tp + fn else 0.0,
                f1=2 * tp / (2 * tp + fp + fn) if tp + fp + fn else 0.0, roc_auc=auc, average_precision=ap,
                support_0=tn + fp, support_1=tp + fn, rows=len(y))


@pytest.fixture(scope="module")
def scored(spark, data_dir):
    rows = purchase.scored_at(spark, f"{data_dir}/odd").collect()
    return (np.array([r.batch_id for r in rows]), np.array([r.label for r in rows]),
            np.array([r.score for r in rows]), np.array([r.prediction for r in rows]))


def test_holdout_and_report(spark, data_dir, scored):
    b, y, s, p = scored
    last = b == b.max()
    exp = brute(y[last], s[last], p[last])
    folder = f"{data_dir}/odd"
    report = {r.metric: r.value for r in purchase.purchase_model_report(spark, folder).collect()}
    assert set(report) == {"tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "roc_auc",
                           "average_precision"}
    for k, v in report.items():
        assert v == pytest.approx(exp[k], rel=1e-9)
    # One chunk: the held-out tail is that chunk.
    hold = {r.metric: r.value for r in purchase.holdout_evaluation(spark, folder).collect()}
    for k, v in hold.items():
        assert v == pytest.approx(exp[k], rel=1e-9)


def test_batch_metrics(spark, data_dir, scored):
    b, y, s, p = scored
    got = {r.batch_id: r for r in purchase.batch_metrics(spark, f"{data_dir}/odd").collect()}
    assert set(got) == set(np.unique(b).tolist())
    for chunk, r in got.items():
        m = b == chunk
        exp = brute(y[m], s[m], p[m])
        assert r.rows == exp["rows"] and r.positives == exp["support_1"]
        for k in ("accuracy", "precision", "recall", "f1", "roc_auc"):
            assert r[k] == pytest.approx(exp[k], rel=1e-9)
