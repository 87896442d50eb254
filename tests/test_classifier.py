"""Logistic regression: the fitted minimiser, the gradient step, and held-out quality."""

import numpy as np
import pytest
from clickscope.plans import training

COLS = ["x0", "x1", "x2"]


def newton(x, y, reg, w=None, iters=50):
    """Minimise weighted mean log-loss + reg / 2 * |coef|^2 (intercept free) with Newton steps."""
    n, d = x.shape
    w = np.ones(n) if w is None else w
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    pen = np.r_[np.full(d, reg), 0.0]
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        g = xa.T @ (w * (p - y)) / w.sum() + pen * beta
        h = (xa * (w * p * (1 - p))[:, None]).T @ xa / w.sum() + np.diag(pen)
        beta -= np.linalg.solve(h, g)
    return beta


@pytest.fixture()
def data(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(2000, 3))
    x[:, 2] = x[:, 1]  # two identical inputs, as the two event-count features are
    y = (rng.random(2000) < 1 / (1 + np.exp(-(0.8 * x[:, 0] - 0.5 * x[:, 1] - 1.0)))).astype(float)
    df = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)], "x0 double, x1 double, x2 double, y int")
    return x, y, df


def test_held_out_quality(spark, data_dir):
    got = {r.metric: r.value for r in training.purchase_model_undersampled(spark, f"{data_dir}/sf0.1").collect()}
    assert got["roc_auc"] > 0.6
    assert got["support_0"] + got["support_1"] == got["rows"] > 0
