"""Standardisation: population statistics, zero deviation and running fits."""

import numpy as np
import pytest

from clickscope.operators.scaling import fit_scaler, running_scaler, standardized


def test_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 10.0), (2.0, 10.0), (3.0, 10.0)], "a double, b double")
    scaler, n = fit_scaler(df, ["a", "b"])
    assert n == 3 and scaler.std["a"] == pytest.approx(0.816497, abs=1e-6) and scaler.std["b"] == 0.0
    z = [r.z_a for r in standardized(df, scaler, ["a"]).orderBy("a").collect()]
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert {r.z_b for r in standardized(df, scaler, ["b"]).collect()} == {0.0}


def test_sanitising_before_fit(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),)], "a double")
    scaler, _ = fit_scaler(df, ["a"])
    assert scaler.mean["a"] == pytest.approx(0.25)


def test_weighted_equals_expanded(spark):
    rng = np.random.default_rng(3)
    vals = rng.normal(size=50)
    weights = rng.integers(1, 6, size=50)
    w = spark.createDataFrame([(float(v), int(k)) for v, k in zip(vals, weights)], "a double, rows long")
    expanded = np.repeat(vals, weights)
    scaler, n = fit_scaler(w, ["a"], weight="rows")
    assert n == len(expanded)
    assert scaler.mean["a"] == pytest.approx(expanded.mean()) and scaler.std["a"] == pytest.approx(expanded.std())


def test_running_scaler_last_equals_one_pass(spark):
    rng = np.random.default_rng(5)
    rows = [(int(b), float(x)) for b, x in zip(rng.integers(0, 7, 400), rng.normal(size=400))]
    df = spark.createDataFrame(rows, "batch_id long, a double")
    run = {r.batch_id: r for r in running_scaler(df, ["a"]).collect()}
    scaler, n = fit_scaler(df, ["a"])
    last = run[max(run)]
    assert last.rows == n and last.mean == pytest.approx(scaler.mean["a"]) and last.std == pytest.approx(scaler.std["a"])
    counts = [run[b].rows for b in sorted(run)]
    assert counts == sorted(counts)
    for b in run:
        xs = np.array([x for bb, x in rows if bb <= b])
        assert run[b].mean == pytest.approx(xs.mean()) and run[b].std == pytest.approx(xs.std())
