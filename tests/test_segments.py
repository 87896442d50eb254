"""k-means and PCA fits on planted data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickscope.operators.segments import assign_clusters, fit_kmeans, fit_pca, project, running_pca
from clickscope.plans import training
from clickscope.schemas import CLUSTER_FEATURES
from clickscope.sources.params import Centroids

Z = ["z0", "z1", "z2"]


def planted(spark, seed=1):
    rng = np.random.default_rng(seed)
    centers = np.array([[0, 0, 0], [10, 0, 0], [0, 10, 0], [0, 0, 10], [10, 10, 10]], dtype=float)
    rows = []
    for g, c in enumerate(centers):
        for _ in range(60):
            rows.append((g, int(rng.integers(1, 4)), *map(float, c + rng.normal(scale=0.5, size=3))))
    return spark.createDataFrame(rows, "g int, rows long, z0 double, z1 double, z2 double")


def test_kmeans_recovers_planted_groups(spark):
    df = planted(spark)
    cents, counts = fit_kmeans(df, Z, Z, k=5, seed=3, weight="rows")
    got = assign_clusters(df, cents, Z).select("g", "cluster").distinct().collect()
    assert len(got) == 5 and len({r.cluster for r in got}) == 5
    assert [c[0] for c in cents.centers] == sorted(c[0] for c in cents.centers)
    pts = assign_clusters(df, cents, Z).collect()
    for i, c in enumerate(cents.centers):
        mine = [r for r in pts if r.cluster == i]
        w = np.array([r.rows for r in mine], dtype=float)
        x = np.array([[r.z0, r.z1, r.z2] for r in mine])
        assert np.allclose((w[:, None] * x).sum(axis=0) / w.sum(), c, atol=1e-6)
        assert counts[i] == pytest.approx(w.sum())
    again, _ = fit_kmeans(df, Z, Z, k=5, seed=3, weight="rows")
    assert again.centers == cents.centers


def test_kmeans_always_returns_centroids(spark):
    points = planted(spark)
    with pytest.warns(UserWarning, match="still moved"):
        cents, counts = fit_kmeans(points, Z, Z, k=3, sample=20, polish=1, still=0.0)
    assert len(cents.centers) == 3 and sum(counts) == 300
    assert fit_kmeans(points.limit(0), Z, Z)[1] == []


def test_pca_axes_orthonormal_and_ordered(spark):
    df = planted(spark)
    proj, kept, every = fit_pca(df, Z, Z, 3, weight="rows")
    axes = np.array([[a[f] for f in Z] for a in proj.axes])
    assert np.allclose(axes @ axes.T, np.eye(3), atol=1e-9)
    assert kept == sorted(kept, reverse=True)
    for a in axes:
        assert a[np.argmax(np.abs(a))] > 0
    out = project(df, proj, Z).agg(
        *[F.sum(F.col(f"pca{k}") * F.col("rows")).alias(f"s{k}") for k in (1, 2, 3)],
        *[F.sum(F.col(f"pca{k}") ** 2 * F.col("rows")).alias(f"q{k}") for k in (1, 2, 3)],
        F.sum("rows").alias("n")).first()
    for k in (1, 2, 3):
        assert out[f"s{k}"] / out.n == pytest.approx(0.0, abs=1e-9)
        assert out[f"q{k}"] / out.n == pytest.approx(kept[k - 1], rel=1e-9)


def test_segment_users_profile_laws(spark, data_dir):
    prof = training.segment_users(spark, f"{data_dir}/sf0.001").collect()
    rows = sum(r["count"] for r in prof)
    clean = training.clean_at(spark, f"{data_dir}/sf0.001").count()
    assert rows == clean
    assert sum(r.perc_total for r in prof) == pytest.approx(100.0)
    assert [r.cluster for r in prof] == sorted(r.cluster for r in prof)
    assert len(prof) == 5
    assert set(CLUSTER_FEATURES) <= set(prof[0].asDict())


def test_history_segments_keep_users_whole(spark, data_dir):
    prof = training.history_segment_profile(spark, f"{data_dir}/odd").collect()
    assert sum(r["count"] for r in prof) == training.clean_at(spark, f"{data_dir}/odd").count()


def test_kmeans_is_as_good_as_many_single_starts(spark):
    """Uneven clusters and far outliers trap single starts; the result also doesn't depend on the input's layout."""
    rng = np.random.default_rng(3)
    sizes, middles = [900, 300, 60, 20, 5], rng.normal(size=(5, 3)) * [[1], [3], [8], [20], [60]]
    x = np.vstack([m + rng.normal(size=(n, 3)) for n, m in zip(sizes, middles)])
    points = spark.createDataFrame(x.tolist(), "a double, b double, c double")
    cost = lambda centers: ((x[:, None] - np.array(centers)) ** 2).sum(2).min(1).sum()
    first, _ = fit_kmeans(points, ["a", "b", "c"], ["a", "b", "c"])
    second, _ = fit_kmeans(points.repartition(5), ["a", "b", "c"], ["a", "b", "c"])
    singles = []
    for _ in range(60):
        c = x[rng.choice(len(x), 5, replace=False)]
        for _ in range(50):
            owner = ((x[:, None] - c) ** 2).sum(2).argmin(1)
            c = np.array([x[owner == i].mean(0) if (owner == i).any() else c[i] for i in range(5)])
        singles.append(cost(c))
    assert cost(first.centers) <= min(singles) * (1 + 1e-6)
    assert np.allclose(first.centers, second.centers)


def test_running_pca_equals_chunk_by_chunk_computation(spark):
    rng = np.random.default_rng(5)
    chunks = {b: (rng.normal(size=(40, 3)) * [1, 5, 2] + [b, 0, 9], rng.integers(1, 4, 40)) for b in (2, 3, 7)}
    points = [(b, int(n), *map(float, p), 0.1) for b, (x, w) in chunks.items() for p, n in zip(x, w)]
    names = ["a", "b", "c", "same"]
    df = spark.createDataFrame(points, "batch_id long, rows long, a double, b double, c double, same double")
    got = {(r.batch_id, r.component, r.feature): r for r in running_pca(df, names, 2).collect()}
    assert len(got) == 3 * 2 * 4
    raw, scaled = np.empty((0, 3)), np.empty((0, 3))
    for b, (x, w) in chunks.items():
        events = np.repeat(x, w, axis=0)
        raw = np.vstack([raw, events])
        scaled = np.vstack([scaled, (events - raw.mean(0)) / raw.std(0)])
        values, vectors = np.linalg.eigh(np.cov(scaled.T, bias=True))
        for k in (1, 2):
            axis = vectors[:, -k] * np.sign(vectors[np.abs(vectors[:, -k]).argmax(), -k])
            rows = [got[b, k, f] for f in names]
            assert np.allclose([r.loading for r in rows], [*axis, 0], atol=1e-7)
            assert rows[0].variance == pytest.approx(values[-k]) and rows[0].rows == len(raw)
            assert rows[0].variance_ratio == pytest.approx(values[-k] / values.sum())


def test_query_does_not_grow_with_the_centroids(spark, capsys):
    points = spark.createDataFrame([(1.0, 2.0), (250.2, 250.0)], "a double, b double")

    def plan(k):
        placed = assign_clusters(points, Centroids(("a", "b"), tuple((float(i), float(i)) for i in range(k))), ["a", "b"])
        placed.explain(extended=True)
        return len(capsys.readouterr().out), [r.cluster for r in placed.orderBy("a").collect()]

    (few, near), (many, nearest) = plan(3), plan(300)
    assert near == [1, 2] and nearest == [1, 250] and many < few * 1.1
