"""Behavioural segments: cluster assignment, k-means fitting and PCA.

Points are the nine standardised clustering features. Every event of one
scope group carries the same feature vector, so fits run on one row per
group weighted by its event count -- the same objective as the event rows
with far fewer points -- and the fitted parameters (k x d numbers) are the
only thing that reaches the driver.
"""

from __future__ import annotations

import warnings

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.operators.chunks import CHUNKS_PER_BUCKET
from clickscope.operators.prefix import running_totals
from clickscope.operators.scaling import running_scaler
from clickscope.sources.params import Centroids, Projection


def assign_clusters(df: DataFrame, centroids: Centroids, zcols: list, out: str = "cluster") -> DataFrame:
    """Nearest centroid by squared distance; equal distances go to the lowest id.

    The centroids are data and not part of the query: as expressions they made its code too long to be compiled well.
    """
    centers = [list(map(float, c)) for c in centroids.centers]

    def nearest(*z: pa.Array) -> pa.Array:
        z = [c.to_numpy(zero_copy_only=False) for c in z]
        gaps = np.column_stack([sum((x - m) ** 2 for x, m in zip(z, c)) for c in centers])
        return pa.array(np.where(np.isnan(gaps), np.inf, gaps).argmin(1).astype(np.int32))

    return df.withColumn(out, F.arrow_udf(nearest, "int")(*zcols))


def assign_clusters_by_chunk(df: DataFrame, centroids: dict, zcols: list, out: str = "cluster") -> DataFrame:
    """As ``assign_clusters``, each row with the centroids of its chunk (``batch_id``)."""
    centers = {b: np.array(c.centers, float) for b, c in centroids.items()}

    def nearest(chunk: pa.Array, *z: pa.Array) -> pa.Array:
        chunk, z = chunk.to_numpy(zero_copy_only=False), np.column_stack([c.to_numpy(zero_copy_only=False) for c in z])
        found = np.zeros(len(z), np.int32)
        for b in np.unique(chunk):
            own = chunk == b
            gaps = np.column_stack([((z[own] - c) ** 2).sum(1) for c in centers[b]])
            found[own] = np.where(np.isnan(gaps), np.inf, gaps).argmin(1)
        return pa.array(found)

    return df.withColumn(out, F.arrow_udf(nearest, "int")("batch_id", *zcols))


def project(df: DataFrame, proj: Projection, zcols: list, prefix: str = "pca") -> DataFrame:
    """pcaK = sum over features of (z - centre) * loading of component K (no whitening)."""
    center, axes = [float(proj.center[f]) for f in proj.features], [[float(axis[f]) for f in proj.features] for axis in proj.axes]

    def coordinates(*z: pa.Array) -> pa.Array:
        z = [c.to_numpy(zero_copy_only=False) - m for c, m in zip(z, center)]
        found = np.column_stack([sum(x * w for x, w in zip(z, axis)) for axis in axes])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(axes)), pa.array(found.ravel()))

    at = df.withColumn("_at", F.arrow_udf(coordinates, "array<double>")(*zcols))
    return at.withColumns({f"{prefix}{k + 1}": F.col("_at")[k] for k in range(len(axes))}).drop("_at")


def cluster_moments(points: DataFrame, centroids: Centroids, zcols: list, weight: str | None = None) -> list:
    """Assign points to ``centroids`` and return per-cluster (weight, sums) on the driver (k rows)."""
    table = points.select((F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"), *zcols)
    found = _moments(table, np.array(centroids.centers, float))
    return [{"_c": i, "_m": float(sums[0]), **dict(zip(zcols, map(float, sums[1:])))} for i, sums in found.items()]


def update_centroids(centroids: Centroids, rows: list, zcols: list, prior: list | None = None) -> tuple:
    """Mini-batch step: c <- (n c + s) / (n + m); a cluster with no new points keeps c.

    Returns (new Centroids, new counts).
    """
    k = len(centroids.centers)
    prior = prior or [0.0] * k
    by_id = {r["_c"]: r for r in rows}
    centers, counts = [], []
    for i, c in enumerate(centroids.centers):
        r = by_id.get(i)
        m = r["_m"] if r is not None else 0.0
        if not m:
            centers.append(tuple(c))
            counts.append(prior[i])
            continue
        n = prior[i]
        centers.append(tuple((n * cj + r[zc]) / (n + m) for cj, zc in zip(c, zcols)))
        counts.append(n + m)
    return Centroids(centroids.features, tuple(centers)), counts


def centroids_after_chunks(points: DataFrame, centroids: Centroids, counts: list, zcols: list, weight: str) -> dict:
    """The mini-batch step of ``update_centroids`` for several chunks, each from the centroids that the one before left.

    Returns {chunk: (Centroids, counts)}. A chunk needs the result of the last one, so a single task goes
    through them in order; it holds one batch of rows at a time. Callers bound the number of chunks.
    """
    start, mass, k = np.array(centroids.centers, float), np.array(counts, float), len(counts)
    names = ["chunk", "cluster", "count", *(f"c{i}" for i in range(len(zcols)))]

    def run(batches):
        centers, n, now, total = start, mass, None, None

        def moved():
            m = total[:, :1]
            return np.where(m > 0, (n[:, None] * centers + total[:, 1:]) / np.where(m > 0, n[:, None] + m, 1), centers), n + total[:, 0]

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(np.full(k, now)), pa.array(np.arange(k)), pa.array(n), *map(pa.array, np.ascontiguousarray(centers.T))], names)

        for batch in batches:
            chunk, w, *z = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            z = np.column_stack(z)
            for b in np.unique(chunk):
                if b != now:
                    if now is not None:
                        centers, n = moved()
                        yield rows()
                    now, total = b, np.zeros((k, len(z[0]) + 1))
                own, own_w = z[chunk == b], w[chunk == b]
                nearest = np.column_stack([((own - c) ** 2).sum(1) for c in centers]).argmin(1)
                part = (nearest[:, None] == np.arange(k)) * own_w[:, None]
                total += np.column_stack([part.sum(0), part.T @ own])
        if now is not None:
            centers, n = moved()
            yield rows()

    ordered = points.select("batch_id", F.col(weight).cast("double"), *zcols).coalesce(1).sortWithinPartitions("batch_id")
    found = {}
    for r in ordered.mapInArrow(run, "chunk long, cluster long, " + ", ".join(f"{c} double" for c in names[2:])).collect():
        found.setdefault(r[0], {})[r[1]] = r[2:]
    return {b: (Centroids(centroids.features, tuple(tuple(c[i][1:]) for i in range(k))), [c[i][0] for i in range(k)]) for b, c in found.items()}


def _weighted_sample(points: DataFrame, zcols: list, weight: str | None, size: int, seed: int) -> tuple:
    """At most ``size`` points and their weights, drawn by weight; a weighted sum over them estimates the one over all points.

    Chance is a hash of the coordinates, so it doesn't depend on the order of the rows. Points heavier than the
    rest's share are always drawn with their own weight.
    """
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    chance = (F.pmod(F.xxhash64(F.lit(seed), *zcols), F.lit(1 << 53)) + 1) / F.lit(float(1 << 53))
    drawn = (points.select(*zcols, w.alias("_w"), (w / chance).alias("_p")).where("_w > 0")
             .orderBy(F.desc("_p"), *zcols).limit(size + 1).toPandas())
    least = drawn["_p"].iloc[size] if len(drawn) > size else 0.0
    drawn = drawn.iloc[:size]
    return drawn[zcols].to_numpy(float), np.maximum(drawn["_w"].to_numpy(float), least)


def _best_start(points: np.ndarray, weights: np.ndarray, k: int, starts: int, seed: int, rounds: int = 100) -> np.ndarray:
    """Cheapest k centres of few weighted points over many k-means++ starts."""
    rng, best = np.random.default_rng(seed), (np.inf, points[:k])
    squares = (points ** 2).sum(1)[:, None]
    gaps = lambda c: np.maximum(squares + (c ** 2).sum(1) - 2 * points @ c.T, 0)
    for _ in range(starts):
        chosen = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(chosen) < min(k, len(points)):
            chance = weights * gaps(chosen).min(1)
            if not chance.sum():
                break
            chosen = np.vstack([chosen, points[rng.choice(len(points), p=chance / chance.sum())]])
        for _ in range(rounds):
            own = (gaps(chosen).argmin(1)[:, None] == np.arange(len(chosen))) * weights[:, None]
            mass, before = own.sum(0), chosen
            chosen = np.where(mass[:, None] > 0, own.T @ points / np.where(mass, mass, 1)[:, None], chosen)
            if np.allclose(before, chosen):
                break
        cost = float((weights * gaps(chosen).min(1)).sum())
        best = min(best, (cost, chosen), key=lambda x: x[0])
    return best[1]


def _moments(table: DataFrame, centers: np.ndarray) -> dict:
    """Weight and weighted sum of the points nearest to each centre, from ``table(weight, *coordinates)``.

    The centres are data and not part of the query, so that all steps of a fit run the same compiled plan.
    """
    names = ["cluster", "mass", *(f"s{i}" for i in range(centers.shape[1]))]

    def run(batches):
        total = np.zeros((len(centers), centers.shape[1] + 1))
        for batch in batches:
            w, *x = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x = np.column_stack(x)
            nearest = np.column_stack([((x - c) ** 2).sum(1) for c in centers]).argmin(1)
            own = (nearest[:, None] == np.arange(len(centers))) * w[:, None]
            total += np.column_stack([own.sum(0), own.T @ x])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centers))), *map(pa.array, np.ascontiguousarray(total.T))], names)

    sums = table.mapInArrow(run, "cluster long, " + ", ".join(f"{n} double" for n in names[1:])).groupBy("cluster").agg(*(F.sum(n) for n in names[1:]))
    return {r[0]: np.array(r[1:]) for r in sums.collect() if r[1]}


def fit_kmeans(points: DataFrame, zcols: list, features: list, k: int = 5, seed: int = 42, weight: str | None = None,
               starts: int = 50, sample: int = 4096, polish: int = 300, still: float = 1e-7) -> tuple:
    """k-means on weighted points, from the best of many starts.

    A single start often ends in a poor local optimum. So many are tried on a weighted
    sample of at most ``sample`` points, and the cheapest goes through Lloyd steps over all points
    until no centroid moves by more than ``still``. After ``polish`` steps the centroids reached
    are returned with a warning.

    Centroids are renumbered by ascending coordinates (first feature first), so
    the numbering does not depend on the seeding. Returns (Centroids, counts), both empty without points.
    """
    drawn, weights = _weighted_sample(points, zcols, weight, sample, seed)
    if not len(drawn):
        return Centroids(tuple(features), ()), []
    centers = _best_start(drawn, weights, k, starts, seed)
    table = points.select((F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"), *zcols)
    mass, moved = np.zeros(len(centers)), np.inf
    for _ in range(polish):
        found, before, mass = _moments(table, centers), centers, np.zeros(len(centers))
        centers = centers.copy()
        for i, sums in found.items():
            mass[i], centers[i] = sums[0], sums[1:] / sums[0]
        moved = np.abs(centers - before).max(initial=0)
        if moved < still:
            break
    else:
        warnings.warn(f"k-means centroids still moved by {moved} after {polish} steps", stacklevel=2)
    order = sorted(range(len(centers)), key=lambda i: tuple(centers[i]))
    return Centroids(tuple(features), tuple(tuple(map(float, centers[i])) for i in order)), [float(mass[i]) for i in order]


def fit_pca(points: DataFrame, zcols: list, features: list, n_components: int = 3,
            weight: str | None = None) -> tuple:
    """Principal axes of the (weighted) points from their population covariance.

    One aggregation gathers the d sums and d(d+1)/2 cross sums (mergeable
    co-moments); the d x d eigenproblem is solved on the driver. Each axis
    is signed so its largest-magnitude loading is positive. Returns
    (Projection, eigenvalues of the kept components, all eigenvalues).
    """
    d = len(zcols)
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    aggs = [F.sum(w).alias("n")] + [F.sum(w * F.col(c)).alias(f"s{i}") for i, c in enumerate(zcols)]
    for i in range(d):
        for j in range(i, d):
            aggs.append(F.sum(w * F.col(zcols[i]) * F.col(zcols[j])).alias(f"q{i}_{j}"))
    r = points.agg(*aggs).first()
    n = r["n"]
    mean = np.array([r[f"s{i}"] / n for i in range(d)])
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = r[f"q{i}_{j}"] / n - mean[i] * mean[j]
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    axes = []
    for k in range(n_components):
        v = vecs[:, k]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append({f: float(x) for f, x in zip(features, v)})
    proj = Projection(tuple(features), {f: float(m) for f, m in zip(features, mean)}, tuple(axes))
    return proj, [float(x) for x in vals[:n_components]], [float(x) for x in vals]


def running_pca(points: DataFrame, features: list, n_components: int = 3, weight: str = "rows") -> DataFrame:
    """Principal axes after every chunk of ``points(batch_id, weight, *features)``, over all chunks up to it.

    A chunk is standardised once, with the mean and deviation known when it
    arrives. Its sums and cross sums are one row, running totals merge the
    rows, and each chunk's small eigenproblem is solved where its totals lie.
    Signs follow ``fit_pca``.
    """
    d, w = len(features), F.col(weight).cast("double")
    scale = running_scaler(points, features, "batch_id", weight).groupBy("batch_id").agg(
        *[F.max(F.when(F.col("feature") == f, F.col(c))).alias(f"_{c}_{f}") for f in features for c in ("mean", "std")])
    z = points.join(scale, "batch_id").select("batch_id", w.alias("_w"), *[
        ((F.col(f) - F.col(f"_mean_{f}")) / F.when(F.col(f"_std_{f}") == 0, 1.0).otherwise(F.col(f"_std_{f}"))).alias(f"_z{i}")
        for i, f in enumerate(features)])
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    per_chunk = z.groupBy("batch_id").agg(
        F.sum("_w").alias("n"), *[F.sum(F.col("_w") * F.col(f"_z{i}")).alias(f"s{i}") for i in range(d)],
        *[F.sum(F.col("_w") * F.col(f"_z{i}") * F.col(f"_z{j}")).alias(f"q{i}_{j}") for i, j in pairs])
    sums = [c for c in per_chunk.columns if c != "batch_id"]
    totals = running_totals(per_chunk, "batch_id", sums, width=CHUNKS_PER_BUCKET, prefix="")

    def axes(frames):
        for t in frames:
            n = t["n"].to_numpy()
            mean = t[[f"s{i}" for i in range(d)]].to_numpy() / n[:, None]
            cov = np.empty((len(t), d, d))
            for i, j in pairs:
                cov[:, i, j] = cov[:, j, i] = t[f"q{i}_{j}"] / n - mean[:, i] * mean[:, j]
            values, vectors = np.linalg.eigh(cov)
            values, top = values[:, ::-1].clip(0), vectors[:, :, ::-1][:, :, :n_components].transpose(0, 2, 1)
            largest = np.take_along_axis(top, np.abs(top).argmax(2)[:, :, None], 2)
            kept, total = values[:, :n_components], values.sum(1, keepdims=True)
            share = np.divide(kept, total, out=np.full(kept.shape, np.nan), where=total > 0)
            size = n_components * d
            yield pd.DataFrame({
                "batch_id": np.repeat(t["batch_id"].to_numpy(), size),
                "component": np.tile(np.repeat(np.arange(1, n_components + 1), d), len(t)),
                "feature": np.tile(features, len(t) * n_components),
                "loading": np.where(largest < 0, -top, top).ravel(),
                "variance": np.repeat(kept.ravel(), d),
                "variance_ratio": np.repeat(share.ravel(), d),
                "rows": np.repeat(n.round().astype(np.int64), size),
            })

    found = totals.select("batch_id", *sums).mapInPandas(
        axes, "batch_id long, component int, feature string, loading double, variance double, variance_ratio double, rows long")
    return found.withColumn("variance_ratio", F.nanvl("variance_ratio", F.lit(None).cast("double")))
