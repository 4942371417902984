"""Clustering quality indices computed without comparing every pair of rows.

Davies-Bouldin and Calinski-Harabasz need only per-cluster counts, centroids
and spreads: one or two grouped aggregations. The silhouette needs each row's
mean distance to every cluster; instead of all pairs, each cluster is
summarized on a fine grid (count and centroid of the rows in each cell, a
table bounded by the grid that every task gets), and each row's mean distance to a
cluster is the count-weighted distance to those cell centroids. Every row is
scored; the error is second order in the cell width.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstat.operators.neighbors import distance_blocks, without_missing
from shopstat.session import ship_package


def _silhouette_batches(batches, feats, clusters, cell_xy, cell_n, sizes):
    for pdf in batches:
        x = pdf[feats].to_numpy(dtype=float)
        own = pdf["_cl"].to_numpy()
        sums = np.zeros((len(x), len(clusters)))
        for start in range(0, len(x), 512):
            xs = x[start:start + 512]
            for j, c in enumerate(clusters):
                d = np.sqrt(((xs[:, None, :] - cell_xy[j][None, :, :]) ** 2).sum(axis=2))
                sums[start:start + 512, j] = d @ cell_n[j]
        idx = {c: j for j, c in enumerate(clusters)}
        j_own = np.array([idx[c] for c in own])
        n = np.asarray(sizes, dtype=float)
        rows = np.arange(len(x))
        n_own = n[j_own]
        a = sums[rows, j_own] / np.maximum(n_own - 1, 1)
        means = sums / n[None, :]
        means[rows, j_own] = np.inf
        b = means.min(axis=1) if len(clusters) > 1 else np.zeros(len(x))
        denom = np.maximum(a, b)
        with np.errstate(invalid="ignore", divide="ignore"):
            s = np.where((n_own > 1) & (denom > 0) & np.isfinite(b), (b - a) / denom, 0.0)
        yield pd.DataFrame({"s": s})


def silhouette(df: DataFrame, features: Sequence[str], cluster: Column, bins: int = 48) -> tuple[int, float]:
    """The number of clusters and the mean silhouette (Euclidean), for one or two features without far outliers.

    The driver receives at most ``bins ** len(features)`` cells a cluster, whatever the number of rows.
    With more features, or where a few rows stretch the grid, use ``sampled_silhouette``.
    """
    feats = list(features)
    data = df.select(cluster.alias("_cl"), *[F.col(f).cast("double").alias(f) for f in feats]).na.drop()
    stats = data.agg(*[F.min(f).alias(f"lo_{f}") for f in feats], *[F.max(f).alias(f"hi_{f}") for f in feats]).collect()[0]
    sizes_rows = data.groupBy("_cl").count().orderBy("_cl").collect()
    clusters = [r["_cl"] for r in sizes_rows]
    k = len(clusters)
    cell_exprs = []
    for f in feats:
        lo, hi = stats[f"lo_{f}"], stats[f"hi_{f}"]
        w = (hi - lo) / bins or 1.0
        cell_exprs.append(F.least(F.floor((F.col(f) - F.lit(lo)) / F.lit(w)), F.lit(bins - 1)).alias(f"_c_{f}"))
    cells = data.select("_cl", *feats, *cell_exprs).groupBy("_cl", *[f"_c_{f}" for f in feats]).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in feats]
    ).collect()
    by = {c: [] for c in clusters}
    for r in cells:
        by[r["_cl"]].append(r)
    cell_xy = [np.array([[r[f] for f in feats] for r in by[c]]) for c in clusters]
    cell_n = [np.array([r["n"] for r in by[c]], dtype=float) for c in clusters]
    sizes = [r["count"] for r in sizes_rows]
    ship_package(df.sparkSession)
    scored = data.mapInPandas(
        lambda it: _silhouette_batches(it, feats, clusters, cell_xy, cell_n, sizes), "s DOUBLE"
    )
    return k, scored.agg(F.avg("s")).collect()[0][0]


def sampled_silhouette(df: DataFrame, features: Sequence[str], cluster: str, key: str, rows: int = 10_000, seed: int = 42) -> float:
    """The mean silhouette (Euclidean) for any number of features.

    About ``rows`` rows, drawn by a hash of ``key``, are each compared with all rows; up to that many rows
    give the exact mean. A silhouette lies between -1 and 1, so the standard error is at most
    1 / sqrt(rows): 0.01 with the default, and usually a third of that. Each task compares its rows with the
    sample in blocks and hands on one sum for each sampled row and cluster. Rows with a null feature or
    cluster are left out; without two clusters the result is 0.
    """
    feats = list(features)
    values = [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(feats)]
    data = df.select(*values, F.col(cluster).cast("string").alias("cluster"), F.xxhash64(F.lit(seed), key).alias("draw")).where("cluster IS NOT NULL")
    data = without_missing(data, [f"x{i}" for i in range(len(feats))])
    sizes = {r["cluster"]: r["count"] for r in data.groupBy("cluster").count().collect()}
    share = min(1.0, rows / max(1, sum(sizes.values())))
    drawn = data if share == 1 else data.where(F.pmod("draw", F.lit(1 << 20)) < round(share * (1 << 20)))
    sample = drawn.toPandas()
    if len(sizes) < 2 or sample.empty:
        return 0.0
    points, names = sample[[f"x{i}" for i in range(len(feats))]].to_numpy(), sorted(sizes)
    ship_package(df.sparkSession)

    def add_up(batches):
        sums = np.zeros((len(names), len(points)))
        for part, far in distance_blocks(batches, len(feats), points):
            own = np.array([names.index(c) for c in part.column("cluster").to_pylist()])
            far = np.sqrt(far)
            for c in range(len(names)):
                sums[c] += far[own == c].sum(axis=0)
        for c, values in enumerate(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), c)), pa.array(np.arange(len(values))), pa.array(values)], ["c", "i", "far"])

    total = np.zeros((len(points), len(names)))
    for r in data.mapInArrow(add_up, "c LONG, i LONG, far DOUBLE").groupBy("i", "c").agg(F.sum("far").alias("far")).collect():
        total[r["i"], r["c"]] = r["far"]
    own, size = np.array([names.index(c) for c in sample["cluster"]]), np.array([sizes[c] for c in names], dtype=float)
    at = np.arange(len(points))
    inside = total[at, own] / np.maximum(size[own] - 1, 1)
    total = total / size
    total[at, own] = np.inf
    outside = total.min(axis=1)
    wider = np.maximum(inside, outside)
    return float(np.where((size[own] > 1) & (wider > 0), (outside - inside) / np.where(wider > 0, wider, 1), 0.0).mean())


def _centroids(df: DataFrame, feats, cluster_col: str):
    rows = df.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in feats]).collect()
    return {r[cluster_col]: (r["n"], np.array([r[f] for f in feats])) for r in rows}


def davies_bouldin(df: DataFrame, features: Sequence[str], cluster: Column) -> tuple[int, float]:
    feats = list(features)
    data = df.select(cluster.alias("_cl"), *[F.col(f).cast("double").alias(f) for f in feats]).na.drop()
    cents = _centroids(data, feats, "_cl")
    keys = sorted(cents)
    dist = None
    for c in keys:
        d = F.sqrt(sum((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(feats, cents[c][1])))
        dist = F.when(F.col("_cl") == c, d) if dist is None else dist.when(F.col("_cl") == c, d)
    scatter = {r["_cl"]: r["s"] for r in data.groupBy("_cl").agg(F.avg(dist).alias("s")).collect()}
    worst = []
    for i in keys:
        ratios = [(scatter[i] + scatter[j]) / np.linalg.norm(cents[i][1] - cents[j][1]) for j in keys if j != i]
        worst.append(max(ratios) if ratios else 0.0)
    return len(keys), float(np.mean(worst))


def calinski_harabasz(df: DataFrame, features: Sequence[str], cluster: Column) -> tuple[int, float]:
    feats = list(features)
    data = df.select(cluster.alias("_cl"), *[F.col(f).cast("double").alias(f) for f in feats]).na.drop()
    rows = data.groupBy("_cl").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"s_{f}") for f in feats],
        *[F.sum(F.col(f) * F.col(f)).alias(f"q_{f}") for f in feats],
    ).collect()
    n = sum(r["n"] for r in rows)
    k = len(rows)
    overall = np.array([sum(r[f"s_{f}"] for r in rows) / n for f in feats])
    between = within = 0.0
    for r in rows:
        mean = np.array([r[f"s_{f}"] / r["n"] for f in feats])
        between += r["n"] * float(((mean - overall) ** 2).sum())
        within += sum(r[f"q_{f}"] - r["n"] * m * m for f, m in zip(feats, mean))
    return k, (between / (k - 1)) / (within / (n - k))
