"""Isolation forest (Liu, Ting and Zhou, 2008) as Spark jobs.

Fitting: every row draws, per tree, a hash-based uniform number; rows whose
number falls under a small oversampling threshold become candidates for that
tree (so only about ``1.5 x sample_size`` rows per tree leave the scan), and
the ``sample_size`` smallest numbers per tree form its sample. Each tree is
grown from its sample in its own group with ``applyInPandas``. The forest,
``n_trees x (2 x sample_size - 1)`` nodes at most, is a bounded broadcast.

Scoring: ``mapInPandas`` walks every row down every tree; the anomaly score is
``2 ** (-mean path length / c(sample_size))``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstat.session import ship_package

EULER = 0.5772156649015329


def average_path(n: float) -> float:
    """Expected path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def _grow(pdf: pd.DataFrame, feats: list[str], limit: int, seed: int) -> pd.DataFrame:
    tree = int(pdf["_tree"].iloc[0])
    rng = np.random.default_rng([seed, tree])
    x = pdf[feats].to_numpy(dtype=float)
    nodes = []  # (node, feature, split, left, right, size)

    def build(idx, depth):
        me = len(nodes)
        nodes.append(None)
        if depth >= limit or len(idx) <= 1:
            nodes[me] = (me, -1, 0.0, -1, -1, len(idx))
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.nonzero(hi > lo)[0]
        if len(usable) == 0:
            nodes[me] = (me, -1, 0.0, -1, -1, len(idx))
            return me
        f = int(rng.choice(usable))
        split = float(rng.uniform(lo[f], hi[f]))
        left = idx[sub[:, f] < split]
        right = idx[sub[:, f] >= split]
        l_id = build(left, depth + 1)
        r_id = build(right, depth + 1)
        nodes[me] = (me, f, split, l_id, r_id, len(idx))
        return me

    build(np.arange(len(x)), 0)
    out = pd.DataFrame(nodes, columns=["node", "feature", "split", "left", "right", "size"])
    out.insert(0, "tree", tree)
    out["leaf_depth"] = [average_path(n) if f < 0 else 0.0 for f, n in zip(out.feature, out["size"])]
    return out


def fit(df: DataFrame, key: Column, features: Sequence[str], n_trees: int = 100, sample_size: int = 256,
        seed: int = 42) -> dict:
    feats = list(features)
    spark = df.sparkSession
    ship_package(spark)
    data = df.select(key.cast("string").alias("_key"), *[F.col(f).cast("double").alias(f) for f in feats]).na.drop()
    n = data.count()
    size = min(sample_size, n)
    share = min(1.0, 1.5 * size / max(n, 1) + 1e-9) if n > 4 * size else 1.0
    draws = F.transform(
        F.sequence(F.lit(0), F.lit(n_trees - 1)),
        lambda t: F.struct(t.alias("tree"), (F.pmod(F.xxhash64(F.lit(seed), t, F.col("_key")), F.lit(1 << 40))
                                             .cast("double") / float(1 << 40)).alias("u")),
    )
    picked = data.select("*", F.explode(F.filter(draws, lambda d: d["u"] < F.lit(share))).alias("_d")).select(
        F.col("_d.tree").alias("_tree"), F.col("_d.u").alias("_u"), "_key", *feats
    )
    w = Window.partitionBy("_tree").orderBy("_u", "_key")
    sample = picked.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= size)
    limit = int(math.ceil(math.log2(max(size, 2))))
    nodes = sample.groupBy("_tree").applyInPandas(
        lambda pdf: _grow(pdf, feats, limit, seed),
        "tree INT, node INT, feature INT, split DOUBLE, left INT, right INT, size BIGINT, leaf_depth DOUBLE",
    ).toPandas()
    if len(nodes) > n_trees * (2 * size):
        raise ValueError("forest exceeds its size bound")
    trees = {t: g.sort_values("node").to_numpy() for t, g in nodes.groupby("tree")}
    return {"features": feats, "trees": trees, "c": average_path(size)}


def _score_batches(batches, forest):
    feats = forest["features"]
    trees = list(forest["trees"].values())
    c = forest["c"]
    for pdf in batches:
        x = pdf[feats].to_numpy(dtype=float)
        total = np.zeros(len(x))
        for t in trees:
            node = np.zeros(len(x), dtype=int)
            depth = np.zeros(len(x))
            active = np.ones(len(x), dtype=bool)
            while active.any():
                feat = t[node, 2].astype(int)
                leaf = feat < 0
                done = active & leaf
                if done.any():
                    total[done] += depth[done] + t[node[done], 7]
                active &= ~leaf
                if not active.any():
                    break
                ai = np.nonzero(active)[0]
                go_left = x[ai, feat[ai]] < t[node[ai], 3]
                node[ai] = np.where(go_left, t[node[ai], 4], t[node[ai], 5]).astype(int)
                depth[ai] += 1
        out = pdf.drop(columns=feats)
        out["score"] = np.power(2.0, -(total / len(trees)) / c) if c > 0 else 0.5
        yield out


def score(df: DataFrame, forest: dict, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``score`` for every row with all features present."""
    ship_package(df.sparkSession)
    feats = forest["features"]
    data = df.select(*keep, *[F.col(f).cast("double").alias(f) for f in feats]).na.drop(subset=feats)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data.schema.fields if f.name not in feats)
    return data.mapInPandas(lambda it: _score_batches(it, forest), schema + ", score DOUBLE")
