"""Classifiers and classification metrics.

Discriminant analysis and Gaussian naive Bayes need only per-class counts,
means and cross-products: one grouped moment pass, then posteriors are column
expressions with the fitted constants as literals. Logistic models use MLlib.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstat.functions.columns import sigmoid
from shopstat.operators import linear as L


def class_moments(train: DataFrame, features: Sequence[str], label: str) -> dict:
    return L.moments(train, {f: F.col(f) for f in features}, by=label)


def _linear(features, weights, const) -> Column:
    expr = F.lit(float(const))
    for f, w in zip(features, weights):
        expr = expr + F.col(f).cast("double") * F.lit(float(w))
    return expr


def lda_posterior(moms: dict, features: Sequence[str], positive: str, negative: str) -> Column:
    """Posterior of ``positive`` under Gaussian classes sharing the pooled covariance (n - K denominator)."""
    n = sum(m.n for m in moms.values())
    pooled = sum(m.scp for m in moms.values()) / (n - len(moms))
    inv = np.linalg.inv(pooled)

    def score(m):
        mu = m.mean
        return inv @ mu, -0.5 * float(mu @ inv @ mu) + math.log(m.n / n)

    wp, cp = score(moms[positive])
    wn, cn = score(moms[negative])
    return sigmoid(_linear(features, wp - wn, cp - cn))


def qda_posterior(moms: dict, features: Sequence[str], positive: str, negative: str) -> Column:
    """Posterior of ``positive`` with a sample covariance (n_k - 1 denominator) per class."""
    n = sum(m.n for m in moms.values())

    def score(m):
        cov = m.scp / (m.n - 1)
        inv = np.linalg.inv(cov)
        _, logdet = np.linalg.slogdet(cov)
        quad = L.quadratic_form(features, m.mean, inv)
        return F.lit(-0.5 * logdet + math.log(m.n / n)) - 0.5 * quad

    return sigmoid(score(moms[positive]) - score(moms[negative]))


def gaussian_nb_posterior(moms: dict, features: Sequence[str], positive: str, negative: str) -> Column:
    """Posterior of ``positive`` with independent normals (population variance per class and feature)."""
    n = sum(m.n for m in moms.values())

    def score(m):
        var = np.diag(m.scp) / m.n
        expr = F.lit(math.log(m.n / n) - 0.5 * float(np.sum(np.log(2 * math.pi * var))))
        for f, mu, v in zip(features, m.mean, var):
            expr = expr - (F.col(f).cast("double") - F.lit(float(mu))) ** 2 / F.lit(2.0 * v)
        return expr

    return sigmoid(score(moms[positive]) - score(moms[negative]))


def discriminant_parameters(moms: dict, positive: str, negative: str) -> list[tuple[str, str, str, str, float]]:
    """(model, class, statistic, feature, value) for what the three posteriors above are built from.

    Covariances name two features, and what both classes share has the class 'all'. The scaling is the
    direction that separates the classes best, with variance one under the pooled covariance.
    """
    n, names = sum(m.n for m in moms.values()), moms[positive].names
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    pooled = sum(m.scp for m in moms.values()) / (n - len(moms))
    rows = []
    for label, m in moms.items():
        for model in ("lda", "qda", "naive_bayes"):
            rows.append((model, label, "prior", "", m.n / n))
            rows += [(model, label, "mean", name, mean) for name, mean in zip(names, m.mean)]
        rows += [("naive_bayes", label, "variance", name, v / m.n) for name, v in zip(names, np.diag(m.scp))]
        rows += [("qda", label, "covariance", f"{names[i]}:{names[j]}", m.scp[i, j] / (m.n - 1)) for i, j in pairs]
    rows += [("lda", "all", "covariance", f"{names[i]}:{names[j]}", pooled[i, j]) for i, j in pairs]
    apart = moms[positive].mean - moms[negative].mean
    towards = np.linalg.solve(pooled, apart)
    rows += [("lda", "all", "scaling", name, w) for name, w in zip(names, towards / math.sqrt(apart @ towards))]
    return [(*row[:4], float(row[4])) for row in rows]


def threshold_label(prob: Column, threshold: float, positive: str, negative: str) -> Column:
    if not 0.0 <= threshold <= 1.0:
        raise ValueError("threshold must lie in [0, 1]")
    return F.when(prob > F.lit(threshold), F.lit(positive)).otherwise(F.lit(negative))


def confusion_matrix(df: DataFrame, truth: str, pred: str, labels: Sequence[str]) -> DataFrame:
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in labels for b in labels], "truth STRING, predicted STRING")
    counts = df.groupBy(F.col(truth).alias("truth"), F.col(pred).alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, ["truth", "predicted"], "left").select(
        "truth", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def classification_metrics(df: DataFrame, truth: str, pred: str, positive: str) -> DataFrame:
    t, p = F.col(truth), F.col(pred)
    counts = df.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(t == p).alias("correct"),
        F.count_if((t == positive) & (p == positive)).alias("tp"),
        F.count_if((t != positive) & (p == positive)).alias("fp"),
        F.count_if((t == positive) & (p != positive)).alias("fn"),
    ).collect()[0]
    top = df.groupBy(truth).count().orderBy(F.desc("count"), truth).limit(1).collect()
    n = counts["n"]

    def ratio(a, b):
        return a / b if b else 0.0

    acc = ratio(counts["correct"], n)
    prec = ratio(counts["tp"], counts["tp"] + counts["fp"])
    rec = ratio(counts["tp"], counts["tp"] + counts["fn"])
    row = (n, acc, 1 - acc if n else 0.0, ratio(n - top[0]["count"], n) if top else 0.0, prec, rec,
           ratio(2 * prec * rec, prec + rec))
    return df.sparkSession.createDataFrame(
        [row], "n BIGINT, accuracy DOUBLE, error DOUBLE, null_error DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE"
    )


def roc_auc(df: DataFrame, label: str, score: str) -> DataFrame:
    """Area under the ROC curve with every distinct score as a threshold (ties count one half)."""
    counts = df.agg(F.count_if(F.col(label) == 1).alias("n_pos"), F.count_if(F.col(label) == 0).alias("n_neg")).collect()[0]
    auc = None
    if counts["n_pos"] and counts["n_neg"]:
        ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
        auc = ev.evaluate(df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label)))
    return df.sparkSession.createDataFrame([(counts["n_pos"], counts["n_neg"], auc)],
                                           "n_pos BIGINT, n_neg BIGINT, auc DOUBLE")
