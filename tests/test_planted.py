"""Jobs whose output is not fixed: planted structure is recovered and outputs keep their invariants."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopstat.operators import iforest as IF
from shopstat.plans import market, models


def test_isolation_forest_ranks_planted_outliers_first(spark):
    # made-up points: a dense cloud and five far-away points
    rng = np.random.default_rng(3)
    cloud = rng.normal(size=(2000, 3))
    far = rng.normal(size=(5, 3)) * 0.1 + 12.0
    rows = [(f"c{i}", *map(float, p)) for i, p in enumerate(cloud)] + [(f"o{i}", *map(float, p)) for i, p in enumerate(far)]
    df = spark.createDataFrame(rows, "key STRING, a DOUBLE, b DOUBLE, c DOUBLE").repartition(4)
    forest = IF.fit(df, F.col("key"), ["a", "b", "c"], n_trees=100, sample_size=256, seed=7)
    scores = {r.key: r.score for r in IF.score(df, forest, ["key"]).collect()}
    top = sorted(scores, key=scores.get, reverse=True)[:5]
    assert sorted(top) == [f"o{i}" for i in range(5)]
    assert all(0.0 < s < 1.0 for s in scores.values())


def test_isolation_forest_flags_the_contamination_share(spark, small):
    out = models.isolation_forest_scores(spark, small).toPandas()
    share = out.is_outlier.mean()
    assert 0.05 <= share <= 0.11
    assert out.transaction_id.is_unique


def test_forest_probabilities_and_labels_agree(spark, small):
    pred = market.random_forest_classifier(spark, small).toPandas()
    assert pred.prob_up.between(0, 1).all()
    assert ((pred.prob_up > 0.5) == (pred.predicted == "Up")).all()


def test_boosted_trees_fit_training_rows(spark, medium):
    out = models.boosted_tree_regression(spark, medium).toPandas()
    train = out[out.split == "train"]
    assert ((train.prediction - train.salary) ** 2).mean() < train.salary.var()


def test_text_workflow_reports_valid_scores(spark, small):
    got = {r.metric: r.value for r in models.text_classification_workflow(spark, small).collect()}
    labels = pq.read_table(f"{small}/labels.parquet").to_pandas()
    docs = set(pq.read_table(f"{small}/documents.parquet").to_pandas().doc_id)
    assert got["n_train"] + got["n_test"] == labels[labels.doc_id.isin(docs) & labels.quality.notna()].shape[0]
    assert all(0.0 <= v <= 1.0 for k, v in got.items() if "f1" in k or k == "test_accuracy")


def test_segmentation_covers_every_shopper(spark, small):
    rows = models.shopper_segmentation(spark, small).collect()
    sizes = sum(r.value for r in rows if r.metric.startswith("size_of_cluster_"))
    shoppers = pq.read_table(f"{small}/shoppers.parquet").to_pandas().user_id.nunique()
    assert sizes == shoppers
    sil = next(r.value for r in rows if r.metric == "silhouette")
    assert -1.0 <= sil <= 1.0


def test_forest_workflow_confusion_adds_up(spark, small):
    got = {r.metric: r.value for r in models.forest_classification_workflow(spark, small).collect()}
    cells = sum(v for k, v in got.items() if k.startswith("confusion_"))
    assert cells > 0
    assert 0.0 <= got["test_f1"] <= 1.0 and 0.0 <= got["test_auc"] <= 1.0
