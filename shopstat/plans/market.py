"""Market-direction classifiers and series jobs over the daily index returns.

Training rows are the distinct days before 2025-01-01 with no null among the
logistic model's columns; test rows the same from 2025-01-01 on. Every market
classifier uses these rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat.operators import classify as CL
from shopstat.operators import profile as PR
from shopstat.operators.neighbors import knn_join, knn_vote
from shopstat.operators.relational import lag_ordered, once_per_key, rows_at_positions
from shopstat.sources.tables import read_table
from shopstat.workspace import solid

CUTOFF = dt.date(2025, 1, 1)
LAGS = ["lag1", "lag2", "lag3", "lag4", "lag5"]
LOGIT_FEATURES = LAGS + ["volume"]
KEY = ["series_id", "trade_date"]
UP, DOWN = "Up", "Down"


def market_days(spark: SparkSession, base: str) -> DataFrame:
    """Distinct trading days (identical repeated rows taken once)."""
    return once_per_key(read_table(spark, base, "market_days"), KEY)


def model_rows(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    days = market_days(spark, base).na.drop(subset=LOGIT_FEATURES + ["direction"])
    days = days.withColumn("y", (F.col("direction") == UP).cast("double"))
    return days.filter(F.col("trade_date") < F.lit(CUTOFF)), days.filter(F.col("trade_date") >= F.lit(CUTOFF))


def _assembled(df: DataFrame, features) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _glm(train: DataFrame, features):
    glm = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="y", featuresCol="features",
                                      maxIter=100, tol=1e-10)
    return glm.fit(_assembled(train, features))


def logistic_inference(spark: SparkSession, base: str) -> DataFrame:
    train, _ = model_rows(spark, base)
    model = _glm(train, LOGIT_FEATURES)
    s = model.summary
    coefs = list(model.coefficients) + [model.intercept]
    terms = LOGIT_FEATURES + ["intercept"]
    rows = [(t, float(c), float(se), float(z), float(p))
            for t, c, se, z, p in zip(terms, coefs, s.coefficientStandardErrors, s.tValues, s.pValues)]
    return spark.createDataFrame(rows, "term STRING, coef DOUBLE, std_err DOUBLE, z DOUBLE, p_value DOUBLE")


def threshold_labels(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    if not 0.0 <= threshold <= 1.0:
        raise ValueError("threshold must lie in [0, 1]")
    train, test = model_rows(spark, base)
    model = _glm(train, LOGIT_FEATURES)
    scored = model.transform(_assembled(test, LOGIT_FEATURES))
    return scored.select(*KEY, F.col("prediction").alias("prob_up"),
                         CL.threshold_label(F.col("prediction"), threshold, UP, DOWN).alias("predicted"))


def _labelled_test(spark: SparkSession, base: str) -> DataFrame:
    _, test = model_rows(spark, base)
    return threshold_labels(spark, base).join(test.select(*KEY, "direction", "y"), KEY)


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return CL.confusion_matrix(_labelled_test(spark, base), "direction", "predicted", [DOWN, UP])


def classification_metrics(spark: SparkSession, base: str) -> DataFrame:
    return CL.classification_metrics(_labelled_test(spark, base), "direction", "predicted", UP)


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return CL.roc_auc(_labelled_test(spark, base), "y", "prob_up")


def _penalized(spark: SparkSession, base: str, c: float = 1.0):
    train, _ = model_rows(spark, base)
    n = train.count()
    lr = LogisticRegression(labelCol="y", featuresCol="features", regParam=1.0 / (c * n), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=10000, tol=1e-12)
    return lr.fit(_assembled(train, LOGIT_FEATURES))


def penalized_logistic(spark: SparkSession, base: str) -> DataFrame:
    model = _penalized(spark, base)
    rows = [(t, float(c)) for t, c in zip(LOGIT_FEATURES, model.coefficients)] + [("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "term STRING, coef DOUBLE")


def coefficient_ranking(spark: SparkSession, base: str) -> DataFrame:
    model = _penalized(spark, base)
    ranked = sorted(zip(LOGIT_FEATURES, model.coefficients), key=lambda tc: (-tc[1], tc[0]))
    rows = [(t, float(c), i + 1) for i, (t, c) in enumerate(ranked)]
    return spark.createDataFrame(rows, "term STRING, coef DOUBLE, rank INT")


def _discriminant(spark: SparkSession, base: str, posterior, features=("lag1", "lag2")) -> DataFrame:
    train, test = model_rows(spark, base)
    moms = CL.class_moments(train, list(features), "direction")
    post = posterior(moms, list(features), UP, DOWN)
    return test.select(*KEY, post.alias("posterior_up")).withColumn(
        "predicted", F.when(F.col("posterior_up") > 0.5, UP).otherwise(DOWN)
    )


def linear_discriminant(spark: SparkSession, base: str) -> DataFrame:
    return _discriminant(spark, base, CL.lda_posterior)


def quadratic_discriminant(spark: SparkSession, base: str) -> DataFrame:
    return _discriminant(spark, base, CL.qda_posterior)


def gaussian_naive_bayes(spark: SparkSession, base: str) -> DataFrame:
    return _discriminant(spark, base, CL.gaussian_nb_posterior)


def discriminant_parameters(spark: SparkSession, base: str, features=("lag1", "lag2")) -> DataFrame:
    """What the discriminants and naive Bayes learned from the training days, one row per parameter."""
    train, _ = model_rows(spark, base)
    rows = CL.discriminant_parameters(CL.class_moments(train, list(features), "direction"), UP, DOWN)
    return spark.createDataFrame(rows, "model STRING, direction STRING, statistic STRING, feature STRING, value DOUBLE")


def _knn(spark: SparkSession, base: str, features, ks) -> DataFrame:
    train, test = model_rows(spark, base)
    train = solid(train.select(*KEY, *features, "direction"))
    test = solid(test.select(*KEY, *features))
    nn = knn_join(train, test, features, max(ks), KEY, KEY, payload=["direction"])
    return knn_vote(nn, KEY, "nn_direction", ks)


def knn_classify(spark: SparkSession, base: str) -> DataFrame:
    return _knn(spark, base, ["lag1", "lag2"], [1, 3, 5])


def classifier_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Test accuracy of five classifiers of direction from lag2 alone, scored in one aggregation."""
    train, test = model_rows(spark, base)
    feats = ["lag2"]
    model = _glm(train, feats)
    logit = model.transform(_assembled(test, feats)).select(
        *KEY, F.lit("logistic").alias("model"), F.when(F.col("prediction") > 0.5, UP).otherwise(DOWN).alias("predicted")
    )
    preds = [logit]
    moms = CL.class_moments(train, feats, "direction")
    for name, post in (("lda", CL.lda_posterior), ("qda", CL.qda_posterior), ("naive_bayes", CL.gaussian_nb_posterior)):
        p = post(moms, feats, UP, DOWN)
        preds.append(test.select(*KEY, F.lit(name).alias("model"), F.when(p > 0.5, UP).otherwise(DOWN).alias("predicted")))
    knn = knn_vote(knn_join(train, test, feats, 1, KEY, KEY, payload=["direction"]), KEY, "nn_direction", [1])
    preds.append(knn.select(*KEY, F.lit("knn1").alias("model"), "predicted"))
    allp = preds[0]
    for p in preds[1:]:
        allp = allp.unionByName(p)
    scored = allp.join(test.select(*KEY, "direction"), KEY)
    return scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg((F.col("predicted") == F.col("direction")).cast("double")).alias("accuracy")
    )


def random_forest_classifier(spark: SparkSession, base: str, trees: int = 50, depth: int = 5, seed: int = 42) -> DataFrame:
    """Forest of ``trees`` trees of depth ``depth``, sqrt(feature count) features per split; test-day probabilities."""
    train, test = model_rows(spark, base)
    rf = RandomForestClassifier(labelCol="y", featuresCol="features", numTrees=trees, maxDepth=depth,
                                featureSubsetStrategy="sqrt", seed=seed)
    model = rf.fit(_assembled(train, LOGIT_FEATURES))
    scored = model.transform(_assembled(test, LOGIT_FEATURES))
    prob = vector_to_array("probability")[1]
    return scored.select(*KEY, prob.alias("prob_up"), F.when(prob > 0.5, UP).otherwise(DOWN).alias("predicted"))


# ---- series jobs ------------------------------------------------------------------------------------

TEMPORAL_SPLIT_SQL = """
SELECT DISTINCT series_id, trade_date, CASE WHEN trade_date < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS split
FROM market_days"""


def temporal_split(spark: SparkSession, base: str, cutoff: dt.date = CUTOFF) -> DataFrame:
    return market_days(spark, base).select(
        *KEY, F.when(F.col("trade_date") < F.lit(cutoff), "train").otherwise("test").alias("split")
    )


LAG_FEATURES_SQL = """
SELECT series_id, trade_date, today, prev_today FROM (
  SELECT series_id, trade_date, today, lag(today) OVER (PARTITION BY series_id ORDER BY trade_date) AS prev_today,
         row_number() OVER (PARTITION BY series_id ORDER BY trade_date) AS rn
  FROM (SELECT DISTINCT * FROM market_days)) WHERE rn > 1"""


def lag_features(spark: SparkSession, base: str) -> DataFrame:
    days = market_days(spark, base).select("series_id", "trade_date", "today")
    lagged = lag_ordered(days, ["series_id"], ["trade_date"], "today", "prev_today")
    first = days.groupBy("series_id").agg(F.min("trade_date").alias("_first"))
    return lagged.join(first, "series_id").filter(F.col("trade_date") > F.col("_first")).select(
        "series_id", "trade_date", "today", "prev_today"
    )


ROWS_BY_POSITION_SQL = """
SELECT pos, series_id, trade_date, today FROM (
  SELECT row_number() OVER (ORDER BY series_id, trade_date) - 1 AS pos, series_id, trade_date, today
  FROM (SELECT DISTINCT * FROM market_days))
WHERE pos < 10 OR (pos >= 250 AND pos % 250 = 0)"""


def rows_by_position(spark: SparkSession, base: str) -> DataFrame:
    days = market_days(spark, base).select("series_id", "trade_date", "today")
    picked = rows_at_positions(days, KEY, positions=list(range(10)), start=250, stride=250)
    return picked.select("pos", "series_id", "trade_date", "today")


def pairwise_density(spark: SparkSession, base: str) -> DataFrame:
    return PR.pairwise_density(market_days(spark, base), ["lag1", "lag2", "volume"], "direction", 10)


def _density_sql(cols=("lag1", "lag2", "volume"), bins: int = 10) -> str:
    ranges = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in cols)
    edges = ", ".join(
        f"CASE WHEN lo_{c} = hi_{c} THEN lo_{c} - 0.5 ELSE lo_{c} END AS a_{c}, "
        f"CASE WHEN lo_{c} = hi_{c} THEN hi_{c} + 0.5 ELSE hi_{c} END AS b_{c}" for c in cols
    )
    binned = ", ".join(
        f"CASE WHEN {c} IS NOT NULL THEN least(greatest(CAST(floor(({c} - a_{c}) / ((b_{c} - a_{c}) / {bins})) "
        f"AS INTEGER), 0), {bins - 1}) END AS x_{c}"
        for c in cols
    )
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    parts = " UNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, direction, x_{a} AS bin_a, x_{b} AS bin_b, count(*) AS n "
        f"FROM b WHERE x_{a} IS NOT NULL AND x_{b} IS NOT NULL GROUP BY direction, x_{a}, x_{b}"
        for a, b in pairs
    )
    return (f"WITH d AS (SELECT DISTINCT * FROM market_days), r AS (SELECT {ranges} FROM d), "
            f"e AS (SELECT {edges} FROM r), b AS (SELECT direction, {binned} FROM d, e) {parts}")


PAIRWISE_DENSITY_SQL = _density_sql()
