"""Clustering, anomaly, text and count-model jobs, and the end-to-end workflows."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator,
)
from pyspark.ml.feature import (
    CountVectorizer, IDF, Imputer, Normalizer, RegexTokenizer, StandardScaler, StopWordsRemover, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, GeneralizedLinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat.functions.columns import TWO_PI, fold_of, hash_unit
from shopstat.operators import classify as CL
from shopstat.operators import cluster as CLU
from shopstat.operators import features as FE
from shopstat.operators import iforest as IF
from shopstat.operators import text as TX
from shopstat.operators.commerce import current_sessions, unique_purchases
from shopstat.operators.quantiles import exact_quantiles
from shopstat.plans.players import PREDICTORS, Y, design
from shopstat.sources.tables import read_table
from shopstat.workspace import solid

SEED = 42


def _rows(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small driver-side result (a metric row, fitted coefficients) as a DataFrame."""
    plain = [tuple(v.item() if hasattr(v, "item") else v for v in r) for r in rows]
    return spark.createDataFrame(plain, schema)


# ---- clustering over player records ------------------------------------------------------------

def _player_clusters(spark: SparkSession, base: str) -> DataFrame:
    players = read_table(spark, base, "player_stats")
    z = FE.standardize_columns(players, ["hits", "walks"])
    return players.select(F.concat("league", "division").alias("cluster"), *z)


def silhouette_score(spark: SparkSession, base: str) -> DataFrame:
    k, s = CLU.silhouette(_player_clusters(spark, base), ["z_hits", "z_walks"], F.col("cluster"))
    return _rows(spark, [(k, s)], "n_clusters INT, silhouette DOUBLE")


def davies_bouldin_index(spark: SparkSession, base: str) -> DataFrame:
    k, db = CLU.davies_bouldin(_player_clusters(spark, base), ["z_hits", "z_walks"], F.col("cluster"))
    return _rows(spark, [(k, db)], "n_clusters INT, db DOUBLE")


def calinski_harabasz_index(spark: SparkSession, base: str) -> DataFrame:
    k, ch = CLU.calinski_harabasz(_player_clusters(spark, base), ["z_hits", "z_walks"], F.col("cluster"))
    return _rows(spark, [(k, ch)], "n_clusters INT, ch DOUBLE")


KMEANS_FEATURES = ["at_bat", "hits", "walks", "years"]


def _scaled_players(spark: SparkSession, base: str) -> DataFrame:
    players = read_table(spark, base, "player_stats")
    z = FE.standardize_columns(players, KMEANS_FEATURES)
    return VectorAssembler(inputCols=[f"z_{c}" for c in KMEANS_FEATURES], outputCol="features").transform(
        players.select("player_id", *z)
    )


def kmeans_clusters(spark: SparkSession, base: str, k: int = 4, seed: int = SEED) -> DataFrame:
    """k-means on standardized at-bats, hits, walks and years; one cluster id per player."""
    data = solid(_scaled_players(spark, base))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    return model.transform(data).select("player_id", F.col("cluster").cast("int").alias("cluster"))


def elbow_curve(spark: SparkSession, base: str, ks=range(2, 11), seed: int = SEED) -> DataFrame:
    data = _scaled_players(spark, base).cache()
    rows = []
    for k in ks:
        model = KMeans(k=k, seed=seed, featuresCol="features").fit(data)
        rows.append((k, float(model.summary.trainingCost)))
    data.unpersist()
    return _rows(spark, rows, "k INT, wssse DOUBLE")


# ---- isolation forest over purchases --------------------------------------------------------------

PURCHASE_FEATURES = ["subtotal", "discount", "total", "n_items", "quantity"]


def _purchase_features(spark: SparkSession, base: str) -> DataFrame:
    p = unique_purchases(read_table(spark, base, "purchases"), ["status", "subtotal", "discount", "total"],
                         ["quantity"])
    return p.select(
        "transaction_id", "status", "subtotal", "discount", "total",
        F.size("items").cast("double").alias("n_items"),
        F.aggregate("items", F.lit(0.0), lambda acc, i: acc + F.coalesce(i["quantity"], F.lit(0)).cast("double")).alias("quantity"),
    )


def _flag(scored: DataFrame, contamination: float) -> DataFrame:
    cut = exact_quantiles(scored, "score", [1 - contamination]).collect()[0]["quantile"]
    return scored.withColumn("is_outlier", F.col("score") > F.lit(cut))


def isolation_forest_scores(spark: SparkSession, base: str, contamination: float = 0.1) -> DataFrame:
    """Score of 100 trees grown on 256-row samples; outliers above the (1 - contamination) score quantile."""
    data = _purchase_features(spark, base)
    forest = IF.fit(data, F.col("transaction_id"), PURCHASE_FEATURES, n_trees=100, sample_size=256, seed=SEED)
    scored = solid(IF.score(data, forest, ["transaction_id"]))
    return _flag(scored, contamination).select("transaction_id", "score", "is_outlier")


def anomaly_detection_workflow(spark: SparkSession, base: str, contamination: float = 0.1) -> DataFrame:
    """Standardize purchase features (learned on training rows), add distance from the origin,
    flag outliers with an isolation forest, and score the flags and scores against refunds on held-out rows."""
    data = _purchase_features(spark, base).withColumn("_test", hash_unit(F.col("transaction_id"), SEED) < 0.3)
    train = data.filter(~F.col("_test"))
    z = FE.standardize_columns(train, PURCHASE_FEATURES)
    scaled = data.select("transaction_id", "status", "_test", *z)
    zcols = [f"z_{c}" for c in PURCHASE_FEATURES]
    scaled = scaled.withColumn("distance", F.sqrt(sum(F.col(c) ** 2 for c in zcols)))
    feats = zcols + ["distance"]
    forest = IF.fit(scaled.filter(~F.col("_test")), F.col("transaction_id"), feats, seed=SEED)
    scored_train = IF.score(scaled.filter(~F.col("_test")), forest, ["transaction_id"])
    cut = exact_quantiles(scored_train, "score", [1 - contamination]).collect()[0]["quantile"]
    test = solid(IF.score(scaled.filter(F.col("_test")), forest, ["transaction_id", "status"]))
    test = test.withColumn("y", (F.col("status") == "refunded").cast("double")).withColumn(
        "pred", F.when(F.col("score") > F.lit(cut), "refunded").otherwise("other")
    ).withColumn("truth", F.when(F.col("y") == 1, "refunded").otherwise("other"))
    m = CL.classification_metrics(test, "truth", "pred", "refunded").collect()[0]
    auc = CL.roc_auc(test, "y", "score").collect()[0]["auc"]
    rows = [("n_test", float(m["n"])), ("threshold", cut), ("precision", m["precision"]), ("recall", m["recall"]),
            ("f1", m["f1"]), ("roc_auc", auc)]
    return _rows(spark, rows, "metric STRING, value DOUBLE")


# ---- text --------------------------------------------------------------------------------------------

def tfidf_vectors(spark: SparkSession, base: str) -> DataFrame:
    return TX.tfidf(read_table(spark, base, "documents"), "doc_id", "text", max_features=500)


def _text_features() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TX.TOKEN_PATTERN, gaps=False, toLowercase=True),
        StopWordsRemover(inputCol="tokens", outputCol="terms"),
        CountVectorizer(inputCol="terms", outputCol="tf", vocabSize=500),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
    ])


def text_classification_workflow(spark: SparkSession, base: str, cs=(0.01, 0.1, 1.0, 10.0, 100.0),
                                 folds: int = 5) -> DataFrame:
    """TF-IDF features and logistic regression of the quality label, C tuned by five-fold F1.

    The vocabulary and idf are fitted on each fold's training part only, once
    per fold; every C is then fitted on the same features. Folds and the
    hold-out come from key hashes, so they do not depend on partitioning.
    """
    docs = read_table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = docs.join(read_table(spark, base, "labels").select("doc_id", "quality"), "doc_id").select(
        "doc_id", "text", F.col("quality").cast("double").alias("label")
    ).filter(F.col("label").isNotNull()).withColumn("_test", hash_unit(F.col("doc_id"), SEED) < 0.3)
    train = labelled.filter(~F.col("_test")).withColumn("fold", fold_of(F.col("doc_id"), SEED + 1, folds))
    train = solid(train)
    test = labelled.filter(F.col("_test"))
    f1 = MulticlassClassificationEvaluator(labelCol="label", metricName="fMeasureByLabel", metricLabel=1.0)
    prepared = []
    for f in range(folds):
        fit_part, held = train.filter(F.col("fold") != f), train.filter(F.col("fold") == f)
        feats = _text_features().fit(fit_part)
        fit_x = solid(feats.transform(fit_part).select("features", "label"))
        held_x = solid(feats.transform(held).select("features", "label"))
        prepared.append((fit_x, held_x, fit_x.count()))

    def score(task):
        (fit_x, held_x, n_fit), c = task
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, standardization=False,
                                regParam=1.0 / (c * max(n_fit, 1)))
        return c, f1.evaluate(lr.fit(fit_x).transform(held_x))

    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(score, [(p, c) for p in prepared for c in cs]))
    mean = {c: sum(v for cc, v in results if cc == c) / folds for c in cs}
    best = max(cs, key=lambda c: (mean[c], -c))
    n = train.count()
    feats = _text_features().fit(train)
    final = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, standardization=False,
                               regParam=1.0 / (best * max(n, 1))).fit(feats.transform(train))
    pred = final.transform(feats.transform(test))
    rows = [(f"cv_f1_C={c}", float(mean[c])) for c in cs]
    rows += [("best_C", float(best)), ("test_f1", f1.evaluate(pred)),
             ("test_accuracy", MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(pred)),
             ("n_train", float(n)), ("n_test", float(test.count()))]
    return _rows(spark, rows, "metric STRING, value DOUBLE")


# ---- hourly session counts ---------------------------------------------------------------------------

def hourly_session_counts(spark: SparkSession, base: str) -> DataFrame:
    """Sessions starting in each clock hour from the first day's 00:00 to the last day's 23:00, zeros included.

    The hour grid is a distributed ``range``; counts are one aggregation joined to it.
    """
    cur = current_sessions(read_table(spark, base, "web_sessions").select("session_id", "start_time", "ingested_at"))
    hours = cur.select(F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("hour"))
    counts = hours.groupBy("hour").agg(F.count(F.lit(1)).alias("count"))
    span = cur.agg(F.min("start_time").alias("lo"), F.max("start_time").alias("hi")).collect()[0]
    first = dt.datetime.combine(span["lo"].date(), dt.time(0))
    last = dt.datetime.combine(span["hi"].date(), dt.time(23))
    n_hours = int((last - first).total_seconds() // 3600) + 1
    grid = spark.range(n_hours).select(
        F.timestamp_add("HOUR", F.col("id"), F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz")).alias("hour")
    )
    out = grid.join(counts, "hour", "left").select("hour", F.coalesce("count", F.lit(0)).cast("double").alias("count"))
    return out.withColumn("hod", F.hour("hour")).withColumn(
        "weekend", F.dayofweek("hour").isin(1, 7).cast("double")
    )


def _sum_coded(df: DataFrame) -> DataFrame:
    cols = [F.when(F.col("hod") == h, 1.0).when(F.col("hod") == 23, -1.0).otherwise(0.0).alias(f"hr_{h}")
            for h in range(23)]
    return df.select("*", *cols)


def _indicator_coded(df: DataFrame) -> DataFrame:
    return df.select("*", *[(F.col("hod") == h).cast("double").alias(f"hd_{h}") for h in range(1, 24)])


SUM_TERMS = [f"hr_{h}" for h in range(23)] + ["weekend"]
IND_TERMS = [f"hd_{h}" for h in range(1, 24)] + ["weekend"]


def _poisson(df: DataFrame, terms):
    data = VectorAssembler(inputCols=terms, outputCol="features").transform(df)
    glm = GeneralizedLinearRegression(family="poisson", link="log", labelCol="count", featuresCol="features",
                                      maxIter=100, tol=1e-10)
    return glm.fit(data), data


def poisson_regression(spark: SparkSession, base: str) -> DataFrame:
    model, _ = _poisson(_sum_coded(hourly_session_counts(spark, base)), SUM_TERMS)
    s = model.summary
    terms = SUM_TERMS + ["intercept"]
    coefs = list(model.coefficients) + [model.intercept]
    rows = [(t, float(c), float(se), float(z), float(p))
            for t, c, se, z, p in zip(terms, coefs, s.coefficientStandardErrors, s.tValues, s.pValues)]
    return _rows(spark, rows, "term STRING, coef DOUBLE, std_err DOUBLE, z DOUBLE, p_value DOUBLE")


def level_effects(spark: SparkSession, base: str) -> DataFrame:
    model, _ = _poisson(_sum_coded(hourly_session_counts(spark, base)), SUM_TERMS)
    coefs = list(model.coefficients)[:23]
    rows = [(h, float(c)) for h, c in enumerate(coefs)] + [(23, -float(sum(coefs)))]
    return _rows(spark, rows, "level INT, effect DOUBLE")


def prediction_agreement(spark: SparkSession, base: str) -> DataFrame:
    hours = _indicator_coded(_sum_coded(hourly_session_counts(spark, base)))
    m1, d1 = _poisson(hours, SUM_TERMS)
    a = m1.transform(d1).select("hour", F.col("prediction").alias("a"))
    m2, d2 = _poisson(hours, IND_TERMS)
    b = m2.transform(d2).select("hour", F.col("prediction").alias("b"))
    j = a.join(b, "hour")
    return j.agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("a") - F.col("b")) ** 2).alias("sum_sq_diff"),
        F.bool_and(F.abs(F.col("a") - F.col("b")) <= 1e-6 * F.greatest(F.lit(1.0), F.abs("b"))).alias("all_close"),
    )


HOURS_PER_TASK = 100_000


def demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """One-step forecast of hourly sessions from time-of-day features and the previous hour's count.

    Boosted trees tuned by mean absolute error over contiguous folds of the
    training hours (three blocks, no shuffling across time); the last 20% of hours are the test.
    """
    counts = solid(hourly_session_counts(spark, base))
    # the hour grid has no gaps, so the previous hour's count is an equi-join on the hour one hour earlier
    prev = counts.select(F.timestamp_add("HOUR", F.lit(1), F.col("hour")).alias("hour"), F.col("count").alias("prev_count"))
    hours = counts.join(prev, "hour")
    h = F.hour("hour") + F.minute("hour") / 60.0
    hours = hours.withColumn("hour_sin", F.sin(F.lit(TWO_PI) * h / 24)).withColumn("hour_cos", F.cos(F.lit(TWO_PI) * h / 24))
    # hours since a fixed origin, computed on zone-less timestamps so no session time zone applies
    since = F.timestamp_diff("HOUR", F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), F.col("hour")).cast("double")
    # trees are grown in thousands of small jobs, so the hours get as many tasks as their number needs
    hours = hours.withColumn("_t", since).repartition(1 + counts.count() // HOURS_PER_TASK).checkpoint()
    cut = exact_quantiles(hours.select("_t"), "_t", [0.8]).collect()[0]["quantile"]
    train = hours.filter(F.col("_t") <= cut)
    test = hours.filter(F.col("_t") > cut)
    lo_hi = train.agg(F.min("_t"), F.max("_t")).collect()[0]
    span = (lo_hi[1] - lo_hi[0]) or 1.0
    fold = F.least(F.greatest(F.floor((F.col("_t") - lo_hi[0]) / span * 3), F.lit(0)), F.lit(2)).cast("int")
    train = train.withColumn("fold", fold).checkpoint()
    feats = ["hour_sin", "hour_cos", "weekend", "prev_count"]
    asm = VectorAssembler(inputCols=feats, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="count", seed=SEED)
    grid = ParamGridBuilder().addGrid(gbt.maxDepth, [2, 4]).addGrid(gbt.maxIter, [15]).build()
    mae = RegressionEvaluator(labelCol="count", predictionCol="prediction", metricName="mae")
    cv = CrossValidator(estimator=Pipeline(stages=[asm, gbt]), estimatorParamMaps=grid, evaluator=mae,
                        foldCol="fold", numFolds=3, parallelism=4)
    model = cv.fit(train)
    pred = model.bestModel.transform(test)
    err = F.col("prediction") - F.col("count")
    den = F.abs("prediction") + F.abs("count")
    m = pred.agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("count") != 0, F.abs(err) / F.abs("count"))).alias("mape"),
        (100 * F.avg(F.when(den != 0, 2 * F.abs(err) / den))).alias("smape"),
    ).collect()[0]
    best = min(range(len(grid)), key=lambda i: model.avgMetrics[i])
    rows = [("n_test", float(m["n"])), ("mae", m["mae"]), ("rmse", m["rmse"]), ("mape", m["mape"]),
            ("smape", m["smape"]), ("cv_mae", float(model.avgMetrics[best])),
            ("best_max_depth", float(grid[best][gbt.maxDepth])), ("best_trees", float(grid[best][gbt.maxIter]))]
    return _rows(spark, rows, "metric STRING, value DOUBLE")


# ---- boosted trees over player records -------------------------------------------------------------

def boosted_tree_regression(spark: SparkSession, base: str, trees: int = 50, rate: float = 0.1,
                            depth: int = 3) -> DataFrame:
    """Gradient-boosted regression trees (squared loss) of salary; held-out rows by key hash."""
    d = design(read_table(spark, base, "player_stats"))
    data = VectorAssembler(inputCols=PREDICTORS, outputCol="features").transform(d)
    data = data.withColumn("split", F.when(F.col("u") < 0.3, "test").otherwise("train"))
    gbt = GBTRegressor(featuresCol="features", labelCol=Y, maxIter=trees, stepSize=rate, maxDepth=depth,
                       lossType="squared", seed=SEED)
    model = gbt.fit(data.filter(F.col("split") == "train"))
    return model.transform(data).select("player_id", "split", F.col(Y).alias("salary"), "prediction")


# ---- forest workflow over sessions --------------------------------------------------------------------

SESSION_FEATURES = ["duration_seconds", "n_viewed", "n_page_views", "view_seconds", "start_hour"]


def forest_classification_workflow(spark: SparkSession, base: str) -> DataFrame:
    """Predict session conversion from browsing behaviour: impute, scale, add row features,
    tune a random forest by F1 with three-fold cross-validation, report hold-out confusion, F1 and AUC."""
    cols = ["duration_seconds", "viewed_products", "page_views", "start_time", "conversion_status"]
    cur = current_sessions(read_table(spark, base, "web_sessions"), cols)
    data = cur.filter(F.col("conversion_status").isNotNull()).select(
        "session_id",
        F.col("duration_seconds").cast("double").alias("duration_seconds"),
        F.size(F.coalesce("viewed_products", F.array())).cast("double").alias("n_viewed"),
        F.size("page_views").cast("double").alias("n_page_views"),
        F.aggregate("page_views", F.lit(0.0), lambda a, p: a + F.coalesce(p["view_duration"], F.lit(0)).cast("double"))
        .alias("view_seconds"),
        F.hour("start_time").cast("double").alias("start_hour"),
        (F.col("conversion_status") == "converted").cast("double").alias("label"),
    ).withColumn("_test", hash_unit(F.col("session_id"), SEED) < 0.3)
    train = data.filter(~F.col("_test")).cache()
    test = data.filter(F.col("_test"))
    imputed = [f"{c}_i" for c in SESSION_FEATURES]
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", featureSubsetStrategy="sqrt", seed=SEED)
    pipe = Pipeline(stages=[
        Imputer(inputCols=SESSION_FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
        _RowFeatures(),
        rf,
    ])
    grid = ParamGridBuilder().addGrid(rf.numTrees, [20, 50]).addGrid(rf.maxDepth, [4, 6]).build()
    f1 = MulticlassClassificationEvaluator(labelCol="label", metricName="fMeasureByLabel", metricLabel=1.0)
    model = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=f1, numFolds=3, seed=SEED,
                           parallelism=4).fit(train)
    pred = model.bestModel.transform(test).withColumn("p1", vector_to_array("probability")[1])
    pred = pred.withColumn("truth", F.col("label").cast("int").cast("string")).withColumn(
        "pred", F.col("prediction").cast("int").cast("string"))
    rows = []
    for r in CL.confusion_matrix(pred, "truth", "pred", ["0", "1"]).collect():
        rows.append((f"confusion_{r['truth']}_{r['predicted']}", float(r["n"])))
    rows.append(("test_f1", f1.evaluate(pred)))
    rows.append(("test_auc", BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="p1", numBins=0)
                 .evaluate(pred)))
    rows.append(("cv_best_f1", float(max(model.avgMetrics))))
    train.unpersist()
    return _rows(spark, rows, "metric STRING, value DOUBLE")


class _RowFeatures(Transformer):
    """Appends the row sum and Euclidean norm of the scaled vector, then assembles ``features``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        arr = vector_to_array("scaled")
        df = df.withColumn("row_sum", F.aggregate(arr, F.lit(0.0), lambda a, x: a + x))
        df = df.withColumn("row_norm", F.sqrt(F.aggregate(arr, F.lit(0.0), lambda a, x: a + x * x)))
        return VectorAssembler(inputCols=["scaled", "row_sum", "row_norm"], outputCol="features").transform(df)


# ---- shopper segmentation ------------------------------------------------------------------------------

SEGMENT_FEATURES = ["total_spent", "purchase_count", "session_count", "avg_duration"]


def shopper_segmentation(spark: SparkSession, base: str, k: int = 4, ks=range(2, 9)) -> DataFrame:
    """Segment shoppers by spend and activity: impute, scale, elbow curve, k-means and three cluster indices."""
    shoppers = read_table(spark, base, "shoppers").select("user_id").dropDuplicates(["user_id"])
    spend = unique_purchases(read_table(spark, base, "purchases"), ["user_id", "total"]).filter(F.col("user_id").isNotNull()).groupBy(
        "user_id").agg(F.sum("total").alias("total_spent"), F.count(F.lit(1)).cast("double").alias("purchase_count"))
    sess = current_sessions(read_table(spark, base, "web_sessions"), ["user_id", "duration_seconds"]).filter(F.col("user_id").isNotNull()).groupBy(
        "user_id").agg(F.count(F.lit(1)).cast("double").alias("session_count"),
                       F.avg("duration_seconds").alias("avg_duration"))
    feats = shoppers.join(spend, "user_id", "left").join(sess, "user_id", "left").select(
        "user_id", F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
        F.coalesce("purchase_count", F.lit(0.0)).alias("purchase_count"),
        F.coalesce("session_count", F.lit(0.0)).alias("session_count"), "avg_duration",
    )
    filled, _ = FE.impute_mean_column(feats, "avg_duration")
    feats = feats.withColumn("avg_duration", filled)
    z = FE.standardize_columns(feats, SEGMENT_FEATURES)
    zc = [f"z_{c}" for c in SEGMENT_FEATURES]
    data = VectorAssembler(inputCols=zc, outputCol="features").transform(feats.select("user_id", *z)).cache()
    rows = []
    for kk in ks:
        rows.append(("elbow_wssse", kk, float(KMeans(k=kk, seed=SEED).fit(data).summary.trainingCost)))
    model = KMeans(k=k, seed=SEED, predictionCol="cluster").fit(data)
    assigned = model.transform(data)
    sil = CLU.sampled_silhouette(assigned, zc, "cluster", "user_id")
    _, db = CLU.davies_bouldin(assigned, zc, F.col("cluster"))
    _, ch = CLU.calinski_harabasz(assigned, zc, F.col("cluster"))
    rows += [("silhouette", k, sil), ("davies_bouldin", k, db), ("calinski_harabasz", k, ch)]
    for r in assigned.groupBy("cluster").count().collect():
        rows.append((f"size_of_cluster_{r['cluster']}", k, float(r["count"])))
    data.unpersist()
    return _rows(spark, rows, "metric STRING, k INT, value DOUBLE")
