"""Jobs that choose a model: what explains an order's value, which classifier is right more often, how to validate."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat.operators import features as FE
from shopstat.operators import linear as L
from shopstat.operators.commerce import current_sessions, unique_purchases
from shopstat.operators.follow_up import exact_holdout
from shopstat.operators.neighbors import knn_vote, nearest_in_full
from shopstat.operators.relational import rows_at_positions
from shopstat.operators.terms import TermList
from shopstat.plans.market import market_days
from shopstat.plans.players import PREDICTORS, SEED, Y, design, median_split_label
from shopstat.sources.tables import read_table
from shopstat.workspace import solid


def order_value_rows(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each purchase's total and what is known about it and its session; rows with anything unknown are left out."""
    bought = unique_purchases(purchases, ["session_id", "total", "payment_method"], ["quantity"])
    units = F.aggregate("items", F.lit(0).cast("long"), lambda n, item: n + F.coalesce(item["quantity"], F.lit(0)))
    visits = current_sessions(sessions.select(
        "session_id", "ingested_at", "duration_seconds", "referrer", F.col("device_profile.type").alias("device"),
        F.col("device_profile.os").alias("os"), F.date_format("start_time", "E").alias("weekday"),
    ))
    joined = bought.select("session_id", "total", "payment_method", units.alias("units")).join(visits.drop("ingested_at"), "session_id")
    return joined.drop("session_id").na.drop()


def order_value_drivers(spark: SparkSession, base: str) -> DataFrame:
    """What explains a purchase's total, term by term as forward selection by Mallows' Cp adds them.

    ``chosen`` marks the steps up to the last before one that doesn't lower Cp. A categorical term enters
    whole. There are no rows if the purchases are too few for the model with all terms.
    """
    rows = solid(order_value_rows(read_table(spark, base, "purchases"), read_table(spark, base, "web_sessions")))
    terms = TermList.learn(rows, ["units", "duration_seconds"], ["payment_method", "referrer", "device", "os", "weekday"])
    found = L.moments(rows, {**terms.columns, "total": F.col("total")})
    steps = L.forward_terms(L.total(found), terms.groups, "total") if found else []
    out, chosen = [], True
    for step, (term, p, cp) in enumerate(steps):
        chosen = chosen and (step == 0 or cp < steps[step - 1][2])
        out.append((step, term, p, float(cp), chosen))
    return spark.createDataFrame(out, "step INT, term STRING, p INT, cp DOUBLE, chosen BOOLEAN")


def salary_class_comparison(spark: SparkSession, base: str, most_test: int = 1000) -> DataFrame:
    """How often nearest neighbours and a logistic model tell from the whole record whether a salary is above the median."""
    players = read_table(spark, base, "player_stats")
    rows = design(players).join(median_split_label(spark, base), "player_id")
    rows = solid(rows.select("player_id", F.col("high_salary").alias("high"), *FE.standardize_columns(rows, PREDICTORS)))
    z = [f"z_{c}" for c in PREDICTORS]
    split = exact_holdout(rows, "player_id", min(most_test, rows.count() // 5), SEED)
    parts = solid(rows.join(split, "player_id"))
    train, test = parts.where("split = 'train'"), parts.where("split = 'test'")
    near = nearest_in_full(train, test, z, 5, "player_id", "player_id", "high")
    picks = knn_vote(near, ["player_id"], "nn_high", range(1, 6)).select("player_id", F.concat(F.lit("knn"), "k").alias("model"), F.col("predicted").alias("picked"))
    if not test.isEmpty():
        assembler = VectorAssembler(inputCols=z, outputCol="features")
        model = LogisticRegression(labelCol="high", maxIter=500, tol=1e-12).fit(assembler.transform(train))
        logistic = model.transform(assembler.transform(test)).select("player_id", F.lit("logistic").alias("model"), F.col("prediction").cast("int").alias("picked"))
        picks = picks.unionByName(logistic)
    right = picks.join(test.select("player_id", "high"), "player_id").groupBy("model").agg(
        F.count("*").alias("n_test"), F.count_if(F.col("picked") == F.col("high")).alias("correct"), F.sum("picked").alias("picked"),
        F.count_if((F.col("picked") == 1) & (F.col("high") == 1)).alias("hits"),
    )
    models = spark.createDataFrame([(f"knn{k}",) for k in range(1, 6)] + [("logistic",)], "model STRING")
    counts = models.join(right, "model", "left").na.fill(0)
    return counts.select(
        "model", "n_test", "correct", F.col("picked").cast("long").alias("picked"), "hits",
        F.when(F.col("picked") > 0, F.col("hits") / F.col("picked")).otherwise(0.0).alias("precision"),
    )


ORDERED_VALIDATION_PLAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM market_days),
o AS (SELECT series_id, trade_date, direction, row_number() OVER (ORDER BY trade_date, series_id) - 1 AS pos, COUNT(*) OVER () AS n FROM d),
s AS (SELECT *, n - CAST(ceil(n / 5.0) AS BIGINT) AS m FROM o),
t AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY md5('42:' || series_id || ':' || strftime(trade_date, '%Y-%m-%d'))) - 1 AS r,
             ntile(5) OVER (ORDER BY pos) - 1 AS run FROM s WHERE pos < m)
SELECT s.series_id, s.trade_date, CASE WHEN s.pos < s.m THEN 'train' ELSE 'test' END AS split,
       CAST(t.run AS INTEGER) AS contiguous_fold, CAST(t.r % 5 AS INTEGER) AS stratified_fold
FROM s LEFT JOIN t ON s.series_id = t.series_id AND s.trade_date = t.trade_date"""


def validation_plan(rows: DataFrame, order: list[str], label: str, seeded: Column, parts: int = 5, folds: int = 5) -> DataFrame:
    """``rows`` with ``split`` ('test' for the last of so many ``parts``, rounded up) and, for training rows, two kinds of folds.

    ``contiguous_fold`` cuts them in ``order`` into runs whose lengths differ by at most one, longer ones
    first. ``stratified_fold`` deals out each class of ``label`` in the order of ``seeded``, so the folds'
    counts of a class differ by at most one. Positions come from range partitions, not from one task a class.
    """
    placed = rows_at_positions(rows, order)
    n = rows.count()
    n_train = n - -(-n // parts)
    short, longer = divmod(n_train, folds)
    edge, pos = longer * (short + 1), F.col("pos")
    run = F.when(pos < edge, F.floor(pos / (short + 1))).otherwise(longer + F.floor((pos - edge) / max(short, 1)))
    train = placed.where(pos < n_train).select("*", run.cast("int").alias("contiguous_fold")).drop("pos")
    dealt = rows_at_positions(train.withColumn("_seeded", seeded), [label, "_seeded"])
    first = dealt.groupBy(F.col(label).alias("_class")).agg(F.min("pos").alias("_first"))
    dealt = dealt.join(F.broadcast(first), F.col(label).eqNullSafe(F.col("_class")))
    fold = F.pmod(pos - F.col("_first"), F.lit(folds)).cast("int")
    none = F.lit(None).cast("int")
    return dealt.select(*rows.columns, F.lit("train").alias("split"), "contiguous_fold", fold.alias("stratified_fold")).unionByName(
        placed.where(pos >= n_train).select(*rows.columns, F.lit("test").alias("split"), none.alias("contiguous_fold"), none.alias("stratified_fold"))
    )


def ordered_validation_plan(spark: SparkSession, base: str) -> DataFrame:
    """The most recent fifth of the trading days held out, and contiguous and stratified folds of the others."""
    days = market_days(spark, base).select("series_id", "trade_date", "direction")
    text = F.concat(F.lit(f"{SEED}:"), "series_id", F.lit(":"), F.date_format("trade_date", "yyyy-MM-dd"))
    return validation_plan(days, ["trade_date", "series_id"], "direction", F.md5(text)).drop("direction")
