"""Forecasts of what shoppers and products do in the next thirty days, learned from the thirty days before.

The question is asked twice: as of an earlier date, whose answer is known, to fit a model; and as of the
date that matters. Features of a date use only what was known by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstat.operators import linear as L
from shopstat.operators.commerce import current_sessions, transaction_lines, unique_purchases

HORIZON = dt.timedelta(days=30)
BUYER_FEATURES = ["purchases_before", "recent_purchases", "recent_sessions", "days_since", "spent"]


def error_summary(rows: DataFrame, predicted: Column, actual: Column) -> DataFrame:
    """Number of rows and MSE, RMSE, MAE, MAPE (without actual zeros) and SMAPE of predictions."""
    err, size = predicted - actual, F.abs(predicted) + F.abs(actual)
    return rows.agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"), F.avg(F.when(actual != 0, F.abs(err) / F.abs(actual))).alias("mape"),
        (100 * F.avg(F.when(size != 0, 2 * F.abs(err) / size))).alias("smape"),
    )


def buyers_as_of(purchases: DataFrame, sessions: DataFrame, day: dt.datetime) -> DataFrame:
    """Each shopper with a purchase before ``day``: features from before it, and whether they buy in the thirty days from it."""
    when, at = F.col("timestamp"), F.lit(day)
    bought = unique_purchases(purchases, ["user_id", "timestamp", "total"]).where("user_id IS NOT NULL AND timestamp IS NOT NULL")
    before, recent = when < at, (when < at) & (when >= F.lit(day - HORIZON))
    buyers = bought.groupBy("user_id").agg(
        F.count_if(before).alias("purchases_before"), F.count_if(recent).alias("recent_purchases"),
        F.datediff(at, F.max(F.when(before, when))).alias("days_since"),
        F.coalesce(F.sum(F.when(before, F.col("total").cast("decimal(20,2)"))), F.lit(0)).cast("double").alias("spent"),
        (F.count_if((when >= at) & (when < F.lit(day + HORIZON))) > 0).alias("bought_again"),
    ).where("purchases_before > 0")
    known = current_sessions(sessions.where(F.col("ingested_at") < at), ["user_id", "start_time"])
    visits = known.where((F.col("start_time") >= F.lit(day - HORIZON)) & (F.col("start_time") < at)).groupBy("user_id").agg(F.count("*").alias("recent_sessions"))
    return buyers.join(visits, "user_id", "left").na.fill(0, ["recent_sessions"])


def repeat_purchases(purchases: DataFrame, sessions: DataFrame, day: dt.datetime) -> DataFrame:
    """Past buyers with the chance that they buy again in the thirty days from ``day``, and whether they did.

    A logistic model is fitted to the same question thirty days earlier. Counts enter as logarithms. If nobody
    had bought by then, all chances are one half. Chances are rounded to six places, so that they don't
    depend on the order in which Spark adds numbers up.
    """
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in BUYER_FEATURES], outputCol="features")

    def rows(at: dt.datetime) -> DataFrame:
        found = buyers_as_of(purchases, sessions, at)
        logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"log_{c}") for c in BUYER_FEATURES]
        return assembler.transform(found.select("user_id", "purchases_before", "bought_again", F.col("bought_again").cast("double").alias("label"), *logs))

    past, now = rows(day - HORIZON).cache(), rows(day)
    if past.isEmpty():
        chance = F.lit(0.5)
    else:
        now = LogisticRegression(regParam=1e-3, maxIter=200, tol=1e-10).fit(past).transform(now)
        chance = F.round(vector_to_array("probability")[1], 6)
    past.unpersist()
    return now.select("user_id", "purchases_before", "bought_again", chance.alias("probability"))


def restocking(products: DataFrame, purchases: DataFrame, day: dt.datetime) -> DataFrame:
    """Units of each product sold in the thirty days before and from ``day``, the forecast of the latter, and what to reorder.

    The forecast is a least-squares fit of one month's sales on the two months before, learned up to ``day``,
    and never negative. ``reorder`` is the forecast in whole units less the stock; a backlog adds to it.
    """
    lines = transaction_lines(purchases, ["product_id", "quantity"], ["timestamp"]).where("product_id IS NOT NULL AND quantity IS NOT NULL")

    def month(number: int) -> Column:
        start = day + number * HORIZON
        inside = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + HORIZON))
        return F.coalesce(F.sum(F.when(inside, F.col("quantity"))), F.lit(0))

    sold = lines.groupBy("product_id").agg(month(0).alias("sold_after"), *[month(-i).alias(f"back_{i}") for i in (1, 2, 3)])
    months = ["sold_after", "back_1", "back_2", "back_3"]
    rows = products.select("product_id", "current_stock").join(sold, "product_id", "left").na.fill(0, months)
    found = L.moments(rows, {c: F.col(c) for c in months[1:]})
    forecast = F.lit(0.0)
    if found:
        fit = L.ols(L.total(found), ["back_2", "back_3"], "back_1")
        forecast = F.greatest(L.linear_prediction(["back_1", "back_2"], fit.coef, fit.intercept), F.lit(0.0))
    return rows.select(
        "product_id", "current_stock", F.col("back_1").alias("sold_before"), "sold_after", F.round(forecast, 6).alias("forecast")
    ).withColumn("reorder", F.greatest(F.ceil("forecast") - F.col("current_stock"), F.lit(0)))
