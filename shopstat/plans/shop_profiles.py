"""Profiles and encodings over the shop tables, and the reward summary of the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat.operators import features as FE
from shopstat.operators import profile as PR
from shopstat.operators.commerce import current_sessions, unique_purchases
from shopstat.sources.tables import read_table

_P = "p AS (SELECT DISTINCT ON (transaction_id) * FROM purchases)"

BOX_SUMMARY_SQL = f"""
WITH {_P},
q AS (SELECT payment_method, count(total) AS n, quantile_cont(total, 0.25) AS q1, quantile_cont(total, 0.5) AS median,
             quantile_cont(total, 0.75) AS q3 FROM p WHERE total IS NOT NULL GROUP BY 1)
SELECT q.payment_method, n, q1, median, q3, q3 - q1 AS iqr,
       min(CASE WHEN total >= q1 - 1.5 * (q3 - q1) THEN total END) AS lower_whisker,
       max(CASE WHEN total <= q3 + 1.5 * (q3 - q1) THEN total END) AS upper_whisker,
       count(CASE WHEN total < q1 - 1.5 * (q3 - q1) OR total > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM q JOIN p ON p.payment_method IS NOT DISTINCT FROM q.payment_method AND p.total IS NOT NULL
GROUP BY q.payment_method, n, q1, median, q3"""


def box_summary(spark: SparkSession, base: str) -> DataFrame:
    return PR.box_summary(unique_purchases(read_table(spark, base, "purchases"), ["payment_method", "total"]), "total",
                          "payment_method")


PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_purchase_total_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna percentiles of purchase totals: rank error at most n / accuracy."""
    p = unique_purchases(read_table(spark, base, "purchases"), ["total"]).filter(F.col("total").isNotNull())
    q = p.agg(F.percentile_approx("total", PROBABILITIES, accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "total")).select(
        F.element_at(F.array(*[F.lit(x) for x in PROBABILITIES]), F.col("i") + 1).alias("probability"), "total"
    )


DUMMY_ENCODE_SQL = f"""
WITH {_P}
SELECT transaction_id,
       CASE WHEN payment_method IS NULL THEN NULL WHEN payment_method = 'credit_card' THEN 1 ELSE 0 END
         AS payment_credit_card,
       CASE WHEN payment_method IS NULL THEN NULL WHEN payment_method = 'paypal' THEN 1 ELSE 0 END AS payment_paypal
FROM p"""


def dummy_encode(spark: SparkSession, base: str) -> DataFrame:
    p = unique_purchases(read_table(spark, base, "purchases"), ["payment_method"])
    levels = FE.learn_levels(p, "payment_method")
    return p.select("transaction_id", *FE.dummy_columns("payment_method", levels, "payment", "int", null_to_null=True))


SUM_CONTRAST_ENCODE_SQL = f"""
WITH {_P}
SELECT transaction_id,
       CASE WHEN status IS NULL THEN NULL WHEN status = 'completed' THEN 1 WHEN status = 'shipped' THEN -1 ELSE 0 END
         AS status_completed,
       CASE WHEN status IS NULL THEN NULL WHEN status = 'refunded' THEN 1 WHEN status = 'shipped' THEN -1 ELSE 0 END
         AS status_refunded
FROM p"""


def sum_contrast_encode(spark: SparkSession, base: str) -> DataFrame:
    p = unique_purchases(read_table(spark, base, "purchases"), ["status"])
    levels = FE.learn_levels(p, "status")
    return p.select("transaction_id", *FE.sum_contrast_columns("status", levels, "status", "int"))


VALUE_COUNTS_SQL = """
WITH cur AS (SELECT * FROM web_sessions
             QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) = 1)
SELECT referrer AS value, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM cur WHERE referrer IS NOT NULL GROUP BY 1 ORDER BY n DESC, value"""


def value_counts(spark: SparkSession, base: str) -> DataFrame:
    return PR.value_counts(current_sessions(read_table(spark, base, "web_sessions"), ["referrer"]), "referrer")


DESCRIBE_CATEGORICAL_COLUMNS_SQL = """
WITH v AS (
  SELECT 'conversion_status' AS column_name, conversion_status AS value FROM web_sessions
  UNION ALL SELECT 'referrer', referrer FROM web_sessions
  UNION ALL SELECT 'browser', device_profile.browser FROM web_sessions),
f AS (SELECT column_name, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
c AS (SELECT * FROM (VALUES ('conversion_status'), ('referrer'), ('browser')) t(column_name)),
s AS (SELECT column_name, sum(n) AS count, count(*) AS "unique", arg_min(value, (-n, value)) AS top,
             max(n) AS freq FROM f GROUP BY 1)
SELECT c.column_name, CAST(coalesce(s.count, 0) AS BIGINT) AS count, CAST(coalesce(s."unique", 0) AS BIGINT) AS "unique",
       s.top, s.freq
FROM c LEFT JOIN s USING (column_name)"""


def describe_categorical_columns(spark: SparkSession, base: str) -> DataFrame:
    s = read_table(spark, base, "web_sessions")
    cols = {"conversion_status": F.col("conversion_status"), "referrer": F.col("referrer"),
            "browser": F.col("device_profile.browser")}
    return PR.describe_categorical(s, cols)


EPISODE_RETURNS_SQL = """
WITH r AS (SELECT user_id, sum(coalesce(value, 0)) AS ret FROM events WHERE user_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS episodes, sum(ret) AS total_return, sum(ret) / count(*) AS mean_return,
       avg(CASE WHEN ret > 150 THEN 1.0 ELSE 0.0 END) AS share_above FROM r"""


def episode_returns(spark: SparkSession, base: str, threshold: float = 150.0) -> DataFrame:
    """Return per episode (reward summed per user) and their total, mean and share above ``threshold``."""
    ev = read_table(spark, base, "events").filter(F.col("user_id").isNotNull())
    per = ev.groupBy("user_id").agg(F.sum(F.coalesce(F.col("value"), F.lit(0.0))).alias("ret"))
    return per.agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("ret").alias("total_return"),
        (F.sum("ret") / F.count(F.lit(1))).alias("mean_return"),
        F.avg((F.col("ret") > threshold).cast("double")).alias("share_above"),
    )
