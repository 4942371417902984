"""Jobs on what the shop earned and will sell: attribution, reconciliation, purchase pages and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat import workspace
from shopstat.operators import classify as CL
from shopstat.operators.commerce import unique_purchases
from shopstat.operators.forecast import error_summary, repeat_purchases, restocking
from shopstat.operators.history import attributed_revenue, purchase_pages
from shopstat.operators.reconcile import failed_checks
from shopstat.sources.json_io import write_json_result
from shopstat.sources.tables import read_table
from shopstat.workspace import solid

FORECAST_DAY = dt.datetime(2025, 12, 1)


def _publish(result: DataFrame, base: str, name: str) -> None:
    write_json_result(result, workspace.job_dir(result.sparkSession, "results", name, source=base), single_file=True)


REVENUE_ATTRIBUTION_SQL = """
WITH p AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
cur AS (SELECT * FROM web_sessions QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) = 1),
touch AS (SELECT user_id, start_time, max(session_id) AS session_id, arg_max(referrer, session_id) AS referrer
          FROM cur WHERE referrer <> 'direct' AND user_id IS NOT NULL GROUP BY 1, 2),
own AS (SELECT p.transaction_id, p.total, c.session_id, c.user_id, c.start_time, CASE WHEN c.referrer <> 'direct' THEN c.referrer END AS referrer
        FROM p LEFT JOIN cur c ON p.session_id = c.session_id)
SELECT o.transaction_id, CAST(o.total AS DECIMAL(20,2)) AS total,
       CASE WHEN o.referrer IS NOT NULL THEN o.session_id ELSE t.session_id END AS touch_session_id,
       coalesce(o.referrer, t.referrer, 'direct') AS source
FROM own o ASOF LEFT JOIN touch t ON o.user_id = t.user_id AND o.start_time > t.start_time"""


def revenue_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each purchase credited to the traffic source that brought the shopper; purchases and revenue by source are published."""
    found = solid(attributed_revenue(read_table(spark, base, "purchases"), read_table(spark, base, "web_sessions")))
    by_source = found.groupBy("source").agg(F.count("*").alias("purchases"), F.sum("total").cast("decimal(20,2)").alias("revenue"))
    _publish(by_source.orderBy(F.desc("revenue"), "source"), base, "revenue_by_source")
    return found


PURCHASE_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT ON (transaction_id) * FROM purchases),
c AS (SELECT * FROM carts QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY updated_at DESC) = 1),
l AS (SELECT transaction_id, unnest(items) AS i FROM p),
pl AS (SELECT transaction_id, i.product_id AS product_id, sum(i.quantity) AS q, bool_or(i.quantity IS NULL OR i.product_id IS NULL) AS bad FROM l GROUP BY 1, 2),
cl AS (SELECT transaction_id, i.product_id AS product_id, sum(i.quantity) AS q, bool_or(i.quantity IS NULL OR i.product_id IS NULL) AS bad
       FROM (SELECT transaction_id, unnest(c.items) AS i FROM p JOIN c ON p.session_id = c.session_id) GROUP BY 1, 2),
m AS (SELECT DISTINCT coalesce(pl.transaction_id, cl.transaction_id) AS transaction_id
      FROM pl FULL JOIN cl ON pl.transaction_id = cl.transaction_id AND pl.product_id = cl.product_id
      WHERE pl.q IS DISTINCT FROM cl.q OR pl.bad OR cl.bad OR pl.transaction_id IS NULL OR cl.transaction_id IS NULL),
s AS (SELECT transaction_id, bool_or(coalesce(CAST(i.subtotal AS DECIMAL(20,2)) <> round(CAST(i.quantity AS DECIMAL(12,0)) * CAST(i.unit_price AS DECIMAL(20,8)), 2), true)) AS line,
             CASE WHEN count(*) = count(i.subtotal) THEN sum(CAST(i.subtotal AS DECIMAL(28,8))) END AS lines FROM l GROUP BY 1),
a AS (SELECT p.transaction_id, CAST(subtotal AS DECIMAL(28,8)) AS sub, CAST(discount AS DECIMAL(28,8)) AS dis, CAST(total AS DECIMAL(20,2)) AS total,
             coalesce(s.line, false) AS line, CASE WHEN s.transaction_id IS NULL THEN 0 ELSE s.lines END AS lines
      FROM p LEFT JOIN s ON p.transaction_id = s.transaction_id)
SELECT transaction_id, 'line' AS "check", total FROM a WHERE line
UNION ALL SELECT transaction_id, 'subtotal', total FROM a WHERE coalesce(round(sub, 2) <> round(lines, 2), true)
UNION ALL SELECT transaction_id, 'discount', total FROM a WHERE coalesce(round(dis, 2) < 0 OR round(dis, 2) > round(sub * 0.2, 2), true)
UNION ALL SELECT transaction_id, 'total', total FROM a WHERE coalesce(total <> round(sub - dis, 2), true)
UNION ALL SELECT a.transaction_id, 'cart', total FROM a JOIN m ON a.transaction_id = m.transaction_id"""


def purchase_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Checks that purchases fail; the purchases themselves are written in full to a table of their own."""
    purchases = read_table(spark, base, "purchases")
    failed = solid(failed_checks(purchases, read_table(spark, base, "carts")))
    whole = unique_purchases(purchases).join(failed.select("transaction_id").distinct(), "transaction_id", "left_semi")
    workspace.write_version(whole, workspace.job_dir(spark, "tables", "purchases_to_review", source=base))
    return failed


SHOPPER_PURCHASE_PAGES_SQL = """
WITH p AS (SELECT DISTINCT ON (transaction_id) * FROM purchases WHERE user_id IS NOT NULL),
u AS (SELECT DISTINCT user_id FROM shoppers),
n AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" NULLS LAST, transaction_id) - 1 AS place,
             count(*) OVER (PARTITION BY user_id) AS total_count FROM p),
g AS (SELECT user_id, CAST(place // 100 + 1 AS INTEGER) AS page, CAST(ceil(any_value(total_count) / 100) AS INTEGER) AS pages,
             list({'transaction_id': transaction_id, 'timestamp': "timestamp", 'total': total, 'status': status} ORDER BY place) AS purchases
      FROM n GROUP BY 1, 2)
SELECT u.user_id, coalesce(page, 1) AS page, coalesce(pages, 1) AS pages, coalesce(purchases, []) AS purchases
FROM u LEFT JOIN g ON u.user_id = g.user_id"""


def shopper_purchase_pages(spark: SparkSession, base: str) -> DataFrame:
    """Each shopper's purchase history in pages of at most a hundred."""
    return purchase_pages(read_table(spark, base, "shoppers"), read_table(spark, base, "purchases"))


def restock_forecast(spark: SparkSession, base: str, day: dt.datetime = FORECAST_DAY) -> DataFrame:
    """Expected sales of each product in the thirty days from ``day`` and what to reorder; the forecast's errors are published."""
    found = solid(restocking(read_table(spark, base, "products"), read_table(spark, base, "purchases"), day))
    _publish(error_summary(found, F.col("forecast"), F.col("sold_after")), base, "restock_forecast_errors")
    return found


def repeat_purchase_forecast(spark: SparkSession, base: str, day: dt.datetime = FORECAST_DAY) -> DataFrame:
    """The chance that each past buyer buys again in the thirty days from ``day``.

    Published beside it: the confusion matrix at one half, F1 and the like, and the area under the ROC curve.
    """
    found = solid(repeat_purchases(read_table(spark, base, "purchases"), read_table(spark, base, "web_sessions"), day))
    label = F.when(F.col("bought_again"), "yes").otherwise("no")
    judged = found.select(label.alias("truth"), F.when(F.col("probability") > 0.5, "yes").otherwise("no").alias("predicted"), F.col("bought_again").cast("int").alias("label"), "probability")
    _publish(CL.confusion_matrix(judged, "truth", "predicted", ["no", "yes"]), base, "repeat_purchase_confusion")
    scores = CL.classification_metrics(judged, "truth", "predicted", "yes").crossJoin(CL.roc_auc(judged, "label", "probability"))
    _publish(scores, base, "repeat_purchase_scores")
    return found
