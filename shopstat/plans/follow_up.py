"""Jobs whose results the shop's staff act on, each beside the SQL that states its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstat import workspace
from shopstat.operators import follow_up as FU
from shopstat.sources.tables import read_table

ABANDONED_CARTS_SQL = """
WITH s AS (SELECT session_id FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS n FROM web_sessions)
  WHERE n = 1 AND conversion_status = 'abandoned'),
c AS (SELECT session_id, user_id, updated_at, items FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY updated_at DESC) AS n FROM carts) WHERE n = 1),
l AS (SELECT session_id, user_id, updated_at, unnest(items) AS line FROM c JOIN s USING (session_id)),
k AS (SELECT row_number() OVER () AS line_no, session_id, user_id, updated_at, line.product_id AS product_id,
             line.quantity AS quantity FROM l),
e AS (SELECT product_id, unnest(price_history) AS e, generate_subscripts(price_history, 1) AS place FROM products),
d AS (SELECT line_no, max_by(e.price, CAST(e.date AS VARCHAR) || lpad(CAST(place AS VARCHAR), 9, '0')) AS price
      FROM k JOIN e USING (product_id)
      WHERE e.date <= CAST(updated_at AS DATE) AND e.price IS NOT NULL GROUP BY line_no),
v AS (SELECT k.*, quantity * CAST(coalesce(d.price, p.base_price) AS DECIMAL(18,2)) AS value
      FROM k LEFT JOIN d USING (line_no) LEFT JOIN products p ON k.product_id = p.product_id)
SELECT session_id, user_id, updated_at, count(*) AS item_lines,
       CAST(coalesce(sum(value), 0) AS DECIMAL(20,2)) AS cart_value, count(*) - count(value) AS unpriced_lines
FROM v GROUP BY session_id, user_id, updated_at"""


def abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    """Abandoned carts that still hold items, with their value, for follow-up."""
    return FU.abandoned_carts(*(read_table(spark, base, t) for t in ("carts", "web_sessions", "products")))


DANGLING_REFERENCES_SQL = """
WITH s AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) AS n FROM web_sessions) WHERE n = 1),
c AS (SELECT DISTINCT session_id, updated_at, items FROM carts),
p AS (SELECT DISTINCT transaction_id, session_id, user_id, items FROM purchases),
used AS (
  SELECT 'products.category_id' AS reference, 'category' AS target, category_id AS id FROM products
  UNION ALL SELECT 'products.subcategory_id', 'subcategory', subcategory_id FROM products
  UNION ALL SELECT 'web_sessions.user_id', 'shopper', user_id FROM s
  UNION ALL SELECT 'purchases.user_id', 'shopper', user_id FROM p
  UNION ALL SELECT 'carts.session_id', 'session', session_id FROM c
  UNION ALL SELECT 'purchases.session_id', 'session', session_id FROM p
  UNION ALL SELECT 'web_sessions.viewed_products', 'product', unnest(viewed_products) FROM s
  UNION ALL SELECT 'carts.items', 'product', i.product_id FROM (SELECT unnest(items) AS i FROM c)
  UNION ALL SELECT 'purchases.items', 'product', i.product_id FROM (SELECT unnest(items) AS i FROM p)),
known AS (
  SELECT 'category' AS target, category_id AS id FROM categories
  UNION SELECT 'subcategory', i.subcategory_id FROM (SELECT unnest(subcategories) AS i FROM categories)
  UNION SELECT 'shopper', user_id FROM shoppers UNION SELECT 'session', session_id FROM s
  UNION SELECT 'product', product_id FROM products)
SELECT reference, count(used.id) AS checked, count(used.id) - count(known.id) AS dangling,
       count(DISTINCT CASE WHEN known.id IS NULL THEN used.id END) AS dangling_ids
FROM used LEFT JOIN known ON used.target = known.target AND used.id = known.id GROUP BY reference"""


def dangling_references(spark: SparkSession, base: str) -> DataFrame:
    """How many ids point to nothing, per reference; the ids and their rows go to the table ``dangling_ids``."""
    tables = ("shoppers", "categories", "products", "web_sessions", "carts", "purchases")
    summary, rows = FU.dangling_references(*(read_table(spark, base, t) for t in tables))
    workspace.write_version(rows, workspace.job_dir(spark, "tables", "dangling_ids", source=base))
    return summary


SHOPPER_RECOMMENDATIONS_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, user_id, items FROM purchases),
l AS (SELECT transaction_id, user_id, line.product_id AS product_id, place FROM (
    SELECT transaction_id, user_id, unnest(items) AS line, generate_subscripts(items, 1) AS place FROM t)),
pairs AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n FROM l a JOIN l b
          ON a.transaction_id = b.transaction_id AND a.product_id <> b.product_id GROUP BY ALL),
partners AS (SELECT a, b, n FROM pairs QUALIFY row_number() OVER (PARTITION BY a ORDER BY n DESC, b) <= 10),
owned AS (SELECT DISTINCT user_id, product_id FROM l WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
scores AS (SELECT user_id, b AS product_id, sum(n) AS score FROM owned JOIN partners ON product_id = a GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank, product_id,
       CAST(score AS BIGINT) AS score
FROM scores ANTI JOIN owned USING (user_id, product_id) QUALIFY rank <= 10"""


def shopper_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Ten products for each shopper that are often bought together with what they own."""
    return FU.shopper_recommendations(read_table(spark, base, "purchases"))


EXACT_HOLDOUT_SPLIT_SQL = """
SELECT transaction_id, CASE WHEN row_number() OVER (ORDER BY md5('42:' || transaction_id), transaction_id) <= 1000
                            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT transaction_id FROM purchases)"""


def exact_holdout_split(spark: SparkSession, base: str, n_test: int = 1000, seed: int = 42) -> DataFrame:
    """A seeded split of the purchases with exactly ``n_test`` test rows."""
    return FU.exact_holdout(read_table(spark, base, "purchases"), "transaction_id", n_test, seed)
