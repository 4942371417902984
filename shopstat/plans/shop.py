"""Shop jobs over a folder of tables: each reads what it needs, runs, writes where asked.

Every job is ``job(spark, base)`` where ``base`` is the folder holding the
tables. Jobs that publish a result write it under the session's shared work
folder (see ``shopstat.workspace``) and return the written result read back.
The SQL constants state the same results for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat import workspace
from shopstat.functions.columns import TWO_PI, flatten_structs, iso_text
from shopstat.operators import commerce as C
from shopstat.operators.relational import prefix_scan, unpivot_cells
from shopstat.sources.increments import load_new_files
from shopstat.sources.json_io import write_json_result
from shopstat.sources.tables import read_table, schema_of, table_path

KIOSK_USER = "user_000000000"


def _result_dir(spark: SparkSession, base: str, name: str) -> str:
    return workspace.job_dir(spark, "results", name, source=base)


# ---- shared SQL fragments (DuckDB) ------------------------------------------------------------

_P = "p AS (SELECT DISTINCT ON (transaction_id) * FROM purchases)"
_CUR = (
    "cur AS (SELECT * FROM web_sessions "
    "QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingested_at DESC) = 1)"
)
_LINES = (
    "l AS (SELECT transaction_id, user_id, \"timestamp\", unnest(range(len(items))) AS i, "
    "unnest(items) AS item FROM p)"
)
_IDX = """idx0 AS (
  SELECT user_id || '#' || strftime(start_time, '%Y%m%d%H%M') AS row_key, session_id, start_time, end_time,
         duration_seconds AS duration, device_profile.type AS device, device_profile.browser AS browser,
         referrer, ingested_at
  FROM web_sessions WHERE user_id IS NOT NULL),
idx AS (
  SELECT row_key, session_id, start_time, end_time, duration, device, browser, referrer FROM idx0
  QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY ingested_at DESC, session_id DESC) = 1)"""


# ---- purchases ---------------------------------------------------------------------------------

TRANSACTION_LINES_SQL = f"""
WITH {_P}, {_LINES}
SELECT transaction_id, user_id, "timestamp", CAST(i AS INTEGER) AS line_no, item.product_id AS product_id,
       item.quantity AS quantity, item.unit_price AS unit_price, item.subtotal AS subtotal
FROM l"""


def transaction_lines(spark: SparkSession, base: str) -> DataFrame:
    return C.transaction_lines(read_table(spark, base, "purchases"))


TOP_SELLING_PRODUCTS_SQL = f"""
WITH {_P}, {_LINES}
SELECT item.product_id AS product_id, CAST(SUM(item.quantity) AS BIGINT) AS total_sold
FROM l WHERE item.product_id IS NOT NULL AND item.quantity IS NOT NULL
GROUP BY 1 ORDER BY total_sold DESC, product_id LIMIT 5"""


def top_selling_products(spark: SparkSession, base: str) -> DataFrame:
    return C.top_selling_products(read_table(spark, base, "purchases"), k=5)


REVENUE_BY_CATEGORY_SQL = f"""
WITH {_P}, {_LINES},
c AS (SELECT DISTINCT product_id, category_id FROM products WHERE category_id IS NOT NULL)
SELECT c.category_id AS category_id,
       CAST(SUM(CAST(item.subtotal AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS total_revenue
FROM l JOIN c ON item.product_id = c.product_id
GROUP BY 1 ORDER BY total_revenue DESC, category_id"""


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    return C.revenue_by_category(read_table(spark, base, "purchases"), read_table(spark, base, "products"))


PURCHASE_FREQUENCY_SEGMENTS_SQL = f"""
WITH {_P}, u AS (SELECT user_id, COUNT(*) AS n FROM p WHERE user_id IS NOT NULL GROUP BY 1)
SELECT CASE WHEN n < 2 THEN '0' WHEN n < 5 THEN '2' WHEN n < 10 THEN '5' WHEN n < 100 THEN '10' ELSE '10+' END
         AS bucket,
       COUNT(*) AS num_users
FROM u GROUP BY 1"""


def purchase_frequency_segments(spark: SparkSession, base: str) -> DataFrame:
    return C.purchase_frequency_segments(read_table(spark, base, "purchases"))


_PAIR_LINES = f"{_P}, {_LINES}, pl AS (SELECT transaction_id, i, item.product_id AS pid FROM l WHERE item.product_id IS NOT NULL)"

ALSO_BOUGHT_PAIRS_SQL = f"""
WITH {_PAIR_LINES}
SELECT a.pid AS product_A, b.pid AS product_B, COUNT(*) AS pair_count
FROM pl a JOIN pl b ON a.transaction_id = b.transaction_id AND a.i <> b.i AND a.pid <> b.pid
GROUP BY 1, 2"""


def also_bought_pairs(spark: SparkSession, base: str) -> DataFrame:
    out = C.also_bought(read_table(spark, base, "purchases"))
    return write_json_result(out, _result_dir(spark, base, "also_bought_pairs"))


PRODUCT_AFFINITY_TOP_PAIRS_SQL = f"""
WITH {_PAIR_LINES}
SELECT a.pid AS product_A, b.pid AS product_B, COUNT(*) AS pair_count
FROM pl a JOIN pl b ON a.transaction_id = b.transaction_id AND a.pid < b.pid
GROUP BY 1, 2 ORDER BY pair_count DESC, product_A, product_B LIMIT 15"""


def product_affinity_top_pairs(spark: SparkSession, base: str) -> DataFrame:
    out = C.product_affinity(read_table(spark, base, "purchases"), k=15)
    return write_json_result(out, _result_dir(spark, base, "product_affinity_top_pairs"), single_file=True)


TOP_PAIRS_REPORT_SQL = f"""
WITH {_PAIR_LINES},
t AS (SELECT a.pid AS product_A, b.pid AS product_B, COUNT(*) AS pair_count
      FROM pl a JOIN pl b ON a.transaction_id = b.transaction_id AND a.pid < b.pid
      GROUP BY 1, 2 ORDER BY pair_count DESC, product_A, product_B LIMIT 10)
SELECT product_A || ' & ' || product_B AS pair, pair_count FROM t
ORDER BY pair_count DESC, product_A, product_B"""


def top_pairs_report(spark: SparkSession, base: str) -> DataFrame:
    pairs = C.unordered_pair_counts(read_table(spark, base, "purchases"))
    return C.top_pairs_report(pairs, k=10)


BROWSED_TOGETHER_PAIRS_SQL = f"""
WITH {_CUR},
v AS (SELECT DISTINCT session_id, pid FROM (SELECT session_id, unnest(viewed_products) AS pid FROM cur)
      WHERE pid IS NOT NULL)
SELECT a.pid AS product_A, b.pid AS product_B, COUNT(*) AS session_count
FROM v a JOIN v b ON a.session_id = b.session_id AND a.pid < b.pid
GROUP BY 1, 2 ORDER BY session_count DESC, product_A, product_B LIMIT 15"""


def browsed_together_pairs(spark: SparkSession, base: str) -> DataFrame:
    return C.browsed_together(read_table(spark, base, "web_sessions"), k=15)


COHORT_QUANTITY_MATRIX_SQL = f"""
WITH {_P}, {_LINES},
s AS (SELECT DISTINCT ON (user_id) user_id, registration_date FROM shoppers)
SELECT strftime(s.registration_date, '%Y-%m') AS registration_month, strftime(l."timestamp", '%Y-%m') AS txn_month,
       CAST(SUM(item.quantity) AS BIGINT) AS items_bought
FROM l JOIN s ON l.user_id = s.user_id
WHERE l."timestamp" IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2"""


def cohort_quantity_matrix(spark: SparkSession, base: str) -> DataFrame:
    out = C.cohort_matrix(read_table(spark, base, "shoppers"), read_table(spark, base, "purchases"))
    rows = write_json_result(out, _result_dir(spark, base, "cohort_quantity_matrix"))
    return rows.orderBy("registration_month", "txn_month")


MONTHLY_TRANSACTION_TREND_SQL = f"""
WITH {_P}
SELECT strftime("timestamp", '%Y-%m') AS month, COUNT(*) AS txn_count
FROM p WHERE "timestamp" IS NOT NULL GROUP BY 1 ORDER BY 1"""


def monthly_transaction_trend(spark: SparkSession, base: str) -> DataFrame:
    out = C.monthly_trend(read_table(spark, base, "purchases"))
    return write_json_result(out, _result_dir(spark, base, "monthly_transaction_trend"), single_file=True)


WEEKDAY_TRANSACTION_TREND_SQL = f"""
WITH {_P}
SELECT strftime("timestamp", '%a') AS weekday, COUNT(*) AS txn_count
FROM p WHERE "timestamp" IS NOT NULL GROUP BY 1, isodow("timestamp") ORDER BY isodow("timestamp")"""


def weekday_transaction_trend(spark: SparkSession, base: str) -> DataFrame:
    out = C.weekday_trend(read_table(spark, base, "purchases"))
    return write_json_result(out, _result_dir(spark, base, "weekday_transaction_trend"), single_file=True)


RUNNING_TOTAL_SQL = f"""
WITH {_P},
d AS (SELECT CAST("timestamp" AS DATE) AS day, CAST(SUM(CAST(total AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS revenue
      FROM p WHERE "timestamp" IS NOT NULL GROUP BY 1),
c AS (SELECT day, revenue, CAST(SUM(revenue) OVER (ORDER BY day) AS DECIMAL(20,2)) AS cum_revenue,
             SUM(revenue) OVER () AS tot FROM d),
s AS (SELECT day, revenue, cum_revenue,
             CASE WHEN tot = 0 THEN NULL ELSE CAST(cum_revenue AS DOUBLE) / CAST(tot AS DOUBLE) END AS cum_share
      FROM c)
SELECT day, revenue, cum_revenue, cum_share,
       COALESCE(day = (SELECT MIN(day) FROM s WHERE cum_share >= 0.5), false) AS reached_half
FROM s ORDER BY day"""


def running_total(spark: SparkSession, base: str) -> DataFrame:
    return C.running_revenue(read_table(spark, base, "purchases"))


# ---- sessions and the session index ------------------------------------------------------------

LATEST_SESSION_VERSIONS_SQL = f"WITH {_CUR} SELECT * FROM cur"


def latest_session_versions(spark: SparkSession, base: str) -> DataFrame:
    """Write the current-version session table (replacing the previous version) and return it."""
    cur = C.current_sessions(read_table(spark, base, "web_sessions"))
    table_dir = workspace.job_dir(spark, "tables", "current_sessions", source=base)
    path = workspace.write_version(cur, table_dir)
    return spark.read.schema(cur.schema).parquet(path)


SESSION_CART_LINES_SQL = f"""
WITH {_CUR},
e AS (SELECT session_id, user_id, unnest(map_entries(cart_contents)) AS e,
             unnest(range(len(map_entries(cart_contents)))) AS pos FROM cur)
SELECT session_id, user_id, e.key AS product_id, e.value.quantity AS quantity, e.value.price AS price
FROM e QUALIFY row_number() OVER (PARTITION BY session_id, e.key ORDER BY pos DESC) = 1"""


def session_cart_lines(spark: SparkSession, base: str) -> DataFrame:
    return C.session_cart_lines(read_table(spark, base, "web_sessions"))


FLAT_SESSION_EXPORT_SQL = f"""
WITH {_CUR}
SELECT session_id, user_id, start_time, end_time, duration_seconds,
       geo_data.city AS geo_data_city, geo_data.state AS geo_data_state, geo_data.country AS geo_data_country,
       geo_data.ip_address AS geo_data_ip_address, device_profile.type AS device_profile_type,
       device_profile.os AS device_profile_os, device_profile.browser AS device_profile_browser,
       viewed_products, page_views, cart_contents, conversion_status, referrer, ingested_at
FROM cur"""


def flat_session_export(spark: SparkSession, base: str) -> DataFrame:
    flat = flatten_structs(C.current_sessions(read_table(spark, base, "web_sessions")))
    return write_json_result(flat, _result_dir(spark, base, "flat_session_export"))


CYCLICAL_TIME_FEATURES_SQL = f"""
WITH {_CUR},
h AS (SELECT session_id, hour(start_time) + minute(start_time) / 60.0
             + (microsecond(start_time) / 1000000.0) / 3600.0 AS h FROM cur)
SELECT session_id, sin(2 * pi() * h / 24) AS hour_sin, cos(2 * pi() * h / 24) AS hour_cos FROM h"""


def cyclical_time_features(spark: SparkSession, base: str) -> DataFrame:
    cur = C.current_sessions(read_table(spark, base, "web_sessions").select("session_id", "start_time", "ingested_at"))
    ts = F.col("start_time")
    seconds = F.extract(F.lit("SECOND"), ts).cast("double")
    h = F.hour(ts) + F.minute(ts) / 60.0 + seconds / 3600.0
    return cur.select(
        "session_id",
        F.sin(F.lit(TWO_PI) * h / 24).alias("hour_sin"),
        F.cos(F.lit(TWO_PI) * h / 24).alias("hour_cos"),
    )


def session_index_table(spark: SparkSession, base: str) -> DataFrame:
    """The stored session index for the tables in ``base``, brought up to date with new session files.

    The rows are stored range-partitioned and sorted by row key, so a key
    prefix lookup reads only the row groups whose key range can match.
    """

    def rows(paths: list[str]) -> DataFrame:
        return C.session_index(spark.read.schema(schema_of("web_sessions")).parquet(*paths))

    table_dir = workspace.job_dir(spark, "tables", "session_index_segments", source=base)
    index = load_new_files(spark, table_path(base, "web_sessions"), table_dir, "row_key", rows)
    if index is None:
        return C.session_index(read_table(spark, base, "web_sessions"))
    return index


LOAD_SESSION_INDEX_SQL = f"WITH {_IDX} SELECT * FROM idx"


def load_session_index(spark: SparkSession, base: str) -> DataFrame:
    """Load the sessions landed since the last load into the index (creating it if absent); reloading is idempotent."""
    return session_index_table(spark, base)


USER_SESSION_HISTORY_SQL = f"""
WITH {_IDX}
SELECT * FROM idx WHERE starts_with(row_key, '{KIOSK_USER}#') ORDER BY row_key"""


def user_session_history(spark: SparkSession, base: str, user_id: str = KIOSK_USER) -> DataFrame:
    return prefix_scan(session_index_table(spark, base), "row_key", f"{user_id}#")


SESSIONS_PER_USER_SQL = f"""
WITH {_IDX}
SELECT split_part(row_key, '#', 1) AS user_id, COUNT(*) AS session_count FROM idx GROUP BY 1"""


def sessions_per_user(spark: SparkSession, base: str) -> DataFrame:
    return C.index_rows_per_user(read_table(spark, base, "web_sessions"))


def _iso_sql(c: str) -> str:
    frac = f"microsecond({c}) % 1000000"
    return (f"CASE WHEN {frac} = 0 THEN strftime({c}, '%Y-%m-%dT%H:%M:%S') ELSE strftime({c}, '%Y-%m-%dT%H:%M:%S') "
            f"|| '.' || rtrim(lpad(CAST({frac} AS VARCHAR), 6, '0'), '0') END")


SESSION_INDEX_CELLS_SQL = f"""
WITH {_IDX}, h AS (SELECT * FROM idx WHERE starts_with(row_key, '{KIOSK_USER}#')),
u AS (SELECT row_key, 'session_id' AS qualifier, session_id AS value FROM h
      UNION ALL SELECT row_key, 'start_time', {_iso_sql('start_time')} FROM h
      UNION ALL SELECT row_key, 'end_time', {_iso_sql('end_time')} FROM h
      UNION ALL SELECT row_key, 'duration', CAST(duration AS VARCHAR) FROM h
      UNION ALL SELECT row_key, 'device', device FROM h
      UNION ALL SELECT row_key, 'browser', browser FROM h
      UNION ALL SELECT row_key, 'referrer', referrer FROM h)
SELECT row_key, qualifier, value FROM u WHERE value IS NOT NULL"""


def session_index_cells(spark: SparkSession, base: str, user_id: str = KIOSK_USER) -> DataFrame:
    rows = user_session_history(spark, base, user_id)
    formats = {"start_time": iso_text(F.col("start_time")), "end_time": iso_text(F.col("end_time"))}
    cells = ["session_id", "start_time", "end_time", "duration", "device", "browser", "referrer"]
    return unpivot_cells(rows, "row_key", cells, formats)


CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH {_P}, {_IDX},
spu AS (SELECT split_part(row_key, '#', 1) AS user_id, COUNT(*) AS session_count FROM idx GROUP BY 1),
spent AS (SELECT user_id, CAST(SUM(CAST(total AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS total_spent
          FROM p WHERE user_id IS NOT NULL GROUP BY 1)
SELECT spent.user_id AS user_id, total_spent, session_count,
       CAST(total_spent AS DOUBLE) / session_count AS clv_per_session
FROM spent JOIN spu ON spent.user_id = spu.user_id"""


def _clv(spark: SparkSession, base: str) -> DataFrame:
    counts = C.index_rows_per_user(read_table(spark, base, "web_sessions"))
    return C.customer_lifetime_value(read_table(spark, base, "purchases"), counts)


def customer_lifetime_value(spark: SparkSession, base: str) -> DataFrame:
    return write_json_result(_clv(spark, base), _result_dir(spark, base, "customer_lifetime_value"))


TOP_CUSTOMERS_BY_CLV_SQL = CUSTOMER_LIFETIME_VALUE_SQL + "\nORDER BY clv_per_session DESC, user_id LIMIT 10"


def top_customers_by_clv(spark: SparkSession, base: str) -> DataFrame:
    return C.top_customers(_clv(spark, base), k=10)


def shopper_purchase_lookup(spark: SparkSession, base: str) -> DataFrame:
    return C.shopper_purchases(read_table(spark, base, "shoppers"), read_table(spark, base, "purchases"))


# ---- funnel ------------------------------------------------------------------------------------

_EVENTS = f"""{_CUR}, {_P},
c AS (SELECT * FROM carts QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY updated_at DESC) = 1),
v AS (SELECT user_id, session_id, pid AS product_id, 'view' AS event
      FROM (SELECT user_id, session_id, unnest(viewed_products) AS pid FROM cur) WHERE pid IS NOT NULL),
cr AS (SELECT user_id, session_id, item.product_id AS product_id, 'cart' AS event
       FROM (SELECT user_id, session_id, unnest(items) AS item FROM c)),
pu AS (SELECT user_id, session_id, item.product_id AS product_id, 'purchase' AS event
       FROM (SELECT user_id, session_id, unnest(items) AS item FROM p)),
ev AS (SELECT * FROM v UNION ALL SELECT * FROM cr UNION ALL SELECT * FROM pu)"""

FUNNEL_EVENT_LOG_SQL = f"WITH {_EVENTS} SELECT user_id, session_id, product_id, event FROM ev"


def funnel_event_log(spark: SparkSession, base: str) -> DataFrame:
    return C.funnel_events(
        read_table(spark, base, "web_sessions"), read_table(spark, base, "carts"), read_table(spark, base, "purchases")
    )


FUNNEL_STAGE_USERS_SQL = f"""
WITH {_EVENTS}
SELECT event, COUNT(DISTINCT user_id) AS users FROM ev GROUP BY event
ORDER BY CASE event WHEN 'view' THEN 1 WHEN 'cart' THEN 2 WHEN 'purchase' THEN 3 ELSE 4 END"""


def funnel_stage_users(spark: SparkSession, base: str) -> DataFrame:
    out = C.funnel_conversion(funnel_event_log(spark, base))
    return write_json_result(out, _result_dir(spark, base, "funnel_stage_users"), single_file=True)


def approx_funnel_stage_users(spark: SparkSession, base: str) -> DataFrame:
    """Funnel counts by HyperLogLog++ sketches (1% relative standard deviation) for very large logs."""
    return C.funnel_conversion(funnel_event_log(spark, base), approximate=True, rsd=0.01)


# ---- conversion ETL ----------------------------------------------------------------------------

def sessions_to_transactions(spark: SparkSession, base: str, discount_rate: float = 0.1) -> DataFrame:
    return C.sessions_to_transactions(read_table(spark, base, "web_sessions"), discount_rate)


# ---- catalogue ---------------------------------------------------------------------------------

CATEGORY_MARGIN_REVENUE_SQL = f"""
WITH {_P}, {_LINES},
pr AS (SELECT item.product_id AS product_id, SUM(CAST(item.subtotal AS DECIMAL(20,2))) AS revenue
       FROM l WHERE item.product_id IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT product_id, category_id, subcategory_id FROM products WHERE category_id IS NOT NULL),
s AS (SELECT sc.subcategory_id AS subcategory_id, CAST(sc.profit_margin AS DECIMAL(10,4)) AS margin
      FROM (SELECT unnest(subcategories) AS sc FROM categories))
SELECT c.category_id, CAST(SUM(pr.revenue) AS DECIMAL(20,2)) AS revenue,
       CAST(round(SUM(pr.revenue * s.margin), 2) AS DECIMAL(20,2)) AS margin_amount,
       COUNT(*) FILTER (WHERE s.margin IS NULL) AS products_without_margin
FROM pr JOIN c ON pr.product_id = c.product_id LEFT JOIN s ON c.subcategory_id = s.subcategory_id
GROUP BY 1 ORDER BY revenue DESC, c.category_id"""


def category_margin_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per category and the margin it carries by the subcategories' profit margins."""
    return C.category_margin_revenue(
        read_table(spark, base, "purchases"), read_table(spark, base, "products"), read_table(spark, base, "categories")
    )


PRODUCT_PRICE_CHANGES_SQL = """
WITH h AS (SELECT product_id, e.date AS date, e.price AS price
           FROM (SELECT product_id, unnest(price_history) AS e FROM products) WHERE e.date IS NOT NULL)
SELECT product_id, date, price,
       lag(price) OVER (PARTITION BY product_id ORDER BY date, price) AS previous_price,
       CASE WHEN lag(price) OVER (PARTITION BY product_id ORDER BY date, price) <> 0
            THEN price / lag(price) OVER (PARTITION BY product_id ORDER BY date, price) - 1 END AS change
FROM h"""


def product_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every dated catalogue price in date order with the previous price and the relative change."""
    return C.price_changes(read_table(spark, base, "products"))


PAGE_TYPE_TRANSITIONS_SQL = f"""
WITH {_CUR},
v AS (SELECT session_id, unnest(page_views) AS pv, unnest(range(len(page_views))) AS pos FROM cur),
o AS (SELECT session_id, pv.page_type AS to_page,
             lag(pv.page_type) OVER (PARTITION BY session_id ORDER BY pv.timestamp NULLS LAST, pos) AS from_page,
             row_number() OVER (PARTITION BY session_id ORDER BY pv.timestamp NULLS LAST, pos) AS rn
      FROM v)
SELECT from_page, to_page, count(*) AS transitions FROM o WHERE rn > 1 GROUP BY 1, 2"""


def page_type_transitions(spark: SparkSession, base: str) -> DataFrame:
    """How often each page type follows another within a session, pages in view-time order."""
    return C.page_type_transitions(read_table(spark, base, "web_sessions"))


FUNNEL_STAGE_USERS_BY_REFERRER_SQL = f"""
WITH {_EVENTS}
SELECT cur.referrer AS referrer, ev.event AS event, COUNT(DISTINCT ev.user_id) AS users
FROM ev LEFT JOIN cur ON ev.session_id = cur.session_id
GROUP BY 1, 2"""


def funnel_stage_users_by_referrer(spark: SparkSession, base: str) -> DataFrame:
    """Distinct shoppers reaching each funnel stage, per referrer of the session the event belongs to."""
    sessions = read_table(spark, base, "web_sessions")
    return C.funnel_by_referrer(funnel_event_log(spark, base), sessions)
