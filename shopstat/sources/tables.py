"""Declared schemas of the shop and statistics tables, and their readers.

Reading with a declared schema skips inference, pins zone-less timestamps to
TIMESTAMP_NTZ and keeps the cart map a map (inference would turn every map key
into a struct field). Parquet still prunes columns and pushes filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "shoppers": (
        "user_id STRING, geo_data STRUCT<city: STRING, state: STRING, country: STRING>, "
        "registration_date TIMESTAMP_NTZ, last_active TIMESTAMP_NTZ"
    ),
    "categories": (
        "category_id STRING, name STRING, "
        "subcategories ARRAY<STRUCT<subcategory_id: STRING, name: STRING, profit_margin: DOUBLE>>"
    ),
    "products": (
        "product_id STRING, name STRING, category_id STRING, subcategory_id STRING, "
        "base_price DOUBLE, current_stock BIGINT, is_active BOOLEAN, "
        "price_history ARRAY<STRUCT<price: DOUBLE, date: DATE>>, creation_date TIMESTAMP_NTZ"
    ),
    "web_sessions": (
        "session_id STRING, user_id STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
        "duration_seconds BIGINT, "
        "geo_data STRUCT<city: STRING, state: STRING, country: STRING, ip_address: STRING>, "
        "device_profile STRUCT<type: STRING, os: STRING, browser: STRING>, "
        "viewed_products ARRAY<STRING>, "
        "page_views ARRAY<STRUCT<timestamp: TIMESTAMP_NTZ, page_type: STRING, product_id: STRING, "
        "category_id: STRING, view_duration: BIGINT>>, "
        "cart_contents MAP<STRING, STRUCT<quantity: BIGINT, price: DOUBLE>>, "
        "conversion_status STRING, referrer STRING, ingested_at TIMESTAMP_NTZ"
    ),
    "purchases": (
        "transaction_id STRING, session_id STRING, user_id STRING, timestamp TIMESTAMP_NTZ, "
        "items ARRAY<STRUCT<product_id: STRING, quantity: BIGINT, unit_price: DOUBLE, subtotal: DOUBLE>>, "
        "subtotal DOUBLE, discount DOUBLE, total DOUBLE, payment_method STRING, status STRING"
    ),
    "carts": (
        "session_id STRING, user_id STRING, updated_at TIMESTAMP_NTZ, "
        "items ARRAY<STRUCT<product_id: STRING, quantity: BIGINT>>"
    ),
    "purchase_feed": "line_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, payload STRING",
    "market_days": (
        "series_id STRING, trade_date DATE, year INT, lag1 DOUBLE, lag2 DOUBLE, lag3 DOUBLE, "
        "lag4 DOUBLE, lag5 DOUBLE, volume DOUBLE, today DOUBLE, direction STRING"
    ),
    "player_stats": (
        "player_id BIGINT, name STRING, at_bat BIGINT, hits BIGINT, home_runs BIGINT, runs BIGINT, "
        "rbi BIGINT, walks BIGINT, years BIGINT, c_at_bat BIGINT, c_hits BIGINT, c_home_runs BIGINT, "
        "c_runs BIGINT, c_rbi BIGINT, c_walks BIGINT, league STRING, division STRING, "
        "put_outs BIGINT, assists BIGINT, errors BIGINT, salary DOUBLE, new_league STRING"
    ),
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}


def schema_of(name: str) -> T.StructType:
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


def top_level_columns(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a declared schema, without needing a running session."""
    out, depth, start = [], 0, 0
    ddl = SCHEMAS[name]
    for i, ch in enumerate(ddl + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            col, typ = ddl[start:i].strip().split(" ", 1)
            out.append((col, typ.strip().lower()))
            start = i + 1
    return out
