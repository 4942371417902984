"""Synthetic shop tables at any size from a seed, as one distributed job per table.

Every field is a function of (seed, field name, row id) through ``xxhash64``,
so rows are generated independently in parallel from ``spark.range`` and the
same seed always gives the same tables. Foreign keys are drawn from the id
ranges of the referenced tables, so every reference is valid by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat.sources.tables import read_table

# Value lists the generator draws from, in the order the shop's exports use them.
DEVICES = ["mobile", "desktop", "tablet"]
SYSTEMS = ["Windows", "macOS", "Linux", "iOS", "Android"]
BROWSERS = ["Chrome", "Firefox", "Safari", "Edge"]
PAGE_TYPES = ["home", "category_listing", "product_detail", "cart"]
REFERRERS = ["search_engine", "ad_campaign", "email", "direct"]


def _u(seed: int, field: str, *ids: Column) -> Column:
    """Uniform number in [0, 1) from (seed, field, ids)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), *ids)
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def _pick(values: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def _int(u: Column, lo: int, hi: int) -> Column:
    """Integer in [lo, hi]."""
    return (F.lit(lo) + F.floor(u * (hi - lo + 1))).cast("bigint")


def generate_tables(spark: SparkSession, n_shoppers: int, n_products: int, n_sessions: int, seed: int,
                    as_of: dt.datetime, n_categories: int = 12) -> dict[str, DataFrame]:
    at = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    cats = spark.range(n_categories).select(
        F.format_string("cat_%03d", "id").alias("category_id"),
        F.format_string("Category %d", "id").alias("name"),
        F.transform(F.sequence(F.lit(0), F.lit(2)), lambda s: F.struct(
            F.format_string("sub_%03d_%02d", F.col("id"), s).alias("subcategory_id"),
            F.format_string("Subcategory %d.%d", F.col("id"), s).alias("name"),
            F.round(F.lit(0.10) + _u(seed, "margin", F.col("id"), s) * 0.40, 2).alias("profit_margin"),
        )).alias("subcategories"),
    )
    shoppers = spark.range(n_shoppers).select(
        F.format_string("user_%09d", "id").alias("user_id"),
        F.struct(
            F.format_string("City %d", _int(_u(seed, "city", F.col("id")), 0, 199)).alias("city"),
            F.format_string("State %d", _int(_u(seed, "state", F.col("id")), 0, 49)).alias("state"),
            F.lit("US").alias("country"),
        ).alias("geo_data"),
        F.timestamp_add("SECOND", -_int(_u(seed, "reg", F.col("id")), 90 * 86400, 180 * 86400), at).alias(
            "registration_date"),
        F.timestamp_add("SECOND", -_int(_u(seed, "active", F.col("id")), 0, 90 * 86400), at).alias("last_active"),
    )
    cat_of = _int(_u(seed, "cat", F.col("id")), 0, n_categories - 1)
    base_price = F.round(F.lit(10.0) + _u(seed, "price", F.col("id")) * 490.0, 2)
    products = spark.range(n_products).select(
        F.format_string("prod_%09d", "id").alias("product_id"),
        F.format_string("Product %d", "id").alias("name"),
        F.format_string("cat_%03d", cat_of).alias("category_id"),
        F.format_string("sub_%03d_%02d", cat_of, _int(_u(seed, "sub", F.col("id")), 0, 2)).alias("subcategory_id"),
        base_price.alias("base_price"),
        _int(_u(seed, "stock", F.col("id")), 0, 100).alias("current_stock"),
        (_u(seed, "active", F.col("id")) < 0.9).alias("is_active"),
        F.array(
            F.struct(F.round(base_price * (0.9 + _u(seed, "hist", F.col("id")) * 0.3), 2).alias("price"),
                     F.date_sub(F.to_date(at), _int(_u(seed, "hd", F.col("id")), 30, 365).cast("int")).alias("date")),
            F.struct(base_price.alias("price"), F.to_date(at).alias("date")),
        ).alias("price_history"),
        F.timestamp_add("DAY", -_int(_u(seed, "created", F.col("id")), 0, 700), at).alias("creation_date"),
    )
    sid = F.col("id")
    start = F.timestamp_add("SECOND", -_int(_u(seed, "start", sid), 0, 180 * 86400), at)
    duration = _int(_u(seed, "dur", sid), 60, 1800)
    n_viewed = _int(_u(seed, "nview", sid), 1, 5).cast("int")
    viewed = F.transform(
        F.sequence(F.lit(1), n_viewed),
        lambda i: F.format_string("prod_%09d", _int(_u(seed, "view", sid, i), 0, n_products - 1)),
    )
    converted = _u(seed, "conv", sid) < 0.5
    distinct_viewed = F.array_sort(F.array_distinct(viewed))
    cart = F.when(
        converted,
        F.map_from_arrays(distinct_viewed, F.transform(distinct_viewed, lambda p: F.struct(
            _int(_u(seed, "qty", sid, p), 1, 3).alias("quantity"),
            F.round(F.lit(10.0) + _u(seed, "cprice", sid, p) * 290.0, 2).alias("price"),
        ))),
    ).otherwise(F.create_map().cast("map<string,struct<quantity:bigint,price:double>>"))
    n_pages = _int(_u(seed, "npage", sid), 1, 4).cast("int")
    pages = F.transform(F.sequence(F.lit(1), n_pages), lambda i: F.struct(
        F.timestamp_add("SECOND", _int(_u(seed, "pts", sid, i), 0, 1800), start).alias("timestamp"),
        _pick(PAGE_TYPES, _u(seed, "ptype", sid, i)).alias("page_type"),
        F.when(_u(seed, "pnull", sid, i) >= 0.4, F.element_at(viewed, 1)).alias("product_id"),
        F.format_string("cat_%03d", _int(_u(seed, "pcat", sid, i), 0, n_categories - 1)).alias("category_id"),
        _int(_u(seed, "pdur", sid, i), 10, 200).alias("view_duration"),
    ))
    sessions = spark.range(n_sessions).select(
        F.concat(F.lit("sess_"), F.substring(F.sha2(F.concat_ws(":", F.lit(seed), sid.cast("string")), 256), 1, 10))
        .alias("session_id"),
        F.format_string("user_%09d", _int(_u(seed, "user", sid), 0, n_shoppers - 1)).alias("user_id"),
        start.alias("start_time"),
        F.timestamp_add("SECOND", duration, start).alias("end_time"),
        duration.alias("duration_seconds"),
        F.struct(F.lit("City").alias("city"), F.lit("State").alias("state"), F.lit("US").alias("country"),
                 F.format_string("192.0.2.%d", _int(_u(seed, "ip", sid), 1, 254)).alias("ip_address")).alias("geo_data"),
        F.struct(_pick(DEVICES, _u(seed, "dev", sid)).alias("type"), _pick(SYSTEMS, _u(seed, "os", sid)).alias("os"),
                 _pick(BROWSERS, _u(seed, "br", sid)).alias("browser")).alias("device_profile"),
        viewed.alias("viewed_products"),
        pages.alias("page_views"),
        cart.alias("cart_contents"),
        F.when(converted, "converted").otherwise("abandoned").alias("conversion_status"),
        _pick(REFERRERS, _u(seed, "ref", sid)).alias("referrer"),
        F.timestamp_add("SECOND", duration, start).alias("ingested_at"),
    )
    return {"categories": cats, "shoppers": shoppers, "products": products, "web_sessions": sessions}


def reference_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per generated table and how many of their references point nowhere."""
    spark = tables["shoppers"].sparkSession
    users = tables["shoppers"].select("user_id")
    prods = tables["products"].select("product_id")
    subs = tables["categories"].select(F.explode("subcategories.subcategory_id").alias("subcategory_id"))
    dangling_products = tables["products"].join(subs, "subcategory_id", "left_anti").count()
    s = tables["web_sessions"]
    bad_users = s.join(users, "user_id", "left_anti").count()
    viewed = s.select(F.explode("viewed_products").alias("product_id")).join(prods, "product_id", "left_anti").count()
    rows = [
        ("categories", tables["categories"].count(), 0),
        ("shoppers", users.count(), 0),
        ("products", prods.count(), dangling_products),
        ("web_sessions", s.count(), bad_users + viewed),
    ]
    return spark.createDataFrame(rows, "table_name STRING, rows BIGINT, dangling_refs BIGINT")


def synthetic_shop_generation(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Generate tables as large as the given shop tables and check every reference."""
    counts = {t: read_table(spark, base, t).count() for t in ("shoppers", "products", "web_sessions")}
    as_of = dt.datetime(2025, 12, 31, 23, 59, 59)
    tables = generate_tables(spark, counts["shoppers"], counts["products"], counts["web_sessions"], seed, as_of)
    return reference_check(tables)
