"""Shop analytics over purchases, sessions, carts and shoppers.

Each function takes DataFrames and returns a DataFrame. Raw tables carry
identical re-sent copies and corrected versions, so the first step of most
jobs is one of the canonical inputs below. Pairs are formed inside one row's
basket array, never by joining a table with itself, so a popular product or a
busy shopper cannot blow up a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstat.functions.columns import amount_of, money, unique_map_entries, weekday_name, weekday_order
from shopstat.operators.relational import (
    band_label,
    latest_per_key,
    level_position,
    once_per_key,
    top_k,
)

FUNNEL_STAGES = ["view", "cart", "purchase"]


# ---- canonical inputs ---------------------------------------------------------------------------

def unique_purchases(purchases: DataFrame, cols: Sequence[str] | None = None,
                     item_fields: Sequence[str] | None = None) -> DataFrame:
    """Purchases once per transaction_id (repeats are identical copies).

    Projecting first (``cols``, and only ``item_fields`` of each basket line)
    keeps the de-duplication shuffle narrow and lets the scan read just those
    nested fields.
    """
    if cols is not None or item_fields is not None:
        keep = [c for c in (cols or []) if c not in ("transaction_id", "items")]
        proj = [F.col("transaction_id"), *[F.col(c) for c in keep]]
        if item_fields:
            proj.append(F.arrays_zip(*[F.col(f"items.{f}").alias(f) for f in item_fields]).alias("items"))
        purchases = purchases.select(*proj)
    return once_per_key(purchases, "transaction_id")


def current_sessions(sessions: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per session_id the landed row with the latest ingested_at (only ``cols`` carried, if given)."""
    if cols is not None:
        keep = ["session_id", "ingested_at"] + [c for c in cols if c not in ("session_id", "ingested_at")]
        sessions = sessions.select(*keep)
    return latest_per_key(sessions, "session_id", ["ingested_at"])


def latest_carts(carts: DataFrame) -> DataFrame:
    """Per session_id the cart snapshot with the latest updated_at."""
    return latest_per_key(carts, "session_id", ["updated_at"])


ITEM_FIELDS = ["product_id", "quantity", "unit_price", "subtotal"]


def transaction_lines(purchases: DataFrame, item_fields: Sequence[str] = ITEM_FIELDS,
                      cols: Sequence[str] = ("user_id", "timestamp")) -> DataFrame:
    """One row per purchased line, with its 0-based position in the basket."""
    cols = list(cols)
    p = unique_purchases(purchases, cols, item_fields)
    return p.select(
        "transaction_id", *cols, F.posexplode("items").alias("line_no", "item")
    ).select(
        "transaction_id", *cols, F.col("line_no").cast("int").alias("line_no"),
        *[F.col(f"item.{f}").alias(f) for f in item_fields],
    )


# ---- sellers and revenue ------------------------------------------------------------------------

def top_selling_products(purchases: DataFrame, k: int = 5) -> DataFrame:
    lines = transaction_lines(purchases, ["product_id", "quantity"], cols=())
    lines = lines.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("total_sold"))
    return top_k(sold, [F.desc("total_sold"), F.asc("product_id")], k)


def revenue_by_category(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Line subtotals before discount summed per catalogue category.

    Lines are first summed per product (the join then sees one row per product,
    however many lines a popular product has), then joined to the catalogue.
    """
    per_product = (
        transaction_lines(purchases, ["product_id", "subtotal"], cols=())
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(money(F.col("subtotal"))).alias("revenue"))
    )
    catalogue = products.select("product_id", "category_id").filter(F.col("category_id").isNotNull())
    catalogue = once_per_key(catalogue, "product_id")
    return (
        per_product.join(catalogue, "product_id")
        .groupBy("category_id")
        .agg(F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"))
        .orderBy(F.desc("total_revenue"), F.asc("category_id"))
    )


def purchase_frequency_segments(purchases: DataFrame, boundaries: Sequence[int] = (0, 2, 5, 10, 100),
                                default: str = "10+") -> DataFrame:
    per_user = (
        unique_purchases(purchases, ["user_id"])
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("transaction_id").alias("n"))
    )
    return per_user.groupBy(band_label(F.col("n"), boundaries, default).alias("bucket")).agg(
        F.count("*").alias("num_users")
    )


# ---- pairs --------------------------------------------------------------------------------------

PAIR_BLOCK = 100  # ids of a basket that meet as many others in one row


def line_pairs(baskets: DataFrame, ids: Column) -> DataFrame:
    """``product_A`` and ``product_B`` (in order) of all pairs of places in each basket's array of ids.

    A basket is cut in blocks, and each pair of blocks is a row of its own, so that no row holds more than
    PAIR_BLOCK squared pairs, however long the basket.
    """
    pair = "named_struct('product_A', least(a, b), 'product_B', greatest(a, b))"
    rests = baskets.select(ids.alias("ids")).where("size(ids) > 1").select(
        F.explode(F.expr(f"transform(sequence(0, (size(ids) - 1) div {PAIR_BLOCK}), i -> slice(ids, cast(i * {PAIR_BLOCK} + 1 AS INT), size(ids)))")).alias("rest")
    )
    blocks = rests.select(
        F.slice("rest", 1, PAIR_BLOCK).alias("own"),
        F.posexplode(F.expr(f"transform(sequence(0, (size(rest) - 1) div {PAIR_BLOCK}), i -> slice(rest, cast(i * {PAIR_BLOCK} + 1 AS INT), {PAIR_BLOCK}))")).alias("apart", "other"),
    )
    # within a block an id meets those after it, in another block all
    pairs = F.expr(f"flatten(transform(own, (a, i) -> transform(if(apart = 0, slice(own, i + 2, size(own)), other), b -> {pair})))")
    return blocks.select(F.inline(pairs))


def unordered_pair_counts(purchases: DataFrame) -> DataFrame:
    """Count of line pairs with product_A < product_B per purchase, multiplicity kept.

    Pairs are formed inside each basket and counted with map-side partial aggregation.
    """
    baskets = unique_purchases(purchases, [], ["product_id"])
    pairs = line_pairs(baskets, F.filter(F.col("items.product_id"), lambda x: x.isNotNull())).where("product_A <> product_B")
    return pairs.groupBy("product_A", "product_B").agg(F.count("*").alias("pair_count"))


def also_bought(purchases: DataFrame) -> DataFrame:
    """Directed pairs (bought A, also bought B): the unordered counts, mirrored."""
    counts = unordered_pair_counts(purchases)
    return counts.select(
        F.inline(
            F.array(
                F.struct("product_A", "product_B", "pair_count"),
                F.struct(F.col("product_B").alias("product_A"), F.col("product_A").alias("product_B"), "pair_count"),
            )
        )
    )


def product_affinity(purchases: DataFrame, k: int = 15) -> DataFrame:
    return top_k(unordered_pair_counts(purchases), [F.desc("pair_count"), F.asc("product_A"), F.asc("product_B")], k)


def browsed_together(sessions: DataFrame, k: int = 15) -> DataFrame:
    """Top unordered pairs of distinct products viewed in the same current session."""
    views = current_sessions(sessions, ["viewed_products"])
    pairs = line_pairs(views, F.array_distinct(F.filter("viewed_products", lambda x: x.isNotNull())))
    counts = pairs.groupBy("product_A", "product_B").agg(F.count("*").alias("session_count"))
    return top_k(counts, [F.desc("session_count"), F.asc("product_A"), F.asc("product_B")], k)


def top_pairs_report(pairs: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(pairs, [F.desc("pair_count"), F.asc("product_A"), F.asc("product_B")], k)
    return ranked.select(F.concat_ws(" & ", "product_A", "product_B").alias("pair"), "pair_count")


# ---- cohorts, lifetime value -------------------------------------------------------------------

def cohort_matrix(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Quantity per (sign-up month, purchase month), long form.

    Lines are summed per (shopper, month) before the join, so the join sees at
    most one row per shopper and month even for the busiest shopper.
    """
    per_user_month = (
        transaction_lines(purchases, ["quantity"])
        .filter(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id", F.date_format("timestamp", "yyyy-MM").alias("txn_month"))
        .agg(F.sum("quantity").alias("q"))
    )
    users = once_per_key(shoppers.select("user_id", "registration_date"), "user_id").select(
        "user_id", F.date_format("registration_date", "yyyy-MM").alias("registration_month")
    )
    return (
        per_user_month.join(users, "user_id")
        .groupBy("registration_month", "txn_month")
        .agg(F.sum("q").alias("items_bought"))
        .orderBy("registration_month", "txn_month")
    )


def customer_lifetime_value(purchases: DataFrame, session_counts: DataFrame) -> DataFrame:
    spent = (
        unique_purchases(purchases, ["user_id", "total"])
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum(money(F.col("total"))).cast("decimal(20,2)").alias("total_spent"))
    )
    return spent.join(session_counts, "user_id").select(
        "user_id", "total_spent", "session_count",
        (F.col("total_spent").cast("double") / F.col("session_count")).alias("clv_per_session"),
    )


def top_customers(clv: DataFrame, k: int = 10) -> DataFrame:
    return top_k(clv, [F.desc("clv_per_session"), F.asc("user_id")], k)


# ---- funnel ------------------------------------------------------------------------------------

def funnel_events(sessions: DataFrame, carts: DataFrame, purchases: DataFrame) -> DataFrame:
    views = current_sessions(sessions, ["user_id", "viewed_products"]).select(
        "user_id", "session_id", F.explode("viewed_products").alias("product_id")
    ).filter(F.col("product_id").isNotNull()).withColumn("event", F.lit("view"))
    cart_rows = latest_carts(carts).select(
        "user_id", "session_id", F.explode("items.product_id").alias("product_id")
    ).withColumn("event", F.lit("cart"))
    bought = unique_purchases(purchases, ["user_id", "session_id"], ["product_id"]).select(
        "user_id", "session_id", F.explode("items.product_id").alias("product_id")
    ).withColumn("event", F.lit("purchase"))
    return views.unionByName(cart_rows).unionByName(bought)


def funnel_conversion(events: DataFrame, stages: Sequence[str] = FUNNEL_STAGES, approximate: bool = False,
                      rsd: float = 0.01) -> DataFrame:
    """Distinct shoppers per stage, each stage counted on its own, in stage order."""
    users = (
        F.approx_count_distinct("user_id", rsd) if approximate else F.count_distinct("user_id")
    ).alias("users")
    counts = events.groupBy("event").agg(users)
    return counts.orderBy(level_position(F.col("event"), stages), "event")


# ---- trends ------------------------------------------------------------------------------------

def monthly_trend(purchases: DataFrame) -> DataFrame:
    p = unique_purchases(purchases, ["timestamp"]).filter(F.col("timestamp").isNotNull())
    return (
        p.groupBy(F.date_format("timestamp", "yyyy-MM").alias("month"))
        .agg(F.count("*").alias("txn_count"))
        .orderBy("month")
    )


def weekday_trend(purchases: DataFrame) -> DataFrame:
    p = unique_purchases(purchases, ["timestamp"]).filter(F.col("timestamp").isNotNull())
    return (
        p.groupBy(weekday_order(F.col("timestamp")).alias("_d"), weekday_name(F.col("timestamp")).alias("weekday"))
        .agg(F.count("*").alias("txn_count"))
        .orderBy("_d")
        .drop("_d")
    )


def running_revenue(purchases: DataFrame) -> DataFrame:
    """Daily revenue with its running total and the first day reaching half the grand total.

    The window runs over the per-day aggregate, whose size is bounded by the
    calendar (one row per day), not by the number of purchases.
    """
    from pyspark.sql import Window

    daily = (
        unique_purchases(purchases, ["timestamp", "total"])
        .filter(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.sum(money(F.col("total"))).cast("decimal(20,2)").alias("revenue"))
    )
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(F.lit(1))
    out = daily.withColumn("cum_revenue", F.sum("revenue").over(w).cast("decimal(20,2)"))
    out = out.withColumn("_total", F.sum("revenue").over(total))
    out = out.withColumn(
        "cum_share",
        F.when(F.col("_total") == 0, F.lit(None)).otherwise(
            F.col("cum_revenue").cast("double") / F.col("_total").cast("double")
        ),
    )
    first = F.min(F.when(F.col("cum_share") >= 0.5, F.col("day"))).over(total)
    return out.withColumn("reached_half", F.coalesce(F.col("day") == first, F.lit(False))).select(
        "day", "revenue", "cum_revenue", "cum_share", "reached_half"
    ).orderBy("day")


# ---- sessions ----------------------------------------------------------------------------------

def session_cart_lines(sessions: DataFrame) -> DataFrame:
    """One row per cart entry of each current session (a key stored twice keeps its last entry)."""
    cur = current_sessions(sessions, ["user_id", "cart_contents"])
    entries = cur.select("session_id", "user_id", F.explode(unique_map_entries(F.col("cart_contents"))).alias("e"))
    return entries.select(
        "session_id", "user_id", F.col("e.key").alias("product_id"), F.col("e.value.quantity").alias("quantity"),
        F.col("e.value.price").alias("price"),
    )


def sessions_to_transactions(sessions: DataFrame, discount_rate: float = 0.1) -> DataFrame:
    """Converted sessions' carts as purchase records; amounts in exact cents, rounded half-up.

    Pure per-row work: no shuffle beyond picking each session's current row.
    """
    cols = ["user_id", "end_time", "cart_contents", "conversion_status"]
    cur = current_sessions(sessions, cols).filter(F.col("conversion_status") == "converted")
    entries = F.array_sort(unique_map_entries(F.col("cart_contents")))

    def line_total(e):
        return amount_of(e["value"]["quantity"], e["value"]["price"])

    items = F.transform(
        entries,
        lambda e: F.struct(
            e["key"].alias("product_id"),
            e["value"]["quantity"].alias("quantity"),
            e["value"]["price"].alias("unit_price"),
            line_total(e).cast("double").alias("subtotal"),
        ),
    )
    subtotal = F.aggregate(
        entries, F.lit(0).cast("decimal(20,2)"), lambda acc, e: (acc + line_total(e)).cast("decimal(20,2)")
    )
    out = cur.select(
        "session_id", "user_id", F.col("end_time").alias("timestamp"), items.alias("items"),
        subtotal.alias("subtotal"),
    )
    rate = F.lit(Decimal(str(discount_rate)))
    out = out.withColumn("discount", F.round(F.col("subtotal") * rate, 2).cast("decimal(20,2)"))
    return out.withColumn("total", (F.col("subtotal") - F.col("discount")).cast("decimal(20,2)"))


def session_index_rows(sessions: DataFrame) -> DataFrame:
    """Landed sessions as index rows keyed ``user_id#yyyyMMddHHmm`` (anonymous rows skipped)."""
    return sessions.filter(F.col("user_id").isNotNull()).select(
        F.concat_ws("#", "user_id", F.date_format("start_time", "yyyyMMddHHmm")).alias("row_key"),
        "session_id", "start_time", "end_time",
        F.col("duration_seconds").alias("duration"),
        F.col("device_profile.type").alias("device"),
        F.col("device_profile.browser").alias("browser"),
        "referrer", "ingested_at",
    )


INDEX_COLUMNS = ["row_key", "session_id", "start_time", "end_time", "duration", "device", "browser", "referrer"]


def session_index(sessions: DataFrame) -> DataFrame:
    """Landed sessions as an index: per row key the last row in order of (ingested_at, session_id)."""
    return latest_per_key(session_index_rows(sessions), "row_key", ["ingested_at", "session_id"]).select(*INDEX_COLUMNS)


def sessions_per_user(index: DataFrame) -> DataFrame:
    """Index rows per shopper, the shopper taken from the row key."""
    return index.groupBy(F.substring_index("row_key", "#", 1).alias("user_id")).agg(
        F.count("*").alias("session_count")
    )


def index_rows_per_user(sessions: DataFrame) -> DataFrame:
    """What ``sessions_per_user`` of a freshly built index gives, straight from the landed rows.

    An index has one row per distinct row key, so the count is a distinct
    count of keys: a two-phase aggregation (keys first, then per shopper)
    that needs no ordering and keeps a very busy shopper off a single task.
    """
    keys = session_index_rows(sessions).select("row_key")
    return keys.groupBy(F.substring_index("row_key", "#", 1).alias("user_id")).agg(
        F.count_distinct("row_key").alias("session_count")
    )


def shopper_purchases(shoppers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Each shopper with their purchases nested, ordered by time (nulls last) then id."""
    p = unique_purchases(purchases, ["user_id", "timestamp", "total", "status"]).filter(F.col("user_id").isNotNull())
    nested = p.groupBy("user_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("timestamp").isNull().alias("_late"), "timestamp", "transaction_id", "total", "status"
                )
            )
        ).alias("_p")
    )
    purchases_col = F.transform(
        "_p", lambda e: F.struct(e["transaction_id"].alias("transaction_id"), e["timestamp"].alias("timestamp"),
                                 e["total"].alias("total"), e["status"].alias("status"))
    )
    users = once_per_key(shoppers.select("user_id"), "user_id")
    joined = users.join(nested, "user_id", "left")
    empty = F.array().cast("array<struct<transaction_id:string,timestamp:timestamp_ntz,total:double,status:string>>")
    return joined.select(
        "user_id",
        F.coalesce(F.size("_p"), F.lit(0)).cast("bigint").alias("purchase_count"),
        F.coalesce(purchases_col, empty).alias("purchases"),
    )



# ---- catalogue -----------------------------------------------------------------------------------

def category_margin_revenue(purchases: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category: revenue (line subtotals before discount) and the margin it carries.

    Margin is each line's subtotal times the profit margin of its product's
    subcategory. Lines are summed per product before any join, so both joins
    see at most one row per product.
    """
    per_product = (
        transaction_lines(purchases, ["product_id", "subtotal"], cols=())
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(money(F.col("subtotal"))).alias("revenue"))
    )
    catalogue = once_per_key(
        products.select("product_id", "category_id", "subcategory_id").filter(F.col("category_id").isNotNull()),
        "product_id",
    )
    subs = categories.select(F.inline("subcategories")).select(
        "subcategory_id", F.col("profit_margin").cast("decimal(10,4)").alias("margin")
    )
    joined = per_product.join(catalogue, "product_id").join(subs, "subcategory_id", "left")
    return joined.groupBy("category_id").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.round(F.sum(F.col("revenue") * F.col("margin")), 2).cast("decimal(20,2)").alias("margin_amount"),
        F.count_if(F.col("margin").isNull()).alias("products_without_margin"),
    ).orderBy(F.desc("revenue"), "category_id")


def price_changes(products: DataFrame) -> DataFrame:
    """Each product's dated prices in date order, with the previous price and the relative change.

    The history is an array inside the product row, so ordering and the
    previous entry are array functions: no shuffle and no window.
    """
    def order(a, b):
        return (F.when(a["date"] < b["date"], -1).when(a["date"] > b["date"], 1)
                .when(a["price"] < b["price"], -1).when(a["price"] > b["price"], 1).otherwise(0))

    hist = products.select(
        "product_id", F.array_sort(F.filter("price_history", lambda e: e["date"].isNotNull()), order).alias("h")
    )
    with_prev = hist.select(
        "product_id",
        F.transform("h", lambda e, i: F.struct(
            e["date"].alias("date"), e["price"].alias("price"),
            F.when(i > 0, F.element_at("h", i)["price"]).alias("previous_price"),
        )).alias("h"),
    )
    out = with_prev.select("product_id", F.inline("h"))
    return out.withColumn(
        "change", F.when(F.col("previous_price") != 0, F.col("price") / F.col("previous_price") - 1)
    )


def page_type_transitions(sessions: DataFrame) -> DataFrame:
    """Counts of consecutive page-type pairs within current sessions, pages in view-time order.

    Views are ordered by timestamp (missing times last, then landing position)
    inside each session's own array, so the pairs need no shuffle until the
    final count, which aggregates partially on the map side.
    """
    cur = current_sessions(sessions, ["page_views"])
    indexed = F.transform("page_views", lambda v, i: F.struct(v["timestamp"].alias("ts"), i.alias("pos"),
                                                             v["page_type"].alias("page_type")))

    def order(a, b):
        return (F.when(a["ts"].isNull() & b["ts"].isNotNull(), 1).when(a["ts"].isNotNull() & b["ts"].isNull(), -1)
                .when(a["ts"] < b["ts"], -1).when(a["ts"] > b["ts"], 1)
                .when(a["pos"] < b["pos"], -1).when(a["pos"] > b["pos"], 1).otherwise(0))

    ordered = cur.select(F.array_sort(indexed, order).alias("v"))
    pairs = ordered.select(F.explode(F.expr(
        "CASE WHEN size(v) < 2 THEN array() ELSE transform(sequence(1, size(v) - 1), i -> "
        "named_struct('from_page', element_at(v, i).page_type, 'to_page', element_at(v, i + 1).page_type)) END"
    )).alias("p"))
    return pairs.groupBy(F.col("p.from_page").alias("from_page"), F.col("p.to_page").alias("to_page")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def funnel_by_referrer(events: DataFrame, sessions: DataFrame, stages: Sequence[str] = FUNNEL_STAGES) -> DataFrame:
    """Distinct shoppers per (referrer, stage); an event takes the referrer of its current session.

    Events meet one row per session (the current version), so the join sees
    no repeated keys on the session side; a session unknown to the log gives
    a null referrer.
    """
    refs = current_sessions(sessions, ["referrer"]).select("session_id", "referrer")
    tagged = events.join(refs, "session_id", "left")
    counts = tagged.groupBy("referrer", "event").agg(F.count_distinct("user_id").alias("users"))
    return counts.orderBy(F.col("referrer").asc_nulls_last(), level_position(F.col("event"), stages))
