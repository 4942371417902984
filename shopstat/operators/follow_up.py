"""What the shop can act on: abandoned carts and their value, broken references, recommendations.

Product tables meet cart lines and owned products through a broadcast while
they are small (see ``broadcast_if_small``), so a popular product's rows stay
where they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstat.functions.columns import money
from shopstat.operators.commerce import also_bought, current_sessions, latest_carts, transaction_lines, unique_purchases
from shopstat.operators.relational import broadcast_if_small, once_per_key
from shopstat.workspace import solid


def price_on(day: Column) -> Column:
    """A product's price on ``day``: the last dated price up to then, else the base price, in cents."""
    past = F.filter("price_history", lambda e: e["date"].isNotNull() & e["price"].isNotNull() & (e["date"] <= day))
    last = F.array_max(F.transform(
        past, lambda e, i: F.struct(e["date"].alias("date"), i.alias("place"), e["price"].alias("price"))
    ))
    return money(F.coalesce(last["price"], F.col("base_price")))


def abandoned_carts(carts: DataFrame, sessions: DataFrame, products: DataFrame) -> DataFrame:
    """Non-empty carts of abandoned sessions, valued at the catalogue prices of the cart's day.

    A line without a quantity or a known product adds nothing and is counted in ``unpriced_lines``.
    """
    left = current_sessions(sessions, ["conversion_status"]).filter(F.col("conversion_status") == "abandoned")
    held = latest_carts(carts).join(left.select("session_id"), "session_id")
    cart = ["session_id", "user_id", "updated_at"]
    lines = held.select(*cart, F.explode("items").alias("line")).select(*cart, "line.product_id", "line.quantity")
    catalogue = broadcast_if_small(products.select("product_id", "base_price", "price_history"))
    value = F.col("quantity") * price_on(F.to_date("updated_at"))
    return lines.join(catalogue, "product_id", "left").select(*cart, value.alias("value")).groupBy(*cart).agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.coalesce(F.sum("value"), F.lit(0)).cast("decimal(20,2)").alias("cart_value"),
        F.count_if(F.col("value").isNull()).alias("unpriced_lines"),
    )


# Every reference between the shop's tables, and the kind of thing that it points to.
REFERENCES = {
    "products.category_id": "category",
    "products.subcategory_id": "subcategory",
    "web_sessions.user_id": "shopper",
    "purchases.user_id": "shopper",
    "carts.session_id": "session",
    "purchases.session_id": "session",
    "web_sessions.viewed_products": "product",
    "carts.items": "product",
    "purchases.items": "product",
}


def _references(df: DataFrame, row_key: Column, ids: dict[str, Column]) -> DataFrame:
    """(reference, target, row_key, id) for every id in the given array columns, from one pass over ``df``."""
    lists = F.array(*[
        F.struct(F.lit(name).alias("reference"), F.lit(REFERENCES[name]).alias("target"), found.alias("ids"))
        for name, found in ids.items()
    ])
    found = df.select(row_key.alias("row_key"), F.inline(lists))
    return found.select("reference", "target", "row_key", F.explode("ids").alias("id")).filter(F.col("id").isNotNull())


def dangling_references(shoppers: DataFrame, categories: DataFrame, products: DataFrame, sessions: DataFrame,
                        carts: DataFrame, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts per reference, and each dangling id with the key of the row that holds it.

    Ids are counted before they meet their targets, so the join sees an id once however often it is used.
    """
    sessions = current_sessions(sessions, ["user_id", "viewed_products"])
    carts = once_per_key(carts.select("session_id", "updated_at", "items"), ["session_id", "updated_at"])
    bought = unique_purchases(purchases, ["session_id", "user_id"], ["product_id"])
    used = _references(products, F.col("product_id"), {
        "products.category_id": F.array("category_id"), "products.subcategory_id": F.array("subcategory_id"),
    }).unionByName(_references(sessions, F.col("session_id"), {
        "web_sessions.user_id": F.array("user_id"), "web_sessions.viewed_products": F.col("viewed_products"),
    })).unionByName(_references(carts, F.concat_ws(" ", "session_id", F.col("updated_at").cast("string")), {
        "carts.session_id": F.array("session_id"), "carts.items": F.col("items.product_id"),
    })).unionByName(_references(bought, F.col("transaction_id"), {
        "purchases.user_id": F.array("user_id"), "purchases.session_id": F.array("session_id"),
        "purchases.items": F.col("items.product_id"),
    }))
    subcategories = categories.select(F.explode("subcategories.subcategory_id").alias("id"))
    targets = None
    for kind, ids in (("category", categories.select("category_id")), ("subcategory", subcategories),
                      ("shopper", shoppers.select("user_id")), ("session", sessions.select("session_id")),
                      ("product", products.select("product_id"))):
        part = ids.toDF("id").select(F.lit(kind).alias("target"), "id")
        targets = part if targets is None else targets.unionByName(part)
    known = targets.distinct().withColumn("known", F.lit(True))
    counts = used.groupBy("reference", "target", "id").agg(F.count(F.lit(1)).alias("uses"))
    counts = solid(counts.join(known, ["target", "id"], "left"))
    lost = F.col("known").isNull()
    found = counts.groupBy("reference").agg(
        F.sum("uses").alias("checked"), F.sum(F.when(lost, F.col("uses"))).alias("dangling"),
        F.count_if(lost).alias("dangling_ids"),
    )
    names = shoppers.sparkSession.createDataFrame([(name,) for name in REFERENCES], "reference STRING")
    summary = names.join(found, "reference", "left").na.fill(0)
    return summary, used.join(counts.filter(lost).select("reference", "id"), ["reference", "id"], "left_semi").drop("target")


def shopper_recommendations(purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products that each shopper lacks and that go best with those they own.

    Each owned product speaks for its ``k`` most frequent partners, with their pair count as weight.
    """
    by_count = Window.partitionBy("product_A").orderBy(F.desc("pair_count"), "product_B")
    partners = also_bought(purchases).withColumn("place", F.row_number().over(by_count)).filter(F.col("place") <= k)
    owned = transaction_lines(purchases, ["product_id"], cols=["user_id"]).select("user_id", "product_id").dropna().distinct()
    scores = (
        owned.withColumnRenamed("product_id", "product_A")
        .join(broadcast_if_small(partners.drop("place")), "product_A")
        .groupBy("user_id", F.col("product_B").alias("product_id")).agg(F.sum("pair_count").alias("score"))
        .join(owned, ["user_id", "product_id"], "left_anti")
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    ranked = scores.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("user_id", "rank", "product_id", "score")


def exact_holdout(keys: DataFrame, key: str, n_test: int, seed: int) -> DataFrame:
    """Each distinct key with its split: 'test' for the ``n_test`` keys of the smallest hash, else 'train'.

    Only the last test key comes to the driver; every row is then compared with it.
    """
    place = F.struct(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key))).alias("hash"), F.col(key).alias("key"))
    placed = keys.select(key).distinct().withColumn("place", place)
    last = placed.orderBy("place").limit(n_test).agg(F.max("place").alias("last")).collect()[0]["last"]
    in_test = F.lit(False) if last is None else F.col("place") <= F.struct(F.lit(last["hash"]), F.lit(last["key"]).cast(keys.schema[key].dataType))
    return placed.select(key, F.when(in_test, "test").otherwise("train").alias("split"))
