"""Purchases checked against their own lines and against the cart they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstat.functions.columns import amount_of, money
from shopstat.operators.commerce import latest_carts, unique_purchases

EXACT = "decimal(28,8)"


def cart_mismatches(purchases: DataFrame, carts: DataFrame) -> DataFrame:
    """``transaction_id`` of each purchase whose products or quantities differ from its session's last cart.

    Lines of both sides are added up by purchase and product, with a cart's quantities taken off. An unknown
    product or quantity is a difference.
    """
    held = purchases.select("transaction_id", "session_id").join(latest_carts(carts.select("session_id", "updated_at", "items")), "session_id")
    sides = purchases.select("transaction_id", F.explode("items").alias("line"), F.lit(1).alias("sign")).select(
        "transaction_id", "line.product_id", "line.quantity", "sign"
    ).unionByName(held.select("transaction_id", F.explode("items").alias("line"), F.lit(-1).alias("sign")).select(
        "transaction_id", "line.product_id", "line.quantity", "sign"
    ))
    unknown = F.col("product_id").isNull() | F.col("quantity").isNull()
    sums = sides.groupBy("transaction_id", "product_id").agg(
        F.sum(F.col("quantity") * F.col("sign")).alias("left"), F.count_if(unknown).alias("unknown"), F.count_distinct("sign").alias("sides")
    )
    return sums.where("left <> 0 OR unknown > 0 OR sides < 2").select("transaction_id").distinct()


def failed_checks(purchases: DataFrame, carts: DataFrame) -> DataFrame:
    """One row for each purchase and check that it fails: ``transaction_id``, ``check``, ``total``.

    'line': a line is not quantity times unit price; 'subtotal': not the sum of the lines; 'discount': negative
    or above a fifth; 'total': not subtotal less discount; 'cart': not what the session's last cart held.
    Amounts are compared in cents; a missing value fails the checks that need it.
    """
    bought = unique_purchases(purchases)
    subtotal, discount = F.col("subtotal").cast(EXACT), F.col("discount").cast(EXACT)
    lines = F.aggregate("items", F.lit(0).cast(EXACT), lambda s, i: (s + i["subtotal"].cast(EXACT)).cast(EXACT))
    passes = {
        "line": F.forall("items", lambda i: F.coalesce(money(i["subtotal"]) == amount_of(i["quantity"], i["unit_price"]), F.lit(False))),
        "subtotal": F.round(subtotal, 2) == F.round(lines, 2),
        "discount": (F.round(discount, 2) >= 0) & (F.round(discount, 2) <= F.round(subtotal / 5, 2)),
        "total": F.round(F.col("total").cast(EXACT), 2) == F.round(subtotal - discount, 2),
    }
    failed = F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in passes.items()]))
    own = bought.select("transaction_id", F.explode(failed).alias("check"), money(F.col("total")).alias("total"))
    other = bought.select("transaction_id", money(F.col("total")).alias("total")).join(cart_mismatches(bought, carts), "transaction_id")
    return own.unionByName(other.select("transaction_id", F.lit("cart").alias("check"), "total"))
