"""What came before in a shopper's history, without one task for a busy shopper's whole history.

A history is cut at the hours of the clock. What is needed from earlier hours is one row an hour, so a
window over it grows with the calendar and not with the shopper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstat.functions.columns import money
from shopstat.operators.commerce import current_sessions, unique_purchases
from shopstat.operators.relational import once_per_key

PAGE = "array<struct<transaction_id:string,timestamp:timestamp_ntz,total:double,status:string>>"


def purchase_pages(shoppers: DataFrame, purchases: DataFrame, length: int = 100) -> DataFrame:
    """Each shopper's purchases, by time (nulls last) and id, in numbered pages of at most ``length``.

    A shopper without purchases has one empty page.
    """
    bought = unique_purchases(purchases, ["user_id", "timestamp", "total", "status"]).where("user_id IS NOT NULL")
    bought = bought.withColumn("hour", F.date_trunc("hour", "timestamp"))
    before = Window.partitionBy("user_id").orderBy(F.col("hour").asc_nulls_last())
    hours = bought.groupBy("user_id", "hour").count().select(
        "user_id", F.col("hour").alias("in_hour"), (F.sum("count").over(before) - F.col("count")).alias("before"),
        F.sum("count").over(Window.partitionBy("user_id")).alias("total_count"),
    )
    hours = hours.withColumnRenamed("user_id", "owner")
    here = Window.partitionBy("user_id", "hour").orderBy("timestamp", "transaction_id")
    placed = bought.withColumn("place", F.row_number().over(here) - 1).join(
        hours, (F.col("user_id") == F.col("owner")) & F.col("hour").eqNullSafe(F.col("in_hour"))
    )
    place = F.col("before") + F.col("place")
    row = F.struct(place.alias("place"), F.struct("transaction_id", "timestamp", "total", "status").alias("own"))
    pages = placed.groupBy("user_id", (F.floor(place / length) + 1).cast("int").alias("page")).agg(
        F.sort_array(F.collect_list(row)).alias("rows"), F.ceil(F.any_value("total_count") / length).cast("int").alias("pages")
    )
    users = once_per_key(shoppers.select("user_id"), "user_id")
    one = F.lit(1).cast("int")
    return users.join(pages, "user_id", "left").select(
        "user_id", F.coalesce("page", one).alias("page"), F.coalesce("pages", one).alias("pages"),
        F.coalesce(F.col("rows.own"), F.array()).cast(PAGE).alias("purchases"),
    )


def session_sources(sessions: DataFrame) -> DataFrame:
    """For each current session the visit that its purchase is credited to: ``touch_session_id`` and ``source``.

    A session that a referrer other than 'direct' brought is credited itself. Others are credited to the
    shopper's latest such session that started earlier (ties: the greatest id), if there is one.
    """
    current = current_sessions(sessions, ["user_id", "start_time", "referrer"])
    own = F.when(F.col("referrer") != "direct", F.struct("session_id", "referrer"))
    moments = current.where("user_id IS NOT NULL").groupBy("user_id", "start_time").agg(F.max(own).alias("touch"))
    moments = moments.withColumn("hour", F.date_trunc("hour", "start_time"))
    latest = F.max(F.when(F.col("touch").isNotNull(), F.struct("start_time", "touch")))["touch"]
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("user_id", "hour").agg(latest.alias("last")).select("user_id", "hour", F.last("last", True).over(earlier).alias("before_hour"))
    here = Window.partitionBy("user_id", "hour").orderBy("start_time").rowsBetween(Window.unboundedPreceding, -1)
    found = moments.withColumn("in_hour", F.last("touch", True).over(here)).join(hours, ["user_id", "hour"])
    found = found.select("user_id", "start_time", F.coalesce("in_hour", "before_hour").alias("earlier")).where("earlier IS NOT NULL")
    credited = current.withColumn("own", own).join(found, ["user_id", "start_time"], "left").withColumn("touch", F.coalesce("own", "earlier"))
    return credited.select("session_id", F.col("touch.session_id").alias("touch_session_id"), F.coalesce("touch.referrer", F.lit("direct")).alias("source"))


def attributed_revenue(purchases: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each purchase's total with the session and traffic source it is credited to ('direct' if none is known)."""
    bought = unique_purchases(purchases, ["session_id", "total"])
    return bought.join(session_sources(sessions), "session_id", "left").select(
        "transaction_id", money(F.col("total")).alias("total"), "touch_session_id", F.coalesce("source", F.lit("direct")).alias("source")
    )
