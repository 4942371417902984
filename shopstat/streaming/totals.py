"""Totals per hour that a stream keeps up to date itself, corrections included.

The state store holds the versions of each record and when they came. When a newer version of the
record arrives, the stream takes back the old part and adds the new one, so a micro-batch costs what the
records in it cost, and late records change the hour they belong to.

A micro-batch writes its changes, summed per hour, under its batch id. If it runs again after a
failure, readers take one of its attempts, so nothing counts twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat.streaming.upsert import batches_since_base, drain


def hour_changes(records: DataFrame, key: str) -> DataFrame:
    """What the newest version of each record takes from its old hour and adds to its new one, batch by batch."""
    now = F.current_timestamp()  # one time for a whole batch, the same if the batch runs again
    hour = F.date_format("timestamp", "yyyy-MM-dd HH:00:00").cast("timestamp_ntz")
    versions = records.select(key, F.struct("updated_at", "line_id", hour.alias("hour"), "total", now.alias("came")).alias("version"))
    kept = versions.groupBy(key).agg(F.collect_list("version").alias("versions")).withColumn("now", now)
    newest = kept.select(
        F.array_max("versions").alias("new"), F.array_max(F.filter("versions", lambda v: v["came"] != F.col("now"))).alias("old")
    ).filter(F.col("old").isNull() | (F.col("new") != F.col("old")))
    change = [F.struct(F.col(f"{side}.hour").alias("hour"), F.lit(sign).cast("long").alias("records"), (F.col(f"{side}.total") * sign).cast("decimal(20,2)").alias("total"))
              for side, sign in (("new", 1), ("old", -1))]
    return newest.select(F.inline(F.when(F.col("old").isNull(), F.array(change[0])).otherwise(F.array(*change))))


def read_hours(spark: SparkSession, totals_dir: str) -> DataFrame | None:
    """The stored totals: ``hour``, ``records`` and ``total``; None before the first batch."""
    base, batches = batches_since_base(spark, totals_dir)
    paths = ([base] if base else []) + list(dict(batches).values())  # one attempt a batch
    if not paths:
        return None
    summed = spark.read.parquet(*paths).groupBy("hour").agg(
        F.sum("records").alias("records"), F.sum("total").cast("decimal(20,2)").alias("total")
    )
    return summed.filter("records != 0")


def keep_hourly_totals(
    records: DataFrame, key: str, totals_dir: str, checkpoint_dir: str, compact_every: int = 20
) -> DataFrame | None:
    """Drain the stream ``records`` into the totals at ``totals_dir`` and return them.

    ``records`` has ``key``, ``timestamp``, ``total``, ``updated_at`` and ``line_id``. Of each key the row
    with the greatest (``updated_at``, ``line_id``) counts, in the hour of its ``timestamp``.
    """
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        hours = batch.groupBy("hour").agg(F.sum("records").alias("records"), F.sum("total").cast("decimal(20,2)").alias("total"))
        hours.write.mode("errorifexists").parquet(f"{totals_dir}/deltas/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}")
        if batch_id % compact_every == compact_every - 1:
            name = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-upto-{batch_id}"
            read_hours(spark, totals_dir).write.mode("errorifexists").parquet(f"{totals_dir}/base/{name}")

    drain(hour_changes(records, key), write, checkpoint_dir, "update")
    return read_hours(spark, totals_dir)
