"""Exact interpolated quantiles without gathering a group into one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of a huge table would land in
one task. Here values are first counted per distinct value, then range
partitioned and sorted; each row learns its rank range from per-partition
totals, and each wanted rank is looked up only in the partition that holds it.
The result is exact: the linear interpolation between the closest ranks,
position ``q (n - 1)`` over the ascending values.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstat.session import ship_package


BROADCAST_ROWS = 1_000_000


def _local_ranks(batches, keys):
    """Within a sorted partition: rows before each value of the same group (rows arrive in sort order)."""
    carry = None
    for pdf in batches:
        if pdf.empty:
            continue
        grp = pdf[keys].astype(str).agg("\x1f".join, axis=1) if keys else pd.Series([""] * len(pdf), index=pdf.index)
        cum = pdf.groupby(grp, sort=False)["_cnt"].cumsum() - pdf["_cnt"]
        if carry is not None:
            cum = cum + grp.map(carry).fillna(0).astype("int64")
        pdf = pdf.assign(_before=cum.astype("int64"))
        totals = (pdf["_before"] + pdf["_cnt"]).groupby(grp, sort=False).max()
        carry = {**(carry or {}), **totals.to_dict()}
        yield pdf


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Rows (by..., prob, quantile, n) for every group; nulls and NaN are ignored."""
    by = list(by)
    ship_package(df.sparkSession)
    vals = df.select(*by, F.col(value).cast("double").alias("_v"))
    vals = vals.filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    ordered = counts.repartitionByRange(*by, "_v").sortWithinPartitions(*by, "_v")
    ordered = ordered.withColumn("_pid", F.spark_partition_id())
    schema = T.StructType(list(ordered.schema.fields) + [T.StructField("_before", T.LongType())])
    ranked = ordered.mapInPandas(lambda it: _local_ranks(it, by), schema).checkpoint()

    part = ranked.groupBy("_pid", *by).agg(F.sum("_cnt").alias("_tot"))
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if by else \
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    part = part.withColumn("_off", F.coalesce(F.sum("_tot").over(w), F.lit(0)))
    sizes = part.groupBy(*by).agg(F.sum("_tot").alias("n"))

    prob_arr = F.array(*[F.lit(float(q)) for q in probs])
    targets = sizes.select(*by, "n", F.explode(prob_arr).alias("prob"))
    targets = targets.withColumn("_h", F.col("prob") * (F.col("n") - 1))
    targets = targets.withColumn("_r0", F.floor("_h").cast("bigint")).withColumn("_r1", F.ceil("_h").cast("bigint"))
    wanted = targets.select(*by, "prob", F.explode(F.array("_r0", "_r1")).alias("_rank")).distinct()
    # the partition holding each wanted rank (small x small)
    keys = by or ["_all"]
    if not by:
        wanted, part = wanted.withColumn("_all", F.lit(0)), part.withColumn("_all", F.lit(0))
    located = wanted.join(part, keys)
    located = located.filter((F.col("_rank") >= F.col("_off")) & (F.col("_rank") < F.col("_off") + F.col("_tot")))
    located = located.select(*by, "prob", "_rank", "_pid", "_off")
    # one row per group, probability and neighbouring rank: broadcast only while that stays small
    small = located.count() <= BROADCAST_ROWS
    hits = ranked.join(F.broadcast(located) if small else located, by + ["_pid"]).filter(
        (F.col("_rank") >= F.col("_off") + F.col("_before"))
        & (F.col("_rank") < F.col("_off") + F.col("_before") + F.col("_cnt"))
    ).select(*by, "prob", "_rank", "_v")
    t = targets.alias("t")
    v0 = hits.select(*by, "prob", F.col("_rank").alias("_r0"), F.col("_v").alias("_v0"))
    v1 = hits.select(*by, "prob", F.col("_rank").alias("_r1"), F.col("_v").alias("_v1"))
    out = t.join(v0, by + ["prob", "_r0"]).join(v1, by + ["prob", "_r1"])
    frac = F.col("_h") - F.col("_r0")
    return out.select(
        *by, "prob", (F.col("_v0") + frac * (F.col("_v1") - F.col("_v0"))).alias("quantile"), "n"
    )
