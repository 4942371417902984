"""Relational building blocks shared by the shop jobs.

All of them are plain DataFrame plans: a de-duplication of identical copies is a
hash aggregation, a latest-version pick is one shuffle on its key and a window,
a top-k is a ``TakeOrderedAndProject`` with an explicit tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstat.workspace import solid


def _has_map(dt) -> bool:
    if isinstance(dt, T.MapType):
        return True
    if isinstance(dt, T.StructType):
        return any(_has_map(f.dataType) for f in dt.fields)
    if isinstance(dt, T.ArrayType):
        return _has_map(dt.elementType)
    return False


def once_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keep one row per key value, for tables whose repeated keys are identical copies.

    Identical copies are whole-row duplicates, so the plan is a hash
    aggregation on the full row (partial aggregation drops copies before the
    shuffle, and no sort is needed). Rows holding a map, which cannot be a
    grouping key, take one row per key through a window instead.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if any(_has_map(f.dataType) for f in df.schema.fields):
        return latest_per_key(df, keys, keys)
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    One hash shuffle on the key and a sort within each partition; no map-side
    sort, and a key's rows are only ever compared with each other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def broadcast_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """``df``, computed once and marked for a broadcast join if it has at most ``most_rows`` rows."""
    df = solid(df)
    return F.broadcast(df) if df.count() <= most_rows else df


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Sort with a full tie-break and keep ``k`` rows (planned as a per-partition top-k)."""
    return df.orderBy(*order).limit(k)


def band_label(value: Column, boundaries: Sequence[float], default: str) -> Column:
    """Label of the ``[lo, hi)`` band holding ``value``, labelled by ``lo``; outside goes to ``default``."""
    expr = None
    for lo, hi in zip(boundaries[:-1], boundaries[1:]):
        cond = (value >= F.lit(lo)) & (value < F.lit(hi))
        label = F.lit(str(lo))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(default))


def level_position(col: Column, levels: Sequence[str]) -> Column:
    """1-based position of ``col`` in ``levels``; unknown values sort after every level."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), col)
    return F.when(pos > 0, pos).otherwise(F.lit(len(levels) + 1))


def prefix_scan(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """Rows whose key starts with ``prefix``, in key order (the filter reaches the Parquet scan)."""
    return df.filter(F.col(key).startswith(prefix)).orderBy(key)


def unpivot_cells(df: DataFrame, key: str, cells: Sequence[str], formats: dict[str, Column] | None = None) -> DataFrame:
    """List each row as (key, qualifier, text value); null cells give no row."""
    formats = formats or {}
    texts = [formats.get(c, F.col(c).cast("string")).alias(c) for c in cells]
    long = df.select(F.col(key), *texts).unpivot(key, list(cells), "qualifier", "value")
    return long.filter(F.col("value").isNotNull())


def rows_at_positions(df: DataFrame, order: Sequence[str], positions: Sequence[int] | None = None,
                      start: int = 0, stride: int | None = None) -> DataFrame:
    """Rows at 0-based positions of the order over the whole table.

    The table is range-partitioned by the order columns and sorted within each
    partition; every row gets its local ordinal in the same stage. The result
    is checkpointed so that partition boundaries stay fixed, one small job
    counts rows per partition, and each partition adds the count of all rows
    before it. No step gathers the table into one task.
    """
    local_bits = (1 << 33) - 1
    numbered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(local_bits)))
        .checkpoint()
    )
    sizes = numbered.groupBy("_pid").count().collect()
    offsets, acc = [], 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], acc))
        acc += row["count"]
    offset_df = df.sparkSession.createDataFrame(offsets, "_pid INT, _offset BIGINT")
    out = numbered.join(F.broadcast(offset_df), "_pid").withColumn("pos", F.col("_offset") + F.col("_local"))
    cond = None
    if positions is not None:
        cond = F.col("pos").isin(list(positions))
    if stride is not None:
        s = (F.col("pos") >= start) & (F.pmod(F.col("pos") - start, F.lit(stride)) == 0)
        cond = s if cond is None else (cond | s)
    out = out.drop("_pid", "_offset", "_local")
    return out.filter(cond) if cond is not None else out


def lag_ordered(df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Previous ``value`` within each ``key`` in ``order``; null on a key's first row.

    A series is sorted in one task, so this is for series that grow with the calendar, such as one row a day.
    """
    return df.withColumn(out, F.lag(value).over(Window.partitionBy(*key).orderBy(*order)))
