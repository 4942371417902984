"""Column expressions used across jobs. All are native Spark expressions (no Python UDFs)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English three-letter weekday names, Monday first, as dashboards list them.
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def hash_unit(key: Column, seed: int) -> Column:
    """A uniform number in [0, 1) from a key: the first 8 hex digits of md5('<seed>:<key>') over 2^32.

    It depends only on the key and the seed, never on partitioning or row
    order, and any SQL engine with md5 reproduces it.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(float(2**32))


def fold_of(key: Column, seed: int, k: int) -> Column:
    return F.floor(hash_unit(key, seed) * k).cast("int")


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Lift the fields of top-level struct columns to columns named ``parent<sep>field``.

    Arrays and maps stay nested; a null struct gives null fields.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StructType):
            for sub in field.dataType.fields:
                cols.append(F.col(field.name).getField(sub.name).alias(f"{field.name}{sep}{sub.name}"))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def weekday_name(ts: Column) -> Column:
    return F.date_format(ts, "E")


def weekday_order(ts: Column) -> Column:
    """0 for Monday ... 6 for Sunday."""
    return F.weekday(ts)


def money(col: Column) -> Column:
    """A float amount in cents as an exact decimal, so sums do not drift."""
    return col.cast("decimal(20,2)")


def amount_of(quantity: Column, price: Column) -> Column:
    """Quantity times price, rounded half-up to cents; the price itself is not rounded first."""
    return F.round(quantity.cast("decimal(12,0)") * price.cast("decimal(20,8)"), 2)


def iso_text(ts: Column) -> Column:
    """Timestamp as ``yyyy-MM-ddTHH:mm:ss``, with the fraction only when it is not zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    trimmed = F.regexp_replace(frac, "0+$", "")
    return F.when(ts.isNull(), F.lit(None)).when(trimmed == "", base).otherwise(F.concat(base, F.lit("."), trimmed))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def unique_map_entries(m: Column) -> Column:
    """Entries of a map as (key, value) structs, where a key stored twice keeps its last entry.

    Maps read from files can hold a key more than once; map semantics keep
    the last value, as building the map in order would.
    """
    indexed = F.transform(F.map_entries(m), lambda e, i: F.struct(e["key"].alias("key"), e["value"].alias("value"),
                                                                   i.alias("i")))
    last = F.filter(
        indexed, lambda e: F.size(F.filter(indexed, lambda o: (o["key"] == e["key"]) & (o["i"] > e["i"]))) == 0
    )
    return F.transform(last, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))


TWO_PI = 2.0 * math.pi
