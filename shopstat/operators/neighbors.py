"""Exact k-nearest-neighbour search: a grid for few features, and blocks of distances for many.

Training rows are placed in a grid whose cell edges are approximate
quantiles of each feature, so cells hold similar numbers of rows even when
the data crowd around a centre.
Each place that is searched from looks first into its own cell alone: the k-th
best distance there bounds how far its neighbours can be. Where that cell holds
fewer than k rows, the block of cells around it is taken, then one three times
as wide, until there are k. The search itself reads only the cells within the
bound. Candidates are ranked by (distance, training key), so ties break the same
way a full scan would.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstat.session import ship_package
from shopstat.workspace import solid

BLOCK_PAIRS = 1 << 21  # distances worked out together
MOST_QUERIES = 20_000  # rows that every task gets to search for


def _with_cells(df: DataFrame, edges: dict[str, list[float]], value: str, cell: str) -> DataFrame:
    """Add the 0-based cell of each feature, found by binary search in its inner edges.

    ``value`` and ``cell`` prefix the columns read (by feature) and added (by number); values past the ends go to the end cells.
    """
    for i, (feature, inner) in enumerate(edges.items()):
        if inner:
            split = Bucketizer(splits=[-math.inf, *inner, math.inf], inputCol=f"{value}{feature}", outputCol=f"{cell}{i}", handleInvalid="keep")
            df = split.transform(df).withColumn(f"{cell}{i}", F.col(f"{cell}{i}").cast("long"))
        else:
            df = df.withColumn(f"{cell}{i}", F.lit(0).cast("long"))
    return df


def _spread(df: DataFrame, first: Sequence[Column], last: Sequence[Column]) -> DataFrame:
    """A copy of each row for every cell (c0, c1, ...) from ``first`` to ``last``."""
    for i, (low, high) in enumerate(zip(first, last)):
        df = df.withColumn(f"c{i}", F.explode(F.sequence(low, high)))
    return df


def _dist2(features: Sequence[str]) -> Column:
    return sum((F.col(f"qx_{f}") - F.col(f"tx_{f}")) ** 2 for f in features)


def _bounds(places: DataFrame, train: DataFrame, edges: dict[str, list[float]], want: int) -> DataFrame:
    """For each distinct place (qx_...), the ``_bound`` that the squared distances of its ``want`` nearest rows do not pass."""
    place = [f"qx_{f}" for f in edges]
    cell, own = [f"c{i}" for i in range(len(edges))], [f"qc{i}" for i in range(len(edges))]
    train = train.select(*cell, *[f"tx_{f}" for f in edges])
    pending = _with_cells(places, edges, "qx_", "qc")
    done = []
    r = 0
    while True:
        block = _spread(pending, [F.greatest(F.col(c) - r, F.lit(0)) for c in own],
                        [F.least(F.col(c) + r, F.lit(len(inner))) for c, inner in zip(own, edges.values())])
        near = block.join(train, cell, "left").withColumn("dist2", _dist2(list(edges)))
        # the join has put the rows of one cell together, so grouping by the cell too spares a shuffle
        group = [*place, *own, *(cell if r == 0 else [])]
        w = Window.partitionBy(*group).orderBy(F.col("dist2").asc_nulls_last())
        best = near.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= want)
        found = solid(best.groupBy(*group).agg(F.count("dist2").alias("_found"), F.max("dist2").alias("_bound")))
        done.append(found.filter(F.col("_found") == want).select(*place, "_bound"))
        pending = found.filter(F.col("_found") < want).select(*place, *own)
        if pending.isEmpty():
            break
        r = max(1, 3 * r)
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def knn_join(train: DataFrame, queries: DataFrame, features: Sequence[str], k: int,
             train_key: Sequence[str], query_key: Sequence[str], payload: Sequence[str] = (),
             per_cell: int | None = None) -> DataFrame:
    """The k nearest training rows of each query row: (query_key..., rank, payload..., dist2).

    Rows with a null or NaN feature are left out.
    """
    features, train_key, query_key, payload = list(features), list(train_key), list(query_key), list(payload)
    train, queries = without_missing(train, features), without_missing(queries, features)
    d = len(features)
    n = train.count()
    if n == 0:
        raise ValueError("no training rows")
    per_cell = per_cell or max(4 * k, 16)
    cells = max(1, int((n / per_cell) ** (1.0 / d)))
    probs = [i / cells for i in range(1, cells)]
    quantiles = train.select(*[F.col(f).cast("double").alias(f) for f in features]).stat.approxQuantile(
        features, probs, 1.0 / (4 * cells)) if probs else [[] for _ in features]
    edges = {f: sorted(set(q)) for f, q in zip(features, quantiles)}

    tr = train.select(
        *[F.col(c).alias(f"t_{c}") for c in train_key], *[F.col(c).alias(f"t_{c}") for c in payload],
        *[F.col(f).cast("double").alias(f"tx_{f}") for f in features],
    )
    # Of training rows with equal features only the first k by key can be among the nearest.
    equal = Window.partitionBy(*[f"tx_{f}" for f in features]).orderBy(*[f"t_{c}" for c in train_key])
    tr = tr.withColumn("_turn", F.row_number().over(equal)).filter(F.col("_turn") <= k).drop("_turn")
    tr = solid(_with_cells(tr, edges, "tx_", "c"))
    qk, place = [f"q_{c}" for c in query_key], [f"qx_{f}" for f in features]
    wanted = queries.select(
        *[F.col(c).alias(f"q_{c}") for c in query_key],
        *[F.col(f).cast("double").alias(f"qx_{f}") for f in features],
    )
    want = min(k, n)
    wanted = wanted.join(_bounds(wanted.select(*place).distinct(), tr, edges, want), place)
    # the cells within the bound, and a little more, so that rounding leaves none out
    far = F.sqrt("_bound")
    for f in features:
        x = F.col(f"qx_{f}")
        reach = far + (F.abs(x) + far) * 1e-15 + 1e-150
        wanted = wanted.withColumns({f"low_{f}": F.nanvl(x - reach, F.lit(-math.inf)), f"high_{f}": F.nanvl(x + reach, F.lit(math.inf))})
    wanted = _with_cells(_with_cells(wanted, edges, "low_", "first"), edges, "high_", "last")
    wanted = _spread(wanted, [F.col(f"first{i}") for i in range(d)], [F.col(f"last{i}") for i in range(d)])
    near = wanted.select(*qk, *place, "_bound", *[f"c{i}" for i in range(d)]).join(tr, [f"c{i}" for i in range(d)])
    near = near.withColumn("dist2", _dist2(features)).filter(F.col("dist2") <= F.col("_bound"))
    w = Window.partitionBy(*qk).orderBy("dist2", *[f"t_{c}" for c in train_key])
    return near.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= want).select(
        *[F.col(f"q_{c}").alias(c) for c in query_key], "rank",
        *[F.col(f"t_{c}").alias(f"nn_{c}") for c in payload], "dist2",
    )


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each row of ``x`` to each row of ``y``, added up feature by feature, so that equal rows tie."""
    out = np.zeros((len(x), len(y)))
    for a, b in zip(x.T, y.T):
        out += (a[:, None] - b[None, :]) ** 2
    return out


def without_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows without a null or NaN in ``columns``; one condition a column, as the planner takes very long over one about many."""
    for c in columns:
        df = df.where(F.col(c).isNotNull() & ~F.isnan(c))
    return df


def distance_blocks(batches: Iterator[pa.RecordBatch], features: int, queries: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of the batches, whose first columns are the features, with their squared distances to all queries, a block at a time."""
    rows = max(1, BLOCK_PAIRS // max(1, len(queries)))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part, squared_distances(np.column_stack([part.column(i).to_numpy() for i in range(features)]), queries)


def nearest_in_full(train: DataFrame, queries: DataFrame, features: Sequence[str], k: int, train_key: str, query_key: str, payload: str) -> DataFrame:
    """The k training rows nearest to each of a stated set of queries, for any number of features: (query_key, rank, nn_payload, dist2).

    With many features no partition of space spares distances, so every task compares its training rows
    with all queries, in blocks, and hands on its own k nearest of each. Up to MOST_QUERIES rows can be
    searched for at once; training rows may be any number. Ties go to the smaller training key. Rows with
    a null feature are left out.
    """
    features = list(features)
    places = [f"x{i}" for i in range(len(features))]
    values = [F.col(f).cast("double").alias(x) for f, x in zip(features, places)]
    wanted = without_missing(queries.select(F.col(query_key).alias("key"), *values), places).limit(MOST_QUERIES + 1).toPandas()
    if len(wanted) > MOST_QUERIES:
        raise ValueError(f"at most {MOST_QUERIES} rows can be searched for at once")
    points, names = wanted[places].to_numpy(), wanted["key"].tolist()
    ship_package(train.sparkSession)
    rows = without_missing(train.select(*values, F.col(train_key).alias("t_key"), F.col(payload).alias("nn")), places)
    schema = queries.select(F.lit(0).alias("query")).schema.add("dist2", "double")
    for field in rows.select("t_key", "nn").schema:
        schema = schema.add(field)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for part, far in distance_blocks(batches, len(features), points):
            limit = np.partition(far, min(k, len(far)) - 1, axis=0)[min(k, len(far)) - 1]
            row, query = np.nonzero(far <= limit)
            found = pa.table({"query": pa.array(query, pa.int32()), "dist2": far[row, query], **{c: part.column(c).take(pa.array(row)) for c in ("t_key", "nn")}})
            found = pa.concat_tables([best, found]) if best is not None else found
            found = found.sort_by([("query", "ascending"), ("dist2", "ascending"), ("t_key", "ascending")])
            query = found["query"].to_numpy()
            place = np.arange(len(query)) - np.searchsorted(query, query)
            best = found.filter(pa.array(place < k)).combine_chunks()
        if best is not None:
            yield from best.to_batches()

    order = Window.partitionBy("query").orderBy("dist2", "t_key")
    found = rows.mapInArrow(search, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    if not names:
        return found.select(F.lit(None).cast(queries.schema[query_key].dataType).alias(query_key), "rank", F.col("nn").alias(f"nn_{payload}"), "dist2").limit(0)
    keys = train.sparkSession.createDataFrame(list(enumerate(names)), queries.select(F.lit(0).alias("query"), query_key).schema)
    return found.join(F.broadcast(keys), "query").select(query_key, "rank", F.col("nn").alias(f"nn_{payload}"), "dist2")


def knn_vote(neighbors: DataFrame, query_key: Sequence[str], label: str, ks: Sequence[int]) -> DataFrame:
    """Majority label among the k nearest for each k; a tie goes to the smallest label."""
    ks_arr = F.array(*[F.lit(int(k)) for k in ks])
    exploded = neighbors.select(*query_key, "rank", F.col(label).alias("_lab"), F.explode(ks_arr).alias("k"))
    votes = exploded.filter(F.col("rank") <= F.col("k")).groupBy(*query_key, "k", "_lab").agg(
        F.count(F.lit(1)).alias("_n")
    )
    best = votes.groupBy(*query_key, "k").agg(
        F.min_by("_lab", F.struct((-F.col("_n")).alias("a"), F.col("_lab").alias("b"))).alias("predicted")
    )
    return best.select(*query_key, F.col("k").cast("int").alias("k"), "predicted")
