"""Near-duplicate embeddings: random-hyperplane hashing in several tables, exact cosines, components.

Vectors on the same side of a table's hyperplanes share a bucket. Two vectors at the least cosine
agree on one plane with probability 1 - acos(cosine) / pi, which fixes how many tables are needed
for the wanted recall. Within buckets every pair is compared exactly, so no link below the limit
is ever returned. Equal vectors are one row with a count; crowded buckets are cut in blocks, and
each pair of blocks is its own piece of work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstat.llm.components import connected_components
from shopstat.llm.frames import kept_table
from shopstat.llm.simhash import lowest_linked, whole_shards
from shopstat.session import ship_package

# Vectors that a bucket holds on average, and the most that one block of a bucket holds on average.
BUCKET_ROWS, BLOCK_ROWS = 64, 1_024


def table_plan(rows: int, least: float, recall: float) -> tuple[int, int]:
    """(planes a table, tables) for the largest label's ``rows``: small buckets at the wanted recall."""
    planes = max(4, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS)))
    together = (1 - math.acos(least) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - recall) / math.log1p(-together))


def usable(vector: str) -> F.Column:
    """True if a vector has only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def bucket_rows(vectors: DataFrame, planes: int, tables: int, seed: int) -> DataFrame:
    """Each vector once for each table, with its bucket there and its buckets in all tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides: dict[int, np.ndarray] = {}
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("embedding"))
            lengths = np.asarray(lists.value_lengths())
            values = lists.flatten().to_numpy().astype(np.float64)
            begin = np.cumsum(lengths) - lengths
            signs = np.zeros((batch.num_rows, tables), np.int32)
            for size in np.unique(lengths).tolist():
                if size not in sides:
                    sides[size] = np.random.default_rng([seed, size]).standard_normal((size, tables * planes))
                rows = np.flatnonzero(lengths == size)
                above = values[begin[rows][:, None] + np.arange(size)] @ sides[size] > 0
                signs[rows] = above.reshape(len(rows), tables, planes) @ (1 << np.arange(planes))
            flat = pa.array(signs.reshape(-1))
            signatures = pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * tables, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([*batch.columns, signatures], [*batch.schema.names, "signs"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    signed = vectors.mapInArrow(run, f"{schema}, signs ARRAY<INT>")
    return signed.select("*", F.posexplode("signs").alias("table", "side"))


def linked_vectors(vectors: DataFrame, least: float, recall: float, seed: int) -> DataFrame:
    """Links among distinct ``vectors`` (``id``, ``copies``, ``label``, ``embedding``).

    Returns ``id``, ``links`` (copies of the vectors linked with it, found in this piece of work) and
    ``low``, the smallest id it is connected with there. A pair that shares several tables counts in
    the first of them only.
    """
    ship_package(vectors.sparkSession)
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    planes, tables = table_plan(largest, least, recall)
    rows = kept_table(bucket_rows(vectors, planes, tables, seed), "embedding-buckets")
    bucket = ["label", "table", "side"]
    crowded = rows.groupBy(bucket).count().where(f"count > {BLOCK_ROWS}").select(
        *bucket, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    work = (
        rows.join(crowded, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("shard", F.xxhash64(*bucket, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("within", F.col("own") == F.col("other"))
        .withColumn("home", F.col("own") <= F.col("other"))
        .select("shard", "label", "table", "side", "within", "home", "id", "copies", "embedding", "signs")
    )

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys = table["shard"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
        ids, copies, which = (table[c].to_numpy() for c in ("id", "copies", "table"))
        label, side = table["label"].to_numpy(), table["side"].to_numpy()
        within, home = (table[c].to_numpy(zero_copy_only=False) for c in ("within", "home"))
        lists = table["embedding"].combine_chunks()
        values, begin = lists.flatten().to_numpy().astype(np.float64), np.asarray(lists.offsets, dtype=np.int64)
        begin = begin - begin[0]
        signs = table["signs"].combine_chunks().flatten().to_numpy().reshape(len(keys), -1)
        for start, stop in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if stop - start < 2:
                continue
            sizes = np.diff(begin[start : stop + 1])
            links, pairs = np.zeros(stop - start, np.int64), []
            for size in np.unique(sizes).tolist():
                rows = start + np.flatnonzero(sizes == size)
                unit = values[begin[rows][:, None] + np.arange(size)]
                norms = np.sqrt((unit * unit).sum(axis=1))
                a, b = np.nonzero((unit @ unit.T) >= least * norms[:, None] * norms)
                first = rows[a], rows[b]
                # Pairs in one block count once; of two blocks, only pairs across them. Equal hashes of
                # different buckets are told apart here too.
                good = (a < b) & (within[first[0]] | (home[first[0]] != home[first[1]]))
                for column in (label, which, side):
                    good &= column[first[0]] == column[first[1]]
                a, b = first[0][good], first[1][good]
                earliest = (signs[a] == signs[b]).argmax(axis=1) == which[a]
                a, b = a[earliest], b[earliest]
                np.add.at(links, a - start, copies[b])
                np.add.at(links, b - start, copies[a])
                pairs.append((a - start, b - start))
            found = np.flatnonzero(links)
            if len(found):
                order = np.argsort(ids[start:stop], kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order))
                low = lowest_linked(len(order), ((rank[a], rank[b]) for a, b in pairs))[rank]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[start:stop][found]), pa.array(links[found]), pa.array(ids[start:stop][order][low][found])],
                    ["id", "links", "low"],
                )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_shards(batches, "shard", BLOCK_ROWS):
            yield from compare(table)

    return work.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "id LONG, links LONG, low LONG")


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.995, seed: int = 7) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` (array of floats) and ``label``. Rows of one label whose
    cosine, in double precision, is at least ``least`` are linked; ``recall`` is the share of links at
    just that cosine that the tables find (closer pairs are found more often). A vector that is null,
    all zero, or has a null or non-finite component, and a row without a label, has no link and is
    its own component. ``kept`` marks the smallest ``vec_id`` of each component.
    """
    vectors = vectors.select("vec_id", "label", "embedding")
    groups = kept_table(
        vectors.where(F.col("label").isNotNull() & usable("embedding"))
        .groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    links = kept_table(linked_vectors(groups, least, recall, seed), "vector-links")
    components = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    found = (
        groups.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(components, "id", "left")
        .select(
            "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return vectors.join(found, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
