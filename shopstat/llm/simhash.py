"""Near-duplicate texts by SimHash fingerprints, searched with BK-trees.

A fingerprint of 64 bits is cut in four blocks; if two differ in at most three bits, one block is
equal, and of the other 48 bits, cut in four again, one part is equal too. So every link lies in
one of 16 kinds of shards, in which 28 bits are equal. Each shard gets a BK-tree: a child hangs under its parent
by the number of bits in which the two differ, and a search follows only the children whose number
is within the radius of its own. Shards are dealt out by a shuffle instead of a broadcast, since
their total size grows with the data. Equal fingerprints are one row before the search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopstat.llm.components import connected_components
from shopstat.llm.frames import kept_table, spread, text_slices
from shopstat.session import ship_package

SEED = 42
# Fingerprints searched at once in a task, and the visits of tree nodes that one step may hold.
CHUNK_ROWS, CHUNK_VISITS = 200_000, 2_000_000


def text_fingerprint_hashes(text: bytes, length: int) -> list[int]:
    words = text.lower().split()
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    if len(words) <= length:
        return [xxh64_intdigest(joined, SEED)] if words else []
    starts = [0, *(e + 1 for e in ends)]
    return [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[length - 1 :])]


def fingerprints(docs: DataFrame, length: int = 3) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` (long) of each text's shingles of ``length`` words.

    Letters A to Z are lower-cased; words are runs without ASCII white space. A shorter text is one
    shingle; a text without words (null, empty) has fingerprint 0. Repeated shingles count again.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            hashes = [np.array(text_fingerprint_hashes(t, length), ">u8") for t in texts.cast(pa.large_binary()).to_pylist()]
            out = np.zeros(len(hashes), np.int64)
            for i, h in enumerate(hashes):
                if len(h):
                    ones = np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
                    out[i] = np.packbits(2 * ones > len(h)).view(">i8")[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out)], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id LONG, fingerprint LONG")


def shard_keys(fingerprint: str) -> str:
    """SQL array of the 16 shards in which a fingerprint is searched."""
    keys = []
    for i in range(4):
        block = f"(shiftrightunsigned({fingerprint}, {16 * i}) & 65535)"
        low = f"({fingerprint} & {(1 << 16 * i) - 1}L)"
        rest = f"(shiftleft(shiftrightunsigned({fingerprint}, {16 * i + 16}), {16 * i}) | {low})" if i < 3 else low
        for j in range(4):
            keys.append(f"({(4 * i + j) << 28}L | shiftleft({block}, 12) | (shiftrightunsigned({rest}, {12 * j}) & 4095))")
    return f"array({', '.join(keys)})"


def bk_trees(bits: np.ndarray, root: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One BK-tree for each shard: codes (65 * parent + differing bits), sorted, and the child of each.

    ``root`` gives each row the first row of its shard. All trees grow together, a level at a time:
    among the rows under one parent at one distance, the first becomes the child, the others go below it.
    """
    codes, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    rows = np.flatnonzero(root != np.arange(len(bits)))
    above = root[rows]
    while len(rows):
        code, first, group = np.unique(65 * above + np.bitwise_count(bits[rows] ^ bits[above]), return_index=True, return_inverse=True)
        codes.append(code)
        children.append(rows[first])
        below = np.ones(len(rows), bool)
        below[first] = False
        rows, above = rows[below], rows[first][group[below]]
    codes, children = np.concatenate(codes), np.concatenate(children)
    order = np.argsort(codes)
    return codes[order], children[order]


def bk_links(bits: np.ndarray, root: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one shard that differ in at most ``radius`` bits, the later row first."""
    codes, children = bk_trees(bits, root)
    todo = [(np.arange(len(bits)), root)]
    while todo:
        rows, nodes = todo.pop()
        if len(rows) > CHUNK_VISITS:
            half = len(rows) // 2
            todo += [(rows[:half], nodes[:half]), (rows[half:], nodes[half:])]
            continue
        apart = np.bitwise_count(bits[rows] ^ bits[nodes]).astype(np.int64)
        near = (apart <= radius) & (nodes < rows)
        yield rows[near], nodes[near]
        low = np.searchsorted(codes, 65 * nodes + np.maximum(apart - radius, 0))
        found = np.searchsorted(codes, 65 * nodes + np.minimum(apart + radius, 64), side="right") - low
        if found.any():
            todo.append((np.repeat(rows, found), children[spread(low, found)]))


def lowest_linked(count: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``count`` rows the first row it is linked with, directly or not."""
    label = np.arange(count)
    for a, b in links:
        while len(a):
            a, b = label[a], label[b]
            a, b = np.maximum(a, b), np.minimum(a, b)
            differ = a != b
            a, b = a[differ], b[differ]
            np.minimum.at(label, a, b)
            while (label[label] != label).any():
                label = label[label]
    return label


def whole_shards(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Sorted batches put together so that all rows of a key come at once, about ``rows`` at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            keys = table[key].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def near_groups(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links between ``prints`` (``fingerprint``, distinct, and an ``id``) as edges ``a``, ``b`` of ids.

    Within a shard each group of linked fingerprints gives one edge from each member to its first,
    not all pairs, so the edges stay in proportion to the fingerprints. ``radius`` is at most 3.
    """
    if not 0 <= radius <= 3:
        raise ValueError("the shards find links of up to 3 bits")
    ship_package(prints.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_shards(batches, "shard", CHUNK_ROWS):
            keys = table["shard"].to_numpy()
            same = keys[1:] == keys[:-1]
            shared = np.concatenate([same, [False]]) | np.concatenate([[False], same])
            keys, bits = keys[shared], table["fingerprint"].to_numpy()[shared].view(np.uint64)
            ids = table["id"].to_numpy()[shared]
            label = lowest_linked(len(keys), bk_links(bits, np.searchsorted(keys, keys), radius))
            member = np.flatnonzero(label != np.arange(len(label)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[member]), pa.array(ids[label[member]])], ["a", "b"])

    shards = prints.select(F.explode(F.expr(shard_keys("fingerprint"))).alias("shard"), "fingerprint", "id")
    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(run, "a LONG, b LONG")


def near_duplicates(docs: DataFrame, length: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; the component is
    the smallest ``doc_id`` reachable over links, the document's own included. Texts without words
    share fingerprint 0 and so are one group. Repeated rows stay, each with the same result.
    """
    marked = kept_table(fingerprints(docs, length), "fingerprints")
    prints = kept_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    components = connected_components(near_groups(prints, radius))
    named = prints.join(components, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, length: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` without the documents that have a near-duplicate of smaller ``doc_id`` in their group.

    The columns stay. Rows that repeat a ``doc_id`` are kept or dropped together. Only ids are
    compared with the texts' table, and only those of documents to drop.
    """
    found = kept_table(near_duplicates(docs, length, radius), "near-duplicates")
    return docs.join(found.where("component_id <> doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
