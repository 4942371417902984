"""Fingerprints of texts from closed syncmers, and how alike two texts are by them.

A stretch of 40 bytes is an anchor if the smallest hash of the 8-byte pieces in it is that of its first
or last piece. That depends on nothing outside the stretch, so a passage has the same anchors at the
same distances wherever it stands. Anchors overlap: together they cover the whole text. Two texts share
what lies between anchors that follow each other at the same distance in both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from shopstat.llm.frames import raw_bytes, row_runs
from shopstat.llm.words import mix
from shopstat.session import ship_package

INNER, SPAN = 8, 40  # bytes of an inner piece and of an anchor
LAST = SPAN - INNER  # where an anchor's last inner piece begins
PIECE = 1 << 21  # bytes looked at together; each takes about fifty bytes of memory
ANCHOR = 5  # bytes an anchor takes in a fingerprint: its distance from the one before, and four of its hash


def _inner_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the eight bytes from each place on."""
    return mix(np.ndarray((len(data) - INNER + 1,), "<u8", np.ascontiguousarray(data), strides=(1,)))


def find_anchors(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and 32-bit hashes of all anchors in texts that lie one after the other, text ``t`` from ``at[t]`` to ``at[t + 1]``.

    The first and last 40 bytes of a text are always anchors. A text of less than 40 bytes has none.
    """
    full = np.diff(at) >= SPAN
    edges = np.union1d(at[:-1][full], at[1:][full] - SPAN)
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for start in range(0, len(data) - SPAN + 1, PIECE):
        inner = _inner_hashes(data[start : start + PIECE + SPAN - 1])
        n, lowest, width = len(inner) - LAST, inner, 1
        while width < LAST:
            lowest, width = np.minimum(lowest[:-width], lowest[width:]), 2 * width
        lowest = np.minimum(lowest[:n], inner[LAST:])
        chosen = (lowest == inner[:n]) | (lowest == inner[LAST:])
        chosen[edges[np.searchsorted(edges, start) : np.searchsorted(edges, start + n)] - start] = True
        found = np.flatnonzero(chosen)
        found = found[found + start + SPAN <= at[np.searchsorted(at, found + start, side="right")]]
        total = np.zeros(len(found), np.uint64)
        for offset in range(0, LAST + 1, INNER):
            total = mix(total + inner[found + offset])
        places.append(found + start)
        hashes.append((total >> np.uint64(32)).astype(np.uint32))
    return np.concatenate(places), np.concatenate(hashes)


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text: ten hexadecimal digits an anchor, two for the distance and eight for the hash.

    Equal texts have equal fingerprints. A text of less than 40 bytes is one anchor as a whole; null and
    empty texts have an empty fingerprint. Long texts are worked through in pieces, with the same result.
    """
    data, at = raw_bytes(pc.fill_null(texts.cast(pa.large_string()), ""))
    places, hashes = find_anchors(data, at)
    short = np.flatnonzero((np.diff(at) > 0) & (np.diff(at) < SPAN))
    whole = [blake2b(data[at[t] : at[t + 1]].tobytes(), digest_size=4).digest() for t in short]
    places = np.concatenate([places, at[short]])
    order = np.argsort(places, kind="stable")
    places, hashes = places[order], np.concatenate([hashes, np.frombuffer(b"".join(whole), np.uint32)])[order]
    first = np.searchsorted(places, at)
    items = np.empty((len(places), ANCHOR), np.uint8)
    items[:, 0] = np.diff(places, prepend=0)
    items[first[:-1][first[1:] > first[:-1]], 0] = 0
    items[:, 1:] = hashes.view(np.uint8).reshape(-1, 4)
    digits = pa.py_buffer(items.tobytes().hex().encode())
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(first * 2 * ANCHOR), digits).cast(pa.string())


def _steps(prints: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor of each fingerprint its text, a hash of it with the anchor and distance before it, and the bytes it adds."""
    digits, at = raw_bytes(pc.fill_null(prints.cast(pa.large_string()), ""))
    items = np.frombuffer(bytes.fromhex(digits.tobytes().decode()), np.uint8).reshape(-1, ANCHOR)
    first = at // (2 * ANCHOR)
    own = np.ascontiguousarray(items[:, 1:]).view(np.uint32)[:, 0].astype(np.uint64)
    before, begins = np.roll(own, 1), first[:-1][first[1:] > first[:-1]]
    before[begins] = 0
    text, added = np.repeat(np.arange(len(prints)), np.diff(first)), items[:, 0].astype(np.int64)
    added[begins] = SPAN
    key = mix((before << np.uint64(32)) | own) + mix((text.astype(np.uint64) << np.uint64(8)) | items[:, 0])
    return text, key, added


def alike(a: pa.Array, b: pa.Array) -> pa.Array:
    """How much of both texts they share by their fingerprints, from 0 to 1.

    What repeats counts as often as it does in both. Two empty fingerprints are alike, an empty one
    and another are not; null is empty.
    """
    (text_a, key_a, added_a), (text_b, key_b, added_b) = _steps(a), _steps(b)
    keys, first, which = np.unique(np.concatenate([key_a, key_b]), return_index=True, return_inverse=True)
    both = np.minimum(np.bincount(which[: len(key_a)], minlength=len(keys)), np.bincount(which[len(key_a) :], minlength=len(keys)))
    text, added = np.concatenate([text_a, text_b]), np.concatenate([added_a, added_b])
    shared = np.bincount(text[first], both * added[first], len(a))
    total = np.bincount(text, added, len(a))
    return pa.array(np.where(total > 0, 2 * shared / np.maximum(total, 1), 1.0))


def _by_runs(function: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    """What ``function`` makes of the columns, a few rows at a time, so that its arrays stay small."""
    columns = tuple(pc.fill_null(c, "") for c in columns)
    sizes = sum(np.asarray(pc.binary_length(c), dtype=np.int64) for c in columns)
    parts = [function(*(c.slice(row, stop - row) for c in columns)) for row, stop in row_runs(sizes)]
    return pa.concat_arrays(parts) if parts else function(*columns)


def fingerprint(text: Column | str) -> Column:
    """The fingerprints of a column of texts."""

    def run(text: pa.Array) -> pa.Array:
        return _by_runs(fingerprints, text)

    return F.arrow_udf(run, StringType())(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How much two texts share, from 0 to 1, by the columns of their fingerprints."""

    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return _by_runs(alike, a, b)

    return F.arrow_udf(run, DoubleType())(a, b)


def with_comparisons(texts: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """``texts`` with the ``fingerprint`` of column ``text`` and how alike it is to other columns of texts.

    For each name and column in ``others`` the text columns give way to ``<name>_fingerprint`` and
    ``<name>_likeness``. This is what ``fingerprint`` and ``likeness`` give, in one pass and a few rows at a
    time. Other columns pass through, but for those that have the name of a new one.
    """
    ship_package(texts.sparkSession)
    new = [("fingerprint", "string"), *((f"{name}_{kind}", t) for name in others for kind, t in (("fingerprint", "string"), ("likeness", "double")))]
    used = [text, *others.values()]
    rest = [c for c in texts.columns if c not in used and c not in dict(new)]
    schema = texts.select(*rest).schema
    for name, kind in new:
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pc.fill_null(batch.column(i), "") for i in range(len(used))]
            sizes = sum(np.asarray(pc.binary_length(c), dtype=np.int64) for c in columns)
            for row, stop in row_runs(sizes) if batch.num_rows else ():
                part = [fingerprints(c.slice(row, stop - row)) for c in columns]
                found = [part[0], *(x for prints in part[1:] for x in (prints, alike(part[0], prints)))]
                yield pa.RecordBatch.from_arrays([*(c.slice(row, stop - row) for c in batch.columns[len(used) :]), *found], schema.names)

    return texts.select(*(F.col(c).alias(f"text_{i}") for i, c in enumerate(used)), *rest).mapInArrow(run, schema)
