"""Small helpers shared by the operators: Arrow batches cut to a size, and tables kept in the shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopstat import workspace

# Arrays made from a slice take up to about a hundred times its bytes.
SLICE_BYTES = 1 << 20


def kept_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared work folder and read it back.

    Later steps start from the written rows, so a lost executor costs no recomputation of what
    came before, and a plan used twice is computed once.
    """
    spark = df.sparkSession
    path = f"{workspace.work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_runs(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """First row and end of runs of rows whose ``sizes`` add up to about ``limit``; a larger row makes a run of its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    row, done = 0, 0
    while row < len(ends):
        stop = max(row + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield row, stop
        row, done = stop, int(ends[stop - 1])


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Each batch cut into runs of rows with about ``limit`` bytes of text, with the texts (null: empty).

    A text is never cut; one longer than ``limit`` makes a run of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = pc.fill_null(batch.column(batch.schema.get_field_index("text")).cast(pa.large_string()), "")
        for row, stop in row_runs(np.asarray(pc.binary_length(texts)), limit):
            yield batch.slice(row, stop - row), texts.slice(row, stop - row)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large_string array without nulls, and where each text begins and ends in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of many runs, one after the other: starts[0], starts[0] + 1, ..., starts[1], ..."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(int(lengths.sum()))


def text_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each text's part."""
    out, full = np.zeros(len(at) - 1), at[1:] > at[:-1]
    if full.any():
        out[full] = np.add.reduceat(values, at[:-1][full])
    return out
