"""Restartable streams that keep a "latest row per key" state table.

A file stream is read with a declared schema and each micro-batch is handled
in ``foreachBatch``. The state is log-structured: a micro-batch writes only its
own latest row per key as a new delta folder named by its batch id, so the
work per batch grows with the batch, not with the state. Every
``compact_every`` batches, a compaction merges the newest base with the
deltas written since into a new base version. A reader takes the newest
committed base and the deltas after it and keeps, per key, the row with the
greatest order tuple.

The merge is idempotent and order-free, so when a stream restarts and Spark
replays its last uncommitted batch, the replay's delta adds identical rows
and changes nothing. Spark's checkpoint records which files were consumed,
so no line is lost or applied twice. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shopstat import workspace
from shopstat.operators.relational import latest_per_key

_DELTA = re.compile(r"^batch-(\d{12})-[0-9a-f]+$")
_BASE = re.compile(r"^v-\d{20}-[0-9a-f]{8}-upto-(-?\d+)$")


def file_stream(spark: SparkSession, folder: str, name: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` in ``folder``, a single file or a folder of files, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, path = workspace._fs(spark, f"{folder}/{name}")
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(f"{folder}/{name}")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _committed_children(spark: SparkSession, folder: str, pattern: re.Pattern) -> list[tuple[int, str]]:
    fs, p = workspace._fs(spark, folder)
    if not fs.exists(p):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = pattern.match(name)
        if m and st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}/{workspace.COMMITTED}")):
            out.append((int(m.group(1)), f"{folder}/{name}"))
    return sorted(out)


def _base(spark: SparkSession, state_dir: str) -> tuple[int, str | None]:
    """(last batch id folded into the newest committed base, its path)."""
    path = workspace.current_version(spark, f"{state_dir}/base")
    if path is None:
        return -1, None
    m = _BASE.match(path.rsplit("/", 1)[1])
    return (int(m.group(1)), path) if m else (-1, path)


def batches_since_base(spark: SparkSession, state_dir: str) -> tuple[str | None, list[tuple[int, str]]]:
    """The newest base, if any, and the id and folder of each batch written since."""
    upto, base = _base(spark, state_dir)
    return base, [(b, p) for b, p in _committed_children(spark, f"{state_dir}/deltas", _DELTA) if b > upto]


def drain(rows: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_dir: str, mode: str = "append") -> None:
    """Give ``write`` all that the stream ``rows`` has to offer, batch by batch, and stop."""
    query = (
        rows.writeStream.foreachBatch(write)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_state(spark: SparkSession, state_dir: str, key: str, order: Sequence[str]) -> DataFrame | None:
    """The current state: per key, the greatest row of the newest base and the deltas after it."""
    base, batches = batches_since_base(spark, state_dir)
    paths = ([base] if base else []) + [path for _, path in batches]
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    # each folder holds a key once, so only several of them have anything to merge
    return latest_per_key(rows, key, order) if len(paths) > 1 else rows


def run_latest_state(
    stream: DataFrame,
    key: str,
    order: Sequence[str],
    state_dir: str,
    checkpoint_dir: str,
    prepare: Callable[[DataFrame, int], DataFrame] | None = None,
    compact_every: int = 20,
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame | None:
    """Drain ``stream`` into the state at ``state_dir``; returns the final state.

    ``prepare(batch, batch_id)`` may reshape a batch first (validate, write side
    outputs); it must itself be idempotent per batch id. If it reads the batch
    more than once, costly work on each row belongs in ``parse(batch)``: what that
    returns is computed once and held on disk, not in memory, until the batch is written.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse(batch).persist(StorageLevel.DISK_ONLY) if parse else batch
        try:
            rows = prepare(parsed, batch_id) if prepare else parsed
            delta = f"{state_dir}/deltas/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
            latest_per_key(rows, key, order).write.mode("errorifexists").parquet(delta)
        finally:
            if parse:
                parsed.unpersist()
        if batch_id % compact_every == compact_every - 1:
            merged = read_state(spark, state_dir, key, order)
            if merged is not None:
                name = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}-upto-{batch_id}"
                merged.write.mode("errorifexists").parquet(f"{state_dir}/base/{name}")

    drain(stream, apply, checkpoint_dir)
    return read_state(spark, state_dir, key, order)
