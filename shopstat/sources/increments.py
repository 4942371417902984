"""Keyed tables that take in only the files that are new since their last load.

A load reads the new or changed files, keeps one row per key and writes these rows, sorted by key,
as a segment. Readers merge the segments; the later load wins. Where the segments before it hold no
more than twice as much, a load merges them into its own, so a table has few segments, each row is
rewritten a few times in all, and a small load leaves a large table alone.

A segment counts once its note is written, so a load that stops half-way changes nothing and its
files are read again. Loads of one table run one after the other.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstat import workspace
from shopstat.operators.relational import latest_per_key

NOTE = "_LOADED"


def _files(spark: SparkSession, path: str) -> dict[str, tuple[str, int]]:
    """The files of a table: a mark that changes with the file, to its path and size."""
    found = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime").collect()
    return {f"{f.path} {f.length} {f.modificationTime.timestamp()}": (f.path, f.length) for f in found}


def segments(spark: SparkSession, table_dir: str) -> list[dict]:
    """The notes of the segments in use, newest first: ``path``, ``since``, ``bytes`` read and ``files``."""
    found: list[dict] = []
    for path in workspace.versions(spark, table_dir):
        if found and path >= found[-1]["since"]:
            continue  # merged into the segment before
        note = workspace.read_text_file(spark, f"{path}/{NOTE}")
        if note is not None:
            found.append(json.loads(note) | {"path": path})
    return found


def load_new_files(
    spark: SparkSession, source: str, table_dir: str, key: str, rows: Callable[[list[str]], DataFrame]
) -> DataFrame | None:
    """Bring the table in ``table_dir`` up to date with the files at ``source`` and return it.

    ``rows(paths)`` gives the rows of some files, at most one for each ``key``. None if there is no file yet.
    """
    stored = segments(spark, table_dir)
    known = {mark for s in stored for mark in s["files"]}
    new = {mark: file for mark, file in _files(spark, source).items() if mark not in known}
    if new:
        size = sum(length for _, length in new.values())
        merged = []
        for segment in stored:
            if segment["bytes"] > 2 * size:
                break
            merged.append(segment)
            size += segment["bytes"]
        path = workspace.new_version_dir(table_dir)
        # the load's place in time is the part of the folder name that orders the folders
        load = rows([name for name, _ in new.values()]).withColumn("_load", F.lit(path.rsplit("/", 1)[1]))
        if merged:
            load = latest_per_key(load.unionByName(spark.read.parquet(*[s["path"] for s in merged])), key, ["_load"])
        load.repartitionByRange(key).sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
        note = {
            "since": merged[-1]["since"] if merged else path,
            "bytes": size,
            "files": [*new, *(mark for s in merged for mark in s["files"])],
        }
        workspace.write_text_file_once(spark, f"{path}/{NOTE}", json.dumps(note))
        stored = [note | {"path": path}, *stored[len(merged):]]
    if not stored:
        return None
    table = spark.read.parquet(*[s["path"] for s in stored])
    return (table if len(stored) == 1 else latest_per_key(table, key, ["_load"])).drop("_load")
