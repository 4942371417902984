"""Where jobs keep results, served tables and stream state.

Everything lands under one shared root so that it survives the loss of an
executor: the folder named by ``shopstat.work.dir`` if the session sets it,
else a ``shopstat`` folder inside the session's checkpoint directory
(``spark.checkpoint.dir``). Jobs never fall back to a machine-local folder.

Tables and result folders are replaced by writing versions: each write goes to
a fresh, time-ordered sub-folder, and the current version is the newest one
whose write committed (Spark's ``_SUCCESS`` marker). A failed write never
becomes current and the previous version stays in service. Nothing is ever
deleted or overwritten, so a run never removes what an earlier run wrote.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMITTED = "_SUCCESS"
# version folders: "v-", a 20-digit nanosecond time, "-", 8 hex digits, optionally a suffix
VERSION_NAME = re.compile(r"^v-\d{20}-[0-9a-f]{8}(-.*)?$")


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("shopstat.work.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not root:
            raise RuntimeError(
                "no shared folder: set spark.checkpoint.dir or shopstat.work.dir on the session"
            )
        root = root.rstrip("/") + "/shopstat"
    return root.rstrip("/")


def source_tag(path: str) -> str:
    """Short stable tag of an input location, so state built from one input never mixes with another."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


def job_dir(spark: SparkSession, kind: str, name: str, source: str | None = None) -> str:
    parts = [work_root(spark), kind]
    if source is not None:
        parts.append(source_tag(source))
    parts.append(name)
    return "/".join(parts)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_file_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file unless it exists; written beside the target and renamed, so readers see all or nothing."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(tmp, p))


def content_tag(spark: SparkSession, *paths: str) -> str:
    """Short tag of the files below ``paths`` (names, sizes, times of change); it changes when the input does."""
    files = []
    for path in paths:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            found = fs.listStatus(p)
            files += sorted(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}" for f in found)
    return hashlib.sha1("\n".join(files).encode()).hexdigest()[:12]


def new_version_dir(table_dir: str) -> str:
    """A fresh version folder name that sorts after every earlier one."""
    return f"{table_dir}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, table_dir: str) -> list[str]:
    """The version folders of ``table_dir``, committed or not, newest first."""
    fs, p = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    names = sorted((st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()), reverse=True)
    return [f"{table_dir}/{name}" for name in names if VERSION_NAME.match(name)]


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """The newest committed version folder of ``table_dir``, if any."""
    return next((path for path in versions(spark, table_dir) if path_exists(spark, f"{path}/{COMMITTED}")), None)


def write_version(df: DataFrame, table_dir: str, fmt: str = "parquet", single_file: bool = False) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; it is current once committed."""
    path = new_version_dir(table_dir)
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").format(fmt).save(path)
    return path


def mark_done(spark: SparkSession, path: str, note: str = "") -> None:
    write_text_file_once(spark, path, note)


def solid(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the reliable checkpoint folder, computing it only once.

    The plan is persisted first so that writing the checkpoint reads the
    cached partitions instead of running the plan a second time; the cache is
    released once the checkpoint is written. The result has a short lineage.
    """
    df.persist()
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
