"""Make the package importable on executors before a job runs Python code in tasks.

Operators that use ``mapInPandas`` or ``applyInPandas`` reference functions of
this package; Python workers must import it. When the package was not shipped
with ``--py-files``, it is zipped once per Spark application into the shared
work folder and added with ``addPyFile``.
"""

from __future__ import annotations

import hashlib
import io
import os
import zipfile

from pyspark.sql import SparkSession

_FLAG = "shopstat.shipped"


def _package_zip() -> tuple[bytes, str]:
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    buf = io.BytesIO()
    digest = hashlib.sha1()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(root)):
            for name in sorted(files):
                if not name.endswith(".py"):
                    continue
                path = os.path.join(folder, name)
                rel = os.path.relpath(path, parent)
                with open(path, "rb") as fh:
                    data = fh.read()
                digest.update(rel.encode())
                digest.update(data)
                zf.writestr(rel, data)
    return buf.getvalue(), digest.hexdigest()[:12]


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if sc.getConf().get(_FLAG, "") == "1" or getattr(sc, "_shopstat_shipped", False):
        return
    from shopstat import workspace

    data, tag = _package_zip()
    target = f"{workspace.work_root(spark)}/pyfiles/shopstat-{tag}.zip"
    if not workspace.path_exists(spark, target):
        fs, p = workspace._fs(spark, target)
        out = fs.create(p, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    sc._shopstat_shipped = True
