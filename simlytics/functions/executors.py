"""Running this package's Python functions on executors.

Pandas UDFs and ``applyInPandas`` functions defined in this package are pickled
by reference, so workers must import ``simlytics``.  When it is not installed
on the executors, the package is zipped once per SparkContext and shipped with
``addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    base = os.path.dirname(root)
    fd, path = tempfile.mkstemp(prefix="simlytics-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, base))
    sc.addPyFile(path)
    _SHIPPED.add(key)


def spread(rows: DataFrame, *keys: str, per_core: int = 4) -> DataFrame:
    """Deal the groups of ``keys`` to enough tasks for all cores.

    For groups that are slow to work on but small in bytes: Spark would merge
    their partitions into a few tasks.  Where a single group takes seconds, more tasks
    ``per_core`` keep all cores busy to the end.
    """
    return rows.repartition(per_core * rows.sparkSession.sparkContext.defaultParallelism, *keys)
