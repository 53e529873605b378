"""Where jobs keep written tables, checkpoints and streaming state.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  A session without that setting gets a private
folder only when it runs in local mode (tests, notebooks); on a cluster the
setting is required, since a machine-local folder would be lost with its
executor.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session."""
    d = spark.conf.get(CHECKPOINT_KEY, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs on a cluster")
    d = tempfile.mkdtemp(prefix="simlytics-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def source_key(data_dir: str) -> str:
    """Short, stable name for a source data folder.

    Written tables, progress markers and upsert state derive from one source;
    keying their folders by it keeps runs over different sources (say a test
    copy and the production feed) from resuming or merging each other's output.
    """
    norm = data_dir.rstrip("/") or "/"
    tail = re.sub(r"[^A-Za-z0-9_.-]+", "_", os.path.basename(norm))[:40] or "root"
    return f"{tail}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def table_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of a table written from the source folder ``data_dir``."""
    return os.path.join(shared_dir(spark), "tables", source_key(data_dir), name)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store it names; a store that fails raises."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def state_versions(spark: SparkSession, path: str) -> tuple[str | None, str]:
    """Folders of a table's current state (None if there is none yet) and of its next one.

    A state is written whole into the folder that is not current, and counts
    once its success mark is there, so a job that stops while writing leaves the
    last state as it was.
    """
    marks = {}
    for version in ("a", "b"):
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{version}/_SUCCESS")
        if folder_exists(spark, mark.toString()):
            store = mark.getFileSystem(spark._jsc.hadoopConfiguration())
            marks[version] = store.getFileStatus(mark).getModificationTime()
    if not marks:
        if folder_exists(spark, path) and not folder_exists(spark, f"{path}/a"):
            raise RuntimeError(f"{path} holds something else than states of this table")
        return None, f"{path}/a"
    current = max(marks, key=marks.get)
    return f"{path}/{current}", f"{path}/{'b' if current == 'a' else 'a'}"


def replace_partition(rows: DataFrame, path: str, column: str, value: object) -> None:
    """Make ``rows`` the content of one partition of the table at ``path``; no rows empty it."""
    rows.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def replace_partitions(rows: DataFrame, path: str, column: str, values: list) -> None:
    """Make ``rows`` the content of the partitions ``values``; those without rows become empty.

    Partitions with other values stay as they are.
    """
    filled = {r[0] for r in rows.select(column).distinct().collect()}
    for value in values:
        if value not in filled and folder_exists(rows.sparkSession, f"{path}/{column}={value}"):
            replace_partition(rows.limit(0), path, column, value)
    (rows.repartition(column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def has_partition(spark: SparkSession, path: str, column: str, value: object) -> bool:
    """Whether ``replace_partition`` has written this partition to its end."""
    return folder_exists(spark, f"{path}/{column}={value}/_SUCCESS")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Cuts lineage like ``checkpoint()``, but computes the plan only once (an
    eager checkpoint runs it for the action and again to write it), and the
    result survives the loss of any executor.
    """
    path = os.path.join(shared_dir(df.sparkSession), "work", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
