"""Where warehouse tables live, and how they are published.

Tables are Parquet folders under one root.  A table version is written once into its own
folder and never overwritten; it counts as published when Spark's job commit has
written its ``_SUCCESS`` marker.  Replaying a load therefore either finds the published
version or writes a fresh one - a half-written folder is never read.  The root defaults
to a folder under the session's ``spark.checkpoint.dir``, the shared location the
cluster names for lineage cuts, so executors on any node can read what others wrote.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Folders made by ``stage`` in this process and not yet removed.
_STAGED: set[str] = set()

# Folders that ``publish`` wrote in this process and that were not removed since.
_PUBLISHED: set[str] = set()

# What the current thread staged since it entered ``scratch``.
_SCRATCH = threading.local()


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (shared storage on a cluster).

    When none is configured and Spark runs in local mode, a fresh local folder is made
    and set; on a cluster a missing setting is an error, because a machine-local folder
    would not be visible to executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder")
        d = tempfile.mkdtemp(prefix="dimforge-")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new folder under the shared folder; return the stored rows and the folder.

    Reading the files back cuts the lineage and gives the optimizer true sizes.
    """
    path = fresh_dir(df.sparkSession, label)
    _STAGED.add(path)
    if getattr(_SCRATCH, "paths", None) is not None:
        _SCRATCH.paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``stage`` made in this run, once nothing reads it any more."""
    if path in _STAGED:
        _delete(spark, path)
        _STAGED.discard(path)


def _delete(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Remove what this thread stages inside the block when the block ends; use it around work that
    ends in a published table."""
    outer, _SCRATCH.paths = getattr(_SCRATCH, "paths", None), []
    try:
        yield
    finally:
        for path in _SCRATCH.paths:
            discard(spark, path)
        _SCRATCH.paths = outer


def withdraw(spark: SparkSession, path: str) -> bool:
    """Remove a folder that ``publish`` wrote in this run, or a partition of one; tell whether it did."""
    if not any(path == made or path.startswith(f"{made}/") for made in _PUBLISHED) or not _fs_exists(spark, path):
        return False
    _delete(spark, path)
    _PUBLISHED.discard(path)
    return True


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def path_exists(spark: SparkSession, path: str) -> bool:
    return _fs_exists(spark, path)


def is_published(spark: SparkSession, path: str) -> bool:
    return _fs_exists(spark, f"{path}/_SUCCESS")


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (a folder that must not hold a published version) and read it back.

    Reading back cuts the lineage, so later stages start from the stored table instead of
    recomputing the whole plan.
    """
    spark = df.sparkSession
    if not is_published(spark, path):
        w = df.write.mode("overwrite")
        if partition_by:
            # Rows of a partition meet first, so that it gets few files however many tasks made the rows.
            w = df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
        w.parquet(path)
        _PUBLISHED.add(path)
    return spark.read.parquet(path)
