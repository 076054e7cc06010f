"""Session helpers: checkpoint folder lookup and worker shipping."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context (``setCheckpointDir``) or the
    ``spark.checkpoint.dir`` setting. Jobs that cut lineage need it on a
    filesystem every executor can reach, so on a cluster its absence is an
    error; only a local-mode session gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and sc.master.startswith("local"):
            # One machine runs every task in local mode, so a fresh local
            # folder is shared by all of them.
            found = tempfile.mkdtemp(prefix="run-")
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared path"
        )
    return found


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the checkpoint folder for tables a job writes."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/sifter-{name}-{uuid.uuid4().hex}"


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have Hadoop's file system remove a scratch table when the application ends."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(at)


def remove_now(spark: SparkSession, path: str) -> None:
    """Remove a scratch table that this run wrote and no longer reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark._jsc.hadoopConfiguration()).delete(at, True)


def write_scratch(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a scratch path and read it back; the shuffle files behind it go at once."""
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes ``df`` once
    (an RDD checkpoint recomputes an unpersisted input to write it). The table
    survives executor loss because it lives on the shared filesystem, and goes
    when the application ends.
    """
    path = scratch_path(df.sparkSession, name)
    written = write_scratch(df, path)
    remove_at_exit(df.sparkSession, path)
    return written


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to every executor, once per application.

    Python stages (mapInArrow) import helpers from it, and executors on other
    machines have no copy of the source folder.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    name = os.path.basename(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="ship-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, files in os.walk(package):
            inside = os.path.join(name, os.path.relpath(folder, package))
            for file in files:
                if file.endswith(".py"):
                    out.write(os.path.join(folder, file), os.path.normpath(os.path.join(inside, file)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
