"""Tables kept as numbered versions in one folder, safe against stopped writes."""

from __future__ import annotations

from pyspark.sql import SparkSession


def versions(spark: SparkSession, folder: str, last_part: str = "") -> tuple[list[int], int]:
    """The finished versions under ``folder``, in order, and the number for the next one.

    A version is finished once the part written last has its _SUCCESS marker.
    Folders of writes that were stopped are passed over, not reused.
    """
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    root = new_path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    finished, seen = [], [-1]
    for found in fs.listStatus(root) if fs.exists(root) else []:
        name = found.getPath().getName()
        if name.startswith("version="):
            seen.append(int(name.split("=", 1)[1]))
            if fs.exists(new_path(found.getPath(), f"{last_part}_SUCCESS")):
                finished.append(seen[-1])
    return sorted(finished), max(seen) + 1
