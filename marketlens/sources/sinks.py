"""Sinks: versioned table writes, appends and listing of versions on any Hadoop filesystem.

A job never overwrites the path it reads: each rewrite of a table goes to a new
``version=NNNNNN`` folder, and readers take the newest complete one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


DONE = "_SUCCESS"


def mark_done(spark: SparkSession, path: str) -> None:
    """Mark a version that several writes made as complete; to be called after the last one."""
    p, fs = _fs(spark, os.path.join(path, DONE))
    fs.create(p, True).close()


def list_versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Versions under ``root``: those marked as complete, or all that were ever begun."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("version=") and (not complete or exists(spark, os.path.join(root, name, DONE))):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def list_numbered(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers N of all folders ``name=N`` in ``folder``, in order."""
    p, fs = _fs(spark, folder)
    found = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(f.split("=", 1)[1]) for f in found if f.startswith(f"{name}="))


def version_path(root: str, version: int) -> str:
    return os.path.join(root, f"version={version:06d}")


def next_version(spark: SparkSession, root: str) -> int:
    v = list_versions(spark, root, complete=False)
    return (v[-1] + 1) if v else 1


def write_version(df: DataFrame, root: str, partition_by: list[str] | None = None,
                  sort_within: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table at ``root``; returns its path."""
    spark = df.sparkSession
    path = version_path(root, next_version(spark, root))
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    w = out.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Append rows to the table at ``path``, creating it when absent."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def publish(spark: SparkSession, written: str, target: str) -> None:
    """Give a folder that this run has finished writing its final name, in one step."""
    source, fs = _fs(spark, written)
    final, _ = _fs(spark, target)
    if not fs.rename(source, final):
        raise OSError(f"can't publish {written} as {target}")


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def any_file(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches the glob ``pattern``."""
    p, fs = _fs(spark, pattern)
    return bool(fs.globStatus(p))
