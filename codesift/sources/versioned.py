"""Versioned Parquet tables: each write is a new, complete version; readers take the newest complete one.

A write goes to ``<root>/v=<n+1>``. Spark writes ``_SUCCESS`` only when the job commits, so a write that was
stopped midway leaves a version without it, which readers ignore; running the write again simply produces the
next version. This gives merges that are idempotent and safe to restart, on any Hadoop-compatible store,
without a table format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root``, ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                found.append(int(name[2:]))
    return sorted(found)


def _all_versions(spark: SparkSession, root: str) -> list[int]:
    fs, path, _ = _fs(spark, root)
    if not fs.exists(path):
        return []
    return sorted(
        int(s.getPath().getName()[2:]) for s in fs.listStatus(path)
        if s.isDirectory() and s.getPath().getName().startswith("v=")
    )


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete version, or None when there is none."""
    done = versions(spark, root)
    if not done:
        return None
    return spark.read.parquet(f"{root}/v={done[-1]}")


def read_all(spark: SparkSession, root: str) -> DataFrame | None:
    """All complete versions together, for tables whose every version only adds rows; None when there is none."""
    done = versions(spark, root)
    return spark.read.parquet(*[f"{root}/v={number}" for number in done]) if done else None


def next_version(spark: SparkSession, root: str) -> str:
    """The folder of the next version, which readers ignore until it is ``complete``."""
    existing = _all_versions(spark, root)
    return f"{root}/v={(existing[-1] + 1) if existing else 1}"


def complete(spark: SparkSession, path: str) -> None:
    """Show readers a version that holds several tables or models; it replaces the one before as a whole."""
    fs, folder, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), True).close()


def latest_path(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version, or None when there is none."""
    done = versions(spark, root)
    return f"{root}/v={done[-1]}" if done else None


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version under ``root`` and return its path."""
    path = next_version(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(path)
    return path
