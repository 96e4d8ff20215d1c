"""Declared schemas of the input tables, and readers that apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from codesift.session import run_folder

SEARCH_SPECS = T.StructType([
    T.StructField("query_idx", T.IntegerType()),
    T.StructField("language", T.StringType()),
    T.StructField("min_stars", T.LongType()),
    T.StructField("max_size_kb", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("max_repos", T.IntegerType()),
])

REPO_SNAPSHOTS = T.StructType([
    T.StructField("repo_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("html_url", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("stars", T.LongType()),
    T.StructField("size_kb", T.LongType()),
    T.StructField("topics", T.ArrayType(T.StringType())),
    T.StructField("is_fork", T.BooleanType()),
    T.StructField("default_branch", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("crawled_at", T.TimestampNTZType()),
])

TREE_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("repo_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("listed_at", T.TimestampNTZType()),
])

SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("session_id", T.StringType()),
])

PYTHON_MODULES = T.StructType([
    T.StructField("module_id", T.LongType()),
    T.StructField("module", T.StringType()),
    T.StructField("is_package", T.BooleanType()),
    T.StructField("code", T.StringType()),
])

LINT_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("module_id", T.LongType()),
    T.StructField("line", T.LongType()),
    T.StructField("rule", T.StringType()),
])

SCHEMAS = {
    "search_specs": SEARCH_SPECS,
    "repo_snapshots": REPO_SNAPSHOTS,
    "tree_entries": TREE_ENTRIES,
    "submissions": SUBMISSIONS,
    "python_modules": PYTHON_MODULES,
    "lint_reports": LINT_REPORTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def arriving(root: str, name: str) -> str:
    """The path of a table for a stream, be it one file or a folder of files.

    Streams take a single file only by a pattern, so the path is written as one that matches nothing else.
    """
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that lost executors cost no recomputation."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
