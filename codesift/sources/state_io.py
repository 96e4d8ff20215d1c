"""Fitted state tables (vocabulary, label map, scaler): written as JSON lines, read with declared schemas.

A state that was never written reads as an empty table, not an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VOCABULARY_SCHEMA = "term string, term_index int, df bigint, idf double"
LABEL_MAP_SCHEMA = "y int, label string"
SCALER_SCHEMA = "feature string, position int, mean double, scale double"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_state(df: DataFrame, root: str, name: str) -> str:
    path = _path(root, name)
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def read_state(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    path = _path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).json(path)


def scaler_table(spark: SparkSession, names: list[str], state: list[tuple[float, float]]) -> DataFrame:
    """One row per feature, in feature order: ``feature, position, mean, scale``."""
    rows = [(n, i, float(m), float(s)) for i, (n, (m, s)) in enumerate(zip(names, state))]
    return spark.createDataFrame(rows, SCALER_SCHEMA)
