"""Lossless CSV export: fields quoted as needed with '"' escaped by doubling, no trimming, one header row.
A null is written as the marker ``\\N`` and an empty string as ``""``, so the two stay apart; a string
that is exactly ``\\N`` would read back as null.

Read back with the same options and a declared schema, code with quotes, commas, backslashes, line breaks and
leading or trailing white space comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    opts = {k: v for k, v in _OPTIONS.items() if k != "lineSep"}
    return spark.read.schema(schema).options(**opts).option("mode", "FAILFAST").csv(path)
