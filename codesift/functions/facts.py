"""The syntax fact pass as a Spark operator.

``with_facts`` sends ``(file_id, code)`` to Python in Arrow batches, where :mod:`codesift.functions.pyfacts`
parses each file once, and returns one row per file with the facts as nested arrays. Per-file metrics
are then projections of that row; callers that build several branches on the facts checkpoint them first,
so the Python pass runs once per file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from codesift.functions import columns as C
from codesift.functions import pyfacts

_CHAIN = T.ArrayType(T.StructType([
    T.StructField("scope", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("deferred", T.BooleanType()),
]))

FACT_FIELDS = [
    T.StructField("ok", T.BooleanType()),
    T.StructField("error_kind", T.StringType()),
    T.StructField("error_line", T.LongType()),
    T.StructField("py_version", T.StringType()),
    T.StructField("nodes", T.ArrayType(T.StructType([
        T.StructField("node_type", T.StringType()),
        T.StructField("depth", T.IntegerType()),
        T.StructField("n", T.IntegerType()),
    ]))),
    T.StructField("functions", T.ArrayType(T.StructType([
        T.StructField("n_args", T.IntegerType()),
        T.StructField("has_doc", T.BooleanType()),
    ]))),
    T.StructField("blocks", T.ArrayType(T.StructType([
        T.StructField("block", T.IntegerType()),
        T.StructField("parent", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("lineno", T.LongType()),
        T.StructField("last_line", T.LongType()),
        T.StructField("documented", T.BooleanType()),
        T.StructField("decisions", T.LongType()),
        T.StructField("methods", T.LongType()),
        T.StructField("method_decisions", T.LongType()),
    ]))),
    T.StructField("decisions", T.LongType()),
    T.StructField("statements", T.LongType()),
    T.StructField("lexemes", T.ArrayType(T.StructType([
        T.StructField("ctx", T.IntegerType()),
        T.StructField("operator", T.BooleanType()),
        T.StructField("key", T.StringType()),
    ]))),
    T.StructField("lines", T.ArrayType(T.StructType([
        T.StructField("line", T.IntegerType()),
        T.StructField("code", T.BooleanType()),
        T.StructField("comment", T.BooleanType()),
        T.StructField("multi", T.BooleanType()),
    ]))),
    T.StructField("names", T.LongType()),
    T.StructField("bindings", T.ArrayType(T.StructType([
        T.StructField("scope", T.IntegerType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("line", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("branch", T.StringType()),
        T.StructField("module", T.StringType()),
    ]))),
    T.StructField("uses", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("line", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("chain", _CHAIN),
    ]))),
]
FACT_NAMES = [f.name for f in FACT_FIELDS]

# Facts of a file can take many times the room of its text, so few files are held at once.
FILES_PER_BATCH = 32


def _facts_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema, keep: list[str]) -> Iterator[pa.RecordBatch]:
    parts = (batch.slice(at, FILES_PER_BATCH) for batch in batches for at in range(0, batch.num_rows, FILES_PER_BATCH))
    for batch in parts:
        arrays = [batch.column(name) for name in keep]
        with pyfacts.many_objects():
            rows = [pyfacts.extract(code) for code in batch.column("code").to_pylist()]
            for name in FACT_NAMES:
                arrays.append(pa.array([r[name] for r in rows], type=schema.field(name).type))
            del rows
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def dealt(files: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """``files`` dealt by a hash of ``key`` to ``partitions`` tasks, by default the session's shuffle partitions.

    Parsing takes long for the bytes it reads, so tasks must not be merged by their size, as adaptive execution does.
    It leaves a given number of tasks alone. Were ``key`` itself dealt by, Spark would drop this step for files that were
    grouped by ``key`` before, and then merge the tasks of that grouping.
    """
    n = partitions or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(n, F.xxhash64(key))


def with_facts(files: DataFrame, keep: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Parse ``files.code`` once per row and return ``keep`` columns plus the fact columns.

    ``keep`` defaults to ``file_id``; ``loc_text`` and ``blank_text`` (physical and blank line counts of the
    text, computed on the JVM) are always added, so that unparseable files still have a line count.

    The input is dealt to ``partitions`` tasks (the session's shuffle partitions by default), however few bytes it has.
    """
    from codesift.session import ship_package

    spark = files.sparkSession
    ship_package(spark)
    keep = list(keep or ["file_id"])
    prepared = dealt(files, keep[0], partitions).select(
        *keep,
        C.line_count(F.col("code")).alias("loc_text"),
        C.blank_line_count(F.col("code")).alias("blank_text"),
        *([] if "code" in keep else ["code"]),
    )
    passthrough = keep + ["loc_text", "blank_text"]
    out_schema = T.StructType([prepared.schema[name] for name in passthrough] + FACT_FIELDS)
    arrow_schema = to_arrow_schema(out_schema)
    return prepared.mapInArrow(lambda it: _facts_batches(it, arrow_schema, passthrough), out_schema)
