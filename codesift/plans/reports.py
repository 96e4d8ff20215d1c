"""The labelled-corpus build with its written tables and stage report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesift.functions.facts import with_facts
from codesift.operators import dedup as DD
from codesift.operators import profile as PR
from codesift.plans import corpus as P
from codesift.session import work_root
from codesift.sources import versioned

LABELLED_COLUMNS = [
    "file_id", "repo", "repo_url", "stars", "file_path", "file_size", "mi_score", "avg_cc", "max_cc", "loc",
    "lloc", "sloc", "comments", "blank", "comment_ratio", "quality_label", "code",
]


def build_labeled_dataset(spark: SparkSession, root: str, out: str | None = None) -> tuple[DataFrame, dict]:
    """Run selection, collection, dedup, measurement and labelling; write every table of the build.

    Writes ``raw_files``, ``labelled``, ``rejected`` (unparseable files with their error kind), ``funnel`` and
    ``label_distribution`` under ``out``. By default that is the next version of the folder's labelled dataset,
    which replaces the one before once all tables are there. Nothing is written when no file is collected. The raw table is written first and read back, so every later stage starts from it
    and the selection is never recomputed. Returns the labelled table read back and the paths.
    """
    out = out or versioned.next_version(spark, P.table_root(spark, root, "labelled_dataset"))
    paths = {name: f"{out}/{name}" for name in ("raw_files", "labelled", "rejected", "funnel", "label_distribution")}
    work_root(spark)
    raw = P.raw_files(spark, root).checkpoint(eager=True)
    if raw.isEmpty():
        return spark.createDataFrame([], P_labelled_schema(spark)), paths
    raw.write.mode("overwrite").parquet(paths["raw_files"])
    raw = spark.read.parquet(paths["raw_files"])
    unique = DD.dedup_exact(raw).select(*P.LABELLED_META)
    facts = with_facts(unique, keep=P.LABELLED_META)
    facts.where(~F.col("ok")).select("file_id", "repo", "file_path", "error_kind", "error_line") \
        .write.mode("overwrite").parquet(paths["rejected"])
    P.labelled(facts).select(*LABELLED_COLUMNS).write.mode("overwrite").parquet(paths["labelled"])
    labelled = spark.read.parquet(paths["labelled"])
    PR.stage_funnel(raw, DD.dedup_exact(raw), labelled).write.mode("overwrite").parquet(paths["funnel"])
    PR.label_distribution(labelled).write.mode("overwrite").parquet(paths["label_distribution"])
    versioned.complete(spark, out)
    return labelled, paths


def P_labelled_schema(spark: SparkSession):
    from pyspark.sql import types as T

    return T.StructType([
        T.StructField("file_id", T.LongType()), T.StructField("repo", T.StringType()),
        T.StructField("repo_url", T.StringType()), T.StructField("stars", T.LongType()),
        T.StructField("file_path", T.StringType()), T.StructField("file_size", T.LongType()),
        T.StructField("mi_score", T.DoubleType()), T.StructField("avg_cc", T.DoubleType()),
        T.StructField("max_cc", T.LongType()), T.StructField("loc", T.LongType()),
        T.StructField("lloc", T.LongType()), T.StructField("sloc", T.LongType()),
        T.StructField("comments", T.LongType()), T.StructField("blank", T.LongType()),
        T.StructField("comment_ratio", T.DoubleType()), T.StructField("quality_label", T.StringType()),
        T.StructField("code", T.StringType()),
    ])
