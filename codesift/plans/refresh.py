"""Incremental refresh of the labelled corpus.

Selection and collection are cheap metadata work and are re-run over all listings; only files whose code is
new to the table are parsed. Rows whose ``(file_id, code hash)`` already exist in the previous table are
carried over with their metrics and label, so the result equals a full rebuild while the expensive Python pass touches only the
changed and new files. What the catalogue says of a repository is always taken anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesift.functions.facts import with_facts
from codesift.operators import catalogue as CAT
from codesift.operators import collect as COL
from codesift.operators import dedup as DD
from codesift.operators import metrics as M
from codesift.plans import corpus as P
from codesift.plans import reports
from codesift.sources import versioned
from codesift.sources.tables import read_table

REFRESH_COLUMNS = ["file_id", "repo", "file_path", "mi_score", "avg_cc", "max_cc", "quality_label"]


def collected(spark: SparkSession, root: str, listings: DataFrame) -> DataFrame:
    specs = read_table(spark, root, "search_specs")
    selected = CAT.select_repos_per_search(specs, P.catalogue(spark, root))
    raw = COL.scan_source_files(selected, listings, CAT.selection_bound(specs)).checkpoint(eager=True)
    return DD.dedup_exact(raw).select(*P.LABELLED_META)


def refresh(spark: SparkSession, root: str, previous: DataFrame, listings: DataFrame, target: str) -> DataFrame:
    """Merge the labelled table ``previous`` with the corpus collected from ``listings`` (all listings so far)."""
    current = collected(spark, root, listings).withColumn("_h", F.md5(F.col("code").cast("binary")))
    old = previous.select(*reports.LABELLED_COLUMNS).withColumn("_h", F.md5(F.col("code").cast("binary")))
    measured = old.select("file_id", "_h", *M.METRIC_COLUMNS, "quality_label")
    unchanged = current.join(measured, ["file_id", "_h"])
    todo = current.join(old.select("file_id", "_h"), ["file_id", "_h"], "left_anti").drop("_h")
    fresh = P.labelled(with_facts(todo, keep=P.LABELLED_META))
    merged = unchanged.select(*reports.LABELLED_COLUMNS).unionByName(fresh.select(*reports.LABELLED_COLUMNS))
    return spark.read.parquet(versioned.write_version(merged, target))


def refresh_job(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    listings = read_table(spark, root, "tree_entries")
    if cutoff is None:
        cutoff = listings.agg(F.percentile_approx("listed_at", 0.5)).collect()[0][0]
    early = listings.where(F.col("listed_at") <= F.lit(cutoff))
    target = P.table_root(spark, root, "labelled_refresh")
    first = collected(spark, root, early)
    base = P.labelled(with_facts(first, keep=P.LABELLED_META))
    previous = spark.read.parquet(versioned.write_version(base.select(*reports.LABELLED_COLUMNS), target))
    return refresh(spark, root, previous, listings, target).select(*REFRESH_COLUMNS)
