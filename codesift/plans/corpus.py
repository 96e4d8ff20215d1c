"""Building blocks shared by the corpus jobs: read the tables, select, collect, deduplicate, parse."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesift.functions.facts import with_facts
from codesift.operators import catalogue as CAT
from codesift.operators import collect as COL
from codesift.operators import dedup as DD
from codesift.operators import lint as L
from codesift.operators import metrics as M
from codesift.operators import scoring as SC
from codesift.operators import syntax as S
from codesift.operators import tree as TR
from codesift.session import work_root
from codesift.sources.tables import read_table


def data_key(root: str) -> str:
    """Short stable name of a data folder, to keep its tables apart in the work folder."""
    return hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]


def table_root(spark: SparkSession, root: str, table: str) -> str:
    return f"{work_root(spark)}/tables/{data_key(root)}/{table}"


def catalogue(spark: SparkSession, root: str) -> DataFrame:
    return CAT.merge_repo_snapshots(read_table(spark, root, "repo_snapshots"))


def selection(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The selected repositories and the bound on their number (the sum of the search quotas)."""
    from codesift.session import ship_package

    ship_package(spark)
    specs = read_table(spark, root, "search_specs")
    return CAT.select_repos_per_search(specs, catalogue(spark, root)), CAT.selection_bound(specs)


def raw_files(spark: SparkSession, root: str, query_idx: int | None = None) -> DataFrame:
    """The collected files of the selected repositories (of one search when ``query_idx`` is given)."""
    selected, bound = selection(spark, root)
    if query_idx is not None:
        selected = selected.where(F.col("query_idx") == query_idx)
    return COL.scan_source_files(selected, read_table(spark, root, "tree_entries"), bound)


def deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated collected files. The collected files (bounded by the search quotas) are checkpointed
    first, so the hash aggregation and the semi-join back read them instead of re-running the selection."""
    work_root(spark)
    raw = raw_files(spark, root).checkpoint(eager=True)
    return DD.dedup_exact(raw).select("file_id", "repo", "repo_url", "stars", "file_path", "file_size", "code")


def corpus_facts(spark: SparkSession, root: str, keep: list[str] | None = None) -> DataFrame:
    """Facts of every deduplicated file, parsed once and checkpointed.

    The checkpoint (in the shared checkpoint folder) cuts the lineage of selection, collection and
    deduplication, so the many branches built on the facts (metrics, syntax, lint joins) neither re-run the
    Python pass nor re-plan the selection, and a lost executor recomputes from the checkpoint.
    """
    work_root(spark)
    return with_facts(deduplicated(spark, root), keep=keep).checkpoint(eager=True)


def rule_signals(facts: DataFrame) -> DataFrame:
    """Per file: file_metrics (null when unparseable), unrounded syntax features and lint counts."""
    ok = F.col("ok")
    metrics = [F.when(ok, e).alias(n) for n, e in zip(M.METRIC_COLUMNS, M.metric_columns())]
    base = facts.select("file_id", "ok", *metrics, *S.ast_feature_columns())
    return base.join(L.lint_counts(facts), "file_id", "left")


def labelled(facts_with_meta: DataFrame) -> DataFrame:
    """Labelled rows of the parseable files: metadata, the nine metrics, the label and the code."""
    parsed = facts_with_meta.where("ok")
    out = parsed.select(
        "file_id", "repo", "repo_url", "stars", "file_path", "file_size", *M.metric_columns(), "code"
    )
    return out.select(
        "file_id", "repo", "repo_url", "stars", "file_path", "file_size", *M.METRIC_COLUMNS,
        SC.quality_label(F.col("mi_score"), F.col("avg_cc")).alias("quality_label"), "code",
    )


LABELLED_META = ["file_id", "repo", "repo_url", "stars", "file_path", "file_size", "code"]
