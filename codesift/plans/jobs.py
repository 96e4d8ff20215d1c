"""One job per published query. Each takes ``(spark, root)``, where ``root`` is a folder holding the tables
as ``<name>.parquet``, and returns a DataFrame. Jobs that must persist results write them under the shared
work folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesift.functions import columns as C
from codesift.functions.facts import with_facts
from codesift.operators import catalogue as CAT
from codesift.operators import collect as COL
from codesift.operators import dedup as DD
from codesift.operators import lint as L
from codesift.operators import metrics as M
from codesift.operators import scoring as SC
from codesift.operators import syntax as S
from codesift.operators import tree as TR
from codesift.plans import corpus as P
from codesift.session import run_folder, work_root
from codesift.sources import bucketed, versioned
from codesift.sources.tables import arriving, read_table


# catalogue and trees --------------------------------------------------------------------------------------
def merge_repo_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the crawls into the catalogue table (one row per repository) and return the new version."""
    target = P.table_root(spark, root, "catalogue")
    merged = CAT.merge_repo_snapshots(read_table(spark, root, "repo_snapshots"), versioned.read_latest(spark, target))
    return spark.read.parquet(versioned.write_version(merged, target))


def current_tree(spark: SparkSession, root: str) -> DataFrame:
    """Merge the listings into the current-tree table by ``(repo_id, path)`` and return the table."""
    listings = read_table(spark, root, "tree_entries").select(*TR.TREE_COLUMNS)
    return bucketed.merge(listings, P.table_root(spark, root, "current_tree_buckets"), ["repo_id", "path"], TR.newest_first())


def filter_repos(spark: SparkSession, root: str) -> DataFrame:
    specs = read_table(spark, root, "search_specs")
    return CAT.filter_repos(specs, P.catalogue(spark, root)).select("query_idx", "repo_id", "full_name", "stars")


def select_repos_per_search(spark: SparkSession, root: str) -> DataFrame:
    return P.selection(spark, root)[0]


def filter_files(spark: SparkSession, root: str) -> DataFrame:
    return TR.filter_files(TR.current_tree(read_table(spark, root, "tree_entries")))


def cap_files_per_repo(spark: SparkSession, root: str) -> DataFrame:
    return TR.cap_files_per_repo(TR.current_tree(read_table(spark, root, "tree_entries")))


def attach_repo_metadata(spark: SparkSession, root: str) -> DataFrame:
    return TR.attach_repo_metadata(TR.current_tree(read_table(spark, root, "tree_entries")), P.catalogue(spark, root))


def decode_utf8(spark: SparkSession, root: str) -> DataFrame:
    return COL.decode_utf8(read_table(spark, root, "tree_entries"))


# collection -----------------------------------------------------------------------------------------------
def scan_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Collect the files of the selected repositories; they replace the raw files table unless there are none."""
    table = P.table_root(spark, root, "raw_files")
    files = P.raw_files(spark, root).checkpoint(eager=True)
    if files.isEmpty():
        return files
    return spark.read.parquet(versioned.write_version(files, table))


def union_batches(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of the per-search batches of collected files."""
    specs = sorted(r.query_idx for r in read_table(spark, root, "search_specs").select("query_idx").collect())
    batches = [P.raw_files(spark, root, q) for q in specs]
    return COL.union_batches(batches).select("file_id", "repo", "file_path", "query_idx", "repo_rank", "file_rank")


def content_hash(spark: SparkSession, root: str) -> DataFrame:
    return DD.content_hash(P.raw_files(spark, root))


def dedup_exact(spark: SparkSession, root: str) -> DataFrame:
    return DD.dedup_exact(P.raw_files(spark, root)).select("file_id", "repo", "file_path", "file_size", "code")


# parsing and metrics --------------------------------------------------------------------------------------
def parse_status(spark: SparkSession, root: str) -> DataFrame:
    return S.parse_status(P.corpus_facts(spark, root))


def line_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.line_metrics(P.corpus_facts(spark, root))


def block_complexity(spark: SparkSession, root: str) -> DataFrame:
    return M.block_complexity(P.corpus_facts(spark, root))


def file_complexity(spark: SparkSession, root: str) -> DataFrame:
    return M.file_complexity(P.corpus_facts(spark, root))


def halstead_volume(spark: SparkSession, root: str) -> DataFrame:
    return M.halstead_volume(P.corpus_facts(spark, root))


def maintainability_index(spark: SparkSession, root: str) -> DataFrame:
    return M.maintainability_index(P.corpus_facts(spark, root))


def comment_ratio(spark: SparkSession, root: str) -> DataFrame:
    return M.comment_ratio_table(P.corpus_facts(spark, root))


def file_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.file_metrics(P.corpus_facts(spark, root))


def ast_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.ast_counts(P.corpus_facts(spark, root))


def ast_max_depth(spark: SparkSession, root: str) -> DataFrame:
    return S.ast_max_depth(P.corpus_facts(spark, root))


def function_stats(spark: SparkSession, root: str) -> DataFrame:
    return S.function_stats(P.corpus_facts(spark, root))


def ast_features(spark: SparkSession, root: str) -> DataFrame:
    return S.ast_features(P.corpus_facts(spark, root))


def lint_findings(spark: SparkSession, root: str) -> DataFrame:
    return L.lint_findings(P.corpus_facts(spark, root))


def lint_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.lint_counts(P.corpus_facts(spark, root))


def lint_by_rule(spark: SparkSession, root: str) -> DataFrame:
    return L.lint_by_rule(L.lint_findings(P.corpus_facts(spark, root)))


def drop_unparseable(spark: SparkSession, root: str) -> DataFrame:
    """Parseable deduplicated files; the rejects, with their error kind, go to a side table."""
    facts = P.corpus_facts(spark, root, keep=["file_id", "repo", "file_path", "code"])
    rejects = facts.where(~F.col("ok")).select("file_id", "repo", "file_path", "code", "error_kind")
    rejects.write.mode("overwrite").parquet(run_folder(spark, "rejected_files"))
    return facts.where("ok").select("file_id", "repo", "file_path", "code")


def attach_metrics(spark: SparkSession, root: str) -> DataFrame:
    facts = P.corpus_facts(spark, root, keep=["file_id", "repo", "file_path", "file_size"])
    return facts.where("ok").select(
        "file_id", "repo", "file_path", "file_size",
        M.mi_score().alias("mi_score"), M.avg_cc().alias("avg_cc"), M.max_cc().alias("max_cc"), M.loc().alias("loc"),
    )


def quality_label(spark: SparkSession, root: str) -> DataFrame:
    return SC.label_files(M.file_metrics(P.corpus_facts(spark, root)))


def build_labeled_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Select, collect, deduplicate, measure and label; write the raw, labelled and rejected tables.

    The counts of each stage and the label distribution are written beside the tables as a small report.
    """
    from codesift.plans import reports

    return reports.build_labeled_dataset(spark, root)[0]


# rules ----------------------------------------------------------------------------------------------------
def _verdicts(spark: SparkSession, root: str) -> DataFrame:
    return SC.with_verdict(P.rule_signals(P.corpus_facts(spark, root)))


def rule_verdict(spark: SparkSession, root: str) -> DataFrame:
    return _verdicts(spark, root).select("file_id", "verdict")


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    return _verdicts(spark, root).select("file_id", "quality_score")


def verdict_confidence(spark: SparkSession, root: str) -> DataFrame:
    return _verdicts(spark, root).select("file_id", "verdict", "confidence")


def rationale(spark: SparkSession, root: str) -> DataFrame:
    return _verdicts(spark, root).select("file_id", "reasons")


def rule_vs_label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the rule verdict against the training label over the labelled files."""
    from codesift.operators import evaluate as EV

    v = _verdicts(spark, root).where("ok").select(
        "file_id", "verdict", SC.quality_label(F.col("mi_score"), F.col("avg_cc")).alias("quality_label")
    )
    return EV.confusion_counts(v, "quality_label", "verdict", SC.LABELS).select(
        F.col("actual").cast("string"), F.col("predicted").cast("string"), "n"
    )


# submissions ----------------------------------------------------------------------------------------------
def drop_blank(spark: SparkSession, root: str) -> DataFrame:
    from codesift.operators import submissions as SUB

    return SUB.drop_blank(read_table(spark, root, "submissions"))


def _submission_facts(spark: SparkSession, root: str) -> DataFrame:
    from codesift.operators import submissions as SUB

    blankless = SUB.drop_blank(read_table(spark, root, "submissions"))
    work_root(spark)
    return with_facts(blankless, keep=["submission_id"]).checkpoint(eager=True)


def analyze_submissions(spark: SparkSession, root: str) -> DataFrame:
    return SC.analyze(_submission_facts(spark, root), "submission_id")


def signal_table(spark: SparkSession, root: str) -> DataFrame:
    from codesift.operators import submissions as SUB

    return SUB.signal_table(SC.analysis_signals(_submission_facts(spark, root), "submission_id"), "submission_id")


def analyze_corpus(spark: SparkSession, root: str) -> DataFrame:
    return SC.analyze(P.corpus_facts(spark, root))


# streams --------------------------------------------------------------------------------------------------
def analyze_submissions_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the streaming analyzer over the submissions until all have arrived; return the sink's rows."""
    from codesift.streaming import submissions as STREAM
    base = run_folder(spark, "analyzer_stream")
    query = STREAM.start(spark, arriving(root, "submissions"), f"{base}/sink", f"{base}/checkpoint")
    query.awaitTermination()
    return STREAM.results(spark, f"{base}/sink")


def stream_label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Stream the tree listings into live label counts; return the counts once everything has arrived."""
    from codesift.streaming import labels as STREAM
    base = run_folder(spark, "label_stream")
    query = STREAM.start(spark, arriving(root, "tree_entries"), f"{base}/state", f"{base}/checkpoint")
    query.awaitTermination()
    return STREAM.result(spark, f"{base}/state")


# maintenance and export -----------------------------------------------------------------------------------
def refresh_labeled_dataset(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    """Merge newly listed files into a labelled table instead of rebuilding it.

    The listings up to ``cutoff`` (by default the median ``listed_at``, so that both parts are real) build the
    first labelled table; the rest arrive as new listings. Only files of the selected repositories whose
    collected set changed are measured again: rows of unchanged files are carried over, changed paths are
    replaced, new files inserted and files no longer collected deleted. The merged table is written as a new
    version of a versioned table, so a refresh stopped midway is simply run again.
    """
    from codesift.plans import refresh

    return refresh.refresh_job(spark, root, cutoff)


def approx_distinct_code_per_repo(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct eligible contents per repository (about 1% relative error).

    Contents are hashed where they are read, so only their digests are shuffled.
    """
    current = TR.current_tree(read_table(spark, root, "tree_entries").withColumn("content", F.md5("content")))
    eligible = current.where(TR.is_eligible_file() & F.col("content").isNotNull())
    return eligible.groupBy("repo_id").agg(
        F.approx_count_distinct("content", rsd=0.01).cast("bigint").alias("distinct_contents")
    )


def export_dataset_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the labelled table as CSV and read it back losslessly with the declared schema."""
    from codesift.plans import reports
    from codesift.sources import csv_io

    labelled = reports.build_labeled_dataset(spark, root)[0]
    path = run_folder(spark, "csv_export")
    csv_io.write_csv(labelled, path)
    back = csv_io.read_csv(spark, path, labelled.schema)
    return back.select("file_id", "repo", "file_path", "mi_score", "avg_cc", "max_cc", "quality_label")
