"""Collecting the source files of the selected repositories."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from codesift.functions import columns as C
from codesift.operators import tree as TR

RAW_FILE_COLUMNS = [
    "file_id", "repo", "repo_url", "stars", "file_path", "file_size", "code", "query_idx", "repo_rank", "file_rank",
]

# Above this many rows a bounded side is shuffled instead of broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_join(left: DataFrame, right: DataFrame, on, how: str, right_rows_bound: int) -> DataFrame:
    """Join with ``right`` broadcast when its row count has a proven bound under the limit."""
    if right_rows_bound <= BROADCAST_ROW_LIMIT:
        right = F.broadcast(right)
    return left.join(right, on, how)


def decode_utf8(listings: DataFrame) -> DataFrame:
    """Both decodings of every listing with content, exact repeats counted once."""
    rows = listings.where(F.col("content").isNotNull()).select("entry_id", "content").dropDuplicates(["entry_id"])
    return rows.select(
        "entry_id",
        C.is_valid_utf8(F.col("content")).alias("valid"),
        C.decode_dropping(F.col("content")).alias("code_dropped"),
        C.decode_replacing(F.col("content")).alias("code_replaced"),
    )


def scan_source_files(
    selected: DataFrame, listings: DataFrame, selection_rows: int, k: int = TR.FILES_PER_REPO
) -> DataFrame:
    """The first ``k`` eligible files of every selected repository, decoded, with repository metadata.

    ``selected`` holds the chosen repositories (at most ``selection_rows``, the sum of the search quotas).
    The current state, eligibility and breadth-first rank are computed over the narrow listing columns;
    content is then fetched only for the at most ``selection_rows * k`` winners, through a broadcast join
    whose size is bounded by the quotas, not by the data.
    """
    narrow = listings.select(
        "repo_id", "path", "entry_id", "kind", "size_bytes", "listed_at",
        F.col("content").isNotNull().alias("has_content"),
    )
    latest = Window.partitionBy("repo_id", "path").orderBy(F.col("listed_at").desc(), F.col("entry_id").desc())
    current = narrow.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
    eligible = current.where(TR.is_eligible_file() & F.col("has_content"))
    eligible = bounded_join(eligible, selected.select("repo_id"), "repo_id", "left_semi", selection_rows)
    ranked = eligible.withColumn(
        "file_rank", F.row_number().over(Window.partitionBy("repo_id").orderBy(*TR.breadth_first_order()))
    ).where(F.col("file_rank") <= k)
    winners = bounded_join(ranked, selected, "repo_id", "inner", selection_rows).select(
        F.col("entry_id").alias("file_id"),
        F.col("full_name").alias("repo"),
        F.col("html_url").alias("repo_url"),
        "stars",
        F.col("path").alias("file_path"),
        F.col("size_bytes").alias("file_size"),
        F.col("query_idx").cast("int"),
        F.col("repo_rank").cast("int"),
        F.col("file_rank").cast("int"),
    )
    content = listings.select(F.col("entry_id").alias("file_id"), "content")
    fetched = bounded_join(content, winners, "file_id", "inner", selection_rows * k)
    # Exact repeats of a listing are equal rows: keep one per file, on the bounded side.
    fetched = fetched.dropDuplicates(["file_id"])
    return fetched.select(
        "file_id", "repo", "repo_url", "stars", "file_path", "file_size",
        C.decode_dropping(F.col("content")).alias("code"),
        "query_idx", "repo_rank", "file_rank",
    )


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Bag union by column name of file batches; no row is removed or merged."""
    return reduce(lambda a, b: a.unionByName(b), batches)
