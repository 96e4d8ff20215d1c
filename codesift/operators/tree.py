"""Repository trees: current state of each path, eligibility and the per-repository file cap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

TREE_COLUMNS = ["repo_id", "path", "entry_id", "kind", "size_bytes", "content", "listed_at"]
MIN_FILE_BYTES = 500
MAX_FILE_BYTES = 50_000
FILES_PER_REPO = 30


def newest_first() -> list[Column]:
    return [F.col("listed_at").desc(), F.col("entry_id").desc()]


def current_tree(listings: DataFrame) -> DataFrame:
    """One row per ``(repo_id, path)``: the listing with the latest ``listed_at``, then the larger ``entry_id``.

    Paths compare as exact strings. A later listing replaces an earlier one whatever its kind. The window
    partitions on ``(repo_id, path)``, not on the repository, so a monorepo spreads over many tasks, and
    columns a caller does not select (such as ``content``) are pruned from the scan.
    """
    latest = Window.partitionBy("repo_id", "path").orderBy(*newest_first())
    return (
        listings.withColumn("_rn", F.row_number().over(latest))
        .where(F.col("_rn") == 1)
        .select(*TREE_COLUMNS)
    )


def is_eligible_file(kind="kind", path="path", size="size_bytes"):
    """A ``file`` whose path ends in ``.py`` exactly and whose listed size is within 500..50,000 bytes."""
    return (
        (F.col(kind) == "file")
        & F.col(path).endswith(".py")
        & F.col(size).between(MIN_FILE_BYTES, MAX_FILE_BYTES)
    )


def filter_files(current: DataFrame) -> DataFrame:
    """Current rows eligible for the corpus by name and listed size."""
    return current.where(is_eligible_file()).select("repo_id", "path", "entry_id", "size_bytes")


def breadth_first_order():
    """Fewer path components first, then the components compared one by one by code point."""
    parts = F.split(F.col("path"), "/", -1)
    return [F.size(parts).asc(), parts.asc()]


def cap_files_per_repo(current: DataFrame, k: int = FILES_PER_REPO) -> DataFrame:
    """The first ``k`` eligible files with content of each repository, breadth-first.

    The rank is a top-k window: every task keeps at most ``k`` rows per repository before the shuffle, so
    a repository holding a large share of all files costs no more than any other.
    """
    eligible = current.where(is_eligible_file() & F.col("content").isNotNull()).select(
        "repo_id", "path", "entry_id"
    )
    ranked = eligible.withColumn(
        "file_rank", F.row_number().over(Window.partitionBy("repo_id").orderBy(*breadth_first_order()))
    ).where(F.col("file_rank") <= k)
    return ranked.select("repo_id", "path", "entry_id", F.col("file_rank").cast("int"))


def attach_repo_metadata(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Current file rows with the name, address and stars of their repository's latest crawl.

    Files of repositories never crawled are left out (inner join). The planner picks the join strategy from
    measured sizes; at scale both sides are large and the join is a sort-merge join on ``repo_id``.
    """
    files = current.where(F.col("kind") == "file").select("repo_id", "path", "entry_id")
    repos = catalogue.select(
        "repo_id", F.col("full_name").alias("repo"), F.col("html_url").alias("repo_url"), "stars"
    )
    return files.join(repos, "repo_id", "inner").select(
        "repo_id", "path", "entry_id", "repo", "repo_url", "stars"
    )
