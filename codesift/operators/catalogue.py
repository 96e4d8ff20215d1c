"""Repository catalogue: merging crawls, matching searches and selecting repositories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

CATALOGUE_COLUMNS = [
    "repo_id", "full_name", "html_url", "language", "stars", "size_kb", "topics", "is_fork",
    "default_branch", "created_at", "crawled_at",
]


def merge_repo_snapshots(crawls: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """One current row per repository: the values of its latest crawl.

    ``catalogue`` is an earlier result to upsert into. A later crawl replaces the stored row; an earlier crawl
    arriving late, or the same crawls again, leave it unchanged, so the merge is idempotent. Rows equal in
    ``(repo_id, crawled_at)`` are copies of one crawl. The reduction is an aggregation, so each task keeps
    only its latest row per repository before the shuffle.
    """
    rows = crawls.select(*CATALOGUE_COLUMNS)
    if catalogue is not None:
        rows = catalogue.select(*CATALOGUE_COLUMNS).unionByName(rows)
    latest = rows.groupBy("repo_id").agg(
        F.max_by(F.struct(*CATALOGUE_COLUMNS), F.col("crawled_at")).alias("r")
    )
    return latest.select("r.*")


def filter_repos(specs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Every (search, repository) pair where the repository meets the search's criteria.

    Lower-cased language equals the search language (null never matches), stars above ``min_stars``, size below
    ``max_size_kb`` when set, the topic present ignoring case when set, and no forks. The language is an
    equality key, so the search table (a handful of rows) is broadcast into a hash join.
    """
    repos = catalogue.select(
        "repo_id", "full_name", "html_url", "stars", "size_kb", "is_fork", "topics",
        F.lower("language").alias("lang"),
    ).where(~F.coalesce(F.col("is_fork"), F.lit(False)))
    s = specs.select("query_idx", "language", "min_stars", "max_size_kb", "topic", "max_repos")
    topic_ok = F.col("topic").isNull() | F.exists(
        F.coalesce(F.col("topics"), F.array().cast("array<string>")),
        lambda t: F.lower(t) == F.lower(F.col("topic")),
    )
    cond = (
        (repos["lang"] == s["language"])
        & (repos["stars"] > s["min_stars"])
        & (s["max_size_kb"].isNull() | (repos["size_kb"] < s["max_size_kb"]))
    )
    joined = repos.join(F.broadcast(s), cond, "inner").where(topic_ok)
    return joined.select(
        F.col("query_idx").cast("int").alias("query_idx"), "repo_id", "full_name", "stars", "html_url", "max_repos"
    )


def _selection_order():
    return [F.col("stars").desc(), F.col("full_name").asc(), F.col("repo_id").asc()]


SELECTION_SCHEMA = "query_idx int, repo_rank int, repo_id bigint, full_name string, html_url string, stars bigint"


def _greedy_pick(quotas: dict[int, int]):
    """Sequential choice over the bounded candidate set: searches in order, skipping chosen repositories."""

    def pick(pdf):
        import pandas as pd

        chosen: set[int] = set()
        rows = []
        for q in sorted(quotas):
            pool = pdf[pdf["query_idx"] == q].sort_values("cand_rank")
            rank = 0
            for rec in pool.itertuples(index=False):
                if rank >= quotas[q]:
                    break
                if rec.repo_id in chosen:
                    continue
                rank += 1
                chosen.add(rec.repo_id)
                rows.append((q, rank, rec.repo_id, rec.full_name, rec.html_url, rec.stars))
        return pd.DataFrame(rows, columns=["query_idx", "repo_rank", "repo_id", "full_name", "html_url", "stars"])

    return pick


def select_repos_per_search(specs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Search by search in ``query_idx`` order, the most-starred matches not chosen by an earlier search.

    A skipped repository uses no quota. A search can skip at most the repositories chosen before it, so only
    its first ``sum(max_repos)`` matches can ever be picked. One ranking pass keeps that many per search (a
    top-k window, reduced in every task before the shuffle, so a popular search never gathers all its
    matches in one task). The sequential choice then runs over that bounded set, at most
    ``searches * sum(max_repos)`` rows, as one grouped pandas step. The search table is configuration of a
    few rows; it is read to size the bound and to know the quotas.
    """
    spec_rows = specs.select("query_idx", "max_repos").collect()
    quotas = {int(r.query_idx): int(r.max_repos or 0) for r in spec_rows}
    bound = max(sum(quotas.values()), 1)
    matches = filter_repos(specs, catalogue)
    ranked = matches.withColumn(
        "cand_rank", F.row_number().over(Window.partitionBy("query_idx").orderBy(*_selection_order()))
    ).where(F.col("cand_rank") <= F.lit(bound))
    candidates = ranked.select("query_idx", "cand_rank", "repo_id", "full_name", "html_url", "stars")
    return candidates.groupBy(F.lit(0).alias("_all")).applyInPandas(_greedy_pick(quotas), SELECTION_SCHEMA)


def selection_bound(specs: DataFrame) -> int:
    """Largest number of repositories any selection can hold: the sum of the search quotas."""
    row = specs.agg(F.sum("max_repos").alias("n")).collect()[0]
    return int(row.n or 0)
