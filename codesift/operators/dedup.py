"""Exact deduplication of code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COLLECTION_ORDER = ["query_idx", "repo_rank", "file_rank"]


def content_hash(files: DataFrame) -> DataFrame:
    """Lower-case hex MD5 of the UTF-8 bytes of ``code``; no normalisation."""
    return files.select("file_id", F.md5(F.col("code").cast("binary")).alias("content_hash"))


def dedup_exact(files: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Keep, among rows with equal code, the first in ``order`` (collection order by default).

    The winner per hash is found by an aggregation over ``(hash, order, file_id)`` only, so a hash shared by
    a large share of the rows (a vendored module) is reduced in every task before the shuffle and never
    gathers its copies in one task; the winners are then semi-joined back by ``file_id``. Idempotent.
    """
    order = list(order or COLLECTION_ORDER)
    keyed = files.select("file_id", F.md5(F.col("code").cast("binary")).alias("_h"), *order)
    winners = keyed.groupBy("_h").agg(F.min(F.struct(*order, "file_id")).alias("_w")).select(
        F.col("_w.file_id").alias("file_id")
    )
    return files.join(winners, "file_id", "left_semi")
