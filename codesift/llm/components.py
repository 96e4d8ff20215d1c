"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesift.llm.common import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links lead to, for every id in the links (``a``, ``b``).

    Each round ties all larger neighbours of an id to its smallest one, then all smaller ones, until every id
    hangs on the smallest of its component. The number of rounds grows with the logarithm of the longest path.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = saved(links, "components")
    before = _state(links)
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
        links = saved(smaller.union(least.withColumnRenamed("least", "b")).distinct(), "components")
        after = _state(links)
        if after == before:
            break
        before = after
    leaves = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return leaves.union(links.select("b", "b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
