"""Ranks over a whole table without moving it into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codesift.session import work_root


def with_rank(rows: DataFrame, by: Column, name: str) -> DataFrame:
    """``rows`` with ``name``: 1 + the number of rows whose ``by`` is higher. Rows must have a value.

    Rows are sorted into ranges, of which only the sizes are added up in one place; equal values share a range.
    """
    work_root(rows.sparkSession)
    dealt = rows.withColumn("_by", by).repartitionByRange(F.col("_by").desc()).withColumn("_range", F.spark_partition_id())
    dealt = dealt.checkpoint(eager=True)  # the borders of the ranges must not move
    sizes = dealt.groupBy("_range").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.rank().over(Window.partitionBy("_range").orderBy(F.col("_by").desc()))
    ranked = dealt.withColumn("_rank", within).join(F.broadcast(sizes), "_range")
    return ranked.withColumn(name, (F.col("_before") + F.col("_rank")).cast("bigint")).drop("_by", "_range", "_rank", "_before")
