"""Profiles of a table: column completeness, label shares, stage funnel, summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from codesift.functions.columns import deviation, round_half_even


def label_distribution(labelled: DataFrame, label: str = "quality_label") -> DataFrame:
    """Files per label and their share in percent (1 place), largest first, ties by label."""
    counts = labelled.groupBy(label).agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        label, "n", round_half_even(100.0 * F.col("n") / total, 1).alias("pct")
    ).orderBy(F.col("n").desc(), F.col(label))


def stage_funnel(raw: DataFrame, deduplicated: DataFrame, labelled: DataFrame) -> DataFrame:
    """Rows after each stage of the build and rows removed by it."""
    spark = raw.sparkSession
    complete = labelled.where(F.col("code").isNotNull() & F.col("quality_label").isNotNull())
    counts = (
        raw.agg(F.lit("scraped").alias("stage"), F.lit(1).alias("stage_order"), F.count("*").alias("rows"))
        .unionByName(deduplicated.agg(F.lit("deduplicated").alias("stage"), F.lit(2).alias("stage_order"), F.count("*").alias("rows")))
        .unionByName(labelled.agg(F.lit("labelled").alias("stage"), F.lit(3).alias("stage_order"), F.count("*").alias("rows")))
        .unionByName(complete.agg(F.lit("complete").alias("stage"), F.lit(4).alias("stage_order"), F.count("*").alias("rows")))
    )
    del spark
    prev = F.lag("rows").over(Window.orderBy("stage_order"))
    return counts.select(
        "stage", F.col("stage_order").cast("int"), F.col("rows").cast("bigint"),
        F.coalesce(prev - F.col("rows"), F.lit(0)).cast("bigint").alias("removed"),
    ).orderBy("stage_order")


def column_profile(table: DataFrame) -> DataFrame:
    """Type, non-null and missing counts of every column, in one aggregation."""
    rows = table.agg(F.count("*").alias("_rows"), *[F.count(F.col(c)).alias(c) for c in table.columns])
    stack = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(table.schema[c].dataType.simpleString()).alias("dtype"),
                 F.col(c).cast("bigint").alias("non_null"))
        for c in table.columns
    ])
    long = rows.select("_rows", F.inline(stack))
    missing = F.col("_rows") - F.col("non_null")
    pct = F.when(F.col("_rows") > 0, round_half_even(100.0 * missing / F.col("_rows"), 1)).otherwise(F.lit(0.0))
    return long.select("column", "dtype", "non_null", missing.cast("bigint").alias("missing"), pct.alias("missing_pct"))


def to_long(table: DataFrame, features: list[str], key: str = "file_id") -> DataFrame:
    """``(key, feature, value)`` rows, values as doubles."""
    return table.select(key, *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        key, features, "feature", "value"
    )


def exact_quantiles(long: DataFrame, group: list[str], qs: list[float]) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics, per group.

    Values are first counted per distinct value (reduced in every task before the shuffle); the running
    counts are then taken over the distinct values of a group, never over its rows, so a group with billions
    of rows but few distinct values costs little.
    """
    values = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = values.groupBy(*group, "value").agg(F.count("*").alias("c"))
    w = Window.partitionBy(*group).orderBy("value")
    cum = counts.withColumn("hi", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))) \
        .withColumn("lo", F.col("hi") - F.col("c")).withColumn("n", F.sum("c").over(Window.partitionBy(*group)))
    out = None
    for i, q in enumerate(qs):
        pos = (F.col("n") - 1) * q
        k0, k1 = F.floor(pos), F.ceil(pos)
        at0 = F.min(F.when((F.col("lo") <= k0) & (k0 < F.col("hi")), F.col("value")))
        at1 = F.min(F.when((F.col("lo") <= k1) & (k1 < F.col("hi")), F.col("value")))
        frac = F.first(pos - F.floor(pos))
        part = cum.groupBy(*group).agg(at0.alias("a"), at1.alias("b"), frac.alias("f")).select(
            *group, (F.col("a") + (F.col("b") - F.col("a")) * F.col("f")).alias(f"q{i}")
        )
        out = part if out is None else out.join(part, group)
    return out


def describe(long: DataFrame, approx: bool = False) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per feature; quartiles exact unless ``approx``."""
    valid = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    base = valid.groupBy("feature").agg(
        F.count("*").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    if approx:
        q = valid.groupBy("feature").agg(F.percentile_approx("value", [0.25, 0.5, 0.75], 10000).alias("p"))
        q = q.select("feature", F.col("p")[0].alias("q0"), F.col("p")[1].alias("q1"), F.col("p")[2].alias("q2"))
    else:
        q = exact_quantiles(valid, ["feature"], [0.25, 0.5, 0.75])
    return base.join(q, "feature", "left").select(
        "feature", F.col("count").cast("bigint"), "mean", "std", "min",
        F.col("q0").cast("double").alias("p25"), F.col("q1").cast("double").alias("p50"),
        F.col("q2").cast("double").alias("p75"), "max",
    )


def box_stats(long: DataFrame, group: list[str]) -> DataFrame:
    """Quartiles, whiskers at 1.5 IQR and the outlier count per group."""
    q = exact_quantiles(long, group, [0.25, 0.5, 0.75]).select(
        *group, F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    joined = long.where(F.col("value").isNotNull()).join(F.broadcast(q), group)
    lo, hi = F.col("q1") - 1.5 * F.col("iqr"), F.col("q3") + 1.5 * F.col("iqr")
    inside = (F.col("value") >= lo) & (F.col("value") <= hi)
    return joined.groupBy(*group, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.count_if(~inside).cast("bigint").alias("outliers"),
    )


def label_correlation(table: DataFrame, features: list[str], target: str = "y") -> DataFrame:
    """|Pearson r| of each feature with the target (population moments), null when a std is 0."""
    y = F.col(target).cast("double")
    aggs = []
    for c in features:
        x = F.col(c).cast("double")
        aggs.append(F.try_divide(F.covar_pop(x, y), deviation(x) * deviation(y)).alias(c))
    wide = table.agg(*aggs)
    long = wide.unpivot([], features, "feature", "r")
    ranked = long.select("feature", F.abs("r").alias("abs_r")).withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("abs_r").desc_nulls_last(), F.col("feature"))).cast("int")
    )
    return ranked
