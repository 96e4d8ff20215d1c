"""Static metrics of parsed files, computed on the JVM from the syntax facts.

Every metric is an expression over one facts row (higher-order array functions), so a file's metrics
need no shuffle and all of them come out of one projection.

Definitions: McCabe cyclomatic complexity, Halstead volume, and the maintainability index of
Coleman et al., scaled to 0..100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesift.functions.columns import round_half_even

METRIC_COLUMNS = [
    "mi_score", "avg_cc", "max_cc", "loc", "lloc", "sloc", "comments", "blank", "comment_ratio",
]


def _count(arr: Column, pred) -> Column:
    return F.size(F.filter(arr, pred)).cast("bigint")


def _sum(arr: Column, value) -> Column:
    return F.aggregate(arr, F.lit(0).cast("bigint"), lambda acc, x: acc + value(x).cast("bigint"))


# lines ----------------------------------------------------------------------------------------------------
def loc() -> Column:
    return F.col("loc_text")


def blank() -> Column:
    return F.col("blank_text")


def comments() -> Column:
    return _count(F.col("lines"), lambda ln: ln["comment"])


def sloc() -> Column:
    return _count(F.col("lines"), lambda ln: ln["code"])


def lloc() -> Column:
    return F.col("statements")


def multi() -> Column:
    return _count(F.col("lines"), lambda ln: ln["multi"])


def line_metrics(facts: DataFrame) -> DataFrame:
    """Physical, logical, source, comment, blank and multi-line-string line counts of parseable files."""
    return facts.where("ok").select(
        "file_id",
        loc().alias("loc"), lloc().alias("lloc"), sloc().alias("sloc"),
        comments().alias("comments"), blank().alias("blank"), multi().alias("multi"),
    )


# complexity -----------------------------------------------------------------------------------------------
def block_scores() -> Column:
    """Array of blocks with their complexity.

    Functions and methods score 1 + their own decisions. A class with ``m`` methods scores
    ``floor(total / m) + (m > 1)`` where ``total`` is 1 + its own decisions + its methods' scores.
    """
    def score(b):
        own = 1 + b["decisions"]
        total = own + b["methods"] + b["method_decisions"]
        of_class = F.floor(total / b["methods"]) + F.when(b["methods"] > 1, 1).otherwise(0)
        return b.withField("complexity", F.when(b["methods"] > 0, of_class).otherwise(own).cast("bigint"))

    return F.transform("blocks", score)


def block_complexity(facts: DataFrame) -> DataFrame:
    """One row per function, class and method of a parseable file with its cyclomatic complexity."""
    return facts.where("ok").select("file_id", F.explode(block_scores()).alias("b")).select(
        "file_id", F.col("b.name").alias("name"), F.col("b.kind").alias("kind"),
        F.col("b.lineno").alias("lineno"), F.col("b.complexity").alias("complexity"),
    )


def total_complexity() -> Column:
    return 1 + F.col("decisions")


def avg_cc() -> Column:
    scores = F.transform(block_scores(), lambda b: b["complexity"])
    n = F.size(scores)
    mean = _sum(scores, lambda x: x) / n
    return F.when(n > 0, round_half_even(mean, 2)).otherwise(F.lit(1.0))


def max_cc() -> Column:
    scores = F.transform(block_scores(), lambda b: b["complexity"])
    return F.coalesce(F.array_max(scores), F.lit(1)).cast("bigint")


def file_complexity(facts: DataFrame) -> DataFrame:
    """Mean (2 places) and largest block complexity; 1.0 and 1 without blocks; and the total complexity."""
    return facts.where("ok").select(
        "file_id", avg_cc().alias("avg_cc"), max_cc().alias("max_cc"),
        total_complexity().alias("total_complexity"),
    )


# Halstead ---------------------------------------------------------------------------------------------------
def _operators() -> Column:
    return F.filter(F.col("lexemes"), lambda x: x["operator"])


def _operands() -> Column:
    return F.filter(F.col("lexemes"), lambda x: ~x["operator"])


def halstead_counts() -> dict[str, Column]:
    n1 = F.size(_operators()).cast("bigint")
    n2 = F.size(_operands()).cast("bigint")
    h1 = F.size(F.array_distinct(F.transform(_operators(), lambda x: x["key"]))).cast("bigint")
    # One string for each operand: Spark compares structs pair by pair, strings by their hash.
    h2 = F.size(F.array_distinct(
        F.transform(_operands(), lambda x: F.concat_ws(" ", x["ctx"].cast("string"), x["key"]))
    )).cast("bigint")
    return {"n1": n1, "n2": n2, "h1": h1, "h2": h2}


def volume_of(n1: Column, n2: Column, h1: Column, h2: Column) -> Column:
    vocabulary = h1 + h2
    return F.when(vocabulary > 0, (n1 + n2) * F.log2(vocabulary)).otherwise(F.lit(0.0))


def halstead_volume(facts: DataFrame) -> DataFrame:
    """Operator and operand totals, distinct counts and volume of each parseable file."""
    h = halstead_counts()
    return facts.where("ok").select(
        "file_id", h["n1"].alias("n1"), h["n2"].alias("n2"), h["h1"].alias("h1"), h["h2"].alias("h2"),
    ).withColumn("volume", volume_of(F.col("n1"), F.col("n2"), F.col("h1"), F.col("h2")))


# maintainability ------------------------------------------------------------------------------------------
def maintainability(volume: Column, complexity: Column, lloc_: Column, sloc_: Column, comment_lines: Column) -> Column:
    """Unrounded maintainability index, 0..100; 100 when the volume or the logical line count is 0."""
    c = F.when(sloc_ > 0, 100.0 * comment_lines / sloc_).otherwise(F.lit(0.0))
    raw = (
        171.0 - 5.2 * F.log(volume) - 0.23 * complexity - 16.2 * F.log(lloc_)
        + 50.0 * F.sin(F.sqrt(2.46 * F.radians(c)))
    ) * 100.0 / 171.0
    return F.when((volume <= 0) | (lloc_ <= 0), F.lit(100.0)).otherwise(F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))


def mi_score() -> Column:
    h = halstead_counts()
    v = volume_of(h["n1"], h["n2"], h["h1"], h["h2"])
    return round_half_even(maintainability(v, total_complexity(), lloc(), sloc(), comments() + multi()), 2)


def maintainability_index(facts: DataFrame) -> DataFrame:
    return facts.where("ok").select("file_id", mi_score().alias("mi_score"))


def comment_ratio() -> Column:
    n = lloc()
    return F.when(n > 0, round_half_even(comments() / n, 3)).otherwise(F.lit(0.0))


def comment_ratio_table(facts: DataFrame) -> DataFrame:
    return facts.where("ok").select("file_id", comment_ratio().alias("comment_ratio"))


def metric_columns() -> list[Column]:
    """The nine metrics of one parseable file, in their published order."""
    return [
        mi_score().alias("mi_score"), avg_cc().alias("avg_cc"), max_cc().alias("max_cc"),
        loc().alias("loc"), lloc().alias("lloc"), sloc().alias("sloc"),
        comments().alias("comments"), blank().alias("blank"), comment_ratio().alias("comment_ratio"),
    ]


def file_metrics(facts: DataFrame) -> DataFrame:
    """The nine static metrics of every parseable file, in one projection of its facts."""
    return facts.where("ok").select("file_id", *metric_columns())
