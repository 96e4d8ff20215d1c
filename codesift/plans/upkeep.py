"""Jobs for maintainers: copied functions, circular imports, lint against another linter, and drift of submitted code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from codesift.functions import columns as C
from codesift.functions.facts import with_facts
from codesift.functions.outline import FUNCTIONS, functions, with_outline
from codesift.operators import imports as IM
from codesift.operators import lint as L
from codesift.operators import metrics as M
from codesift.operators import prep as PP
from codesift.operators import profile as PR
from codesift.operators import submissions as SUB
from codesift.operators import syntax as S
from codesift.plans import corpus as P
from codesift.plans import grades
from codesift.session import work_root
from codesift.sources.tables import read_table


def duplicate_functions(spark: SparkSession, root: str) -> DataFrame:
    """Which functions stand in several places, within and across repositories, and could be merged?

    Names, decorators, docstrings, comments and layout do not matter. Each row names the group by its first member. Every
    distinct content is parsed once, and groups are counted before they meet their members again.
    """
    files = grades.catalogue_files(spark, root)
    contents = grades.contents_of(files.select("content_id").distinct(), read_table(spark, root, "tree_entries"))
    texts = contents.select("content_id", C.decode_dropping(F.col("content")).alias("code"))
    shapes = with_outline(texts, functions, FUNCTIONS).select("content_id", F.inline("found")).checkpoint(eager=True)
    members = files.join(shapes, "content_id").select(
        F.col("entry_id").alias("file_id"), "lineno", "repo_id", "repo", F.col("path").alias("file_path"), "name", "lines", "shape"
    )
    by_repo = members.groupBy("shape", "repo_id").agg(F.count("*").alias("n"), F.min(F.struct("file_id", "lineno")).alias("first"))
    groups = by_repo.groupBy("shape").agg(
        F.sum("n").alias("copies"), F.count("*").alias("repos"), F.min("first").alias("first")
    ).where("copies > 1")
    return members.join(groups, "shape").select(
        "file_id", "lineno", "repo", "file_path", "name", "lines", "copies", "repos",
        F.col("first.file_id").alias("group_file_id"), F.col("first.lineno").alias("group_lineno"),
    )


def import_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Which modules import each other in circles, and how many imports tie each of them to its circle?"""
    work_root(spark)
    return IM.import_cycles(IM.module_imports(read_table(spark, root, "python_modules")))


def compare_lint(spark: SparkSession, root: str) -> DataFrame:
    """How far do lint findings and another linter's report agree, by module and rule?

    Several findings or claims of one rule on one line count once. Rules that only the report knows are listed too.
    """
    work_root(spark)
    modules = read_table(spark, root, "python_modules")
    facts = with_facts(modules.select(F.col("module_id").alias("file_id"), "code")).checkpoint(eager=True)
    place = ["module_id", "line", "rule"]
    found = L.lint_findings(facts).select(F.col("file_id").alias("module_id"), "line", "rule", F.lit(1).alias("found"), F.lit(0).alias("claimed"))
    claimed = read_table(spark, root, "lint_reports").select(*place, F.lit(0).alias("found"), F.lit(1).alias("claimed"))
    places = found.unionByName(claimed).groupBy(*place).agg(F.max("found").alias("found"), F.max("claimed").alias("claimed"))
    counts = places.groupBy("module_id", "rule").agg(
        F.sum("found").alias("found"), F.sum("claimed").alias("claimed"), F.sum(F.col("found") * F.col("claimed")).alias("agreed")
    )
    return counts.join(modules.select("module_id", "module"), "module_id").select("module_id", "module", "rule", "found", "claimed", "agreed")


def _numeric_features(facts: DataFrame) -> DataFrame:
    """``file_id`` and the numeric features of every file that parses."""
    parsed = facts.where("ok").select("file_id", *M.metric_columns(), *S.ast_feature_columns())
    return parsed.join(L.lint_counts(facts), "file_id").select("file_id", *PP.NUMERIC_FEATURES)


def monitor_submission_drift(spark: SparkSession, root: str) -> DataFrame:
    """Is it time to train again? How far each feature of a month's submissions lies from the training corpus."""
    corpus = _numeric_features(P.corpus_facts(spark, root))
    submissions = read_table(spark, root, "submissions")
    texts = SUB.drop_blank(submissions).withColumnRenamed("submission_id", "file_id")
    sent = _numeric_features(with_facts(texts).checkpoint(eager=True))
    months = submissions.groupBy(F.col("submission_id").alias("file_id")).agg(F.trunc(F.min("submitted_at"), "month").alias("month"))
    return feature_drift(corpus, sent.join(months, "file_id"), PP.NUMERIC_FEATURES)


def feature_drift(corpus: DataFrame, sent: DataFrame, features: list[str]) -> DataFrame:
    """For each ``month`` of ``sent`` and feature: both means, and the largest ``distance`` of the two distributions.

    The distance is the two-sample Kolmogorov-Smirnov statistic. A month's share only steps at its own values, so the
    shares are compared at and just below these; the corpus is not repeated for each month. Rows are first counted by
    distinct value, and shares add up over values, not files. Without a corpus its mean and the distance are null.
    """
    def counted(rows: DataFrame, month: Column) -> DataFrame:
        wide = rows.select(month.cast("date").alias("month"), *[F.col(name).cast("double").alias(name) for name in features])
        long = wide.unpivot("month", features, "feature", "value").where(F.col("value").isNotNull())
        return long.groupBy("month", "feature", "value").agg(F.count("*").alias("n"))

    ours = counted(corpus, F.lit(None)).checkpoint(eager=True)
    values = counted(sent, F.col("month")).unionByName(ours)
    of_corpus = F.when(F.col("month").isNull(), F.col("n")).otherwise(0)
    feature, month = Window.partitionBy("feature"), Window.partitionBy("feature", "month")

    def share(n: Column, group: WindowSpec) -> tuple[Column, Column]:
        """The shares of values up to the row's and below it."""
        up_to = F.sum(n).over(group.orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow))
        here = F.sum(n).over(group.orderBy("value").rangeBetween(Window.currentRow, Window.currentRow))
        total = F.sum(n).over(group)
        return F.try_divide(up_to, total), F.try_divide(up_to - here, total)

    gaps = [F.abs(one - other) for one, other in zip(share(of_corpus, feature), share(F.col("n"), month))]
    mean = F.sum(F.col("n") * F.col("value")) / F.sum("n")
    by_month = values.withColumn("gap", F.greatest(*gaps)).where("month is not null").groupBy("month", "feature").agg(
        mean.alias("month_mean"), F.max("gap").alias("distance")
    )
    means = ours.groupBy("feature").agg(mean.alias("corpus_mean"))  # one row for each feature
    sizes = sent.groupBy("month").agg(F.count("*").alias("submissions"))
    return by_month.join(F.broadcast(means), "feature", "left").join(sizes, "month").select(
        "month", "feature", "submissions", "corpus_mean", "month_mean", "distance"
    )
