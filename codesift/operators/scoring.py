"""Labels, verdicts, scores and reasons: explainable rules over the metric, syntax and lint signals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codesift.operators import lint as L
from codesift.operators import metrics as M
from codesift.operators import syntax as S

LABELS = ["bad", "good", "medium"]

# Thresholds of the training label (defaults).
GOOD_MI = 65.0
GOOD_CC = 5.0
BAD_MI = 40.0
BAD_CC = 10.0


def quality_label(mi: Column, cc: Column, good_mi=GOOD_MI, good_cc=GOOD_CC, bad_mi=BAD_MI, bad_cc=BAD_CC) -> Column:
    """Training label from the rounded MI and average complexity; the first matching rule wins."""
    return (
        F.when((mi >= good_mi) & (cc <= good_cc), F.lit("good"))
        .when((mi < bad_mi) | (cc > bad_cc), F.lit("bad"))
        .otherwise(F.lit("medium"))
    )


def label_files(metrics: DataFrame, **thresholds) -> DataFrame:
    return metrics.select(
        "file_id", "mi_score", "avg_cc", quality_label(F.col("mi_score"), F.col("avg_cc"), **thresholds).alias("quality_label")
    )


# Signals: mi, avg_cc, max_cc, lint_errors, lint_total, doc_ratio, depth, functions, parse_error.
def _sig(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def verdict() -> Column:
    mi, cc, mx = _sig("mi_score"), _sig("avg_cc"), _sig("max_cc")
    errors, total, depth = _sig("lint_errors"), _sig("lint_total"), _sig("ast_max_depth")
    parse_error = _sig("ast_parse_error") == 1
    return (
        F.when(parse_error | (errors >= 3) | (mi < 40) | (cc > 10) | (mx > 15), F.lit("bad"))
        .when((mi >= 65) & (cc <= 5) & (total <= 1) & (depth <= 10), F.lit("good"))
        .otherwise(F.lit("medium"))
    )


def quality_score() -> Column:
    raw = (
        0.5 * _sig("mi_score") - 2.5 * _sig("avg_cc") - 1.0 * _sig("lint_total") - 0.5 * _sig("ast_max_depth")
        + 10.0 * _sig("ast_docstring_ratio") + 2.0 * _sig("ast_functions")
    )
    return F.least(F.greatest(raw.cast("double"), F.lit(0.0)), F.lit(100.0))


def confidence(label: Column) -> Column:
    mi, cc = _sig("mi_score").cast("double"), _sig("avg_cc").cast("double")
    errors, total = _sig("lint_errors"), _sig("lint_total")
    good = 0.68 + F.least((mi - 60) / 120, F.lit(0.20)) + F.least((5 - F.least(cc, F.lit(5.0))) / 50, F.lit(0.08))
    bad = 0.72 + F.least((10 - F.least(mi, F.lit(10.0))) / 40, F.lit(0.12)) + F.least((errors + total) / 60, F.lit(0.10))
    medium = 0.60 + F.least(F.abs(mi - 55) / 120, F.lit(0.10))
    raw = F.when(label == "good", good).when(label == "bad", bad).otherwise(medium)
    return F.least(F.greatest(raw, F.lit(0.55)), F.lit(0.98))


def reasons() -> Column:
    """Ordered reason codes; ``no_strong_signal`` alone when no other applies."""
    mi, cc = _sig("mi_score"), _sig("avg_cc")
    errors, total = _sig("lint_errors"), _sig("lint_total")
    codes = F.array_compact(F.array(
        F.when(_sig("ast_parse_error") == 1, F.lit("parse_error")),
        F.when(errors > 0, F.lit("lint_errors")).when(total == 0, F.lit("lint_clean")),
        F.when(mi >= 65, F.lit("mi_high")).when(mi < 40, F.lit("mi_low")),
        F.when(cc <= 5, F.lit("cc_low")).when(cc > 10, F.lit("cc_high")),
        F.when(_sig("ast_docstring_ratio") > 0, F.lit("documented")),
        F.when(_sig("ast_max_depth") > 10, F.lit("deep_nesting")),
    ))
    return F.when(F.size(codes) > 0, codes).otherwise(F.array(F.lit("no_strong_signal")))


def with_verdict(signals: DataFrame) -> DataFrame:
    """Add ``verdict``, ``confidence``, ``quality_score`` and ``reasons`` to a table of signals."""
    return (
        signals.withColumn("verdict", verdict())
        .withColumn("confidence", confidence(F.col("verdict")))
        .withColumn("quality_score", quality_score())
        .withColumn("reasons", reasons())
    )


ANALYSIS_COLUMNS = [
    "verdict", "confidence", "quality_score", "reasons", "parse_error", "mi_score", "avg_cc", "max_cc", "loc",
    "ast_max_depth", "lint_errors", "lint_total",
]


def analyze(facts: DataFrame, id_col: str = "file_id") -> DataFrame:
    """The snippet analyzer over a table of facts: verdict, confidence, score and reasons per row.

    Unparseable code is kept: its metrics are 0 except ``loc`` = max(line count, 1), its syntax flag is set,
    and lint counts use that ``loc``. Ratios are rounded for display (arguments 2 places, docstrings 3).
    """
    scored = with_verdict(analysis_signals(facts, id_col)).withColumn("parse_error", F.col("ast_parse_error") == 1)
    return scored.select(id_col, *ANALYSIS_COLUMNS)


def analysis_signals(facts: DataFrame, id_col: str = "file_id") -> DataFrame:
    """All eighteen named signals of the analyzer, wide, for the long-form signal table."""
    ok = F.col("ok")
    cols = []
    for name, expr in zip(M.METRIC_COLUMNS, M.metric_columns()):
        zero = F.lit(0.0) if name in ("mi_score", "avg_cc", "comment_ratio") else F.lit(0).cast("bigint")
        if name == "loc":
            zero = F.greatest(F.col("loc_text"), F.lit(1)).cast("bigint")
        cols.append(F.coalesce(F.when(ok, expr), zero).alias(name))
    loc = F.when(ok, F.col("loc_text")).otherwise(F.greatest(F.col("loc_text"), F.lit(1)))
    base = facts.select(id_col, *cols, *S.ast_feature_columns(args_places=2, doc_places=3))
    renamed = facts.withColumnRenamed(id_col, "file_id") if id_col != "file_id" else facts
    lint = L.lint_counts(renamed, loc=loc)
    if id_col != "file_id":
        lint = lint.withColumnRenamed("file_id", id_col)
    return base.join(lint, id_col, "left")
