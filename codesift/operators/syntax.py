"""Syntax-tree features from the node histogram and function facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature name -> syntax node types it counts.
NODE_COUNTS = {
    "ast_functions": ["FunctionDef"],
    "ast_classes": ["ClassDef"],
    "ast_imports": ["Import", "ImportFrom"],
    "ast_lambdas": ["Lambda"],
    "ast_comprehensions": ["ListComp", "SetComp", "DictComp", "GeneratorExp"],
    "ast_try_blocks": ["Try"],
    "ast_returns": ["Return"],
    "ast_global_vars": ["Assign", "AnnAssign", "AugAssign"],
    "ast_assert_count": ["Assert"],
}

AST_COLUMNS = [
    "ast_functions", "ast_classes", "ast_imports", "ast_max_depth", "ast_avg_args", "ast_lambdas",
    "ast_comprehensions", "ast_try_blocks", "ast_returns", "ast_global_vars", "ast_docstring_ratio",
    "ast_assert_count", "ast_parse_error",
]


def node_count(types: list[str]) -> Column:
    wanted = F.array(*[F.lit(t) for t in types])
    return F.aggregate(
        F.filter(F.col("nodes"), lambda n: F.array_contains(wanted, n["node_type"])),
        F.lit(0).cast("bigint"), lambda acc, n: acc + n["n"].cast("bigint"),
    )


def max_depth() -> Column:
    return F.coalesce(F.array_max(F.transform(F.col("nodes"), lambda n: n["depth"])), F.lit(0)).cast("bigint")


def avg_args() -> Column:
    fns = F.col("functions")
    total = F.aggregate(fns, F.lit(0).cast("bigint"), lambda acc, f: acc + f["n_args"].cast("bigint"))
    return F.when(F.size(fns) > 0, total / F.size(fns)).otherwise(F.lit(0.0))


def docstring_ratio() -> Column:
    fns = F.col("functions")
    return F.when(F.size(fns) > 0, F.size(F.filter(fns, lambda f: f["has_doc"])) / F.size(fns)).otherwise(F.lit(0.0))


def ast_counts(facts: DataFrame) -> DataFrame:
    return facts.where("ok").select("file_id", *[node_count(t).alias(name) for name, t in NODE_COUNTS.items()])


def ast_max_depth(facts: DataFrame) -> DataFrame:
    return facts.where("ok").select("file_id", max_depth().alias("ast_max_depth"))


def function_stats(facts: DataFrame) -> DataFrame:
    return facts.where("ok").select(
        "file_id", avg_args().alias("ast_avg_args"), docstring_ratio().alias("ast_docstring_ratio")
    )


def ast_feature_columns(args_places: int | None = None, doc_places: int | None = None) -> list[Column]:
    """The thirteen features; zeros and the flag for unparseable files. Ratios may be rounded."""
    from codesift.functions.columns import round_half_even

    ok = F.col("ok")
    args = avg_args() if args_places is None else round_half_even(avg_args(), args_places)
    doc = docstring_ratio() if doc_places is None else round_half_even(docstring_ratio(), doc_places)
    values = {name: node_count(t) for name, t in NODE_COUNTS.items()}
    values["ast_max_depth"] = max_depth()
    values["ast_avg_args"] = args
    values["ast_docstring_ratio"] = doc
    cols = []
    for name in AST_COLUMNS[:-1]:
        zero = F.lit(0.0) if name in ("ast_avg_args", "ast_docstring_ratio") else F.lit(0).cast("bigint")
        cols.append(F.when(ok, values[name]).otherwise(zero).alias(name))
    cols.append(F.when(ok, F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("ast_parse_error"))
    return cols


def ast_features(facts: DataFrame) -> DataFrame:
    """The thirteen syntax features of every file, unparseable ones flagged with the others 0."""
    return facts.select("file_id", *ast_feature_columns())


def parse_status(facts: DataFrame) -> DataFrame:
    return facts.select(
        "file_id", "ok",
        F.when(F.col("ok"), F.lit(None).cast("string")).otherwise(F.col("error_kind")).alias("error_kind"),
        F.when(F.col("ok"), F.lit(None).cast("bigint")).otherwise(F.col("error_line")).alias("error_line"),
    )
