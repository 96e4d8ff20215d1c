"""Jobs over the labelled corpus: text features, profiles and model preparation. Each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesift.functions import columns as C
from codesift.operators import dedup as DD
from codesift.operators import lint as L
from codesift.operators import prep as PP
from codesift.operators import profile as PR
from codesift.operators import syntax as S
from codesift.operators import text as TX
from codesift.plans import corpus as P
from codesift.plans import features as FB
from codesift.plans import reports
from codesift.session import run_folder
from codesift.sources import state_io


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return reports.build_labeled_dataset(spark, root)[0]


# text -----------------------------------------------------------------------------------------------------
def normalize_code(spark: SparkSession, root: str) -> DataFrame:
    return TX.normalize_code(_labelled(spark, root))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return TX.term_counts(TX.normalize_code(_labelled(spark, root)))


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Fit the vocabulary and save it, with df and idf, as a state table."""
    labelled = _labelled(spark, root)
    counts = TX.term_counts(TX.normalize_code(labelled))
    vocabulary = TX.fit_vocabulary(counts, labelled.count())
    path = run_folder(spark, "state")
    state_io.write_state(vocabulary, path, "vocabulary")
    return state_io.read_state(spark, path, "vocabulary", state_io.VOCABULARY_SCHEMA)


def tfidf_weights(spark: SparkSession, root: str) -> DataFrame:
    return FB.build(spark, root).weights


def tfidf_matrix(spark: SparkSession, root: str) -> DataFrame:
    fb = FB.build(spark, root)
    return TX.tfidf_matrix(fb.weights, fb.vocabulary, fb.labelled)


def top_terms_per_label(spark: SparkSession, root: str) -> DataFrame:
    fb = FB.build(spark, root)
    return TX.top_terms_per_label(fb.weights, fb.labelled.select("file_id", "quality_label"))


def apply_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Weight every deduplicated file with the saved vocabulary (df and idf from the state, not refitted)."""
    fb = FB.build(spark, root)
    path = run_folder(spark, "state")
    state_io.write_state(fb.vocabulary, path, "vocabulary")
    saved = state_io.read_state(spark, path, "vocabulary", state_io.VOCABULARY_SCHEMA)
    files = P.deduplicated(spark, root)
    return TX.tfidf_weights(TX.term_counts(TX.normalize_code(files)), saved)


# profiles -------------------------------------------------------------------------------------------------
def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return PR.column_profile(_labelled(spark, root))


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return PR.label_distribution(_labelled(spark, root))


def stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    labelled, paths = reports.build_labeled_dataset(spark, root)
    return spark.read.parquet(paths["funnel"])


def _features(spark: SparkSession, root: str) -> FB.FeatureBuild:
    return FB.build(spark, root)


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    return PR.describe(PR.to_long(_features(spark, root).features, PP.NUMERIC_FEATURES))


def approx_describe_features(spark: SparkSession, root: str) -> DataFrame:
    return PR.describe(PR.to_long(_features(spark, root).features, PP.NUMERIC_FEATURES), approx=True)


def parse_error_rate(spark: SparkSession, root: str) -> DataFrame:
    ast = S.ast_features(P.corpus_facts(spark, root))
    agg = ast.agg(F.sum("ast_parse_error").cast("bigint").alias("errors"), F.count("*").alias("files"))
    return agg.select(
        "errors", F.col("files").cast("bigint"),
        F.when(F.col("files") > 0, C.round_half_even(100.0 * F.col("errors") / F.col("files"), 2)).alias("pct"),
    )


def _labelled_lint(spark: SparkSession, root: str) -> DataFrame:
    labelled = _labelled(spark, root)
    lint = L.lint_counts(P.corpus_facts(spark, root))
    return labelled.select("file_id", "quality_label").join(lint, "file_id")


def lint_by_label(spark: SparkSession, root: str) -> DataFrame:
    joined = _labelled_lint(spark, root)
    return joined.groupBy("quality_label").agg(
        C.round_half_even(F.avg("lint_errors"), 3).alias("mean_errors"),
        C.round_half_even(F.avg("lint_warnings"), 3).alias("mean_warnings"),
        C.round_half_even(F.avg("lint_total"), 3).alias("mean_total"),
    )


def box_stats_by_label(spark: SparkSession, root: str) -> DataFrame:
    joined = _labelled_lint(spark, root)
    measures = ["lint_errors", "lint_warnings", "lint_per_loc"]
    long = joined.select("quality_label", *[F.col(m).cast("double").alias(m) for m in measures]).unpivot(
        "quality_label", measures, "measure", "value"
    )
    return PR.box_stats(long, ["quality_label", "measure"]).select(
        "quality_label", "measure", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def label_correlation(spark: SparkSession, root: str) -> DataFrame:
    fb = _features(spark, root)
    table = fb.features.join(fb.encoded.select("file_id", "y"), "file_id")
    return PR.label_correlation(table, PP.NUMERIC_FEATURES)


def split_distribution(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window

    fb = _features(spark, root)
    joined = fb.split.join(fb.labelled.select("file_id", "quality_label"), "file_id")
    counts = joined.groupBy("split", "quality_label").agg(F.count("*").alias("n"))
    total = F.sum("n").over(Window.partitionBy("split"))
    return counts.select("split", "quality_label", "n", C.round_half_even(100.0 * F.col("n") / total, 1).alias("pct"))


def dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    fb = _features(spark, root)
    v = len(fb.vocab_terms)
    sizes = {r.split: r.n for r in fb.split.groupBy("split").agg(F.count("*").alias("n")).collect()}
    row = (fb.n_files, 26 + v, 9, 13, 4, v, sizes.get("train", 0), sizes.get("test", 0))
    return spark.createDataFrame(
        [row], "files bigint, features bigint, metric_features bigint, ast_features bigint, lint_features bigint, "
               "tfidf_features bigint, train_rows bigint, test_rows bigint",
    )


def head_tail(spark: SparkSession, root: str, n: int = 5, end: str = "head") -> DataFrame:
    labelled = _labelled(spark, root)
    order = F.col("file_id").asc() if end == "head" else F.col("file_id").desc()
    return labelled.orderBy(order).limit(n).select("file_id", "repo", "file_path", "mi_score", "avg_cc", "quality_label")


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    labelled = _labelled(spark, root)
    return labelled.dropna(subset=["code", "quality_label"]).select("file_id", "quality_label")


DEFAULT_COLUMNS = ["file_id", "repo", "file_path", "mi_score", "avg_cc", "quality_label"]


def select_columns(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    labelled = _labelled(spark, root)
    wanted = [c for c in (names or DEFAULT_COLUMNS) if c in labelled.columns]
    return labelled.select(*wanted)


def fill_missing(spark: SparkSession, root: str) -> DataFrame:
    return PP.fill_missing(_features(spark, root).features)[1]


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).features


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Encode labels and save the label map ``(y, label)`` as a state table."""
    fb = _features(spark, root)
    state_io.write_state(fb.label_map, run_folder(spark, "state"), "label_map")
    return fb.encoded


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return _features(spark, root).split


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Fit the scaler on the training rows, write scaled train and test rows, and return the state."""
    fb = _features(spark, root)
    rows, state = fb.scaled()
    out = run_folder(spark, "scaled")
    rows.write.mode("overwrite").partitionBy("split").parquet(out)
    table = state_io.scaler_table(spark, PP.feature_names(fb.vocab_terms), state)
    state_io.write_state(table, out + "_state", "scaler")
    return table


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return PP.class_weights(_features(spark, root).split)


def write_feature_splits(spark: SparkSession, root: str) -> DataFrame:
    """Write unscaled features with label, and the scaled splits keyed by file_id and y; read them back."""
    fb = _features(spark, root)
    out = run_folder(spark, "feature_splits")
    unscaled = fb.features.join(fb.encoded.select("file_id", "y"), "file_id")
    unscaled.write.mode("overwrite").parquet(f"{out}/features")
    rows, _ = fb.scaled()
    rows.write.mode("overwrite").partitionBy("split").parquet(f"{out}/scaled")
    back = spark.read.parquet(f"{out}/scaled")
    return back.groupBy("split").agg(F.count("*").alias("rows"))


def fitted_state_io(spark: SparkSession, root: str) -> DataFrame:
    """Write vocabulary, label map and scaler, read them back (a missing state reads as empty)."""
    fb = _features(spark, root)
    _, state = fb.scaled()
    path = run_folder(spark, "state")
    scaler = state_io.scaler_table(spark, PP.feature_names(fb.vocab_terms), state)
    written = {
        "vocabulary": state_io.write_state(fb.vocabulary, path, "vocabulary"),
        "label_map": state_io.write_state(fb.label_map, path, "label_map"),
        "scaler": state_io.write_state(scaler, path, "scaler"),
    }
    rows = []
    for name, schema in (("vocabulary", state_io.VOCABULARY_SCHEMA), ("label_map", state_io.LABEL_MAP_SCHEMA),
                         ("scaler", state_io.SCALER_SCHEMA)):
        rows.append((name, state_io.read_state(spark, path, name, schema).count()))
    del written
    return spark.createDataFrame(rows, "state string, rows bigint")


def build_feature_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Scaled train and test rows with the vocabulary, label map and scaler saved beside them."""
    fb = _features(spark, root)
    rows, state = fb.scaled()
    out = run_folder(spark, "feature_dataset")
    rows.write.mode("overwrite").partitionBy("split").parquet(f"{out}/rows")
    state_io.write_state(fb.vocabulary, out, "vocabulary")
    state_io.write_state(fb.label_map, out, "label_map")
    state_io.write_state(state_io.scaler_table(spark, PP.feature_names(fb.vocab_terms), state), out, "scaler")
    return spark.read.parquet(f"{out}/rows")
