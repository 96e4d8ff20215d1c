"""The feature build: labelled corpus to assembled, split and scaled feature rows with their fitted state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesift.functions.facts import with_facts
from codesift.operators import lint as L
from codesift.operators import metrics as M
from codesift.operators import prep as PP
from codesift.operators import syntax as S
from codesift.operators import text as TX
from codesift.plans import reports
from codesift.session import work_root


@dataclass
class FeatureBuild:
    """Everything the feature jobs share. Each table is built once and checkpointed."""

    labelled: DataFrame
    counts: DataFrame
    vocabulary: DataFrame
    weights: DataFrame
    features: DataFrame
    label_map: DataFrame
    encoded: DataFrame
    split: DataFrame
    n_files: int
    vocab_terms: list[str]

    def scaled(self) -> tuple[DataFrame, list[tuple[float, float]]]:
        state = PP.fit_scaler(self.features, self.split, len(self.vocab_terms))
        scaled = PP.apply_scaler(self.features, state)
        rows = scaled.join(self.split, "file_id")
        return rows, state


def syntax_and_lint(labelled: DataFrame) -> DataFrame:
    """Thirteen syntax features and four lint counts per labelled file, from one parse."""
    facts = with_facts(labelled.select("file_id", "code")).checkpoint(eager=True)
    ast = facts.select("file_id", *S.ast_feature_columns())
    return ast.join(L.lint_counts(facts), "file_id", "left")


def assemble(labelled: DataFrame, syntax_lint: DataFrame, dense_tfidf: DataFrame) -> DataFrame:
    """One row per labelled file: label, the 26 numeric features and the TF-IDF array (left joins)."""
    base = labelled.select("file_id", "quality_label", *M.METRIC_COLUMNS)
    return (
        base.join(syntax_lint, "file_id", "left").join(dense_tfidf, "file_id", "left")
        .select("file_id", "quality_label", *PP.NUMERIC_FEATURES, "tfidf")
    )


def build(spark: SparkSession, root: str, labelled: DataFrame | None = None) -> FeatureBuild:
    work_root(spark)
    if labelled is None:
        labelled = reports.build_labeled_dataset(spark, root)[0]
    labelled = labelled.where(F.col("code").isNotNull() & F.col("quality_label").isNotNull())
    n_files = labelled.count()
    counts = TX.term_counts(TX.normalize_code(labelled)).checkpoint(eager=True)
    vocabulary = TX.fit_vocabulary(counts, n_files).checkpoint(eager=True)
    vocab_terms = [r.term for r in vocabulary.orderBy("term_index").collect()]
    weights = TX.tfidf_weights(counts, vocabulary).checkpoint(eager=True)
    dense = TX.dense_tfidf(weights, vocabulary, labelled)
    features = assemble(labelled, syntax_and_lint(labelled), dense).checkpoint(eager=True)
    mapping = PP.label_map(labelled).checkpoint(eager=True)
    encoded = PP.encode_labels(labelled, mapping)
    split = PP.stratified_split(encoded).checkpoint(eager=True)
    return FeatureBuild(labelled, counts, vocabulary, weights, features, mapping, encoded, split, n_files, vocab_terms)
