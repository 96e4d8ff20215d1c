"""The published classifier: a model with the vocabulary, label map and scaler that its features depend on.

All parts lie under one fixed name and are replaced in one step: a training run writes them side by side as a new
version, which later jobs see once every part is there.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesift.operators import lint as L
from codesift.operators import metrics as M
from codesift.operators import models as MD
from codesift.operators import prep as PP
from codesift.operators import syntax as S
from codesift.operators import text as TX
from codesift.plans import corpus as P
from codesift.sources import state_io, versioned

if TYPE_CHECKING:
    from codesift.plans.model_jobs import Training

METADATA = "model_name string, f1 double, accuracy double, n_features int, n_classes int, labels array<string>"


@dataclass
class Classifier:
    """A published model and its feature state, read back."""

    model: PipelineModel
    vocabulary: DataFrame
    label_map: DataFrame
    scaler: list[tuple[float, float]]
    metadata: DataFrame

    def predict(self, facts: DataFrame) -> DataFrame:
        """``file_id`` and ``label`` of every parseable file in ``facts``, which also hold its ``code``.

        Features are built as for training, with the published vocabulary and scaler; nothing is fitted.
        """
        parsed = facts.where("ok")
        measured = parsed.select("file_id", *M.metric_columns(), *S.ast_feature_columns())
        weights = TX.tfidf_weights(TX.term_counts(TX.normalize_code(parsed.select("file_id", "code"))), self.vocabulary)
        features = measured.join(L.lint_counts(facts), "file_id", "left").join(TX.dense_tfidf(weights, self.vocabulary, parsed), "file_id", "left")
        scaled = PP.apply_scaler(features.select("file_id", *PP.NUMERIC_FEATURES, "tfidf"), self.scaler)
        found = MD.predictions(self.model, MD.with_vector(scaled).withColumn("y", F.lit(0)))
        return MD.argmax_label(found, self.label_map).select("file_id", "label")


def _home(spark: SparkSession, root: str) -> str:
    return P.table_root(spark, root, "classifier")


def publish(spark: SparkSession, root: str, t: Training, name: str, model: PipelineModel, accuracy: float, f1: float) -> str:
    """Replace the published classifier of the data folder ``root``; returns where its parts lie."""
    path = versioned.next_version(spark, _home(spark, root))
    labels = [r.label for r in t.fb.label_map.orderBy("y").collect()]
    metadata = spark.createDataFrame([(name, f1, accuracy, len(t.names), len(labels), labels)], METADATA)
    model.save(f"{path}/model")
    metadata.coalesce(1).write.parquet(f"{path}/metadata")
    state_io.write_state(t.fb.vocabulary, path, "vocabulary")
    state_io.write_state(t.fb.label_map, path, "label_map")
    state_io.write_state(state_io.scaler_table(spark, PP.feature_names(t.fb.vocab_terms), t.scaler), path, "scaler")
    versioned.complete(spark, path)
    return path


def load(spark: SparkSession, root: str) -> Classifier | None:
    """The published classifier of the data folder ``root``, or None before the first training run."""
    path = versioned.latest_path(spark, _home(spark, root))
    if path is None:
        return None
    scaler = state_io.read_state(spark, path, "scaler", state_io.SCALER_SCHEMA).orderBy("position").collect()
    return Classifier(
        PipelineModel.load(f"{path}/model"),
        state_io.read_state(spark, path, "vocabulary", state_io.VOCABULARY_SCHEMA),
        state_io.read_state(spark, path, "label_map", state_io.LABEL_MAP_SCHEMA),
        [(row.mean, row.scale) for row in scaler],
        spark.read.parquet(f"{path}/metadata"),
    )
