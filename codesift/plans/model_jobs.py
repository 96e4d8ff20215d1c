"""Training, evaluation, persistence and scoring jobs. Each takes ``(spark, root)``.

Models train on the scaled training rows with ``y`` from the label map and are evaluated on the test rows.
"""

from __future__ import annotations

import copy
from collections.abc import Callable
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codesift.functions.facts import with_facts
from codesift.operators import evaluate as EV
from codesift.operators import metrics as M
from codesift.operators import models as MD
from codesift.operators import prep as PP
from codesift.operators import scoring as SC
from codesift.operators import submissions as SUB
from codesift.plans import corpus as P
from codesift.plans import features as FB
from codesift.plans import published
from codesift.session import run_folder
from codesift.sources import versioned
from codesift.sources.tables import read_table

#: Layers of each network between the features and the classes.
NETWORKS = {"dense_network": [128, 64], "sequence_network": [64, 32]}
MODEL_NAMES = ["random_forest", "gradient_boosting", *NETWORKS]


class Training:
    """Scaled, weighted train and test rows of one feature build, vectorised once."""

    def __init__(self, spark: SparkSession, root: str):
        self.fb = FB.build(spark, root)
        rows, self.scaler = self.fb.scaled()
        weights = PP.class_weights(self.fb.split).select("y", "weight")
        vec = MD.with_vector(rows.join(F.broadcast(weights), "y", "left"))
        self.rows = vec.select("file_id", "y", "split", "weight", "features").checkpoint(eager=True)
        self.names = PP.feature_names(self.fb.vocab_terms)
        self.n_classes = self.fb.label_map.count()

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test")

    def without(self, features: list[str]) -> "Training":
        """The same rows and split with some features left out of the vectors."""
        kept = [i for i, name in enumerate(self.names) if name not in features]
        other = copy.copy(self)
        other.names = [self.names[i] for i in kept]
        other.rows = VectorSlicer(inputCol="all_features", outputCol="features", indices=kept).transform(
            self.rows.withColumnRenamed("features", "all_features")).drop("all_features")
        return other

    def network(self, name: str, max_epochs: int = 100, patience: int = 10):
        """A network with the weights of its best epoch, and its history."""
        return MD.fit_network(self.train, len(self.names), max(int(self.n_classes), 2), NETWORKS[name], max_epochs, patience)

    def fit(self, name: str):
        if name in NETWORKS:
            return self.network(name)[0]
        return MD.fit({"random_forest": MD.random_forest, "gradient_boosting": MD.gradient_boosting}[name](), self.train)

    def evaluate(self, name: str, model) -> tuple[float, float]:
        r = EV.accuracy_f1(MD.predictions(model, self.test)).collect()[0]
        return float(r.accuracy), float(r.weighted_f1)


def side_by_side(spark: SparkSession, work: Callable, items: list) -> list:
    """``work`` of every item at the same time: small models leave most of a cluster idle when fitted in turn."""
    with ThreadPool(len(items)) as pool:
        return pool.map(inheritable_thread_target(spark)(work), items)


def random_forest(spark: SparkSession, root: str) -> DataFrame:
    t = Training(spark, root)
    return MD.predictions(t.fit("random_forest"), t.test)


def gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    t = Training(spark, root)
    return MD.predictions(t.fit("gradient_boosting"), t.test).select("file_id", "y", "prediction")


def neural_classifier(spark: SparkSession, root: str) -> DataFrame:
    t = Training(spark, root)
    return MD.predictions(t.fit("dense_network"), t.test)


def training_history(spark: SparkSession, root: str, max_epochs: int = 100, patience: int = 10) -> DataFrame:
    """Loss and accuracy of each epoch of a network, which is saved with the weights of its best one."""
    model, history = Training(spark, root).network("dense_network", max_epochs, patience)
    model.write().overwrite().save(f"{run_folder(spark, 'network')}/model")
    return spark.createDataFrame(
        history, "epoch int, loss double, accuracy double, val_loss double, val_accuracy double"
    )


def predict_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Training(spark, root)
    pred = MD.predictions(t.fit("random_forest"), t.test)
    return MD.argmax_label(pred, t.fb.label_map)


def _rule_predictions(spark: SparkSession, root: str) -> DataFrame:
    """A prediction table that needs no model: the rule verdict as the prediction of the training label."""
    from codesift.plans import jobs

    verdicts = jobs._verdicts(spark, root).where("ok")
    codes = {name: i for i, name in enumerate(SC.LABELS)}
    mapping = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    label = SC.quality_label(F.col("mi_score"), F.col("avg_cc"))
    return verdicts.select(
        "file_id", mapping[label].cast("int").alias("y"), mapping[F.col("verdict")].cast("int").alias("prediction")
    )


def accuracy_f1(spark: SparkSession, root: str) -> DataFrame:
    return EV.accuracy_f1(_rule_predictions(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return EV.classification_report(_rule_predictions(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return EV.confusion_matrix(_rule_predictions(spark, root), labels=[0, 1, 2])


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    t = Training(spark, root)
    model = t.fit("random_forest")
    return spark.createDataFrame(MD.importances(model, t.names), "rank int, feature string, importance double")


def _scores(spark: SparkSession, t: Training, names=MODEL_NAMES) -> tuple[DataFrame, dict]:
    def score(name):
        model = t.fit(name)
        return model, (name, *t.evaluate(name, model))

    scored = side_by_side(spark, score, list(names))
    results = spark.createDataFrame([row for _, row in scored], "model string, accuracy double, weighted_f1 double")
    return results, {row[0]: model for model, row in scored}


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    t = Training(spark, root)
    results, _ = _scores(spark, t)
    return EV.model_leaderboard(results)


def train_and_select_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the four classifiers, evaluate them on the test rows, and publish the best for later jobs."""
    t = Training(spark, root)
    results, models = _scores(spark, t)
    board = EV.model_leaderboard(results).collect()
    best = [r for r in board if r.is_best][0]
    published.publish(spark, root, t, best.model, models[best.model], best.accuracy, best.weighted_f1)
    return spark.createDataFrame(
        [(r.model, r.accuracy, r.weighted_f1, r.is_best) for r in board],
        "model string, accuracy double, weighted_f1 double, is_best boolean",
    )


def trained_model_reports(spark: SparkSession, root: str) -> DataFrame:
    """How well does each trained classifier predict each label? Counted from its written confusion matrix."""
    t = Training(spark, root)
    labels = {r.y: r.label for r in t.fb.label_map.collect()}

    def matrix(name: str) -> DataFrame:
        return EV.confusion_counts(MD.predictions(t.fit(name), t.test), "y", "prediction", sorted(labels)).withColumn("model", F.lit(name))

    name_of = F.create_map(*[F.lit(part) for pair in labels.items() for part in pair]) if labels else F.lit(None)
    every = reduce(DataFrame.unionByName, side_by_side(spark, matrix, MODEL_NAMES))
    named = every.select("model", name_of[F.col("actual")].alias("actual"), name_of[F.col("predicted")].alias("predicted"), "n")
    path = versioned.write_version(named, P.table_root(spark, root, "confusion_matrices"))
    return EV.report_by_model(spark.read.parquet(path)).select("model", "label", "support", "predicted", "correct", "precision", "recall", "f1")


def model_io(spark: SparkSession, root: str) -> DataFrame:
    """Publish a trained forest and its metadata, load both, and check the loaded model predicts the same."""
    t = Training(spark, root)
    model = t.fit("random_forest")
    acc, f1 = t.evaluate("random_forest", model)
    published.publish(spark, root, t, "random_forest", model, acc, f1)
    loaded = published.load(spark, root)
    before = MD.predictions(model, t.test).select("file_id", F.col("prediction").alias("a"))
    after = MD.predictions(loaded.model, t.test).select("file_id", F.col("prediction").alias("b"))
    differing = before.join(after, "file_id").where(F.col("a") != F.col("b")).count()
    if differing:
        raise RuntimeError(f"loaded model disagrees on {differing} rows")
    return loaded.metadata


def leakage_free_training(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every model with all features and without the label's own inputs (mi_score, avg_cc)."""
    t = Training(spark, root)
    feature_sets = {"all": t, "no_label_inputs": t.without(["mi_score", "avg_cc"])}

    def score(feature_set):
        results, _ = _scores(spark, feature_sets[feature_set])
        return [(r.model, feature_set, r.accuracy, r.weighted_f1) for r in results.collect()]

    rows = [row for part in side_by_side(spark, score, list(feature_sets)) for row in part]
    return spark.createDataFrame(rows, "model string, feature_set string, accuracy double, weighted_f1 double")


def score_new_files(spark: SparkSession, root: str) -> DataFrame:
    """The label that the published classifier gives every parseable deduplicated file. Trains one if there is none."""
    state = published.load(spark, root)
    if state is None:
        t = Training(spark, root)
        model = t.fit("random_forest")
        published.publish(spark, root, t, "random_forest", model, *t.evaluate("random_forest", model))
        state = published.load(spark, root)
    return state.predict(P.corpus_facts(spark, root, keep=["file_id", "code"]))


def classify_submissions(spark: SparkSession, root: str) -> DataFrame:
    """What does the published classifier say of each submitted snippet, and what the label's own rule?

    Nothing is fitted here if an earlier training run published its model and feature state; without one, the
    classifiers are trained first.
    """
    if published.load(spark, root) is None:
        train_and_select_model(spark, root)
    snippets = SUB.drop_blank(read_table(spark, root, "submissions")).withColumnRenamed("submission_id", "file_id")
    facts = with_facts(snippets, keep=["file_id", "code"]).checkpoint(eager=True)
    predicted = published.load(spark, root).predict(facts)
    rule = F.when(F.col("ok"), SC.quality_label(M.mi_score(), M.avg_cc()))
    return facts.select("file_id", F.col("ok").alias("parses"), rule.alias("quality_label")).join(predicted, "file_id", "left").select(
        F.col("file_id").alias("submission_id"), "parses", "quality_label", F.col("label").alias("predicted_label")
    )
