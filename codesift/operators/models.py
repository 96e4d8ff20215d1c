"""Classifiers of the quality label with MLlib: forest, boosted trees, feed-forward networks; prediction,
importances, training history and persistence.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    MultilayerPerceptronClassifier,
    OneVsRest,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codesift.operators import prep as PP

SEED = 42


def with_vector(rows: DataFrame) -> DataFrame:
    """``features`` vector: the numeric features, then the TF-IDF array."""
    assembled = rows.withColumn("_tfidf_vec", array_to_vector("tfidf"))
    return VectorAssembler(inputCols=PP.NUMERIC_FEATURES + ["_tfidf_vec"], outputCol="features") \
        .transform(assembled).drop("_tfidf_vec")


def random_forest(weight_col: str = "weight", trees: int = 300) -> RandomForestClassifier:
    """Balanced forest: 300 trees, at least 2 rows per leaf (so 4 to split), sqrt of the features per split.

    MLlib limits depth to 30, which stands in for unlimited depth.
    """
    return RandomForestClassifier(
        labelCol="y", featuresCol="features", weightCol=weight_col, numTrees=trees, maxDepth=30,
        minInstancesPerNode=2, featureSubsetStrategy="sqrt", seed=SEED,
    )


def gradient_boosting(rounds: int = 200) -> OneVsRest:
    """Boosted trees, one model per class against the rest: 200 rounds, rate 0.1, depth 4, subsample 0.8."""
    gbt = GBTClassifier(
        labelCol="y", featuresCol="features", maxIter=rounds, stepSize=0.1, maxDepth=4, subsamplingRate=0.8,
        minInstancesPerNode=2, seed=SEED,
    )
    return OneVsRest(parallelism=3, classifier=gbt, labelCol="y", featuresCol="features")


def neural_network(n_features: int, n_classes: int, hidden: list[int], max_iter: int = 100,
                   initial_weights=None) -> MultilayerPerceptronClassifier:
    """Softmax feed-forward network over the feature vector."""
    mlp = MultilayerPerceptronClassifier(
        labelCol="y", featuresCol="features", layers=[n_features, *hidden, n_classes], maxIter=max_iter,
        blockSize=32, seed=SEED, solver="l-bfgs",
    )
    if initial_weights is not None:
        mlp.setInitialWeights(initial_weights)
    return mlp


def predictions(model, rows: DataFrame) -> DataFrame:
    """``file_id, y, prediction`` and ``probability`` where the model gives one (else null)."""
    out = model.transform(rows)
    prob = vector_to_array("probability") if "probability" in out.columns else F.lit(None).cast("array<double>")
    return out.select(
        "file_id", F.col("y").cast("int"), F.col("prediction").cast("int").alias("prediction"), prob.alias("probability")
    )


def argmax_label(pred: DataFrame, label_map: DataFrame) -> DataFrame:
    """Index of the largest probability (first on ties) where probabilities exist, and its label name."""
    idx = F.when(
        F.col("probability").isNotNull(),
        F.array_position(F.col("probability"), F.array_max("probability")) - 1,
    ).otherwise(F.col("prediction")).cast("int")
    named = pred.withColumn("prediction", idx).join(
        F.broadcast(label_map.select(F.col("y").alias("prediction"), F.col("label"))), "prediction", "left"
    )
    return named.select("file_id", "prediction", "label")


def importances(model, names: list[str], k: int = 20) -> list[tuple[int, str, float]]:
    """Normalised impurity importances (mean over one-vs-rest models), the ``k`` largest, ties by name."""
    stage = model.stages[-1] if isinstance(model, PipelineModel) else model
    if hasattr(stage, "models"):
        vectors = [m.featureImportances.toArray() for m in stage.models]
        values = [sum(v[i] for v in vectors) / len(vectors) for i in range(len(names))]
    else:
        values = list(stage.featureImportances.toArray())
    total = sum(values) or 1.0
    values = [v / total for v in values]
    ranked = sorted(zip(names, values), key=lambda t: (-t[1], t[0]))[:k]
    return [(i + 1, n, float(v)) for i, (n, v) in enumerate(ranked)]


def fit(estimator, train: DataFrame) -> PipelineModel:
    return Pipeline(stages=[estimator]).fit(train)


def fit_network(
    train: DataFrame, n_features: int, n_classes: int, hidden: list[int], max_epochs: int = 100, patience: int = 10
) -> tuple[PipelineModel, list[tuple[int, float, float, float, float]]]:
    """A network with the weights of its best epoch, and loss and accuracy of each epoch on both parts of ``train``.

    A fifth of the rows is held out. Each epoch is one step of the optimiser from the weights before; training stops
    after ``patience`` epochs without a lower loss on the rows held out (on the others, if there are none).
    """
    held = PP.stratified_split(train.select("file_id", "y"), seed=PP.SEED + 1)
    held = held.select("file_id", (F.col("split") == "test").alias("held"))
    rows = train.select("file_id", "y", "features").join(held, "file_id").checkpoint(eager=True)
    fitted = rows.where("not held")
    weights, history, best = None, [], (float("inf"), None, 0)
    for epoch in range(1, max_epochs + 1):
        model = neural_network(n_features, n_classes, hidden, max_iter=1, initial_weights=weights).fit(fitted)
        weights = model.weights
        measured = log_loss_accuracy(model, rows, "held")
        loss, accuracy = measured.get(False, (float("nan"), float("nan")))
        val_loss, val_accuracy = measured.get(True, (loss, accuracy))
        history.append((epoch, loss, accuracy, val_loss, val_accuracy))
        if val_loss < best[0] or best[1] is None:
            best = (val_loss, model, epoch)
        elif epoch - best[2] >= patience:
            break
    return PipelineModel(stages=[best[1]]), history


def log_loss_accuracy(model, rows: DataFrame, part: str) -> dict[bool, tuple[float, float]]:
    """Mean log-loss of the true class and accuracy for each value of ``part``, in one aggregation."""
    out = model.transform(rows).select(part, "y", "prediction", vector_to_array("probability").alias("p"))
    p_true = F.greatest(F.element_at("p", F.col("y").cast("int") + 1), F.lit(1e-15))
    right = (F.col("y") == F.col("prediction")).cast("double")
    found = out.groupBy(part).agg(F.avg(-F.log(p_true)).alias("loss"), F.avg(right).alias("accuracy")).collect()
    return {row[part]: (row.loss, row.accuracy) for row in found}
