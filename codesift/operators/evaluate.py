"""Evaluation of any table of actual and predicted labels: counts, accuracy, F1, reports and leaderboards.

All measures are aggregates of the confusion counts, so a prediction table of any size is reduced in one
aggregation and the rest works on at most ``classes²`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def confusion_counts(pred: DataFrame, actual: str, predicted: str, labels: list | None = None) -> DataFrame:
    """``(actual, predicted, n)`` over the label set, cells that never occur included with 0.

    The label set is ``labels`` when given, else every value seen in either column.
    """
    counts = pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count("*").alias("n")
    )
    spark = pred.sparkSession
    if labels is None:
        # The label set is bounded by the number of classes.
        seen = pred.select(F.col(actual).alias("v")).unionByName(pred.select(F.col(predicted).alias("v"))).distinct()
        labels = sorted(r.v for r in seen.collect() if r.v is not None)
    cell_type = pred.schema[actual].dataType.simpleString()
    grid = spark.createDataFrame([(a, b) for a in labels for b in labels], f"actual {cell_type}, predicted {cell_type}")
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def per_class(pred: DataFrame, actual: str = "y", predicted: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class present in either column; 0 where undefined."""
    c = confusion_counts(pred, actual, predicted)
    tp = c.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("cls"), F.col("n").alias("tp"))
    support = c.groupBy(F.col("actual").alias("cls")).agg(F.sum("n").alias("support"))
    predicted_n = c.groupBy(F.col("predicted").alias("cls")).agg(F.sum("n").alias("pred_n"))
    t = tp.join(support, "cls").join(predicted_n, "cls")
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("pred_n")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    t = t.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return t.withColumn("f1", f1).select("cls", "precision", "recall", "f1", F.col("support").cast("bigint"))


def accuracy_f1(pred: DataFrame, actual: str = "y", predicted: str = "prediction") -> DataFrame:
    """One row: accuracy and support-weighted F1."""
    pc = per_class(pred, actual, predicted)
    totals = pc.agg(
        F.sum("support").alias("rows"),
        F.sum(F.col("f1") * F.col("support")).alias("wf1"),
    )
    acc = pred.agg(
        (F.count_if(F.col(actual) == F.col(predicted)) / F.count("*")).alias("accuracy")
    )
    return acc.crossJoin(totals).select(
        F.col("accuracy").cast("double"),
        F.coalesce(F.try_divide(F.col("wf1"), F.col("rows")), F.lit(0.0)).cast("double").alias("weighted_f1"),
    )


def classification_report(pred: DataFrame, actual: str = "y", predicted: str = "prediction") -> DataFrame:
    """Per-class rows, then ``macro avg`` and ``weighted avg``."""
    pc = per_class(pred, actual, predicted)
    rows = pc.select(F.col("cls").cast("string").alias("class"), "precision", "recall", "f1", "support")
    macro = pc.agg(
        F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"), F.sum("support").cast("bigint").alias("support"),
    )
    weighted = pc.agg(
        F.lit("weighted avg").alias("class"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("precision"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("recall"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1"),
        F.sum("support").cast("bigint").alias("support"),
    )
    return rows.unionByName(macro).unionByName(weighted)


def confusion_matrix(pred: DataFrame, actual: str = "y", predicted: str = "prediction", labels=None) -> DataFrame:
    out = confusion_counts(pred, actual, predicted, labels)
    return out.select(F.col("actual").cast("int"), F.col("predicted").cast("int"), "n")


def model_leaderboard(results: DataFrame) -> DataFrame:
    """Rank models by weighted F1 (equal scores share a rank); every model of rank 1 is best."""
    w = Window.orderBy(F.col("weighted_f1").desc())
    ranked = results.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.select("model", "accuracy", "weighted_f1", "rank", (F.col("rank") == 1).alias("is_best"))


def report_by_model(matrices: DataFrame) -> DataFrame:
    """One row per model and label from confusion counts ``model, actual, predicted, n`` over all pairs of labels."""
    pairs = matrices.select("model", "actual", "predicted", "n", F.explode(F.array_distinct(F.array("actual", "predicted"))).alias("label"))

    def total(rows: Column) -> Column:
        return F.sum(F.when(rows, F.col("n")).otherwise(0)).cast("bigint")

    is_actual, is_predicted = F.col("actual") == F.col("label"), F.col("predicted") == F.col("label")
    counts = pairs.groupBy("model", "label").agg(
        total(is_actual).alias("support"), total(is_predicted).alias("predicted"), total(is_actual & is_predicted).alias("correct")
    )
    share = {name: F.coalesce(F.try_divide(F.col("correct"), F.col(of)), F.lit(0.0)) for name, of in (("precision", "predicted"), ("recall", "support"))}
    both = F.col("precision") + F.col("recall")
    return counts.withColumns(share).withColumn("f1", F.when(both > 0, 2 * F.col("precision") * F.col("recall") / both).otherwise(0.0))
