"""Measures of a small table of predictions, counted by hand."""

import pytest

from codesift.operators import evaluate

PAIRS = [(0, 0)] * 3 + [(0, 1)] + [(1, 1)] * 2 + [(1, 0)] * 2 + [(2, 1)]  # actual, predicted


@pytest.fixture(scope="module")
def predictions(spark):
    return spark.createDataFrame(PAIRS, "y int, prediction int")


def test_confusion_matrix_holds_empty_cells(predictions):
    found = {(row.actual, row.predicted): row.n for row in evaluate.confusion_matrix(predictions, labels=[0, 1, 2]).collect()}
    assert found == {(0, 0): 3, (0, 1): 1, (0, 2): 0, (1, 0): 2, (1, 1): 2, (1, 2): 0, (2, 0): 0, (2, 1): 1, (2, 2): 0}


def test_report_and_scores(predictions):
    report = {row["class"]: tuple(row)[1:] for row in evaluate.classification_report(predictions).collect()}
    f0, f1 = 2 * 0.6 * 0.75 / 1.35, 0.5
    assert report["0"] == pytest.approx((0.6, 0.75, f0, 4))
    assert report["1"] == pytest.approx((0.5, 0.5, f1, 4))
    assert report["2"] == (0, 0, 0, 1)
    assert report["macro avg"] == pytest.approx((1.1 / 3, 1.25 / 3, (f0 + f1) / 3, 9))
    assert report["weighted avg"] == pytest.approx((4.4 / 9, 5 / 9, 4 * (f0 + f1) / 9, 9))
    assert tuple(evaluate.accuracy_f1(predictions).first()) == pytest.approx((5 / 9, 4 * (f0 + f1) / 9))


def test_report_of_each_model(spark, predictions):
    from pyspark.sql import functions as F

    counts = evaluate.confusion_counts(predictions, "y", "prediction", [0, 1, 2, 3])
    both = counts.withColumn("model", F.lit("a")).unionByName(counts.where("actual = predicted").withColumn("model", F.lit("b")))
    found = {(row.model, row.label): row for row in evaluate.report_by_model(both).collect()}
    assert len(found) == 8
    assert [(found["a", i].support, found["a", i].predicted, found["a", i].correct) for i in range(4)] == [(4, 5, 3), (4, 4, 2), (1, 0, 0), (0, 0, 0)]
    assert (found["a", 0].precision, found["a", 0].recall, found["a", 3].f1, found["b", 1].f1) == (0.6, 0.75, 0, 1)


def test_leaderboard_marks_all_that_tie(spark):
    rows = [("a", 0.9, 0.5), ("b", 0.7, 0.8), ("c", 0.1, 0.8)]
    found = evaluate.model_leaderboard(spark.createDataFrame(rows, "model string, accuracy double, weighted_f1 double"))
    assert {row.model: (row["rank"], row.is_best) for row in found.collect()} == {"a": (3, False), "b": (1, True), "c": (1, True)}
