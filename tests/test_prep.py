"""Stratified split quotas, scaling, encoding and CSV round trips."""

import math

from pyspark.sql import functions as F

from codesift.operators import prep as PP
from codesift.sources import csv_io


def test_largest_remainder_quotas():
    assert PP.test_quotas({0: 146, 1: 448, 2: 412}) == {0: 29, 1: 90, 2: 83}
    q = PP.test_quotas({0: 1, 1: 1, 2: 1})
    assert sum(q.values()) == 1


def test_split_meets_quotas_and_is_stable(spark):
    rows = [(i, ["bad", "good", "medium"][i % 3 if i < 900 else 1]) for i in range(1006)]
    labelled = spark.createDataFrame(rows, "file_id long, quality_label string")
    mapping = PP.label_map(labelled)
    encoded = PP.encode_labels(labelled, mapping)
    split = PP.stratified_split(encoded).cache()
    sizes = {r.y: r.n for r in encoded.groupBy("y").agg(F.count("*").alias("n")).collect()}
    want = PP.test_quotas(sizes)
    got = {r.y: r.n for r in split.where("split = 'test'").groupBy("y").agg(F.count("*").alias("n")).collect()}
    assert got == want and sum(got.values()) == math.ceil(0.2 * 1006)
    again = PP.stratified_split(encoded.repartition(3))
    assert sorted(split.collect()) == sorted(again.collect())


def test_csv_round_trip(spark, tmp_path):
    # Made-up values with quotes, commas, backslashes, line breaks and edge white space.
    rows = [(1, 'say "hi", then\\n\n  indented  \r\n', 1.5), (2, "", None), (3, None, 2.25), (4, "  ,\"\n", 0.0)]
    df = spark.createDataFrame(rows, "file_id long, code string, mi_score double")
    path = str(tmp_path / "out")
    csv_io.write_csv(df, path)
    back = csv_io.read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_labels_weights_and_missing_values(spark):
    labelled = spark.createDataFrame([(1, "good"), (2, "bad"), (3, None), (4, "good")], "file_id long, quality_label string")
    mapping = PP.label_map(labelled)
    assert sorted(map(tuple, mapping.collect())) == [(0, "bad"), (1, "good")]
    assert sorted((row.file_id, row.y) for row in PP.encode_labels(labelled, mapping).collect()) == [(1, 1), (2, 0), (4, 1)]
    split = spark.createDataFrame([(i, "train", i % 4 // 3) for i in range(8)] + [(9, "test", 0)], "file_id long, split string, y int")
    assert sorted(map(tuple, PP.class_weights(split).collect())) == [(0, 6, 8 / 12), (1, 2, 2.0)]
    names = PP.NUMERIC_FEATURES
    values = [1.0, None, float("nan"), *[2.0] * (len(names) - 3)]
    rows = spark.createDataFrame([(1, *values, [None, 0.5])], ", ".join(["file_id long", *[f"{n} double" for n in names], "tfidf array<double>"]))
    filled, report = PP.fill_missing(rows)
    assert tuple(report.first()) == (3, 0)
    assert tuple(filled.first())[1:4] == (1, 0, 0) and filled.first().tfidf == [0, 0.5]
