"""Scaling, correlation, ranking of terms and decoding on small tables with known results."""

import pytest
from pyspark.sql import functions as F

from codesift.functions import columns as C
from codesift.operators import prep as PP
from codesift.operators import profile as PR
from codesift.operators import text as TX


def test_constant_features_have_scale_one_and_no_correlation(spark):
    rows = spark.range(0, 999, 1, 7).select(
        F.col("id").alias("file_id"), (F.col("id") % 3).alias("y"),
        *[F.lit(0.1).alias(name) for name in PP.NUMERIC_FEATURES[1:]],
        F.col("id").cast("double").alias(PP.NUMERIC_FEATURES[0]), F.array(F.lit(0.7)).alias("tfidf"),
    )
    state = PP.fit_scaler(rows, rows.select("file_id", F.lit("train").alias("split")), 1)
    assert state[0] == pytest.approx((499.0, ((999 ** 2 - 1) / 12) ** 0.5))
    assert [scale for _, scale in state[1:]] == [1.0] * len(PP.NUMERIC_FEATURES)
    ranked = {r.feature: r.abs_r for r in PR.label_correlation(rows, PP.NUMERIC_FEATURES[:2]).collect()}
    assert ranked[PP.NUMERIC_FEATURES[1]] is None and ranked[PP.NUMERIC_FEATURES[0]] < 0.01


def test_terms_that_a_label_never_uses_are_ranked_with_mean_zero(spark):
    weights = spark.createDataFrame([(1, "b", 0.6), (1, "c", 0.8), (2, "a", 1.0)], "file_id long, term string, weight double")
    labels = spark.createDataFrame([(1, "good"), (2, "bad"), (3, "bad")], "file_id long, quality_label string")
    rows = TX.top_terms_per_label(weights, labels, 2).collect()
    assert sorted(map(tuple, rows)) == [
        ("bad", 1, "a", 0.5), ("bad", 2, "b", 0.0), ("good", 1, "c", 0.8), ("good", 2, "b", 0.6)]


def test_both_decodings_of_broken_bytes(spark):
    contents = [b"plain", "é".encode(), b"a\xffb\xe2\x82", b"", None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(contents)], "i int, content binary")
    rows = df.select("i", C.decode_dropping(F.col("content")), C.decode_replacing(F.col("content"))).orderBy("i").collect()
    assert [r[1] for r in rows] == ["plain", "é", "ab", "", None]
    assert [r[2] for r in rows] == ["plain", "é", "a�b�", "", None]


def test_columns_labels_and_stages(spark):
    rows = [(1, "good", "a"), (2, "good", None), (3, "bad", "b"), (4, None, "c")]
    table = spark.createDataFrame(rows, "file_id long, quality_label string, code string")
    assert [tuple(row) for row in PR.column_profile(table).collect()] == [
        ("file_id", "bigint", 4, 0, 0.0), ("quality_label", "string", 3, 1, 25.0), ("code", "string", 3, 1, 25.0)
    ]
    assert [tuple(row) for row in PR.label_distribution(table.dropna()).collect()] == [("bad", 1, 50.0), ("good", 1, 50.0)]
    assert [tuple(row)[2:] for row in PR.stage_funnel(table.union(table), table, table).collect()] == [(8, 0), (4, 4), (4, 0), (2, 2)]


def test_quartiles_and_whiskers(spark):
    rows = [("a", float(v)) for v in (1, 2, 2, 3, 4, 5, 30)] + [("a", None), ("b", 7.0)]
    long = spark.createDataFrame(rows, "feature string, value double")
    found = {row.feature: tuple(row)[1:] for row in PR.describe(long).collect()}
    assert found["a"][0] == 7 and found["a"][3:] == (1, 2, 3, 4.5, 30)
    assert abs(found["a"][1] - 47 / 7) < 1e-12 and abs(found["a"][2] - (4504 / 42) ** 0.5) < 1e-12
    assert found["b"] == (1, 7, None, 7, 7, 7, 7, 7)
    box = {row.feature: tuple(row)[1:] for row in PR.box_stats(long, ["feature"]).collect()}
    assert box == {"a": (2, 3, 4.5, 1, 5, 1), "b": (7, 7, 7, 7, 7, 0)}
