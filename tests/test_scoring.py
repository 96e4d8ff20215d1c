"""Label, verdict, score, confidence and reason rules at their threshold edges."""

import pytest
from pyspark.sql import functions as F

from codesift.functions.facts import with_facts
from codesift.operators import scoring as SC
from tests.conftest import make_files


def test_training_label_edges(spark):
    rows = [(65.0, 5.0, "good"), (64.99, 5.0, "medium"), (65.0, 5.01, "medium"), (40.0, 10.0, "medium"),
            (39.99, 1.0, "bad"), (100.0, 10.01, "bad")]
    df = spark.createDataFrame(rows, "mi double, cc double, want string")
    got = df.select(SC.quality_label(F.col("mi"), F.col("cc")).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)


SIGNALS = "mi_score double, avg_cc double, max_cc bigint, lint_errors bigint, lint_total bigint, " \
          "ast_docstring_ratio double, ast_max_depth bigint, ast_functions bigint, ast_parse_error bigint"


@pytest.mark.parametrize("row,verdict", [
    ((70.0, 2.0, 15, 0, 0, 0.5, 10, 2, 0), "good"),
    ((70.0, 2.0, 16, 0, 0, 0.5, 10, 2, 0), "bad"),
    ((70.0, 2.0, 3, 2, 2, 0.0, 4, 1, 0), "medium"),
    ((70.0, 2.0, 3, 3, 3, 0.0, 4, 1, 0), "bad"),
    ((70.0, 2.0, 3, 0, 1, 0.0, 4, 1, 0), "good"),
    ((70.0, 2.0, 3, 0, 2, 0.0, 4, 1, 0), "medium"),
    ((70.0, 2.0, 3, 0, 0, 0.0, 11, 1, 0), "medium"),
])
def test_verdict_edges(spark, row, verdict):
    out = SC.with_verdict(spark.createDataFrame([row], SIGNALS)).collect()[0]
    assert out.verdict == verdict
    assert 0.55 <= out.confidence <= 0.98 and 0.0 <= out.quality_score <= 100.0 and out.reasons


def test_syntax_error_analysis(spark):
    facts = with_facts(make_files(spark, {1: "def broken(:\n    pass\n"}))
    r = SC.analyze(facts).collect()[0]
    assert r.verdict == "bad" and r.quality_score == 0.0 and r.parse_error
    assert r.confidence == pytest.approx(0.84 + 2 / 60)
    assert r.loc == 2 and r.mi_score == 0.0 and r.reasons[0] == "parse_error"


def test_reasons_never_empty(spark):
    row = (50.0, 7.0, 8, 0, 2, 0.0, 5, 1, 0)
    out = SC.with_verdict(spark.createDataFrame([row], SIGNALS)).collect()[0]
    assert out.reasons == ["no_strong_signal"]
