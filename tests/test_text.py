"""Text features on two small made-up files, with weights worked out by hand."""

import math

import pytest

from codesift.operators import text


def code(spark):
    rows = [(1, "load_file = loadFile('x')  # load\n"), (2, '"""file"""\nfile.load(load, 2)'), (3, "x")]
    return spark.createDataFrame(rows, "file_id long, code string")


def test_normalised_code(spark):
    found = {row.file_id: row.tokens for row in text.normalize_code(code(spark)).collect()}
    assert found == {1: "load file load file", 2: "file load load 2", 3: "x"}


def test_words_and_pairs_are_counted(spark):
    counts = text.term_counts(text.normalize_code(code(spark))).collect()
    assert {(row.file_id, row.term): row.tf for row in counts} == {
        (1, "load"): 2, (1, "file"): 2, (1, "load file"): 2, (1, "file load"): 1,
        (2, "file"): 1, (2, "load"): 2, (2, "file load"): 1, (2, "load load"): 1,
    }


def test_vocabulary_and_weights(spark):
    counts = text.term_counts(text.normalize_code(code(spark)))
    vocabulary = text.fit_vocabulary(counts, 3)
    idf = math.log(4 / 3) + 1
    assert [tuple(row) for row in vocabulary.orderBy("term_index").collect()] == [
        ("file", 0, 2, pytest.approx(idf)), ("file load", 1, 2, pytest.approx(idf)), ("load", 2, 2, pytest.approx(idf))
    ]
    assert [row.term for row in text.fit_vocabulary(counts, 3, max_features=1).collect()] == ["load"]
    assert text.fit_vocabulary(counts, 2).count() == 0  # terms of nearly all files say nothing
    weights = text.tfidf_weights(counts, vocabulary)
    twice = 1 + math.log(2)
    one, two = math.sqrt(2 * twice**2 + 1), math.sqrt(twice**2 + 2)
    matrix = {row.file_id: row for row in text.tfidf_matrix(weights, vocabulary, code(spark)).collect()}
    assert tuple(matrix[1])[1:] == pytest.approx((twice / one, 1 / one, twice / one))
    assert tuple(matrix[2])[1:] == pytest.approx((1 / two, 1 / two, twice / two))
    assert tuple(matrix[3])[1:] == (0, 0, 0) and matrix[1].asDict().keys() == {"file_id", "tfidf_file", "tfidf_file load", "tfidf_load"}
