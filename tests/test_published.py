"""Published state and stored tables are replaced as a whole and found again by later jobs."""

import os

from pyspark.sql import functions as F

from codesift.operators import models
from codesift.plans import corpus, features, model_jobs, published, refresh, reports
from codesift.sources import versioned
from codesift.sources.tables import read_table


def test_a_version_shows_once_it_is_complete(spark, tmp_path):
    home = str(tmp_path / "state")
    assert versioned.latest_path(spark, home) is None
    for number in (1, 2):
        path = versioned.next_version(spark, home)
        spark.range(number).write.parquet(f"{path}/rows")
        assert versioned.latest_path(spark, home) == (f"{home}/v=1" if number == 2 else None)
        versioned.complete(spark, path)
    assert spark.read.parquet(f"{versioned.latest_path(spark, home)}/rows").count() == 2


def test_a_published_classifier_scores_without_fitting(spark, data_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    training = model_jobs.Training(spark, root)
    published.publish(spark, root, training, "small", models.fit(models.random_forest(trees=5), training.train), 1.0, 1.0)

    def fit(*_):
        raise AssertionError("nothing may be fitted")

    monkeypatch.setattr(features, "build", fit)
    monkeypatch.setattr(models, "fit", fit)
    found = model_jobs.classify_submissions(spark, root)
    rows = found.collect()
    assert len(rows) == len({row.submission_id for row in rows}) > 0
    assert all((row.predicted_label is None) == (not row.parses) == (row.quality_label is None) for row in rows)
    assert {row.predicted_label for row in rows} <= {"bad", "good", "medium", None}
    assert published.load(spark, root).metadata.first().model_name == "small"


def test_a_refresh_equals_a_rebuild_after_a_newer_crawl(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    built = reports.build_labeled_dataset(spark, root)[0]
    stale = built.withColumns({"repo": F.lit("old/name"), "stars": F.lit(0).cast("long")})
    again = refresh.refresh(spark, root, stale, read_table(spark, root, "tree_entries"), corpus.table_root(spark, root, "refreshed"))
    assert built.count() == again.count() > 0
    assert built.exceptAll(again.select(built.columns)).isEmpty()
