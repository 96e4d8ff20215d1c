"""Grades by content over small made-up trees: copies, changes, and findings inside functions."""

import datetime

import pytest
from pyspark.sql import functions as F

from codesift.functions.facts import with_facts
from codesift.sources.tables import REPO_SNAPSHOTS, TREE_ENTRIES

PAD = "# " + "x" * 600 + "\n"  # files of fewer than 500 bytes are left out
GOOD = PAD + '"""Made up."""\n\n\ndef add(a, b):\n    """Sum."""\n    return a + b\n'
BAD = PAD + "def broken(:\n"
PLAIN = PAD + """import os


@staticmethod
def outer():
    def inner():
        return missing
    unused = 1
    return inner


class Box:
    async def get(self):
        'The value.'
        return absent
"""


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("trees"))
    day = datetime.datetime(2026, 3, 1)
    rows = [  # entry, repository, path, content, day
        (1, 1, "a.py", GOOD, 0), (1, 1, "a.py", GOOD, 0), (2, 1, "a.py", BAD, 1), (3, 1, "a.py", GOOD, 2), (4, 1, "a.py", GOOD, 3),
        (5, 1, "b.py", PLAIN, 0), (6, 2, "copy.py", GOOD, 0), (7, 2, "broken.py", BAD, 0), (8, 3, "a.py", GOOD, 0), (9, 2, "a.txt", GOOD, 0),
    ]
    entries = [(e, r, path, "file", len(code), code.encode(), day + datetime.timedelta(n)) for e, r, path, code, n in rows]
    entries.append((10, 1, "none.py", "file", 600, None, day))
    spark.createDataFrame(entries, "entry_id long, repo_id long, path string, kind string, size_bytes long, content binary, listed_at timestamp_ntz") \
        .select(TREE_ENTRIES.names).write.parquet(f"{folder}/tree_entries.parquet")
    repos = [(i, f"o/r{i}", "u", "Python", 1, 1, None, False, "main", day, day) for i in (1, 2, 4)]
    spark.createDataFrame(repos, REPO_SNAPSHOTS).write.parquet(f"{folder}/repo_snapshots.parquet")
    return folder


def test_grouped_files_are_dealt_anew_for_parsing(spark, capsys):
    files = spark.createDataFrame([(1, "a = 1"), (2, "b = 2")], "file_id long, code string").groupBy("file_id").agg(F.first("code").alias("code"))
    with_facts(files).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
