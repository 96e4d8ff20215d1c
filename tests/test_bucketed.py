"""Merges into a bucketed table: the newest row of each key stays, and untouched buckets stay on disk as they were."""

import datetime
import os

from codesift.operators import tree as TR
from codesift.sources import bucketed
from codesift.sources.tables import TREE_ENTRIES


def _listings(spark, rows):
    day = datetime.datetime(2026, 3, 1)
    return spark.createDataFrame(
        [(e, 1, path, "file", 1, None, day + datetime.timedelta(n)) for e, path, n in rows], TREE_ENTRIES
    ).select(*TR.TREE_COLUMNS)


def _files(root):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(root) for name in names}


def test_merges(spark, tmp_path):
    root = str(tmp_path / "tree")
    first = _listings(spark, [(n, f"{n}.py", 0) for n in range(40)] + [(3, "3.py", 0), (100, "4.py", 0)])
    later = _listings(spark, [(200, "5.py", 1), (201, "6.py", -1)])
    keys = ["repo_id", "path"]
    assert bucketed.read(spark, root, first.schema).isEmpty()
    assert bucketed.merge(first.limit(0), root, keys, TR.newest_first()).isEmpty()
    bucketed.merge(first, root, keys, TR.newest_first(), buckets=16)
    before = _files(root)
    merged = bucketed.merge(later, root, keys, TR.newest_first())
    after = _files(root)
    assert {name: after[name] for name in before} == before
    new = {name.split("bucket=")[1].split("/")[0] for name in set(after) - set(before) if "bucket=" in name}
    assert 1 <= len(new) <= 2  # the two paths of the second merge

    expected = sorted(TR.current_tree(first.unionByName(later)).collect())
    assert sorted(merged.collect()) == sorted(bucketed.read(spark, root, first.schema).collect()) == expected
    assert len(expected) == 40
    bucketed.merge(later, root, keys, TR.newest_first())  # merging the same listings again changes nothing
    assert sorted(bucketed.read(spark, root, first.schema).collect()) == expected
