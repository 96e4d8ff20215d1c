"""Copied functions, import cycles, lint comparison and drift, against hand-worked and brute-force results."""

import ast
import datetime
import random

import pytest

from codesift.functions import outline
from codesift.operators.imports import import_cycles, module_imports
from codesift.plans import upkeep
from codesift.sources.tables import LINT_REPORTS, PYTHON_MODULES, REPO_SNAPSHOTS, TREE_ENTRIES

PAD = "# " + "x" * 600 + "\n"  # files of fewer than 500 bytes are left out
# The functions below are made up for these tests.
FIRST = PAD + '''
@cache
def total(items):
    """Sum."""
    return sum(items) + 1


class Box:
    def size(self): return "a"
'''
SECOND = PAD + '''
def plus_one(items):
    # the same work
    return (sum(items)
            + 1)


async def later(items):
    return sum(items) + 1


def outer():
    def size(self):
        return 'a'


def other(things):
    return sum(things) + 1
'''


def _functions(spark, folder, rows):
    day = datetime.datetime(2026, 3, 1)
    entries = [(e, r, f"{e}.py", "file", len(code), code.encode(), day) for e, r, code in rows]
    spark.createDataFrame(entries, TREE_ENTRIES).write.parquet(f"{folder}/tree_entries.parquet")
    repos = [(i, f"o/r{i}", "u", "Python", 1, 1, None, False, "main", day, day) for i in (1, 2)]
    spark.createDataFrame(repos, REPO_SNAPSHOTS).write.parquet(f"{folder}/repo_snapshots.parquet")
    return sorted(tuple(row) for row in upkeep.duplicate_functions(spark, str(folder)).collect())


def test_copied_functions(spark, tmp_path):
    rows = [(5, 1, FIRST), (5, 1, FIRST), (3, 2, SECOND), (4, 2, PAD + "def broken(:\n")]
    assert _functions(spark, tmp_path, rows) == [
        (3, 3, "o/r2", "3.py", "plus_one", 4, 2, 2, 3, 3),
        (3, 14, "o/r2", "3.py", "size", 2, 2, 2, 3, 14),
        (5, 4, "o/r1", "5.py", "total", 3, 2, 2, 3, 3),
        (5, 10, "o/r1", "5.py", "size", 1, 2, 2, 3, 14),
    ]


def test_copied_files_and_no_files(spark, tmp_path):
    copies = _functions(spark, tmp_path / "copies", [(1, 1, FIRST), (2, 1, FIRST)])
    assert [(row[0], row[6], row[7], row[8]) for row in copies] == [(1, 2, 1, 1), (1, 2, 1, 1), (2, 2, 1, 1), (2, 2, 1, 1)]
    assert _functions(spark, tmp_path / "none", []) == []


def _modules(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], PYTHON_MODULES)


def test_names_in_functions_are_not_hashed_one_by_one(monkeypatch):
    hashed = []
    blake2b = outline.hashlib.blake2b
    monkeypatch.setattr(outline.hashlib, "blake2b", lambda data, **options: hashed.append(data) or blake2b(data, **options))
    tree = ast.parse("def f(a):\n" + "    a = a + 1\n" * 100)
    assert len(outline.functions(tree)) == 1
    assert len(hashed) < 210  # two for each of the hundred lines, of which each has nine nodes
    hashed.clear()
    nested = "value = [" + "'long text', " * 100 + "]\ndef f(a):\n" + "    a = g('long text', 'another long text', 'and one more')\n" * 100 + "    def g(): pass\n"
    assert len(outline.functions(ast.parse(nested))) == 2
    assert len(hashed) == 2


def test_imports_are_resolved(spark):
    modules = _modules(spark, [
        ("p", True, "from . import a\nfrom .a import b\nimport p.sub.c, os"),
        ("p.a", False, "def f():\n    from .sub import c, missing\nfrom ... import p"),
        ("p.sub", True, "from ..a import *\nfrom .. import sub, P"),
        ("p.sub.c", False, "from .. import a\nfrom . import c\nimport p.sub"),
        ("top", False, "from . import p"), ("p.broken", False, "import p, ("), ("p.a", False, "import top"), ("empty", False, ""),
    ])
    assert sorted(tuple(row) for row in module_imports(modules).collect()) == [
        ("p", "p.a"), ("p", "p.sub.c"), ("p.a", "p.sub"), ("p.a", "p.sub.c"), ("p.a", "top"), ("p.sub", "p"), ("p.sub", "p.a"),
        ("p.sub.c", "p.a"), ("p.sub.c", "p.sub"),
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_cycles_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    names = [f"m{i:02}" for i in range(40)]
    links = {(a, b) for a, b in (rng.sample(names, 2) for _ in range(46))}
    reach = {a: {b for x, b in links if x == a} for a in names}
    for via in names:
        for a in names:
            if via in reach[a]:
                reach[a] |= reach[via]
    expected = set()
    for a in names:
        cycle = {b for b in reach[a] if a in reach[b]}
        if cycle:
            expected.add((a, min(cycle), len(cycle), sum((a, b) in links for b in cycle)))
    found = import_cycles(spark.createDataFrame(sorted(links), "importer string, imported string")).collect()
    assert expected and {tuple(row) for row in found} == expected


def test_no_cycles(spark):
    assert import_cycles(spark.createDataFrame([("a", "b")], "importer string, imported string")).isEmpty()
    assert import_cycles(spark.createDataFrame([], "importer string, imported string")).isEmpty()


def test_lint_is_compared(spark, tmp_path):
    _modules(spark, [("a", False, "import os, sys\nx\n"), ("b", False, "")]).write.parquet(f"{tmp_path}/python_modules.parquet")
    claims = [(1, 0, 1, "unused_import"), (1, 0, 1, "unused_import"), (2, 0, 2, "unused_import"), (3, 1, 1, "long_line"), (4, 9, 1, "x")]
    spark.createDataFrame(claims, LINT_REPORTS).write.parquet(f"{tmp_path}/lint_reports.parquet")
    assert sorted(tuple(row) for row in upkeep.compare_lint(spark, str(tmp_path)).collect()) == [
        (0, "a", "undefined_name", 1, 0, 0), (0, "a", "unused_import", 1, 2, 1), (1, "b", "long_line", 0, 1, 0),
    ]


def test_drift_equals_brute_force(spark):
    rng = random.Random(3)
    corpus = [(float(rng.randint(0, 9)), rng.random()) for _ in range(50)]
    april, may = datetime.date(2026, 4, 1), datetime.date(2026, 5, 1)
    sent = [(april, float(rng.randint(3, 12)), rng.random() / 2) for _ in range(20)] + [(may, 99.0, -1.0)]
    sent_rows = spark.createDataFrame(sent, "month date, a double, b double")
    found = {(r.month, r.feature): r for r in upkeep.feature_drift(spark.createDataFrame(corpus, "a double, b double"), sent_rows, ["a", "b"]).collect()}
    assert len(found) == 4
    for (month, feature), row in found.items():
        at = "ab".index(feature)
        ours, theirs = [r[at] for r in corpus], [r[at + 1] for r in sent if r[0] == month]
        gap = max(abs(sum(v <= x for v in ours) / len(ours) - sum(v <= x for v in theirs) / len(theirs)) for x in ours + theirs)
        expected = (len(theirs), sum(ours) / len(ours), sum(theirs) / len(theirs), gap)
        assert (row.submissions, row.corpus_mean, row.month_mean, row.distance) == pytest.approx(expected)
    assert found[may, "a"].distance == found[may, "b"].distance == 1
    none = spark.createDataFrame([], "a double, b double")
    assert {(r.corpus_mean, r.distance) for r in upkeep.feature_drift(none, sent_rows, ["a", "b"]).collect()} == {(None, None)}


def test_turns_of_cycles_start_from_saved_tables(spark):
    """Conclusions of the planner about one turn must not be handed on to the next, where they would pile up."""
    links = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "c")]
    found = import_cycles(spark.createDataFrame(links, "importer string, imported string"))
    assert {row.module: row.cycle for row in found.collect()} == {"a": "a", "b": "a", "c": "c", "d": "c"}
    assert "ExistingRDD" not in found._jdf.queryExecution().executedPlan().toString()
