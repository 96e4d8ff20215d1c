"""Lint name resolution on hand-worked modules."""

from codesift.functions.facts import with_facts
from codesift.operators import lint as L
from tests.conftest import make_files

SOURCES = {
    1: (
        "import os\n"
        "import sys\n"
        "def f():\n"
        "    x = 1\n"
        "    x = 2\n"
        "    return undefined_thing\n"
        "print(len([]))\n"
        "__all__ = ['sys']\n"
    ),
    2: (
        "try:\n"
        "    import json\n"
        "except ImportError:\n"
        "    json = None\n"
        "def g(): pass\n"
        "def g(): pass\n"
        "print(json, g, __name__)\n"
    ),
    3: (
        "from pkg import *\n"
        "class A:\n"
        "    z = 1\n"
        "    def m(self):\n"
        "        return z\n"
        "def outer():\n"
        "    v = 1\n"
        "    def inner():\n"
        "        nonlocal v\n"
        "        v = 2\n"
        "    return inner\n"
    ),
    4: "def h(:\n",
    5: (
        "def early():\n"
        "    return later()\n"
        "def later():\n"
        "    return 1\n"
        "print(before_def)\n"
        "before_def = 1\n"
        "def uses_global():\n"
        "    global G\n"
        "    G = 1\n"
        "print(G)\n"
    ),
}


def _findings(spark):
    facts = with_facts(make_files(spark, SOURCES))
    return {(r.file_id, r.rule, r.name) for r in L.lint_findings(facts).collect()}, facts


def test_rules(spark):
    found, facts = _findings(spark)
    assert (1, "unused_import", "os") in found
    assert (1, "unused_import", "sys") not in found  # listed in __all__
    assert (1, "unused_local", "x") in found
    assert (1, "undefined_name", "undefined_thing") in found
    assert not any(f[0] == 1 and f[2] == "len" for f in found)  # builtin
    assert not any(f[0] == 2 and f[2] == "json" for f in found)  # try / except forks
    assert (2, "redefined_unused", "g") in found
    assert (3, "star_import", "*") in found
    assert (3, "maybe_from_star", "z") in found  # class scope is invisible to the method
    assert not any(f[0] == 3 and f[2] == "v" for f in found)
    assert (4, "syntax_error", None) in found
    assert (5, "undefined_name", "before_def") in found  # module code runs in order
    assert not any(f[0] == 5 and f[2] in ("later", "G") for f in found)  # function bodies run later
    counts = {r.file_id: r for r in L.lint_counts(facts).collect()}
    assert counts[1].lint_errors == 1 and counts[1].lint_warnings == 2
    assert counts[4].lint_errors == 1 and counts[4].lint_per_loc == 1.0
    assert all(counts[k].lint_total == counts[k].lint_errors + counts[k].lint_warnings for k in counts)


def test_annotations_and_type_parameters(spark):
    node = "class Node:\n    def next(self) -> Node:\n        x: Node = self\n        return x\n"
    facts = with_facts(make_files(spark, {
        1: "from __future__ import annotations\n" + node,
        2: node,
        3: "def first[T](items: list[T]) -> T:\n    y: T = items[0]\n    return y\n"
           "class Box[K: Later](dict[K, int]):\n    def get[V](self, key: K, other: V) -> K | V: ...\n"
           "type Pair[P] = tuple[P, Later]\nLater = Pair\n",
        4: "from __future__ import annotations\nclass A:\n    Kind = int\n    def f(self, k: Kind) -> Missing: ...\n",
    }))
    found = [(r.file_id, r.line, r.rule, r.name) for r in L.lint_findings(facts).collect()]
    assert sorted(found) == [(2, 2, "undefined_name", "Node"), (4, 4, "undefined_name", "Missing")]


def _of(spark, *sources):
    facts = with_facts(make_files(spark, dict(enumerate(sources, 1))))
    return sorted((r.file_id, r.line, r.rule, r.name) for r in L.lint_findings(facts).collect())


def test_bindings_that_leave_each_other_in_place(spark):
    overloads = "from typing import overload\n@overload\ndef f(a: int): ...\n@overload\ndef f(a: str): ...\ndef f(a): return a\n"
    assert _of(
        spark,
        "import xml.dom\nimport xml.sax\nxml.sax.parse\n",  # a use of the shared name counts for both
        "import xml.dom\nimport xml.sax\n",
        overloads + "f(1)\n",
        overloads + "def f(b): return b\n",
        "try:\n    import json\nexcept ImportError:\n    json = None\n",
        "if len:\n    def g(): pass\nelse:\n    def g(): pass\n",
        "if len:\n    import os\nimport os\nos.path\n",  # no alternative: both may run
        "import os.path\nimport os.path\nos.path\n",
    ) == [
        (2, 1, "unused_import", "xml"), (2, 2, "unused_import", "xml"),
        (4, 6, "redefined_unused", "f"), (5, 2, "unused_import", "json"), (7, 2, "redefined_unused", "os"), (8, 1, "redefined_unused", "os"),
    ]


def test_quoted_annotations(spark):
    assert _of(
        spark,
        "from typing import Literal, List\nimport a, b, c\ndef f(x: 'a.T', *y: List['b.T']) -> 'Later | Missing':\n"
        "    z: Literal['c'] = x\n    return z, y\nclass Later: pass\n",
    ) == [(1, 2, "unused_import", "c"), (1, 3, "undefined_name", "Missing")]


def test_assigned_locals(spark):
    body = """def f(items):
    with open('a') as one:
        pass
    with open('a') as (two, three):
        pass
    try:
        four, five = items
    except (ValueError,
            TypeError) as six:
        pass
    for seven in items:
        pass
    match items:
        case [eight, *nine]:
            pass
    ten = 1
    ten = 2
def g():
    eleven = 1
    return locals()
"""
    assert _of(spark, body) == [(1, 2, "unused_local", "one"), (1, 9, "unused_local", "six"), (1, 17, "unused_local", "ten")]


def test_exported_names(spark):
    assert _of(spark, "import a\nimport b\n__all__: list = ['a'] + [\n    'b',\n    'c',\n]\n") == [(1, 5, "undefined_name", "c")]


def test_name_facts_are_shuffled_once(spark):
    facts = with_facts(make_files(spark, {1: "import os\n"})).checkpoint()
    plan = L.lint_findings(facts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_names_of_a_file_do_not_carry_all_its_bindings(spark):
    files = spark.createDataFrame([(1, "from os import *\nimport re\nprint(path)\n")], "file_id long, code string")
    plan = L.lint_findings(with_facts(files))._jdf.queryExecution().executedPlan().toString()
    carried = [line.split(", [")[1] for line in plan.splitlines() if "Generate inline(" in line]
    assert carried and not any("bindings" in columns or "uses" in columns for columns in carried)


def test_tasks_grow_with_the_names(spark, monkeypatch):
    files = [(i, "import re\n" + "print(re)\n" * 20) for i in range(40)]
    facts = with_facts(spark.createDataFrame(files, "file_id long, code string")).localCheckpoint()
    monkeypatch.setattr(L, "NAMES_PER_TASK", 41)
    plan = L.lint_findings(facts)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(file_id" in plan and ", 40), REPARTITION_BY_NUM" in plan
