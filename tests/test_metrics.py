"""Metrics, syntax features and lint counts on generated modules with known closed forms, and hand-worked cases."""

import math

import pytest

from codesift.functions.facts import with_facts
from codesift.operators import lint as L
from codesift.operators import metrics as M
from codesift.operators import syntax as S
from tests.conftest import make_files


def template(f, b, i, m, d, u):
    """A module of f functions, each with b branches, d docstrings, i unused imports, m extra comments, and an
    undefined name returned when u."""
    out = ["# module", *(["# note"] * m)]
    if i >= 1:
        out.append("import os")
    if i == 2:
        out.append("import sys")
    for j in range(1, f + 1):
        out.append(f"def stepValue_{j}(total, limit):")
        if d:
            out.append('    """Adjust the total."""')
        for _ in range(b):
            out.append("    if total > limit:")
            out.append("        total += 1")
        out.append("    return missing_name" if u else "    return total")
        out.append("")
    return "\n".join(out) + "\n"


CASES = [(f, b, i, m, d, u) for f, b, i, m, d, u in [
    (1, 0, 0, 0, 0, 0), (2, 3, 1, 2, 1, 0), (7, 12, 2, 3, 1, 1), (4, 1, 2, 0, 0, 1), (3, 5, 0, 1, 1, 0),
]]


@pytest.fixture(scope="module")
def rows(spark):
    files = make_files(spark, {k: template(*c) for k, c in enumerate(CASES)})
    facts = with_facts(files).checkpoint(eager=True)
    metrics = M.file_metrics(facts).join(M.file_complexity(facts).select("file_id", "total_complexity"), "file_id")
    table = metrics.join(M.halstead_volume(facts), "file_id").join(S.ast_features(facts), "file_id") \
        .join(L.lint_counts(facts), "file_id").join(M.line_metrics(facts).select("file_id", "multi"), "file_id")
    return {r.file_id: r for r in table.collect()}


@pytest.mark.parametrize("k", range(len(CASES)))
def test_closed_forms(rows, k):
    f, b, i, m, d, u = CASES[k]
    r = rows[k]
    assert r.loc == 1 + m + i + f * (3 + d + 2 * b)
    assert r.blank == f
    assert r.comments == 1 + m
    assert r.sloc == i + f * (2 + 2 * b)
    assert r.lloc == r.sloc + f * d
    assert r.avg_cc == 1 + b and r.max_cc == 1 + b
    assert r.total_complexity == 1 + f * b
    assert r.volume == pytest.approx(6 * f * b * math.log2(2 + 3 * f) if b else 0.0)
    assert r.ast_functions == f and r.ast_returns == f and r.ast_imports == i
    assert r.ast_global_vars == f * b
    assert r.ast_avg_args == 2.0 and r.ast_docstring_ratio == float(d)
    assert r.ast_max_depth == (5 if b > 0 else 4)
    assert r.lint_errors == f * u and r.lint_warnings == i
    assert r.multi == 0
    v, g, lloc = r.volume, r.total_complexity, r.lloc
    c = 100.0 * r.comments / r.sloc
    raw = (171 - 5.2 * math.log(v) - 0.23 * g - 16.2 * math.log(lloc) + 50 * math.sin(math.sqrt(2.46 * math.radians(c)))) \
        * 100 / 171 if v > 0 else 100.0
    assert r.mi_score == pytest.approx(round(min(max(raw, 0.0), 100.0), 2), abs=0.011)


def test_class_complexity_and_no_blocks(spark):
    code = (
        "class A:\n"
        "    if True:\n"
        "        x = 1\n"
        "    def a(self):\n"
        "        for i in range(3):\n"
        "            pass\n"
        "    def b(self):\n"
        "        return self and 1 or 2\n"
    )
    files = make_files(spark, {1: code, 2: "x = 1\ny = 2\n", 3: "# only a comment\n"})
    facts = with_facts(files)
    blocks = {(r.file_id, r.name): r.complexity for r in M.block_complexity(facts).collect()}
    # methods: a = 1 + 1 loop, b = 1 + 2 boolean operands; class total = 1 + 1 + 2 + 3 = 7, 2 methods: 7 // 2 + 1
    assert blocks[(1, "A.a")] == 2 and blocks[(1, "A.b")] == 3 and blocks[(1, "A")] == 4
    fc = {r.file_id: r for r in M.file_complexity(facts).collect()}
    assert fc[2].avg_cc == 1.0 and fc[2].max_cc == 1
    cr = {r.file_id: r.comment_ratio for r in M.comment_ratio_table(facts).collect()}
    assert cr[3] == 0.0


def test_ast_quirks(spark):
    code = (
        "async def skipped(a, b):\n"
        "    '''not counted'''\n"
        "def kw(self, a, /, b, *args, c, **kw):\n"
        "    ''\n"
        "    x: int = 1\n"
        "    x += 2\n"
        "    return [i for i in args] + list(j for j in kw)\n"
        "try:\n"
        "    pass\n"
        "except* ValueError:\n"
        "    pass\n"
    )
    facts = with_facts(make_files(spark, {1: code}))
    r = S.ast_features(facts).collect()[0]
    # self and a are positional-only here, so only b counts
    assert r.ast_functions == 1 and r.ast_avg_args == 1.0 and r.ast_docstring_ratio == 1.0
    assert r.ast_global_vars == 2 and r.ast_comprehensions == 2 and r.ast_try_blocks == 0
    assert r.ast_returns == 1 and r.ast_parse_error == 0
