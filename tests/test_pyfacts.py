"""The Python fact pass against the standard library's own view of the tree."""

import ast
import glob
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from codesift.functions import pyfacts
from codesift.functions.pyfacts import extract, split_lines


def _depth(tree):
    best, stack = 0, [(tree, 0)]
    while stack:
        node, d = stack.pop()
        best = max(best, d)
        stack.extend((c, d + 1) for c in ast.iter_child_nodes(node))
    return best


def test_node_histogram_and_depth_match_ast_on_stdlib():
    stdlib = os.path.dirname(ast.__file__)
    for path in sorted(glob.glob(os.path.join(stdlib, "*.py")))[:40]:
        code = open(path, encoding="utf-8").read()
        facts = extract(code)
        tree = ast.parse(code)
        assert facts["ok"]
        assert sum(n["n"] for n in facts["nodes"]) == sum(1 for _ in ast.walk(tree)), path
        assert max(n["depth"] for n in facts["nodes"]) == _depth(tree), path
        assert sum(1 for n in ast.walk(tree) if isinstance(n, ast.FunctionDef)) == len(facts["functions"])


def test_parse_errors_are_classified():
    assert extract("\ufeffx = 1\n")["error_kind"] == "SyntaxError"
    assert extract("a = 1\x00\n")["error_kind"] == "SyntaxError"
    assert extract('print "hello"\n')["error_kind"] == "SyntaxError"
    assert extract("if x:\n\tpass\n        pass\n")["error_kind"] == "TabError"
    assert extract("def f():\nreturn 1\n")["error_kind"] == "IndentationError"
    bad = extract("def f(:\n")
    assert not bad["ok"] and bad["error_line"] == 1


def test_deep_nesting_does_not_raise():
    deep = "x = " + "+".join(["1"] * 900) + "\n"
    facts = extract(deep)
    assert facts["ok"] and max(n["depth"] for n in facts["nodes"]) > 900
    too_deep = extract("x = " + "+".join(["1"] * 200000) + "\n")
    assert not too_deep["ok"] and too_deep["error_kind"] == "RecursionError"


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=300))
def test_extract_never_raises(text):
    facts = extract(text)
    assert isinstance(facts["ok"], bool)


def test_split_lines():
    assert split_lines("") == []
    assert split_lines("a\r\nb\rc\n") == ["a", "b", "c"]
    assert split_lines("a\n\n") == ["a", ""]


def test_blocks_methods_and_unlisted_closures():
    code = (
        "def top(a):\n"
        "    def inner():\n"
        "        if a: pass\n"
        "    return inner\n"
        "class K:\n"
        "    def m(self):\n"
        "        return 1 if self else 2\n"
        "    async def n(self):\n"
        "        pass\n"
    )
    facts = extract(code)
    blocks = {(b["kind"], b["name"]) for b in facts["blocks"]}
    assert blocks == {("function", "top"), ("class", "K"), ("method", "K.m"), ("method", "K.n")}
    own = {b["name"]: b["decisions"] for b in facts["blocks"]}
    assert facts["decisions"] == 2 and own == {"top": 0, "K": 0, "K.m": 1, "K.n": 0}  # no block owns the closure's branch


def _statements(code):
    return extract(code)["statements"]


def test_logical_lines():
    assert _statements("@cache\n@other(1)\ndef f():\n    return 1\n") == 2
    assert _statements("match x:\n    case 1: y = 2\n    case _:\n        pass\n") == 5
    assert _statements("if a: b\nelif c: d\nelse: e\n") == 6
    assert _statements("if a:\n    b\nelse:\n    if c:\n        d\n") == 5
    assert _statements("try: a\nexcept E: b\nelse: c\nfinally: d\n") == 8
    assert _statements("'doc'; a = 1; b = [x for x in a]\n") == 3


def _source_lines(code):
    return [ln["line"] for ln in extract(code)["lines"] if ln["code"]]


def test_only_docstrings_are_left_out_of_the_source_lines():
    assert _source_lines("def f(): 'doc'\n") == [1]
    assert _source_lines("'''a\n\nb'''\nx = 1\n'bare'\n") == [4, 5]
    assert _source_lines("class é: 'a'; y = 1\nclass B:\n    'doc'  # why\n    z = 1\n") == [1, 2, 4]
    assert _source_lines("x = 1 + \\\n  \\\n  2  # sum\n# alone\ns = '''\n# text\n'''\n") == [1, 2, 3, 5, 6, 7]


def _comment_lines(code):
    return [ln["line"] for ln in extract(code)["lines"] if ln["comment"]]


def test_comments_are_told_from_strings():
    assert _comment_lines("a = 'é#' # one\nb = f'{a}#'\n# two\nc = '#' '#'\n") == [1, 3]
    assert _comment_lines("a = ('x'  # one\n     'y#')\nb = '''\n# text\n'''  # two\n") == [1, 5]
    assert _comment_lines("a = f'''{\n1  # one\n}\n# text\n'''\n") == [2]


def test_comments_are_found_without_splitting_plain_text_into_tokens(monkeypatch):
    def refuse(readline):
        raise AssertionError("not needed")

    monkeypatch.setattr(pyfacts.tokenize, "generate_tokens", refuse)
    assert _comment_lines("'''What it does\n# text\n'''\nx = '#'  # one\n") == [4]


def _distinct_operands(code):
    return len({(x["ctx"], x["key"]) for x in extract(code)["lexemes"] if not x["operator"]})


def test_operands_are_told_apart_by_expression_and_function():
    twice = "class %s:\n    def __init__(self, n):\n        self.n = n + 1\n"
    assert _distinct_operands(twice % "A") == 2
    assert _distinct_operands(twice % "A" + twice % "B") == 4
    assert _distinct_operands("a.x + b.x") == 2
    assert _distinct_operands("f(x) + f(x)") == 1
    assert _distinct_operands("x += 1\nx + 1.0\n") == 3
    assert _distinct_operands("a < " + " < ".join("b%d" % i for i in range(5000)) + "\nc + d\n") == 5003


def test_memory_shortage_is_not_a_parse_failure(monkeypatch):
    def exhausted(tree):
        raise MemoryError

    monkeypatch.setattr(ast, "walk", exhausted)
    with pytest.raises(MemoryError):
        extract("x = 1\n")


def test_only_the_nesting_limit_counts_as_a_bad_file(monkeypatch):
    assert pyfacts.parse("-" * 100_000 + "1") == (None, "RecursionError", None)

    def no_memory(code):
        raise MemoryError

    monkeypatch.setattr(pyfacts.ast, "parse", no_memory)
    with pytest.raises(MemoryError):
        pyfacts.extract("x = 1")


def test_uses_name_only_scopes_that_can_resolve_them():
    facts = pyfacts.extract("import os\ndef outer():\n    def inner():\n        return os\n    return inner\n")
    seen = {use["name"]: [scope["kind"] for scope in use["chain"]] for use in facts["uses"]}
    assert seen == {"os": ["function", "module"], "inner": ["function"]}


def test_names_that_cannot_lead_to_a_finding_are_left_out():
    settled = "import os\ndef f(a, b):\n    total = 0\n    for x in range(len(a)):\n        total += x\n    return total\nprint(f(os, os), os.sep)\n"
    facts = extract(settled)
    assert sorted(use["name"] for use in facts["uses"]) == ["f", "os"]
    assert sorted(binding["name"] for binding in facts["bindings"]) == ["f", "os"]
    open_names = extract("print(late)\nlate = 1\ndef g():\n    unread = 2\n    return missing\n")
    assert sorted(use["name"] for use in open_names["uses"]) == ["late", "missing"]
    assert sorted(binding["name"] for binding in open_names["bindings"]) == ["g", "late", "unread"]
