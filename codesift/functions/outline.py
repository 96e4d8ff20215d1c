"""Outlines of source files: the modules that a file imports, and the shapes of its functions.

Each is one pass of the parser in Arrow batches, apart from the fact pass, whose rows are many times larger.
"""

from __future__ import annotations

import ast
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from codesift.functions.facts import dealt
from codesift.functions.pyfacts import MEANING_OF, child_nodes, many_objects, parse

#: ``level`` counts the leading dots; ``name`` is null for ``import a.b``, and ``*`` for all names.
IMPORTS = "array<struct<level: int, module: string, name: string>>"
FUNCTIONS = "array<struct<name: string, lineno: bigint, lines: bigint, shape: binary>>"

#: Nodes that can hold a function.
HOLDERS = (ast.stmt, ast.excepthandler, ast.match_case)

START, END = object(), object()


def imports(tree: ast.Module) -> list[dict]:
    """Every import in the file, also inside functions and conditions."""
    found = []
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            found += [{"level": 0, "module": alias.name, "name": None} for alias in node.names]
        elif isinstance(node, ast.ImportFrom):
            found += [{"level": node.level, "module": node.module, "name": alias.name} for alias in node.names]
    return found


def _shapes(function: ast.AST) -> list[dict]:
    """The function and those inside it, with the hash of each.

    The tree is written out as a list of parts, the last field first, from which it could be built again. Whether a name is
    read or assigned to follows from its place. The parts of a function are replaced by their hash at its end.
    """
    parts: list[str] = []
    opened: list[tuple[ast.AST, int]] = []
    found = []
    stack: list = [function]
    while stack:
        value = stack.pop()
        kind = type(value)
        if kind is ast.Name:
            parts.append("." + value.id)
        elif kind is ast.Attribute:
            parts.append("@" + value.attr)
            stack.append(value.value)
        elif kind is ast.Constant:
            constant = value.value
            parts.append("=" + (hex(constant) if type(constant) is int else repr(constant)) + (value.kind or ""))
        elif kind is list:
            parts.append("[%d" % len(value))
            stack += value
        elif kind is ast.FunctionDef or kind is ast.AsyncFunctionDef:
            documented = ast.get_docstring(value, clean=False) is not None
            own = [part for name, part in ast.iter_fields(value) if name not in ("name", "decorator_list", "body")]
            opened.append((value, 0))
            stack += [END, *own, value.body[1:] if documented else value.body, START]
            stack += [value.name, value.decorator_list, value.body[0] if documented else None]
        elif kind in MEANING_OF:
            parts.append(kind.__name__)
            stack += MEANING_OF[kind](value)
        elif value is START:
            opened[-1] = (opened[-1][0], len(parts))
        elif value is END:
            node, start = opened.pop()
            whole = "\0".join([type(node).__name__, *parts[start:]])
            shape = hashlib.blake2b(whole.encode(), digest_size=16).digest()
            parts[start:] = ["#" + shape.hex()]
            found.append({"name": node.name, "lineno": node.lineno, "lines": node.end_lineno - node.lineno + 1, "shape": shape})
        else:
            parts.append(repr(value))
    return found


def functions(tree: ast.Module) -> list[dict]:
    """Every ``def`` and ``async def`` with its ``shape``, a hash of its syntax tree without positions.

    A function's own name, decorators and docstring are not part of its shape; those of functions inside it are. Each node
    is looked at once, however deeply functions nest, and expressions outside of functions are not.
    """
    found = []
    outside: list[ast.AST] = [tree]
    for node in outside:  # grows while it is read
        if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef)):
            found += _shapes(node)
        else:
            outside += [child for child in child_nodes(node) if isinstance(child, HOLDERS)]
    return found


def with_outline(files: DataFrame, outline: Callable[[ast.Module], list[dict]], kind: str) -> DataFrame:
    """``files`` with ``found``, the ``outline`` of each text in ``code``, in place of it; files that do not parse go."""
    from codesift.session import ship_package

    ship_package(files.sparkSession)
    keep = [name for name in files.columns if name != "code"]
    schema = T.StructType([files.schema[name] for name in keep]).add("found", T.DataType.fromDDL(kind))
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, code in enumerate(batch.column("code")):
                with many_objects():
                    tree = parse(code.as_py())[0] if code.is_valid else None
                    if tree is not None:
                        found.append((row, outline(tree)))
                    del tree
            rows = batch.take(pa.array([row for row, _ in found], pa.int64()))
            outlines = pa.array([names for _, names in found], arrow.field("found").type)
            yield pa.RecordBatch.from_arrays([*(rows.column(name) for name in keep), outlines], schema=arrow)

    return dealt(files, keep[0]).mapInArrow(run, schema)
