"""Per-file syntax facts, produced by one pass of the standard ``ast`` and ``tokenize`` modules.

This is the only place where Python source is parsed. It records flat facts and computes no metric:
counts, complexities, volumes, line metrics and lint findings are Spark expressions, aggregations and joins
over these facts (see ``codesift.operators``). Walks are iterative, so a deeply nested file cannot exhaust
the interpreter stack. A file that does not parse is a result; any other error, such as an executor short of
memory, is raised, so that Spark runs the task again instead of losing the file.

Facts of one file:

* ``ok``, ``error_kind``, ``error_line``: the parse outcome.
* ``nodes``: histogram of ``(node_type, depth, n)`` over every node of the syntax tree, module at depth 0.
* ``functions``: ``(n_args, has_doc)`` per ``def`` (``async def`` excluded).
* ``blocks``: functions and classes at module scope and methods of those classes, with their parent class,
  their own decisions, and for classes the number of methods and the decisions in them.
* ``decisions``: decisions in the whole file.
* ``statements``: logical lines: statements plus the headers of their further clauses (``else``, ``case``, ...).
* ``lexemes``: Halstead operators and operands with the number of their enclosing function; equal operand
  expressions have equal keys.
* ``lines``: per non-blank physical line: whether it holds code, a comment, or part of a long string statement.
* ``names``: how often names are bound or used.
* ``bindings``, ``uses``: name facts for lint; each use carries the scopes visible from it, nearest first, and each
  ``import a.b`` the full name of its module. Names in quoted annotations are uses too. Names that cannot lead to a
  finding are left out.
"""

from __future__ import annotations

import ast
import builtins
import gc
import io
import re
import sys
import tokenize
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from operator import attrgetter

PY_VERSION = "%d.%d" % sys.version_info[:2]

# Names defined without a binding: the interpreter's builtins plus module, class and method dunders.
IMPLICIT_NAMES = frozenset(dir(builtins)) | {
    "__file__", "__builtins__", "__annotations__", "__path__", "__cached__", "__module__", "__qualname__", "__class__", "__dict__", "WindowsError",
}

# Bindings that lint can report although their name is used; names without these are variables.
_REPORTED_ROLES = frozenset(["star", "import", "def", "overload", "class"])
# Bindings that make a name of a function an assigned local, which is reported if it is never read.
ASSIGNING_ROLES = frozenset(["assign", "with", "except"])

_LINE_BREAK = re.compile(r"\r\n|\r|\n")


def split_lines(code: str) -> list[str]:
    """Physical lines split at \\n, \\r\\n and \\r; a final line break adds no line."""
    parts = _LINE_BREAK.split(code)
    if parts and parts[-1] == "":
        parts.pop()
    return parts


def _empty(ok: bool, kind: str | None, line: int | None) -> dict:
    return {
        "ok": ok,
        "error_kind": kind,
        "error_line": line,
        "py_version": PY_VERSION,
        "nodes": [],
        "functions": [],
        "blocks": [],
        "decisions": 0,
        "statements": 0,
        "lexemes": [],
        "lines": [],
        "names": 0,
        "bindings": [],
        "uses": [],
    }


def parse(code: str):
    """Return ``(tree, None, None)`` or ``(None, error_kind, error_line)``."""
    try:
        return ast.parse(code), None, None
    except SyntaxError as exc:  # IndentationError and TabError are subclasses
        return None, type(exc).__name__, exc.lineno
    except RecursionError:
        return None, "RecursionError", None
    except MemoryError as exc:
        if "stack overflowed" in str(exc):  # the parser's nesting limit, not a shortage
            return None, "RecursionError", None
        raise
    except (ValueError, TypeError) as exc:
        return None, type(exc).__name__, None


def extract(code: str | None) -> dict:
    """All facts of one file; one that does not parse has ``ok`` false and the kind of error."""
    if code is None:
        return _empty(False, "NoCode", None)
    tree, kind, line = parse(code)
    if tree is None:
        return _empty(False, kind, line)
    facts = _empty(True, None, None)
    _TreeFacts(facts).run(tree)
    facts["lines"] = _line_facts(code, tree)
    return facts


_TYPE_PARAMETERS = tuple(getattr(ast, name) for name in ("TypeVar", "ParamSpec", "TypeVarTuple") if hasattr(ast, name))
_TYPE_ALIAS = tuple(getattr(ast, name) for name in ("TypeAlias",) if hasattr(ast, name))
_DOCUMENTED = (ast.Module, ast.ClassDef, ast.FunctionDef, ast.AsyncFunctionDef)

# Node types whose children need scope, owner, branch or role handling; every other type is walked plainly.
_SPECIAL_TYPES = frozenset([
    ast.FunctionDef, ast.AsyncFunctionDef, ast.ClassDef, ast.Lambda, ast.ListComp, ast.SetComp, ast.GeneratorExp,
    ast.DictComp, ast.comprehension, ast.arguments, ast.arg, ast.Tuple, ast.List, ast.Starred,
    ast.Import, ast.ImportFrom, ast.Global, ast.Nonlocal, ast.NamedExpr, ast.Assign, ast.AnnAssign,
    ast.AugAssign, ast.For, ast.AsyncFor, ast.withitem, ast.ExceptHandler, ast.MatchAs, ast.MatchStar,
    ast.MatchMapping, ast.If, ast.Try, ast.TryStar, ast.Match, *_TYPE_PARAMETERS, *_TYPE_ALIAS,
])
_DECISION_TYPES = frozenset([
    ast.If, ast.IfExp, ast.Assert, ast.ExceptHandler, ast.For, ast.AsyncFor, ast.While, ast.Try, ast.TryStar,
    ast.comprehension, ast.BoolOp, ast.Match,
])
_CLAUSE_TYPES = frozenset([ast.If, ast.For, ast.AsyncFor, ast.While, ast.Try, ast.TryStar, ast.Match])
_LEXEME_TYPES = frozenset([ast.BinOp, ast.UnaryOp, ast.BoolOp, ast.AugAssign, ast.Compare])
# Nodes without parts, of which only the number counts: about half of all.
_MARK_TYPES = frozenset(
    kind for group in (ast.expr_context, ast.operator, ast.unaryop, ast.boolop, ast.cmpop) for kind in group.__subclasses__()
)
_LEAF_TYPES = _MARK_TYPES | {ast.Constant}
_SEQUENCES = (ast.Tuple, ast.List, ast.Starred)

# Fields in the order in which they run, where the tree has another; fields without nodes are left out.
_RUN_ORDER = {
    ast.ListComp: ("generators", "elt"), ast.SetComp: ("generators", "elt"), ast.GeneratorExp: ("generators", "elt"),
    ast.DictComp: ("generators", "key", "value"), ast.comprehension: ("iter", "target", "ifs"),
    ast.NamedExpr: ("value", "target"), ast.Assign: ("value", "targets"), ast.AnnAssign: ("value", "annotation", "target"),
    ast.AugAssign: ("value", "op", "target"), ast.For: ("iter", "target", "body", "orelse"), ast.AsyncFor: ("iter", "target", "body", "orelse"),
}


def _node_types(kind: type = ast.AST) -> set[type]:
    return {kind}.union(*map(_node_types, kind.__subclasses__()))


def _reader(names: list[str]) -> Callable[[ast.AST], tuple]:
    """Reads the named fields of a node in one step, always as a tuple."""
    if len(names) > 1:
        return attrgetter(*names)
    return (lambda node, read=attrgetter(names[0]): (read(node),)) if names else (lambda node: ())


_NODE_TYPES = frozenset(_node_types())
_STATEMENT_TYPES = frozenset(_node_types(ast.stmt))
_FIELDS_OF = {kind: _reader(kind._fields) for kind in _NODE_TYPES}
# What tells expressions apart; whether a name is read or assigned to does not.
MEANING_OF = {kind: _reader([name for name in kind._fields if name not in ("ctx", "kind")]) for kind in _NODE_TYPES}


def child_nodes(node: ast.AST) -> list[ast.AST]:
    """The nodes right below ``node``, in the order of ``ast.iter_child_nodes``."""
    found = []
    for name in node._fields:
        value = getattr(node, name, None)
        if type(value) is list:
            found += [part for part in value if isinstance(part, ast.AST)]
        elif isinstance(value, ast.AST):
            found.append(value)
    return found


def _decision_weight(node: ast.AST) -> int:
    if isinstance(node, (ast.If, ast.IfExp, ast.Assert, ast.ExceptHandler)):
        return 1
    if isinstance(node, (ast.For, ast.AsyncFor, ast.While)):
        return 1 + (1 if node.orelse else 0)
    if isinstance(node, (ast.Try, ast.TryStar)):
        return 1 if node.orelse else 0
    if isinstance(node, ast.comprehension):
        return 1 + len(node.ifs)
    if isinstance(node, ast.BoolOp):
        return len(node.values) - 1
    if isinstance(node, ast.Match):
        return sum(0 if _is_default_case(c) else 1 for c in node.cases)
    return 0


def _is_default_case(case: ast.match_case) -> bool:
    pattern = case.pattern
    return isinstance(pattern, ast.MatchAs) and pattern.pattern is None and case.guard is None


def _clause_headers(node: ast.AST) -> int:
    """Headers of a compound statement beyond its first: ``else``, ``except``, ``finally`` and ``case``.

    An ``elif`` is a statement of its own in the tree, at the column of its ``if``.
    """
    if isinstance(node, ast.If):
        rest = node.orelse
        return 1 if rest and not (isinstance(rest[0], ast.If) and rest[0].col_offset == node.col_offset) else 0
    if isinstance(node, (ast.For, ast.AsyncFor, ast.While)):
        return 1 if node.orelse else 0
    if isinstance(node, (ast.Try, ast.TryStar)):
        return len(node.handlers) + bool(node.orelse) + bool(node.finalbody)
    if isinstance(node, ast.Match):
        return len(node.cases)
    return 0


def _definition_role(node: ast.AST) -> str:
    if isinstance(node, ast.ClassDef):
        return "class"
    marks = (getattr(mark, "attr", getattr(mark, "id", None)) for mark in node.decorator_list)
    return "overload" if "overload" in marks else "def"


def _open_names(uses: list[dict], bindings: list[dict]) -> tuple[list[dict], list[dict]]:
    """The uses and bindings that lint has to look at: about a fifth of all.

    Left out are builtins that the file never binds, variables that are read and so give no finding, and further uses of
    an import or a definition that was used before. A scope that never binds a name cannot resolve its use; only the
    nearest one is kept regardless. Uses of ``locals`` stay, as they read every variable.
    """
    bound: dict[tuple[int, str], list[dict]] = {}
    for binding in bindings:
        if binding["role"] != "annotation":
            bound.setdefault((binding["scope"], binding["name"]), []).append(binding)

    kept = []  # uses, with the name they surely find and whether all such uses find the same binding of it
    needed = set()  # names that other uses may find
    for use in uses:
        chain, name = use["chain"], use["name"]
        homes = [seen for seen in chain if (seen["scope"], name) in bound]
        if not homes and name in IMPLICIT_NAMES and name != "locals":
            continue
        home, same = None, False
        if homes and name != "locals":
            first = homes[0]
            key = (first["scope"], name)
            later = first["deferred"] or first["kind"] not in ("module", "class")
            if later or bound[key][0]["seq"] < use["seq"]:
                home, same, homes = key, first["deferred"] or len(bound[key]) == 1, [first]
        if home is None:
            needed.update((seen["scope"], name) for seen in homes)
        use["chain"] = homes if homes and homes[0] is chain[0] else chain[:1] + homes
        kept.append((use, home, same))

    roles = {key: {binding["role"] for binding in found} for key, found in bound.items() if key not in needed}
    variables = {key for key, found in roles.items() if _REPORTED_ROLES.isdisjoint(found)}
    read = set()
    open_uses = []
    for use, home, same in kept:
        if home not in variables and not (same and home in read):
            open_uses.append(use)
        if same or home in variables:
            read.add(home)
    settled = {
        key for key in variables
        if key in read or bound[key][0]["kind"] != "function" or ASSIGNING_ROLES.isdisjoint(roles[key])
    }
    return open_uses, [b for key, found in bound.items() if key not in settled for b in found]


@contextmanager
def many_objects() -> Iterator[None]:
    """Puts off Python's search for reference cycles, which would look at all nodes of a tree again and again.

    Trees and facts hold no cycles, so they are freed as usual.
    """
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class _TreeFacts:
    """One iterative walk over the tree, recording node, block, decision, Halstead and name facts.

    Depths follow ``ast.iter_child_nodes`` exactly, while the field a child sits in decides its scope, owner block and
    branch. Most nodes need no such care and pass the place of their parent on.
    """

    def __init__(self, facts: dict):
        self.f = facts
        self.levels: list[list[type]] = [[]]
        self.serial = 0
        self.seq = 0
        self.scopes: list[dict] = []
        self.all_names: list[tuple[str, int]] = []
        self.lazy_annotations = False
        self.expression_of: dict[int, int] = {}
        self.expressions: dict[tuple, int] = {}
        self.chains: dict[int, list[dict]] = {}

    # scopes -------------------------------------------------------------------------------------------
    def _new_scope(self, kind: str, parent: int | None, lazy: bool = False) -> int:
        """``lazy``: code in the scope runs later, as in a function, or never."""
        sid = len(self.scopes)
        self.scopes.append({"id": sid, "kind": kind, "parent": parent, "globals": set(), "nonlocals": set(),
                            "lazy": lazy or kind in ("function", "lambda")})
        return sid

    def _annotation_scope(self, sid: int) -> int:
        """Where an annotation written in scope ``sid`` is resolved; it runs at once unless postponed."""
        return self._new_scope("annotation", sid, lazy=True) if self.lazy_annotations else sid

    def _chain(self, sid: int) -> list[dict]:
        """Scopes visible from ``sid``, nearest first; enclosing class scopes are invisible but to annotations."""
        if sid in self.chains:
            return self.chains[sid]
        chain = self.chains[sid] = []
        deferred = False
        current = sid
        direct = True
        while current is not None:
            scope = self.scopes[current]
            if direct or scope["kind"] != "class":
                chain.append({"scope": current, "kind": scope["kind"], "deferred": deferred})
            deferred = deferred or scope["lazy"]
            direct = direct and scope["kind"] == "annotation"
            current = scope["parent"]
        return chain

    def _redirect(self, sid: int, name: str) -> tuple[int, bool]:
        """Scope that holds ``name`` as seen from ``sid`` after global / nonlocal declarations."""
        scope = self.scopes[sid]
        if name in scope["globals"]:
            return 0, True
        if name in scope["nonlocals"]:
            parent = scope["parent"]
            while parent is not None and self.scopes[parent]["kind"] not in ("function", "lambda"):
                parent = self.scopes[parent]["parent"]
            return (parent if parent is not None else 0), True
        return sid, False

    def _bind(self, sid: int, name: str, role: str, line: int, branch: str, module: str | None = None) -> None:
        target, _ = self._redirect(sid, name)
        self.seq += 1
        self.f["bindings"].append({
            "scope": target, "kind": self.scopes[target]["kind"], "name": name, "role": role,
            "line": line, "seq": self.seq, "branch": branch, "module": module,
        })

    def _use(self, sid: int, name: str, line: int, forced: bool = False) -> None:
        target, redirected = self._redirect(sid, name)
        self.seq += 1
        chain = self._chain(target)
        if forced or redirected:
            chain = [dict(c, deferred=True) for c in chain]
        self.f["uses"].append({"name": name, "line": line, "seq": self.seq, "chain": chain})

    def _read_quoted(self, annotation: ast.AST | None, sid: int) -> None:
        """Names inside the strings of an annotation, which are resolved later, as if they were not quoted."""
        later = None
        stack = [annotation] if annotation is not None else []
        while stack:
            node = stack.pop()
            if isinstance(node, ast.Subscript):
                generic = getattr(node.value, "attr", getattr(node.value, "id", None))
                if generic == "Literal":  # its strings are values
                    continue
                if generic == "Annotated" and isinstance(node.slice, ast.Tuple):
                    stack.append(node.slice.elts[0])
                    continue
            if isinstance(node, ast.Constant) and isinstance(node.value, str):
                tree = parse("(" + node.value + "\n)")[0]
                if tree is None:
                    continue
                later = self._new_scope("annotation", sid, lazy=True) if later is None else later
                for name in ast.walk(tree):
                    if isinstance(name, ast.Name):
                        self._use(later, name.id, node.lineno)
            else:
                stack.extend(ast.iter_child_nodes(node))

    # walk ---------------------------------------------------------------------------------------------
    def run(self, tree: ast.Module) -> None:
        module_scope = self._new_scope("module", None)
        # (node, depth, place, extra) with the place (owner_block, function_number, scope, branch, class_block), or
        # (None, 0, None, (scope, name, role, line, branch)): a binding that must follow its sibling expressions
        stack: list[tuple] = [(tree, 0, (-1, 0, module_scope, "", None), None)]
        levels, serial = self.levels, 0
        name_type, stored = ast.Name, ast.Store
        while stack:
            node, depth, place, extra = stack.pop()
            if node is None:
                self._bind(*extra)
                continue
            serial += 1
            kind = type(node)
            levels[depth].append(kind)
            depth += 1
            if depth == len(levels):
                levels.append([])
            if kind is name_type:
                context = type(node.ctx)
                levels[depth].append(context)
                if context is stored:
                    role = extra.get("role", "assign") if extra else "assign"
                    if role == "augassign":
                        self._use(place[2], node.id, node.lineno)
                    self._bind(place[2], node.id, role, node.lineno, place[3])
                else:
                    self._use(place[2], node.id, node.lineno)
                continue
            if kind in _DECISION_TYPES:
                weight = _decision_weight(node)
                self.f["decisions"] += weight
                if place[0] >= 0:
                    self.f["blocks"][place[0]]["decisions"] += weight
            if kind in _STATEMENT_TYPES:
                self.f["statements"] += 1 + (_clause_headers(node) if kind in _CLAUSE_TYPES else 0)
            if kind in _LEXEME_TYPES:
                self._lexemes(node, place[1])
            if kind in _SPECIAL_TYPES and (extra is not None or kind not in _SEQUENCES):
                children = self._special(node, depth, place, extra or {}, serial)
            else:
                children = []
                below = levels[depth]
                for value in _FIELDS_OF[kind](node):
                    for child in value if type(value) is list else (value,):
                        found = type(child)
                        if found in _LEAF_TYPES:
                            below.append(found)
                        elif found in _NODE_TYPES:
                            children.append((child, depth, place, None))
            children.reverse()
            stack += children

        f = self.f
        for block in f["blocks"]:
            if block["parent"] >= 0:
                parent = f["blocks"][block["parent"]]
                parent["methods"] += 1
                parent["method_decisions"] += block["decisions"]
        f["nodes"] = [
            {"node_type": kind.__name__, "depth": depth, "n": n} for depth, kinds in enumerate(levels) for kind, n in Counter(kinds).items()
        ]
        for name, line in self.all_names:
            self._use(0, name, line, forced=True)
        f["names"] = len(f["uses"]) + len(f["bindings"])
        f["uses"], f["bindings"] = _open_names(f["uses"], f["bindings"])

    def _special(self, node: ast.AST, d: int, place: tuple, extra: dict, serial: int) -> list[tuple]:
        """The children of a node that needs scope, owner, branch or role handling."""
        f = self.f
        owner, ctx, sid, branch, class_block = place
        kind = type(node)
        line = getattr(node, "lineno", 0)

        # Field -> (owner, ctx, scope, branch, class_block, extra) overrides for this node's children.
        rules: dict[str, tuple] = {}
        after: list[tuple] = []

        if kind is ast.arg:
            params = extra.get("params")
            if params is not None:
                self._bind(params, node.arg, "param", line, "")
            rules["annotation"] = (owner, ctx, self._annotation_scope(sid), branch, class_block, None)
            self._read_quoted(node.annotation, sid)
        elif kind is ast.Assign:
            rules["targets"] = (owner, ctx, sid, branch, class_block, {"role": "assign"})
            if self.scopes[sid]["kind"] == "module" and any(
                    isinstance(t, ast.Name) and t.id == "__all__" for t in node.targets):
                self._all_literal(node.value)
        elif kind is ast.arguments:
            params = extra.get("params")
            for field in ("posonlyargs", "args", "vararg", "kwonlyargs", "kwarg"):
                rules[field] = (owner, ctx, sid, branch, class_block, {"params": params})
        elif kind is ast.If:
            tag = "I%d" % serial
            rules["body"] = (owner, ctx, sid, branch + tag + ":0/", class_block, None)
            rules["orelse"] = (owner, ctx, sid, branch + tag + ":1/", class_block, None)
        elif kind in (ast.FunctionDef, ast.AsyncFunctionDef, ast.ClassDef):
            is_class = kind is ast.ClassDef
            body_owner = -2  # nested definitions are neither listed nor added to their parent
            if self.scopes[sid]["kind"] == "module" and owner == -1:
                body_owner = self._block(-1, "class" if is_class else "function", node.name, node)
            elif not is_class and class_block is not None and owner == class_block[0]:
                body_owner = self._block(class_block[0], "method", class_block[1] + "." + node.name, node)
            if kind is ast.FunctionDef:
                f["functions"].append({"n_args": len(node.args.args), "has_doc": ast.get_docstring(node, clean=False) is not None})
            outer = self._new_scope("annotation", sid) if getattr(node, "type_params", None) else sid
            inner = self._new_scope("class" if is_class else "function", outer)
            inner_class = (body_owner, node.name) if is_class and body_owner >= 0 else None
            rules["body"] = (body_owner, ctx if is_class else serial, inner, "", inner_class, None)
            # Decisions in decorators, bases, defaults and annotations belong to no block.
            rules["decorator_list"] = (-2, ctx, sid, branch, None, None)
            for field in ("bases", "keywords", "type_params"):
                rules[field] = (-2, ctx, outer, branch, None, None)
            if not is_class:
                rules["args"] = (-2, ctx, outer, branch, None, {"params": inner})
                rules["returns"] = (-2, ctx, self._annotation_scope(outer), branch, None, None)
                self._read_quoted(node.returns, outer)
            after.append((None, 0, None, (sid, node.name, _definition_role(node), line, branch)))
        elif kind is ast.Lambda:
            inner = self._new_scope("lambda", sid)
            rules["args"] = (owner, ctx, sid, branch, class_block, {"params": inner})
            rules["body"] = (owner, ctx, inner, "", None, None)
        elif kind in (ast.ListComp, ast.SetComp, ast.GeneratorExp, ast.DictComp):
            inner = self._new_scope("comprehension", sid)
            for field in ("elt", "key", "value"):
                rules[field] = (owner, ctx, inner, "", None, None)
            rules["generators"] = (owner, ctx, inner, "", None, {"outer": sid})
        elif kind is ast.comprehension:
            outer = extra.get("outer", sid)
            if extra.get("first_done"):
                outer = sid
            rules["iter"] = (owner, ctx, outer, branch, class_block, None)
            rules["target"] = (owner, ctx, sid, branch, class_block, {"role": "loop"})
        elif kind in _TYPE_PARAMETERS:
            self._bind(sid, node.name, "param", line, "")
            later = self._new_scope("annotation", sid, lazy=True)
            rules["bound"] = rules["default_value"] = (owner, ctx, later, branch, class_block, None)
        elif kind in _TYPE_ALIAS:
            later = self._new_scope("annotation", sid, lazy=True)
            rules["type_params"] = rules["value"] = (owner, ctx, later, branch, class_block, None)
        elif kind in _SEQUENCES:
            role = extra.get("role")
            if role is not None:
                inner_role = role if role == "loop" or kind is ast.Starred else "unpack"
                rules["elts"] = (owner, ctx, sid, branch, class_block, {"role": inner_role})
                rules["value"] = (owner, ctx, sid, branch, class_block, {"role": inner_role})
        elif kind in (ast.Import, ast.ImportFrom):
            is_future = kind is ast.ImportFrom and node.module == "__future__"
            self.lazy_annotations |= is_future and any(alias.name == "annotations" for alias in node.names)
            for alias in node.names:
                if alias.name == "*":
                    self._bind(sid, "*", "star", line, branch)
                elif not is_future:
                    module = alias.name if kind is ast.Import and not alias.asname else None
                    self._bind(sid, alias.asname or alias.name.split(".")[0], "import", line, branch, module)
        elif kind is ast.Global:
            self.scopes[sid]["globals"].update(node.names)
        elif kind is ast.Nonlocal:
            self.scopes[sid]["nonlocals"].update(node.names)
            for name in node.names:
                # Rebinding an enclosing name from a closure reads as using it.
                self._use(sid, name, line)
        elif kind is ast.NamedExpr:
            target_scope = sid
            while self.scopes[target_scope]["kind"] == "comprehension":
                target_scope = self.scopes[target_scope]["parent"]
            rules["target"] = (owner, ctx, target_scope, branch, class_block, {"role": "assign"})
        elif kind is ast.AnnAssign:
            role = "assign" if node.value is not None else "annotation"
            rules["target"] = (owner, ctx, sid, branch, class_block, {"role": role})
            rules["annotation"] = (owner, ctx, self._annotation_scope(sid), branch, class_block, None)
            self._read_quoted(node.annotation, sid)
            if self.scopes[sid]["kind"] == "module" and isinstance(node.target, ast.Name) and node.target.id == "__all__":
                self._all_literal(node.value)
        elif kind is ast.AugAssign:
            rules["target"] = (owner, ctx, sid, branch, class_block, {"role": "augassign"})
            if self.scopes[sid]["kind"] == "module" and isinstance(node.target, ast.Name) \
                    and node.target.id == "__all__":
                self._all_literal(node.value)
        elif kind in (ast.For, ast.AsyncFor):
            rules["target"] = (owner, ctx, sid, branch, class_block, {"role": "loop"})
        elif kind is ast.withitem:
            rules["optional_vars"] = (owner, ctx, sid, branch, class_block, {"role": "with"})
        elif kind is ast.ExceptHandler:
            if node.name:
                name_line = node.type.end_lineno if node.type else line
                after_type = (None, 0, None, (sid, node.name, "except", name_line, branch))
                return self._children(node, d, place, rules, [], after_type)
        elif kind in (ast.MatchAs, ast.MatchStar):
            if node.name:
                self._bind(sid, node.name, "pattern", line, branch)
        elif kind is ast.MatchMapping:
            if node.rest:
                self._bind(sid, node.rest, "pattern", line, branch)
        elif kind in (ast.Try, ast.TryStar):
            tag = "T%d" % serial
            rules["body"] = (owner, ctx, sid, branch + tag + ":0/", class_block, None)
            rules["orelse"] = rules["body"]
            rules["handlers"] = "try_handlers:" + tag
        elif kind is ast.Match:
            rules["cases"] = "match_cases:M%d" % serial
        return self._children(node, d, place, rules, after, None)

    def _children(self, node: ast.AST, d: int, place: tuple, rules: dict, after: list[tuple], after_type: tuple | None) -> list[tuple]:
        kind = type(node)
        below = self.levels[d]
        out: list[tuple] = []
        for name in _RUN_ORDER.get(kind, kind._fields):
            value = getattr(node, name)
            rule = rules.get(name)
            where, extra = (place, None) if rule is None or type(rule) is str else (rule[:5], rule[5])
            position = 0
            for child in value if type(value) is list else (value,):
                found = type(child)
                if found in _LEAF_TYPES:
                    below.append(found)
                elif found in _NODE_TYPES:
                    if type(rule) is str:  # each handler or case is an arm of its own
                        form, tag = rule.split(":")
                        arm = position + (1 if form == "try_handlers" else 0)
                        where = (*place[:3], place[3] + "%s:%d/" % (tag, arm), place[4])
                    elif position > 0 and name == "generators":
                        extra = {"outer": where[2], "first_done": True}
                    out.append((child, d, where, extra))
                else:
                    continue
                position += 1
            if after_type is not None and name == "type":
                out.append(after_type)
        return out + after

    def _block(self, parent: int, kind: str, name: str, node: ast.AST) -> int:
        number = len(self.f["blocks"])
        self.f["blocks"].append({"block": number, "parent": parent, "kind": kind, "name": name, "lineno": node.lineno,
                                 "last_line": node.end_lineno,
                                 "documented": ast.get_docstring(node, clean=False) is not None, "decisions": 0, "methods": 0, "method_decisions": 0})
        return number

    def _expression(self, root: ast.AST) -> int:
        """A number that equal expressions of the file share, whether read or assigned to.

        An expression is known by its type and the numbers of its parts, so each node is looked at once
        however deeply operands nest.
        """
        known = self.expression_of
        stack = [root]
        while stack:
            node = stack[-1]
            kind = type(node)
            shape: list = [kind]
            unknown = []

            def part(value: object) -> object:
                found = type(value)
                if found in _MARK_TYPES:
                    return found
                if found not in _NODE_TYPES:
                    return found, value
                number = known.get(id(value))
                if number is None:
                    unknown.append(value)
                return number

            for value in MEANING_OF[kind](node):
                shape.append(tuple(map(part, value)) if type(value) is list else part(value))
            if unknown:
                stack += unknown
                continue
            stack.pop()
            known[id(node)] = self.expressions.setdefault(tuple(shape), len(self.expressions))
        return known[id(root)]

    def _lexemes(self, node: ast.AST, ctx: int) -> None:
        ops: list[str] = []
        operands: list[ast.AST] = []
        if isinstance(node, ast.BinOp):
            ops, operands = [type(node.op).__name__], [node.left, node.right]
        elif isinstance(node, ast.UnaryOp):
            ops, operands = [type(node.op).__name__], [node.operand]
        elif isinstance(node, ast.BoolOp):
            ops, operands = [type(node.op).__name__], list(node.values)
        elif isinstance(node, ast.AugAssign):
            ops, operands = [type(node.op).__name__], [node.target, node.value]
        elif isinstance(node, ast.Compare):
            ops, operands = [type(o).__name__ for o in node.ops], list(node.comparators) + [node.left]
        if not ops:
            return
        lex = self.f["lexemes"]
        for op in ops:
            lex.append({"ctx": ctx, "operator": True, "key": op})
        for operand in operands:
            lex.append({"ctx": ctx, "operator": False, "key": str(self._expression(operand))})

    def _all_literal(self, value: ast.AST | None) -> None:
        """Names exported by a list, a tuple or a sum of them."""
        parts = [value]
        while parts:
            part = parts.pop()
            if isinstance(part, ast.BinOp):
                parts += [part.left, part.right]
            elif isinstance(part, (ast.List, ast.Tuple)):
                self.all_names += [(e.value, e.lineno) for e in part.elts if isinstance(e, ast.Constant) and isinstance(e.value, str)]


def _docstring_lines(documented: list[ast.AST], lines: list[str]) -> set[int]:
    """Lines that hold a docstring, or a part of one, and no other code."""
    found: set[int] = set()
    for node in documented:
        if ast.get_docstring(node, clean=False) is not None:
            text = node.body[0].value
            rows = set(range(text.lineno, text.end_lineno + 1))
            # Columns of the tree count bytes.
            if lines[text.lineno - 1].encode()[:text.col_offset].strip():
                rows.discard(text.lineno)
            rest = lines[text.end_lineno - 1].encode()[text.end_col_offset:].strip()
            if rest and not rest.startswith(b"#"):
                rows.discard(text.end_lineno)
            found |= rows
    return found


def _is_one_literal(node: ast.Constant, lines: list[str]) -> bool:
    """Whether a string over several lines is surely a single literal, so that no comment stands between parts of it."""
    rows = [text.encode() for text in lines[node.lineno - 1:node.end_lineno]]
    rows[-1] = rows[-1][:node.end_col_offset]
    rows[0] = rows[0][node.col_offset:]
    source = b"\n".join(rows).lstrip(b"rRbBuU")
    return source[:3] in (b'"""', b"'''") and source.find(source[:3], 3) == len(source) - 3


def _comments(code: str, lines: list[str], strings: list[ast.AST]) -> dict[int, bool]:
    """Lines with a comment, and whether they hold nothing else.

    A '#' outside of the ``strings`` of the tree starts a comment. The text is only split into tokens where strings over
    several lines could have comments inside them.
    """
    marked = {row: text.encode() for row, text in enumerate(lines, 1) if "#" in text}
    inside: dict[int, list[tuple[int, int]]] = {}  # columns of strings, in bytes
    for node in strings if marked else ():
        first, last = node.lineno, node.end_lineno
        if first == last:
            if first in marked:
                inside.setdefault(first, []).append((node.col_offset, node.end_col_offset))
            continue
        rows = [row for row in range(first, last + 1) if row in marked]
        if rows and (type(node) is not ast.Constant or not _is_one_literal(node, lines)):
            tokens = tokenize.generate_tokens(io.StringIO(code, newline=None).readline)
            starts = [token.start for token in tokens if token.type == tokenize.COMMENT]
            return {row: not lines[row - 1][:column].strip() for row, column in starts}
        for row in rows:
            inside.setdefault(row, []).append((node.col_offset if row == first else 0, node.end_col_offset if row == last else len(marked[row])))

    found = {}
    for row, text in marked.items():
        at = text.find(b"#")
        for start, end in sorted(inside.get(row, ())):
            if start <= at < end:
                at = text.find(b"#", end)
        if at >= 0:
            found[row] = not text[:at].strip()
    return found


_LINE_TYPES = frozenset([ast.Expr, ast.Constant, ast.JoinedStr, *_DOCUMENTED])


def _line_facts(code: str, tree: ast.Module) -> list[dict]:
    """Facts of each physical line that is not blank."""
    lines = split_lines(code)
    nodes = [node for node in ast.walk(tree) if type(node) in _LINE_TYPES]
    documentation = _docstring_lines([node for node in nodes if type(node) in _DOCUMENTED], lines)
    strings = [node for node in nodes if type(node) is ast.JoinedStr or type(node) is ast.Constant and type(node.value) in (str, bytes)]
    comments = _comments(code, lines, strings)
    multi_lines: set[int] = set()
    for node in nodes:
        if type(node) is ast.Expr and node.end_lineno > node.lineno and type(node.value) is ast.Constant and type(node.value.value) is str:
            multi_lines.update(range(node.lineno, node.end_lineno + 1))

    return [
        {"line": row, "code": not comments.get(row) and row not in documentation, "comment": row in comments, "multi": row in multi_lines}
        for row, text in enumerate(lines, 1) if text.strip()
    ]
