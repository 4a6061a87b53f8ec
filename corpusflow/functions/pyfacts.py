"""Per-file Python facts from the standard ``ast`` module.

This is the one place where corpus text is interpreted in Python.  It runs
inside Spark tasks over Arrow batches (``operators.facts.parse_sources``) and
returns, per file, the facts the fact tables and the lint rules are built from.
Order follows ``ast.walk``, which is breadth-first.
"""

from __future__ import annotations

import ast
import gc
from collections import deque

import numpy as np
import pyarrow as pa

FUNCTION = pa.struct([
    ("ord", pa.int32()), ("name", pa.string()), ("line_number", pa.int32()),
    ("parameters", pa.list_(pa.string())), ("has_docstring", pa.bool_()),
    ("is_async", pa.bool_()), ("decorators", pa.list_(pa.string())),
])
CLASS = pa.struct([
    ("ord", pa.int32()), ("name", pa.string()), ("line_number", pa.int32()),
    ("base_classes", pa.list_(pa.string())), ("methods", pa.list_(pa.string())),
    ("has_docstring", pa.bool_()),
])
IMPORT = pa.struct([
    ("ord", pa.int32()), ("module", pa.string()), ("line_number", pa.int32()),
    ("names", pa.list_(pa.string())), ("alias", pa.string()),
    ("is_from_import", pa.bool_()), ("level", pa.int32()),
])
BINDING = pa.struct([("name", pa.string()), ("line", pa.int32())])
SYNTAX_ERROR = pa.struct([("line", pa.int32()), ("message", pa.string())])

FACT_FIELDS = [
    ("functions", pa.list_(FUNCTION)),
    ("classes", pa.list_(CLASS)),
    ("imports", pa.list_(IMPORT)),
    ("bindings", pa.list_(BINDING)),
    ("used_names", pa.list_(pa.string())),
    ("exported", pa.list_(pa.string())),
    ("syntax_error", SYNTAX_ERROR),
]

# The same layout as a Spark DDL string, for mapInArrow's output schema.
FACT_DDL = (
    "functions array<struct<ord:int,name:string,line_number:int,parameters:array<string>,"
    "has_docstring:boolean,is_async:boolean,decorators:array<string>>>, "
    "classes array<struct<ord:int,name:string,line_number:int,base_classes:array<string>,"
    "methods:array<string>,has_docstring:boolean>>, "
    "imports array<struct<ord:int,module:string,line_number:int,names:array<string>,alias:string,"
    "is_from_import:boolean,level:int>>, "
    "bindings array<struct<name:string,line:int>>, used_names array<string>, exported array<string>, "
    "syntax_error struct<line:int,message:string>"
)


def _starts_with_string(body) -> bool:
    if not body:
        return False
    first = body[0]
    return (isinstance(first, ast.Expr) and isinstance(first.value, ast.Constant)
            and isinstance(first.value.value, str))


def _decorator_name(node):
    if isinstance(node, ast.Name):
        return node.id
    if isinstance(node, ast.Call) and isinstance(node.func, ast.Name):
        return node.func.id
    return None


def _base_name(node):
    if isinstance(node, ast.Name):
        return node.id
    if isinstance(node, ast.Attribute):
        return node.attr
    return None


def _exported_strings(value) -> list[str]:
    if isinstance(value, ast.BinOp) and isinstance(value.op, ast.Add):
        return _exported_strings(value.left) + _exported_strings(value.right)
    if isinstance(value, (ast.List, ast.Tuple, ast.Set)):
        return [e.value for e in value.elts if isinstance(e, ast.Constant) and isinstance(e.value, str)]
    return []


def _added_exports(call: ast.Call) -> list[str]:
    """Names in ``__all__.extend([...])`` and ``__all__.append("...")``."""
    target = call.func
    if not (isinstance(target, ast.Attribute) and isinstance(target.value, ast.Name) and target.value.id == "__all__"
            and len(call.args) == 1):
        return []
    if target.attr == "extend":
        return _exported_strings(call.args[0])
    return _exported_strings(ast.List(elts=call.args)) if target.attr == "append" else []


# Fields that never hold facts or nodes with children: load/store context, operators, import aliases, plain values.
_LEAF_FIELDS = frozenset({"ctx", "op", "ops", "names", "id", "attr", "arg", "module", "level", "asname", "kind",
                          "type_comment", "simple", "is_async", "conversion"})
_CHILD_FIELDS: dict[type, tuple[str, ...]] = {}


def _walk(tree, used: set[str]):
    """The nodes of ``ast.walk`` in the same breadth-first order, minus leaves; names that are read go to ``used``.

    Leaves have no children, so leaving them out keeps the order of every
    other node.  Most nodes are names and constants; they are never queued.
    """
    todo = deque([tree])
    pop, push, node_type = todo.popleft, todo.append, ast.AST
    name_type, constant, read = ast.Name, ast.Constant, ast.Load
    while todo:
        node = pop()
        kind = type(node)
        fields = _CHILD_FIELDS.get(kind)
        if fields is None:
            fields = _CHILD_FIELDS[kind] = tuple(f for f in kind._fields if f not in _LEAF_FIELDS)
        for field in fields:
            value = getattr(node, field, None)
            for item in value if type(value) is list else (value,):
                child = type(item)
                if child is name_type:
                    if type(item.ctx) is read:
                        used.add(item.id)
                elif child is not constant and isinstance(item, node_type):
                    push(item)
        yield node


def file_facts(text: str | None) -> dict:
    """Facts of one file; a file that does not parse yields only ``syntax_error``."""
    empty = {"functions": [], "classes": [], "imports": [], "bindings": [],
             "used_names": [], "exported": [], "syntax_error": None}
    if text is None:
        return {**empty, "syntax_error": {"line": 0, "message": "unreadable"}}
    try:
        tree = ast.parse(text)
    except SyntaxError as exc:
        return {**empty, "syntax_error": {"line": int(exc.lineno or 0), "message": str(exc.msg)}}
    except (RecursionError, MemoryError, ValueError, OverflowError) as exc:
        return {**empty, "syntax_error": {"line": 0, "message": f"{type(exc).__name__}: {exc}"}}

    functions, classes, imports, bindings = [], [], [], []
    used, exported = set(), []
    for node in _walk(tree, used):
        kind = type(node)
        if kind is ast.FunctionDef or kind is ast.AsyncFunctionDef:
            functions.append({
                "ord": len(functions), "name": node.name, "line_number": node.lineno,
                "parameters": [a.arg for a in node.args.args],
                "has_docstring": _starts_with_string(node.body),
                "is_async": kind is ast.AsyncFunctionDef,
                "decorators": [d for d in map(_decorator_name, node.decorator_list) if d is not None],
            })
        elif kind is ast.ClassDef:
            classes.append({
                "ord": len(classes), "name": node.name, "line_number": node.lineno,
                "base_classes": [b for b in map(_base_name, node.bases) if b is not None],
                "methods": [c.name for c in node.body if isinstance(c, ast.FunctionDef)],
                "has_docstring": _starts_with_string(node.body),
            })
        elif kind is ast.Import:
            for alias in node.names:
                imports.append({"ord": len(imports), "module": alias.name, "line_number": node.lineno,
                                "names": [], "alias": alias.asname, "is_from_import": False, "level": 0})
                bindings.append({"name": alias.asname or alias.name.split(".")[0], "line": node.lineno})
        elif kind is ast.ImportFrom:
            imports.append({"ord": len(imports), "module": node.module or "", "line_number": node.lineno,
                            "names": [a.name for a in node.names], "alias": None,
                            "is_from_import": True, "level": int(node.level or 0)})
            if node.module != "__future__":
                for alias in node.names:
                    if alias.name != "*":
                        bindings.append({"name": alias.asname or alias.name, "line": node.lineno})
        elif kind is ast.Call:
            exported.extend(_added_exports(node))
        elif kind is ast.Assign:
            if any(isinstance(t, ast.Name) and t.id == "__all__" for t in node.targets):
                exported.extend(_exported_strings(node.value))
        elif kind is ast.AugAssign or kind is ast.AnnAssign:
            if isinstance(node.target, ast.Name) and node.target.id == "__all__" and node.value is not None:
                exported.extend(_exported_strings(node.value))
    return {"functions": functions, "classes": classes, "imports": imports, "bindings": bindings,
            "used_names": sorted(used), "exported": exported, "syntax_error": None}


def facts_batch(texts: pa.Array) -> list[pa.Array]:
    """Facts for a column of texts, as one Arrow array per fact field.

    Syntax trees hold no cycles and go as soon as their file is done, so searching
    their many nodes for cyclic garbage is put off until the batch is done.
    """
    collecting = gc.isenabled()
    gc.disable()
    try:
        rows = [file_facts(t) for t in texts.to_pylist()]
    finally:
        if collecting:
            gc.enable()
    return [pa.array([r[name] for r in rows], type=typ) for name, typ in FACT_FIELDS]


class RepeatedFacts:
    """Facts of texts that come in runs of equal ones: each run is parsed once, also across batches."""

    def __init__(self, parsed=None):
        self.last: tuple[str | None, list[pa.Array]] | None = None
        self.parsed = parsed or (lambda n: None)  # told how many texts were parsed

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        if not len(texts):
            return facts_batch(texts)
        starts, previous = [], self.last[0] if self.last else object()
        for i, text in enumerate(texts):
            text = text.as_py()
            if text != previous:
                starts.append(i)
                previous = text
        found = facts_batch(texts.take(pa.array(starts, pa.int64())))
        self.parsed(len(starts))
        if self.last:
            found = [pa.concat_arrays([known, new]) for known, new in zip(self.last[1], found)]
        first = np.zeros(len(texts), np.int64)
        first[starts] = 1
        at = pa.array(np.cumsum(first) - (self.last is None))
        self.last = previous, [column.slice(len(column) - 1) for column in found]
        return [column.take(at) for column in found]


def parses(text: str | None) -> bool:
    if text is None:
        return False
    try:
        ast.parse(text)
        return True
    except Exception:
        return False
