"""What a Python file offers to others: names bound at its top level, and functions with their signatures.

Like ``pyfacts`` this runs inside Spark tasks, one text at a time.
"""

from __future__ import annotations

import ast

_FUNCTIONS = (ast.FunctionDef, ast.AsyncFunctionDef)
_COMPREHENSIONS = (ast.ListComp, ast.SetComp, ast.DictComp, ast.GeneratorExp)
# Not an identifier and not a star import: stands for every name.
EVERY_NAME = "**"


def parsed(text: str | None) -> ast.Module | None:
    """The syntax tree; None for a text that is missing or does not parse."""
    try:
        return None if text is None else ast.parse(text)
    except (SyntaxError, RecursionError, MemoryError, ValueError, OverflowError):
        return None


def offered_names(tree: ast.Module) -> set[str]:
    """Names bound at the top level, in blocks too; ``EVERY_NAME`` with a star import or a ``__getattr__`` there."""
    names, todo = set(), [tree]
    while todo:
        node = todo.pop()
        if isinstance(node, (*_FUNCTIONS, ast.ClassDef)):
            names.add(node.name)
        elif isinstance(node, ast.Import):
            names.update(a.asname or a.name.split(".")[0] for a in node.names)
        elif isinstance(node, ast.ImportFrom):
            names.update(EVERY_NAME if a.name == "*" else a.asname or a.name for a in node.names)
        elif isinstance(node, _COMPREHENSIONS):  # their loop variables stay inside, assignment expressions don't
            names.update(n.target.id for n in ast.walk(node) if isinstance(n, ast.NamedExpr))
        elif isinstance(node, ast.Name):
            if isinstance(node.ctx, ast.Store):
                names.add(node.id)
        elif isinstance(node, ast.AnnAssign) and node.value is None:
            continue  # an annotation alone binds nothing
        elif not isinstance(node, ast.Lambda):
            if isinstance(node, (ast.ExceptHandler, ast.MatchAs, ast.MatchStar)) and node.name:
                names.add(node.name)
            elif isinstance(node, ast.MatchMapping) and node.rest:
                names.add(node.rest)
            todo.extend(ast.iter_child_nodes(node))
    return names | {EVERY_NAME} if "__getattr__" in names else names


def imported_names(tree: ast.Module) -> set[tuple[int, str, str]]:
    """Level, module and name of every import anywhere in the file; the name is '' for ``import m``."""
    found = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            found.update((0, a.name, "") for a in node.names)
        elif isinstance(node, ast.ImportFrom):
            found.update((node.level, node.module or "", a.name) for a in node.names)
    return found


def _signature(node) -> tuple:
    """Whether it is async, and each parameter's kind, name and whether it has a default."""
    a = node.args
    ordinary = [("/", p) for p in a.posonlyargs] + [("", p) for p in a.args]
    first_default = len(ordinary) - len(a.defaults)
    parameters = [(kind, p.arg, i >= first_default) for i, (kind, p) in enumerate(ordinary)]
    parameters += [("*", p.arg, False) for p in [a.vararg] if p]
    parameters += [("=", p.arg, default is not None) for p, default in zip(a.kwonlyargs, a.kw_defaults)]
    parameters += [("**", p.arg, False) for p in [a.kwarg] if p]
    return isinstance(node, ast.AsyncFunctionDef), parameters


def functions_of(tree: ast.Module) -> dict[str, tuple[tuple, str | None]]:
    """Signature and docstring (without white space) by dotted name; of several alike the last in the text."""
    found, todo = {}, [("", tree)]
    while todo:
        inside, node = todo.pop()
        if isinstance(node, (*_FUNCTIONS, ast.ClassDef)):
            name = inside + node.name
            if not isinstance(node, ast.ClassDef):
                doc = ast.get_docstring(node, clean=False)
                found[name] = _signature(node), None if doc is None else "".join(doc.split())
            inside = name + "."
        # Definitions stand in blocks only; the last child is pushed first, so that the text is walked in order.
        blocks = [child for field in ("body", "handlers", "orelse", "finalbody", "cases")
                  for child in (getattr(node, field, None) or []) if not isinstance(node, ast.expr)]
        todo.extend((inside, child) for child in reversed(blocks))
    return found


def edit_findings(old: str | None, new: str | None) -> list[tuple[str, str]]:
    """Functions of ``old`` that ``new`` lacks or whose signature or docstring it changes.

    Nothing is found if ``old`` does not parse; a ``new`` that does not gives ``('', 'syntax')``.
    """
    before = parsed(old)
    if before is None or old == new:
        return []
    after = parsed(new)
    if after is None:
        return [("", "syntax")]
    kept, findings = functions_of(after), []
    for name, (signature, doc) in functions_of(before).items():
        if name not in kept:
            findings.append((name, "missing"))
            continue
        if kept[name][0] != signature:
            findings.append((name, "signature"))
        if doc is not None and kept[name][1] != doc:
            findings.append((name, "docstring"))
    return findings
