"""Names in Python source, found and replaced token by token inside Spark tasks."""

from __future__ import annotations

import ast
import io
import keyword
import re
import tokenize

import pyarrow as pa

WORD = re.compile(r"\w+")


def name_tokens(text: str) -> list[tuple[int, int, str]]:
    """Line (from 1), column and spelling of every identifier, also of those inside f-strings."""
    tokens = tokenize.generate_tokens(io.StringIO(text, newline="\n").readline)
    return [(*t.start, t.string) for t in tokens if t.type == tokenize.NAME and not keyword.iskeyword(t.string)]


def file_names(text: str) -> dict[str, list[str]]:
    """What a file contributes to the names of its repository; nothing if it does not parse.

    ``named`` are its functions with an upper-case letter, ``names`` all its
    identifiers and ``quoted`` the strings that are a single word.
    """
    found = {"named": set(), "names": set(), "quoted": set()}
    try:
        tree = ast.parse(text)
    except (SyntaxError, ValueError, RecursionError, MemoryError, OverflowError):
        return {k: [] for k in found}
    for node in ast.walk(tree):
        if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef)) and any(map(str.isupper, node.name)):
            found["named"].add(node.name)
        elif isinstance(node, ast.Constant) and isinstance(node.value, str) and node.value.isidentifier():
            found["quoted"].add(node.value)
    try:
        found["names"].update(name for _, _, name in name_tokens(text))
    except (tokenize.TokenError, SyntaxError):  # no safe place to rename: every word keeps its spelling
        words = set(WORD.findall(text))
        found["names"] |= words
        found["quoted"] |= words
    return {k: sorted(v) for k, v in found.items()}


def renamed(text: str, new_names: dict[str, str]) -> tuple[str, int]:
    """The text with every identifier in ``new_names`` replaced, and how many were."""
    lines = text.split("\n")
    places = [(line, column, name) for line, column, name in name_tokens(text) if name in new_names]
    for line, column, name in reversed(places):
        old = lines[line - 1]
        lines[line - 1] = old[:column] + new_names[name] + old[column + len(name):]
    return "\n".join(lines), len(places)


def names_batch(texts: pa.Array) -> list[pa.Array]:
    found, last = [], None
    for text in texts:  # equal ones may follow each other
        text = text.as_py() or ""
        found.append(found[-1] if text == last else file_names(text))
        last = text
    return [pa.array([f[k] for f in found], pa.list_(pa.string())) for k in ("named", "names", "quoted")]


def renamed_batch(texts: pa.Array, new_names: pa.Array) -> list[pa.Array]:
    found = [renamed(t.as_py(), dict(pairs.as_py())) for t, pairs in zip(texts, new_names)]
    return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())]
