"""Plain-Python versions of the queries' rules, written independently for comparison."""

from __future__ import annotations

import ast
import json
import os
import re

import pyarrow.parquet as pq


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def decode(raw: bytes) -> tuple[str, str]:
    try:
        text, enc = raw.decode("utf-8"), "utf-8"
    except UnicodeDecodeError:
        text, enc = raw.decode("latin-1"), "latin-1"
    if text.startswith("﻿"):
        text = text[1:]
    return text.replace("\r\n", "\n").replace("\r", "\n"), enc


def kind(row: dict) -> str:
    if row["extension"] != ".py":
        return "other"
    name = row["filename"]
    return "test" if name.startswith("test_") or name == "tests.py" else "source"


def sources(folder: str) -> list[dict]:
    out = []
    for r in load(folder, "source_files"):
        if r["bytes"] is None:
            continue
        text, enc = decode(r["bytes"])
        out.append({**r, "content": text, "encoding": enc, "kind": kind(r), "line_count": text.count("\n") + 1})
    return out


def parse(text: str):
    try:
        return ast.parse(text)
    except Exception:
        return None


def lint_counts(text: str) -> dict[str, int]:
    """The corpus lint rules, counted per type."""
    counts = dict.fromkeys(["fatal", "error", "warning", "refactor", "convention"], 0)
    tree = parse(text)
    if tree is None:
        counts["error"] = 1
        return counts
    used, exported, bound = set(), set(), []
    for node in ast.walk(tree):
        if isinstance(node, (ast.FunctionDef, ast.AsyncFunctionDef, ast.ClassDef)):
            body = node.body
            doc = bool(body) and isinstance(body[0], ast.Expr) and isinstance(body[0].value, ast.Constant) \
                and isinstance(body[0].value.value, str)
            if not doc:
                counts["convention"] += 1
            if not isinstance(node, ast.ClassDef):
                if any(c.isupper() for c in node.name):
                    counts["convention"] += 1
                if len(node.args.args) > 5:
                    counts["refactor"] += 1
        elif isinstance(node, ast.Import):
            bound += [a.asname or a.name.split(".")[0] for a in node.names]
        elif isinstance(node, ast.ImportFrom) and node.module != "__future__":
            bound += [a.asname or a.name for a in node.names if a.name != "*"]
        elif isinstance(node, ast.Name) and isinstance(node.ctx, ast.Load):
            used.add(node.id)
        elif isinstance(node, ast.Assign) and any(isinstance(t, ast.Name) and t.id == "__all__" for t in node.targets):
            if isinstance(node.value, (ast.List, ast.Tuple)):
                exported |= {e.value for e in node.value.elts if isinstance(e, ast.Constant)}
    counts["warning"] += sum(1 for b in bound if b not in used and b not in exported)
    counts["convention"] += sum(1 for line in text.split("\n") if len(line) > 100)
    return counts


def report_messages(raw: str | None) -> list[dict]:
    if raw is None:
        return []
    lines = raw.split("\n")
    for i, line in enumerate(lines):
        if line.lstrip(" \t").startswith("["):
            body = "\n".join(lines[i:])
            try:
                value, _ = json.JSONDecoder().raw_decode(body.lstrip())
            except ValueError:
                return []
            return value if isinstance(value, list) else []
    return []


def current_reports(reports: list[dict]) -> dict:
    best = {}
    for r in reports:
        k = (r["repo"], r["path"])
        key = (r["linted_at"], r["raw_output"] is not None, r["raw_output"] or "")
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    return {k: v[1] for k, v in best.items()}


def first_reports(reports: list[dict]) -> dict:
    best = {}
    for r in reports:
        k = (r["repo"], r["path"])
        key = (r["linted_at"], r["raw_output"] is not None, r["raw_output"] or "")
        if k not in best or key < best[k][0]:
            best[k] = (key, r)
    return {k: v[1] for k, v in best.items()}


def report_facts(r: dict) -> dict:
    msgs = report_messages(r["raw_output"])
    m = re.search(r"rated at ([\d\.-]+)/10", r["raw_output"] or "")
    try:
        value = float(m.group(1)) if m else None
    except ValueError:
        value = None
    success = r["error"] is None
    out = {"success": success, "issue_count": len(msgs), "score_found": value is not None,
           "score": value if (value is not None and success) else 0.0}
    for t in ["fatal", "error", "warning", "refactor", "convention"]:
        out[t] = sum(1 for x in msgs if isinstance(x, dict) and x.get("type") == t)
    return out


def latest_logs(logs: list[dict]) -> dict:
    best = {}
    for r in {tuple(sorted(x.items(), key=lambda kv: kv[0])): x for x in logs}.values():
        k = (r["run_id"], r["iteration"])
        key = (r["executed_at"], r["raw_output"] is not None, r["raw_output"] or "")
        if k not in best or key > best[k][0]:
            best[k] = (key, r)
    return {k: v[1] for k, v in best.items()}


def normalise(full: str) -> str:
    stack = []
    for seg in full.split("/"):
        if seg in ("", "."):
            continue
        if seg == "..":
            if stack:
                stack.pop()
            continue
        stack.append(seg)
    return "/" + "/".join(stack)


def extract_code(text: str) -> tuple[str, str]:
    """Code and fence kind of a model response: python fence, else any fence, else the whole text."""
    m = re.search(r"```python\s*(.*?)\s*```", text, re.S)
    if m:
        return m.group(1).strip(), "python"
    m = re.search(r"```\s*(.*?)\s*```", text, re.S)
    if m:
        return m.group(1).strip(), "other"
    return text.strip(), "none"


def distinct_rows(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        key = tuple(sorted((k, repr(v)) for k, v in r.items()))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out
