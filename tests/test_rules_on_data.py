"""The five rule queries on real tables, against plain-Python versions of the rules."""

from __future__ import annotations

import re

import pytest

import brute
from conftest import rows
from corpusflow.plans import rewrite_jobs


def _inputs(data_dir):
    contents = {(s["repo"], s["path"]): s["content"] for s in brute.sources(data_dir)}
    out = {}
    for k, r in brute.current_reports(brute.load(data_dir, "lint_reports")).items():
        if k not in contents:
            continue
        lines = contents[k].split("\n")
        issues = []
        for i, m in enumerate(brute.report_messages(r["raw_output"])):
            line = m.get("line") if m.get("line") is not None else 0
            if 1 <= line <= len(lines):
                issues.append((i, line, m.get("symbol") or "", m.get("message") or ""))
        out[k] = (lines, issues)
    return out


def _indent(t):
    return t[: len(t) - len(t.lstrip())]


def long_lines(lines, issues):
    out = {}
    for n in {line for _, line, sym, _ in issues if sym == "line-too-long"}:
        t = lines[n - 1]
        if len(t) <= 100 or any(c in t for c in "'\"#"):
            continue
        m = re.search(r"(\w+)\((.+)\)", t)
        if not m or re.search(r"[()\[\]{}]", m.group(2)):
            continue
        parts = m.group(2).split(",")
        if len(parts) < 2:
            continue
        ind = _indent(t)
        out[n] = "\n".join([t[: m.start()] + m.group(1) + "("] + [ind + "    " + a.strip() + "," for a in parts]
                           + [ind + ")" + t[m.end():]])
    return out


def unused_imports(lines, issues):
    out = {}
    flagged = {}
    for _, line, sym, msg in issues:
        m = re.search(r"Unused import (\w+)", msg)
        if sym == "unused-import" and m:
            flagged.setdefault(line, set()).add(m.group(1))
    for n, names in flagged.items():
        t = lines[n - 1]
        body = t.rstrip()
        m = re.match(r"^(\s*)(import|from\s+\S+\s+import)\s+(.+)$", t)
        if not m or body.endswith("(") or body.endswith("\\"):
            continue
        is_from = m.group(2).startswith("from")
        items = [x.strip() for x in re.sub(r"^\(|\)$", "", m.group(3)).split(",") if x.strip()]

        def bound(x):
            a = re.match(r"^\S+\s+as\s+(\w+)$", x)
            return a.group(1) if a else (x if is_from else re.match(r"^([^.\s]+)", x).group(1))
        keep = [x for x in items if bound(x) not in names]
        if len(keep) == len(items):
            continue
        head = re.sub(r"\s+", " ", m.group(2)) if is_from else "import"
        out[n] = ("deletion", "") if not keep else ("replacement", m.group(1) + head + " " + ", ".join(keep))
    return out


def snake(name):
    return re.sub("([a-z0-9])([A-Z])", r"\1_\2", re.sub("(.)([A-Z][a-z]+)", r"\1_\2", name)).lower()


def names(lines, issues):
    out = {}
    for ord_, line, sym, msg in issues:
        m = re.search(r'\w+ name "(\w+)"', msg)
        if sym != "invalid-name" or not m:
            continue
        t = lines[line - 1]
        fixed = re.sub(r"\b" + m.group(1) + r"\b", snake(m.group(1)), t)
        if fixed != t:
            out[ord_] = (line, fixed)
    return out


def docstrings(lines, issues):
    out = {}
    for ord_, line, sym, _ in issues:
        if not (sym.startswith("missing-") and sym.endswith("docstring")):
            continue
        t = lines[line - 1]
        head = t.lstrip()
        nxt = lines[line].lstrip() if line < len(lines) else ""
        if (head.startswith("def ") or head.startswith("class ")) and t.endswith(":") \
                and not (nxt.startswith('"""') or nxt.startswith("'''")):
            later = [x for x in lines[line:] if x.strip()]
            out[ord_] = (line, _indent(later[0]) if later else _indent(t) + "    ")
    return out


def many_args(lines, issues):
    out = {}
    for ord_, line, sym, _ in issues:
        t = lines[line - 1]
        head = t.lstrip()
        above = lines[line - 2].strip() if line > 1 else None
        if sym == "too-many-arguments" and (head.startswith("def ") or head.startswith("async def ")) \
                and above != rewrite_jobs.rewrite.ADVICE:
            out[ord_] = line
    return out


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_rules_match_python(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    inputs = _inputs(data_dir)
    got = {(r["repo"], r["path"], r["line_number"]): r["fixed_code"]
           for r in rows(rewrite_jobs.fix_long_lines(spark, data_dir))}
    want = {(*k, n): v for k, (lines, issues) in inputs.items() for n, v in long_lines(lines, issues).items()}
    assert got == want
    got = {(r["repo"], r["path"], r["line_number"]): (r["fix_type"], r["fixed_code"])
           for r in rows(rewrite_jobs.fix_unused_imports(spark, data_dir))}
    want = {(*k, n): v for k, (lines, issues) in inputs.items() for n, v in unused_imports(lines, issues).items()}
    assert got == want
    got = {(r["repo"], r["path"], r["issue_ord"]): (r["line_number"], r["fixed_code"])
           for r in rows(rewrite_jobs.fix_names(spark, data_dir))}
    want = {(*k, o): v for k, (lines, issues) in inputs.items() for o, v in names(lines, issues).items()}
    assert got == want
    got = {(r["repo"], r["path"], r["issue_ord"]): (r["line_number"], _indent(r["fixed_code"]))
           for r in rows(rewrite_jobs.fix_docstrings(spark, data_dir))}
    want = {(*k, o): v for k, (lines, issues) in inputs.items() for o, v in docstrings(lines, issues).items()}
    assert got == want
    got = {(r["repo"], r["path"], r["issue_ord"]): r["line_number"]
           for r in rows(rewrite_jobs.flag_many_arguments(spark, data_dir))}
    want = {(*k, o): v for k, (lines, issues) in inputs.items() for o, v in many_args(lines, issues).items()}
    assert got == want
