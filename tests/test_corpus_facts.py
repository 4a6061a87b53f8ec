"""Ingestion, parse facts and the corpus lint, against plain-Python versions."""

from __future__ import annotations

import ast
import gc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import brute
from conftest import rows
from corpusflow.functions import pyfacts
from corpusflow.operators import facts, lint
from corpusflow.sources import corpus
from corpusflow.tables import read_table

STRUCTURE = '''import os
import sys
from typing import List
from collections import OrderedDict


def first(a, b):
    """Add."""
    return a + b


async def second(x):
    """Wait."""
    return x


def third(y):
    return y


class Base:
    """Base class."""

    def one(self):
        """One."""
        return 1

    def two(self):
        return 2


class Child(Base):
    def three(self):
        return 3

    def four(self):
        return 4
'''


def _files(spark, items):
    schema = ("repo string, path string, filename string, extension string, size_bytes bigint, "
              "created_time timestamp, modified_time timestamp, bytes binary, error string")
    data = [("r", p, p.rsplit("/", 1)[-1], ("." + p.rsplit(".", 1)[-1]) if "." in p else None,
             None if b is None else len(b), None, None, None if b is None else bytearray(b), err)
            for p, b, err in items]
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def odd_cases(spark):
    return _files(spark, [
        ("pkg/structure.py", STRUCTURE.encode(), None),
        ("pkg/broken.py", b"def f(:\n    pass\n", None),
        ("pkg/__init__.py", b"", None),
        ("pkg/latin.py", "x = 'caf\xe9'\r\ny = 1\r".encode("latin-1"), None),
        ("pkg/bom.py", b"\xef\xbb\xbfimport os\n", None),
        ("pkg/nul.py", b"a = 1\x00\n", None),
        ("pkg/gone.py", None, "permission denied"),
        ("pkg/notes.txt", b"plain", None),
        ("pkg/.hidden.py", b"x = 1", None),
    ])


def test_ingest_decodes_and_classifies(odd_cases):
    out = {r["path"]: r for r in rows(corpus.ingest_corpus(odd_cases))}
    assert "pkg/gone.py" not in out
    assert out["pkg/__init__.py"]["line_count"] == 1 and out["pkg/__init__.py"]["content"] == ""
    assert out["pkg/latin.py"]["encoding"] == "latin-1"
    assert out["pkg/latin.py"]["content"] == "x = 'caf\xe9'\ny = 1\n"
    assert out["pkg/bom.py"]["content"] == "import os\n"
    assert out["pkg/notes.txt"]["kind"] == "other"
    assert out["pkg/.hidden.py"]["kind"] == "source"
    assert out["pkg/nul.py"]["content"] == "a = 1\x00\n"
    assert rows(corpus.quarantine(odd_cases))[0]["error"] == "permission denied"


def test_structure_case(odd_cases):
    parsed = facts.parsed_python(corpus.ingest_corpus(odd_cases))
    fns = rows(facts.extract_functions(parsed).filter(F.col("path") == "pkg/structure.py"), "ord")
    assert len(fns) == 7
    assert [f["name"] for f in fns if f["is_async"]] == ["second"]
    assert sum(1 for f in fns if not f["has_docstring"]) == 4
    classes = rows(facts.extract_classes(parsed).filter(F.col("path") == "pkg/structure.py"), "ord")
    assert [(c["name"], c["base_classes"], c["methods"]) for c in classes] == [
        ("Base", [], ["one", "two"]), ("Child", ["Base"], ["three", "four"])]
    imports = rows(facts.extract_imports(parsed).filter(F.col("path") == "pkg/structure.py"), "ord")
    assert [i["module"] for i in imports] == ["os", "sys", "typing", "collections"]


def test_syntax_errors_cover_broken_null_and_unreadable(odd_cases):
    parsed = facts.parsed_python(corpus.ingest_corpus(odd_cases))
    out = {r["path"]: r for r in rows(facts.syntax_errors(odd_cases, parsed))}
    assert set(out) == {"pkg/broken.py", "pkg/nul.py", "pkg/gone.py"}
    assert out["pkg/broken.py"]["line"] == 1 and not out["pkg/broken.py"]["unreadable"]
    assert out["pkg/gone.py"]["unreadable"] and out["pkg/gone.py"]["preview"] == ""


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_functions_match_python_ast(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    parsed = facts.parsed_python(corpus.ingest_corpus(read_table(spark, data_dir, "source_files")))
    got = {(r["repo"], r["path"], r["ord"]): (r["name"], r["line_number"], tuple(r["parameters"]))
           for r in rows(facts.extract_functions(parsed))}
    want = {}
    for s in brute.sources(data_dir):
        if s["extension"] != ".py":
            continue
        tree = brute.parse(s["content"])
        if tree is None:
            continue
        defs = [n for n in ast.walk(tree) if isinstance(n, (ast.FunctionDef, ast.AsyncFunctionDef))]
        for i, n in enumerate(defs):
            want[(s["repo"], s["path"], i)] = (n.name, n.lineno, tuple(a.arg for a in n.args.args))
    assert got == want


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid", "sf_big", "odd_dir"])
def test_repo_issue_summary_matches_python(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    parsed = facts.parsed_python(corpus.ingest_corpus(read_table(spark, data_dir, "source_files")))
    got = {r["repo"]: r for r in rows(lint.repo_issue_summary(parsed))}
    want = {}
    for s in brute.sources(data_dir):
        if s["kind"] not in ("source", "test"):
            continue
        agg = want.setdefault(s["repo"], {"files": 0, "total_lines": 0, "fatal": 0, "error": 0, "warning": 0,
                                          "refactor": 0, "convention": 0})
        agg["files"] += 1
        agg["total_lines"] += s["line_count"]
        for t, n in brute.lint_counts(s["content"]).items():
            agg[t] += n
    assert set(got) == set(want)
    for repo, agg in want.items():
        assert {k: got[repo][k] for k in agg} == agg, repo
        assert got[repo]["issues"] == sum(agg[t] for t in ["fatal", "error", "warning", "refactor", "convention"])


def test_code_metrics_structure_case(odd_cases):
    parsed = facts.parsed_python(corpus.ingest_corpus(odd_cases))
    got = {r["path"]: r for r in rows(facts.code_metrics(parsed, odd_cases))}
    lines = STRUCTURE.split("\n")
    s = got["pkg/structure.py"]
    assert (s["total_lines"], s["function_count"], s["class_count"], s["import_count"]) == (len(lines), 7, 2, 4)
    assert s["code_lines"] == sum(1 for x in lines if x.strip() and not x.strip().startswith("#"))
    assert s["comment_lines"] == 0 and s["max_line_length"] == max(len(x) for x in lines)
    broken = got["pkg/broken.py"]
    assert (broken["total_lines"], broken["function_count"]) == (3, 0)
    gone = got["pkg/gone.py"]
    assert {v for k, v in gone.items() if k not in ("repo", "path")} == {0}


def test_every_way_to_export_a_name():
    text = ("import a, b, c, d, e, f\n__all__ = ['a'] + ['b']\n__all__ += ('c',)\n__all__.extend(['d'])\n"
            "__all__.append('e')\nother.extend(['f'])\n")
    assert sorted(pyfacts.file_facts(text)["exported"]) == ["a", "b", "c", "d", "e"]


def test_scan_keeps_every_file(spark, tmp_path):
    from corpusflow.sources.scan import scan_files

    (tmp_path / "pkg" / "_private").mkdir(parents=True)
    (tmp_path / "pkg" / "__init__.py").write_bytes(b"")
    (tmp_path / "pkg" / "_private" / "x.py").write_bytes(b"x = 1\n")
    (tmp_path / ".hidden.py").write_bytes(b"y = 2")
    (tmp_path / "notes.txt").write_bytes(b"text")
    got = {r["path"]: r for r in rows(scan_files(spark, str(tmp_path), repo="demo"))}
    assert set(got) == {"pkg/__init__.py", "pkg/_private/x.py", ".hidden.py", "notes.txt"}
    assert got["pkg/__init__.py"]["size_bytes"] == 0 and got["notes.txt"]["extension"] == ".txt"
    only_py = {r["path"] for r in rows(scan_files(spark, str(tmp_path), repo="demo", glob="*.py"))}
    assert "notes.txt" not in only_py and len(only_py) == 3


def test_scan_of_many_repositories(spark, tmp_path):
    from corpusflow.sources.scan import scan_files

    want = {(f"repo{i}", f"{folder}m{j}.py") for i in range(3) for folder in ("", "a/", "a/.b/") for j in range(40)}
    for repo, path in want:
        target = tmp_path / repo / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text(path)
    (tmp_path / "beside.py").write_text("")
    (tmp_path / "repo0" / "link.py").symlink_to(tmp_path / "repo0" / "m1.py")
    (tmp_path / "repo0" / "big.PY").write_text("")
    got = rows(scan_files(spark, str(tmp_path), glob="*.py", repositories=True))
    assert sorted((r["repo"], r["path"]) for r in got) == sorted(want)
    assert all(r["bytes"].decode() == r["path"] for r in got)
    assert scan_files(spark, str(tmp_path / "repo0" / "a" / ".b"), repositories=True).count() == 0


def test_each_distinct_text_is_parsed_once(spark):
    texts = ["import os\n", "", "def f(:\n", None, "x = 1\n"]
    files = spark.createDataFrame([("r", f"{i}.py", texts[i % 5]) for i in range(5000)] + [("r", "own.py", "y = 2\n")],
                                  "repo string, path string, content string")
    count = spark.sparkContext.accumulator(0)
    got = rows(facts.parse_sources(files, parses=count))
    assert count.value == 6 and len(got) == 5001
    by_text = {t: pyfacts.file_facts(t) for t in [*texts, "y = 2\n"]}
    assert all({k: r[k] for k in by_text[r["content"]]} == by_text[r["content"]] for r in got)
    assert all(r["path"] == "own.py" or texts[int(r["path"][:-3]) % 5] == r["content"] for r in got)


def test_the_walk_queues_no_leaves():
    tree = ast.parse("type A[T] = list[T]\n@d\ndef f(x: int = y, *, k=1):\n    global g\n    from m import n as o\n"
                     "    del x\n    return f'{x!r:>{w}}' if -a < b else [c for c in e]\nmatch p:\n    case Q(r=1): t.u += v\n")
    leaves = (ast.Name, ast.Constant, ast.alias, ast.expr_context, ast.operator, ast.unaryop, ast.cmpop)
    used = set()
    assert list(pyfacts._walk(tree, used)) == [n for n in ast.walk(tree) if not isinstance(n, leaves)]
    assert used == {n.id for n in ast.walk(tree) if isinstance(n, ast.Name) and isinstance(n.ctx, ast.Load)}


def test_no_search_for_cycles_while_parsing(monkeypatch):
    searched, file_facts = [], pyfacts.file_facts

    def watched(text):
        searched.append(gc.isenabled())
        return file_facts(text)

    monkeypatch.setattr(pyfacts, "file_facts", watched)
    found = pyfacts.facts_batch(pa.array(["x = 1", None, "def f(:"]))
    assert searched == [False] * 3 and gc.isenabled()
    assert [len(column) for column in found] == [3] * len(pyfacts.FACT_FIELDS)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_approx_distinct_modules_against_exact_counts(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    want = {}
    for r in brute.sources(data_dir):
        tree = brute.parse(r["content"]) if r["extension"] == ".py" else None
        if tree is None:
            continue
        names = [n.name for n in ast.walk(tree) if isinstance(n, ast.Import) for n in n.names]
        names += [n.module for n in ast.walk(tree) if isinstance(n, ast.ImportFrom) and n.module]
        if names:
            files, mods = want.get(r["repo"], (0, set()))
            want[r["repo"]] = (files + 1, mods | set(names))
    sources = corpus.ingest_corpus(read_table(spark, data_dir, "source_files"))
    got = {r["repo"]: r for r in rows(facts.approx_distinct_modules(facts.parsed_python(sources)))}
    assert set(got) == set(want)
    for repo, (files, mods) in want.items():
        assert got[repo]["files"] == files
        assert abs(got[repo]["modules"] - len(mods)) <= 0.05 * len(mods), repo
