"""Undo sets of published batches, broken imports, and what model edits do to a file's functions."""

from __future__ import annotations

import datetime as dt

import pytest

import brute
from conftest import rows
from corpusflow.functions.pyapi import EVERY_NAME, edit_findings, offered_names, parsed
from corpusflow.operators import compatibility
from corpusflow.plans import run_jobs
from corpusflow.sources.corpus import ingest_corpus
from corpusflow.tables import read_table

BASE = "repo string, path string, content string"
CHANGES = ("change_id bigint, repo string, path string, kind string, content string, changed_at timestamp, "
           "batch string")


def _changes(spark, *given):
    """Made-up changes (path, kind, content, batch), a second apart."""
    start = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, "r", path, kind, content, start + dt.timedelta(seconds=i), batch)
                                  for i, (path, kind, content, batch) in enumerate(given)], CHANGES)


def _published(files: dict, changes: list[dict]) -> dict:
    files = dict(files)
    for c in sorted(changes, key=lambda c: (c["changed_at"], c["change_id"])):
        if c["kind"] == "write":
            files[c["repo"], c["path"]] = c["content"]
        else:
            files.pop((c["repo"], c["path"]), None)
    return files


def test_names_a_module_offers():
    text = """
import a.b, c as d
from e import f as g
x: int
y: int = 1
if y:
    for i, (j, *k) in z: pass
try:
    with o as p: q = [r for r in s if (t := r)]
except E as u: pass
match y:
    case [v, *w] | {"a": v, **w}: pass
def h(): inner = 1
class C: attribute = 1
(lambda m: (n := m))
l.attribute = 1
"""
    assert offered_names(parsed(text)) == set("a d g y i j k p q t u v w h C".split())
    assert EVERY_NAME in offered_names(parsed("from a import *"))
    assert EVERY_NAME in offered_names(parsed("def __getattr__(name): return 1"))
    assert parsed("def") is None and parsed(None) is None and parsed("\0") is None


def test_broken_imports(spark):
    user = ("import pkg.util, os\nfrom pkg.util import kept, dropped, missing\nfrom pkg import util, gone\n"
            "from lib import anything\nfrom space import part\nimport space\nfrom pkg.gone import *\n")
    base = spark.createDataFrame([
        ("r", "main.py", user), ("r", "pkg/__init__.py", ""), ("r", "pkg/util.py", "kept = dropped = 1"),
        ("r", "pkg/gone.py", "x = 1"), ("r", "pkg/near.py", "from .util import dropped\nfrom . import gone, util"),
        ("r", "lib.py", "from os import *"), ("r", "space/part.py", ""), ("r", "broken.py", "def"),
        ("r", "top.py", "from . import lib, moved"), ("r", "moved.py", ""),
        ("other", "main.py", "from pkg.util import dropped")], BASE)
    changes = _changes(spark, ("pkg/util.py", "write", "kept = 2", "x"), ("pkg/gone.py", "delete", None, "x"),
                       ("lib.py", "write", "def __getattr__(n): pass", "x"), ("space/part.py", "delete", None, "x"),
                       ("moved.py", "delete", None, "x"), ("moved/__init__.py", "write", "", "x"),
                       ("late.py", "write", "from pkg.gone import x\nfrom pkg.never import x", "x"))
    got = {tuple(r.values()) for r in rows(compatibility.broken_imports(base, changes))}
    assert got == {("r", "main.py", "pkg.util", "dropped"), ("r", "main.py", "pkg", "gone"),
                   ("r", "main.py", "space", "part"), ("r", "main.py", "space", ""), ("r", "main.py", "pkg.gone", "*"),
                   ("r", "pkg/near.py", "pkg.util", "dropped"), ("r", "pkg/near.py", "pkg", "gone"),
                   ("r", "late.py", "pkg.gone", "x")}
    assert compatibility.broken_imports(base, changes.filter("false")).isEmpty()
    assert compatibility.broken_imports(base, _changes(spark, ("main.py", "write", user, "x"))).isEmpty()


def test_edit_findings():
    old = '''
def same(a, b=1): "Say it."
def order(a, b): pass
def default(a, b=1): pass
def keyword(a, *, b=1): pass
async def waits(): pass
def doc():
    """Two
    lines."""
def undocumented(): pass
def twice(a): pass
def twice(b): pass
class C:
    def method(self, /, x): pass
    if True:
        def hidden(self):
            def inner(): pass
'''
    new = '''
def same(a: int, b: str = 2) -> int: "Say  it."
def order(b, a): pass
def default(a, b): pass
def keyword(a, b=1): pass
def waits(): pass
def doc(): pass
def undocumented(): "Now it is."
def twice(b): pass
def added(): pass
class C:
    def method(self, x): pass
    def hidden(self): pass
'''
    assert edit_findings(old, old + "\n") == []
    assert sorted(edit_findings(old, new)) == [
        ("C.hidden.inner", "missing"), ("C.method", "signature"), ("default", "signature"), ("doc", "docstring"),
        ("keyword", "signature"), ("order", "signature"), ("waits", "signature")]
    assert edit_findings(old, "def") == [("", "syntax")]
    assert edit_findings("def", new) == edit_findings(None, new) == []


def test_checked_rounds_are_the_accepted_ones(spark, sf_mid):
    got = {(r["run_id"], r["iteration"], r["function"], r["finding"]) for r in rows(run_jobs.check_model_edits(spark, sf_mid))}
    texts = {(s["repo"], s["path"]): s["content"] for s in brute.sources(sf_mid)}
    files = {r["run_id"]: (r["repo"], r["path"]) for r in brute.load(sf_mid, "repair_runs")}
    want = {(r["run_id"], r["iteration"], *found) for r in rows(run_jobs.accept_candidates(spark, sf_mid)) if r["accepted"]
            for found in edit_findings(texts.get(files.get(r["run_id"])), r["code"])}
    assert got == want and got
