"""Repair rounds, their events, fix rates and the corpus lint over small made-up tables, against hand-worked rows."""

from __future__ import annotations

import glob
import hashlib
import json
import os
from datetime import datetime

import pytest

from conftest import rows
from corpusflow.plans import corpus_jobs, rewrite_jobs, run_jobs
from corpusflow.schemas import INPUTS
from corpusflow.session import work_dir

AT = datetime(2026, 1, 5, 12)
LONG = "x" * 101

FILES = {
    "a.py": "import os\nimport sys\n\n\ndef Old(a, b, c, d, e, f):\n    return sys\n\n\nclass Thing:\n    pass\n# " + LONG,
    "b.py": "value = 1\n",
    "c.py": "def broken(:\n",
    "test_a.py": "def test_one():\n    \"\"\"Checks nothing.\"\"\"\n",
}

NEW = "```python\nvalue = %d  # repaired\n```"
# Per run: its file, then per round the response (None: the call failed) and the test output.
RUNS = {
    "first": ("a.py", [(NEW % 1, "1 passed in 0.1s")]),
    "later": ("a.py", [(NEW % 2, "2 passed in 0.1s")]),
    "failing": ("b.py", [(NEW % 3, "1 failed in 0.1s"), (None, "1 failed, 1 passed in 0.1s")]),
    "closed": ("b.py", [(NEW % 4, "1 passed in 0.1s"), (NEW % 5, "1 passed in 0.1s")]),
    "last": ("b.py", [(NEW % n, "1 failed in 0.1s") for n in range(5)]),
    "empty": ("b.py", [(NEW % 6, "no tests ran in 0.1s")]),
    "short": ("b.py", [("x = 1", "1 passed in 0.1s")]),
    "waiting": ("b.py", []),
}


def _issue(symbol, line, message, kind="convention"):
    return {"type": kind, "symbol": symbol, "line": line, "message": message}


REPORTS = {
    "a.py": [_issue("unused-import", 1, "Unused import os", "warning"), _issue("no-member", 6, "Has no member", "error"),
             _issue("missing-class-docstring", 9, "Missing class docstring"), _issue("line-too-long", 11, "Line too long")],
    "b.py": [],
    "gone.py": [_issue("unused-import", 1, "Unused import os", "warning")],
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    responses, logs = [], []
    for place, (run, (_, steps)) in enumerate(RUNS.items()):
        for number, (response, output) in enumerate(steps, 1):
            responses.append((run, number, "m", AT.replace(minute=place), response, None if response else "timeout"))
            logs.append((run, number, "test_a.py", AT, output, 0, 0.1, None))
    data = {
        "source_files": [("r", p, p, ".py", len(t), AT, AT, t.encode(), None) for p, t in FILES.items()],
        "lint_reports": [("r", p, AT, json.dumps(found), 0, 1.0, None if p != "b.py" else "crashed") for p, found in REPORTS.items()],
        "repair_runs": [(run, "batch", "r", path, "test_a.py", "", AT) for run, (path, _) in RUNS.items()],
        "responses": responses, "test_logs": logs,
    }
    for name, values in data.items():
        spark.createDataFrame(values, INPUTS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_repair_round_routes_and_publishes(spark, tables):
    before = set(glob.glob(os.path.join(work_dir(spark), "repaired-*")))
    got = {r["run_id"]: (r["iteration"], r["accepted"], r["test_passed"], r["vacuous"], r["is_success"], r["outcome"],
                         r["published"]) for r in rows(run_jobs.repair_round(spark, tables))}
    assert got == {  # closed had passed before its last round, waiting has none
        "first": (1, True, True, False, True, "passed", False),  # a later answer for the same file passes too
        "later": (1, True, True, False, True, "passed", True),
        "failing": (2, False, False, False, False, "pending", False),
        "last": (5, True, False, False, True, "exhausted", False),
        "empty": (1, True, True, True, True, "passed", False),  # no test ran
        "short": (1, False, True, False, True, "passed", False),
    }
    written, = set(glob.glob(os.path.join(work_dir(spark), "repaired-*"))) - before
    version = {r["path"]: r["content"] for r in rows(spark.read.parquet(os.path.join(written, "version")))}
    assert version == FILES | {"a.py": "value = 2  # repaired"}


def test_round_events(spark, tables):
    events = rows(run_jobs.round_events(spark, tables))
    got = {(r["run_id"], r["iteration"], r["agent"]): (r["action"], r["status"]) for r in events}
    want = {}
    for run, (path, steps) in RUNS.items():
        for number, (response, output) in enumerate(steps, 1):
            ok = {"Auditor": path == "a.py",  # the linter crashed on the other file
                  "Fixer": bool(response) and response != "x = 1", "Judge": "failed" not in output}
            for agent, action in (("Auditor", "CODE_ANALYSIS"), ("Fixer", "FIX"), ("Judge", "DEBUG")):
                want[run, number, agent] = (action, "SUCCESS" if ok[agent] else "FAILURE")
    assert got == want
    assert len(events) == len(want)
    for r in events:
        assert r["id"] == hashlib.sha256(f"{r['run_id']}:{r['iteration']}:{r['agent']}".encode()).hexdigest()


def test_fix_rates(spark, tables):
    got = {r["path"]: (r["processed"], r["fixed"], r["rate"]) for r in rows(rewrite_jobs.fix_rates(spark, tables))}
    # Of four issues the import and the docstring have a fix; a comment can't be split, and no rule adds members.
    assert got == {"a.py": (4, 2, 0.5), "b.py": (0, 0, 0.0), "gone.py": (1, 0, 0.0)}


def test_corpus_lint_rows(spark, tables):
    got = [(r["path"], r["ord"], r["line"], r["type"], r["symbol"], r["severity"])
           for r in rows(corpus_jobs.lint_corpus(spark, tables), "path", "ord")]
    order = [g[1] for g in got if g[0] == "a.py"]
    assert order == list(range(order[0], order[0] + 6))
    assert [(p, *rest) for p, _, *rest in got] == [
        ("a.py", 1, "warning", "unused-import", 5),
        ("a.py", 5, "convention", "invalid-name", 1),
        ("a.py", 5, "convention", "missing-function-docstring", 1),
        ("a.py", 5, "refactor", "too-many-arguments", 3),
        ("a.py", 9, "convention", "missing-class-docstring", 1),
        ("a.py", 11, "convention", "line-too-long", 1),
        ("c.py", 1, "error", "syntax-error", 8)]
