"""Reports over failing tests, and untested modules, on hand-worked rows."""

from __future__ import annotations

import datetime as dt

from conftest import rows
from corpusflow.operators import graph, testlogs
from corpusflow.schemas import INPUTS


def _results(spark):
    """Made-up test-runner output: run a recovers from test_x, b never passes, c passes before it fails."""
    fail_x = "FAILED t.py::test_x - ValueError: bad\n1 failed, 1 passed in 0.1s"
    fail_both = "FAILED t.py::test_x - ValueError: bad\nFAILED t.py::test_y - assert 1 == 2\n2 failed in 0.1s"
    good = "2 passed in 0.1s"
    given = [("a", 1, fail_x, 1), ("a", 2, fail_x, 1), ("a", 3, good, 0), ("b", 1, fail_both, 1),
             ("c", 1, good, 0), ("c", 2, fail_both, 1)]
    logs = [{"run_id": run, "iteration": i, "test_file": "t.py", "executed_at": dt.datetime(2026, 3, i),
             "raw_output": raw, "return_code": code, "execution_time": 0.1, "error": None}
            for run, i, raw, code in given]
    return testlogs.test_results(spark.createDataFrame(logs, INPUTS["test_logs"]))


def test_flaky_tests_failed_before_their_run_passed(spark):
    assert rows(testlogs.flaky_tests(_results(spark))) == [{"test_file": "t.py", "test_name": "test_x", "runs": 1}]


def test_error_types_per_repository(spark):
    runs = spark.createDataFrame([("a", "r"), ("b", "r"), ("c", "s")], "run_id string, repo string")
    got = {(r["repo"], r["error_type"]): (r["failures"], r["runs"], r["tests"])
           for r in rows(testlogs.failure_error_types(_results(spark), runs))}
    assert got[("r", "ValueError")] == (3, 2, 1) and got[("s", "ValueError")] == (1, 1, 1)
    assert sum(n for n, _, _ in got.values()) == 6


def test_dead_modules_are_neither_imported_nor_tested(spark):
    paired = spark.createDataFrame([("r", "dead.py", None), ("r", "used.py", None), ("r", "tested.py", "own"),
                                    ("r", "pkg/__init__.py", None), ("s", "used.py", None)],
                                   "repo string, path string, pairing string")
    edges = spark.createDataFrame([("r", "tested.py", "used.py")], "repo string, from_path string, to_path string")
    assert [tuple(r.values()) for r in rows(graph.dead_modules(paired, edges), "repo")] == [
        ("r", "dead.py"), ("s", "used.py")]
