"""Lint-report and test-log mining against plain-Python readers of the same text."""

from __future__ import annotations

import datetime as dt

import pytest

import brute
from conftest import rows
from corpusflow.operators import lint, testlogs
from corpusflow.tables import read_table

FOLDERS = ["sf_mid", "sf_big", "odd_dir"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_mine_lint_reports(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {(r["repo"], r["path"]): r for r in rows(lint.analyses(
        lint.current_reports(read_table(spark, data_dir, "lint_reports"))))}
    want = {k: brute.report_facts(r) for k, r in brute.current_reports(brute.load(data_dir, "lint_reports")).items()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert {c: g[c] for c in w} == pytest.approx(w), k


@pytest.mark.parametrize("folder", FOLDERS)
def test_compare_analyses(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    reports = brute.load(data_dir, "lint_reports")
    counts = {}
    for r in reports:
        counts[(r["repo"], r["path"])] = counts.get((r["repo"], r["path"]), 0) + 1
    first, last = brute.first_reports(reports), brute.current_reports(reports)
    want = {}
    for k, n in counts.items():
        if n < 2:
            continue
        b, a = brute.report_facts(first[k]), brute.report_facts(last[k])
        want[k] = {"score_before": b["score"], "score_after": a["score"], "delta": a["score"] - b["score"],
                   "improved": a["score"] > b["score"], "issues_before": b["issue_count"],
                   "issues_after": a["issue_count"], "issues_fixed": b["issue_count"] - a["issue_count"]}
    got = {(r["repo"], r["path"]): r for r in rows(lint.compare_analyses(read_table(spark, data_dir, "lint_reports")))}
    assert set(got) == set(want)
    for k, w in want.items():
        assert {c: got[k][c] for c in w} == pytest.approx(w), k


def test_report_shapes(spark):
    t = dt.datetime(2026, 1, 5)
    msg = '{"type": "%s", "line": %s, "symbol": "s", "message": "m"}'
    data = [
        ("r", "banner.py", t, "************* Module x\n[" + msg % ("warning", 3) + "]\n", 0, 0.1, None),
        ("r", "scored.py", t, "[" + msg % ("error", "null") + "]\n----\nYour code has been rated at -2.50/10", 0, 0.1, None),
        ("r", "truncated.py", t, '[{"type": "error", "li', 0, 0.1, None),
        ("r", "empty.py", t, "", 0, 0.1, None),
        ("r", "failed.py", t, None, None, None, "timeout"),
        ("r", "odd_type.py", t, "[" + msg % ("Warning", 1) + ", {\"line\": 2}]", 0, 0.1, None),
    ]
    df = spark.createDataFrame(data, "repo string, path string, linted_at timestamp, raw_output string, "
                                     "return_code int, execution_time double, error string")
    current = lint.current_reports(df)
    got = {r["path"]: r for r in rows(lint.analyses(current))}
    assert got["banner.py"]["warning"] == 1 and got["banner.py"]["issue_count"] == 1
    assert got["scored.py"]["score"] == -2.5 and got["scored.py"]["score_found"] and got["scored.py"]["error"] == 1
    assert got["truncated.py"]["issue_count"] == 0 and got["empty.py"]["issue_count"] == 0
    assert not got["failed.py"]["success"] and got["failed.py"]["score"] == 0.0
    assert got["odd_type.py"]["warning"] == 0 and got["odd_type.py"]["issue_count"] == 2
    issues = {(r["path"], r["ord"]): r for r in rows(lint.issues_table(current))}
    default = issues[("odd_type.py", 1)]
    assert (default["type"], default["line"], default["message"], default["symbol"], default["severity"]) == \
        ("unknown", 2, "", "", 0)
    assert issues[("scored.py", 0)]["line"] == 0 and issues[("scored.py", 0)]["severity"] == 8


LOG_SCHEMA = ("run_id string, iteration int, test_file string, executed_at timestamp, raw_output string, "
              "return_code int, execution_time double, error string")


def logs_of(spark, outputs: dict):
    """Test logs made up for these tests: one round per raw output."""
    at = dt.datetime(2026, 1, 5)
    return spark.createDataFrame([(name, 1, "dir/test_own.py", at, raw, 1, 0.5, None) for name, raw in outputs.items()],
                                 LOG_SCHEMA)


# Raw output, then passed, failed, skipped, errors as a reader of the log would note them.
COUNTED = {
    "all pass": ("===== 7 passed in 0.12s =====", (7, 0, 0, 0)),
    "mixed": ("===== 2 failed, 3 passed, 1 skipped, 4 warnings in 1.20s =====", (3, 2, 1, 0)),
    "collection": ("===== 1 error in 0.05s =====", (0, 0, 0, 1)),
    "last count wins": ("1 passed so far\n===== 5 passed, 1 error in 2.00s =====", (5, 0, 0, 1)),
    "nothing": ("===== no tests ran in 0.01s =====", (0, 0, 0, 0)),
    "empty": ("", (0, 0, 0, 0)),
}


def test_counts_of_written_out_logs(spark):
    results = testlogs.test_results(logs_of(spark, {name: raw for name, (raw, _) in COUNTED.items()}))
    got = {r["run_id"]: r for r in rows(results)}
    for name, (_, counts) in COUNTED.items():
        r, total = got[name], sum(counts)
        assert (r["passed"], r["failed"], r["skipped"], r["errors"]) == counts, name
        assert (r["total"], r["vacuous"]) == (total, total == 0)
        assert r["all_tests_passed"] == (counts[1] + counts[3] == 0)
        assert r["success_rate"] == pytest.approx(100 * counts[0] / total if total else 0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_round_has_one_result(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    results = rows(testlogs.test_results(read_table(spark, data_dir, "test_logs")))
    assert sorted((r["run_id"], r["iteration"]) for r in results) == \
        sorted(brute.latest_logs(brute.load(data_dir, "test_logs")))


def test_failures_of_every_kind_of_id(spark):
    summary = ("FAILED a/test_x.py::test_plain - ValueError: bad - worse\nFAILED my-dir/test_y.py::TestC::test_in - assert 1\n"
               "FAILED t.py::test_p[a - b] - KeyError: 'k'\nFAILED t.py::test_silent\nFAILED t.py::test_plain - x\n"
               "FAILED t.py::test_plain - listed again\n")
    section = ("===== FAILURES =====\n_____ TestC.test_in[1.5] _____\n\n    def test_in():\nE   assert 1 == 2\nE   more\n"
               "____ test_other ____\nno error line\n===== 2 failed in 0.1s =====\n____ after ____\nE  no\n")
    logs = logs_of(spark, {"summary": summary, "section": section, "none": "===== 1 passed in 0.1s =====", "null": None})
    got = {tuple(r) for r in testlogs.all_test_failures(logs).drop("iteration").collect()}
    own = "dir/test_own.py"
    assert got == {
        ("summary", "a/test_x.py", "test_plain", "test_plain", "ValueError", "ValueError: bad - worse"),
        ("summary", "my-dir/test_y.py", "TestC::test_in", "test_in", "", "assert 1"),
        ("summary", "t.py", "test_p[a - b]", "test_p", "KeyError", "KeyError: 'k'"),
        ("summary", "t.py", "test_silent", "test_silent", "", ""), ("summary", "t.py", "test_plain", "test_plain", "", "x"),
        ("section", own, "TestC.test_in[1.5]", "test_in", "", "assert 1 == 2"),
        ("section", own, "test_other", "test_other", "", "")}


def test_log_shapes(spark):
    t = dt.datetime(2026, 1, 5)
    data = [
        ("a", 1, "t.py", t, "==== 2 failed, 1 passed in 0.5s ====\nFAILED t.py::test_x - KeyError: 'k'\n"
                            "FAILED t.py::TestC::test_y - boom\nFAILED t.py::test_p[1] - boom\n", 1, 0.5, None),
        ("a", 1, "t.py", t, "==== 2 failed, 1 passed in 0.5s ====\nFAILED t.py::test_x - KeyError: 'k'\n"
                            "FAILED t.py::TestC::test_y - boom\nFAILED t.py::test_p[1] - boom\n", 1, 0.5, None),
        ("b", 1, "t.py", t, "captured: 3 errors\n==== 4 passed in 0.1s ====", 0, 0.1, None),
        ("c", 1, "t.py", t, "==== no tests ran in 0.01s ====", 5, 0.1, None),
        ("d", 2, "t.py", t, None, None, None, "Timeout after 60s"),
    ]
    df = spark.createDataFrame(data, "run_id string, iteration int, test_file string, executed_at timestamp, "
                                     "raw_output string, return_code int, execution_time double, error string")
    results = testlogs.test_results(df)
    got = {r["run_id"]: r for r in rows(results)}
    assert (got["a"]["failed"], got["a"]["passed"], got["a"]["all_tests_passed"]) == (2, 1, False)
    assert got["b"]["errors"] == 3 and not got["b"]["all_tests_passed"]
    assert got["c"]["vacuous"] and got["c"]["all_tests_passed"] and got["c"]["success_rate"] == 0.0
    assert not got["d"]["success"] and got["d"]["total"] == 0
    fails = rows(testlogs.failed_tests(results))
    assert [(f["run_id"], f["test_name"], f["error_type"]) for f in fails] == [("a", "test_x", "KeyError")]
    digest = {r["run_id"]: r for r in rows(testlogs.failure_digest(results))}
    assert digest["a"]["details"] == "FAILED: test_x - KeyError: 'k'" and digest["c"]["names"] == "none"
