"""Summary tables against hand-worked rows (made-up linter messages and log entries)."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import rows
from corpusflow.operators import facts, lint
from corpusflow.schemas import INPUTS
from corpusflow.sources import runlogs


def _message(kind, symbol, line):
    return {"type": kind, "symbol": symbol, "line": line, "message": f"m{line}"}


@pytest.fixture(scope="module")
def reports(spark):
    found = [("r", "a.py", 5, [_message("convention", "line-too-long", 1), _message("warning", "unused-import", 2),
                               _message("convention", "", 3)]),
             ("r", "b.py", 11, [_message("warning", "unused-import", 4), _message("warning", "unused-import", 5)]),
             ("q", "c.py", 12, []), ("q", "d.py", 12, [_message("warning", "unused-import", 6)])]
    data = [(repo, path, datetime(2026, 1, day, 12), json.dumps(m), 0, 1.0, None) for repo, path, day, m in found]
    return spark.createDataFrame(data, INPUTS["lint_reports"]).cache()


def test_issue_groups(reports):
    got = {(r["path"], r["grouping"], r["group"]): (r["n"], r["lines"], r["messages"])
           for r in rows(lint.group_issues(lint.current_reports(reports)))}
    assert got == {("a.py", "type", "convention"): (2, [1, 3], ["m1", "m3"]), ("a.py", "type", "warning"): (1, [2], ["m2"]),
                   ("a.py", "symbol", "line-too-long"): (1, [1], ["m1"]), ("a.py", "symbol", "unused-import"): (1, [2], ["m2"]),
                   ("a.py", "symbol", "unknown"): (1, [3], ["m3"]), ("b.py", "type", "warning"): (2, [4, 5], ["m4", "m5"]),
                   ("b.py", "symbol", "unused-import"): (2, [4, 5], ["m4", "m5"]), ("d.py", "type", "warning"): (1, [6], ["m6"]),
                   ("d.py", "symbol", "unused-import"): (1, [6], ["m6"])}


def test_top_symbols_and_weeks(reports):
    top = lint.top_symbols_per_repo(lint.current_reports(reports), k=2)
    assert [tuple(r.values()) for r in rows(top, "repo", "rank")] == [
        ("q", "unused-import", 1, 1), ("r", "unused-import", 3, 1), ("r", "line-too-long", 1, 2)]
    weeks = {(r["week"].day, r["type"]): (r["issues"], r["reports"]) for r in rows(lint.weekly_issue_trend(reports))}
    assert weeks == {(5, "convention"): (2, 1), (5, "warning"): (3, 2), (12, "warning"): (1, 1)}


def test_densest_files(spark, reports):
    sources = spark.createDataFrame([("r", "a.py", 300), ("r", "b.py", 50), ("q", "c.py", 10), ("q", "d.py", 10)],
                                    "repo string, path string, line_count bigint")
    got = lint.issue_density_top_files(sources, lint.current_reports(reports), k=1)
    assert [(r["repo"], r["path"], r["rank"], r["density"]) for r in rows(got, "repo")] == [("q", "d.py", 1, 10.0), ("r", "b.py", 1, 4.0)]


def test_event_counts_and_step_times(spark):
    steps = [("a.json", 0, "2026-01-05 23:59:50", "Fixer", True), ("a.json", 1, "2026-01-05 23:59:55", "Judge", False),
             ("a.json", 2, "2026-01-06 00:00:00", "Fixer", True), ("a.json", 3, "2026-01-06 00:00:02", "Judge", True),
             ("b.json", 0, "2026-01-06 09:00:00", "Fixer", True)]
    events = spark.createDataFrame([(*s, "FIX", "SUCCESS") for s in steps],
                                   "path string, idx int, ts string, agent string, valid boolean, action string, status string") \
        .withColumn("timestamp", F.col("ts").cast("timestamp_ntz"))
    days = {(r["day"].day, r["agent"]): r["n"] for r in rows(runlogs.daily_event_counts(events))}
    assert days == {(5, "Fixer"): 1, (6, "Fixer"): 2, (6, "Judge"): 1}
    times = {r["agent"]: (r["steps"], r["p50"], r["p95"]) for r in rows(runlogs.step_latency_percentiles(events))}
    assert times == {"Fixer": (1, 10.0, 10.0), "Judge": (1, 2.0, 2.0)}


def test_imported_modules_in_order(spark):
    text = "import b, a.c as x\nfrom . import own\nfrom d.e import f, g\nimport b\n"
    sources = spark.createDataFrame([("r", "a.py", text), ("r", "none.py", "x = 1\n"), ("r", "broken.py", "import a b")],
                                    "repo string, path string, content string")
    parsed = facts.parse_sources(sources).withColumn("parses", F.col("syntax_error").isNull())
    assert [(r["path"], r["modules"]) for r in rows(facts.imported_modules(parsed))] == [("a.py", ["b", "a.c", "d.e", "b"])]


def test_current_reports_are_sorted_in_small_parts(spark):
    raw = "[" + ", ".join(['{"type": "warning", "line": 1, "message": "m"}'] * 50) + "]"  # stored, it shrinks to little
    reports = spark.createDataFrame([("r", f"{i}.py", datetime(2024, 1, 1), raw, 0, 1.0, None) for i in range(400)],
                                    INPUTS["lint_reports"])
    tasks = lint.current_reports(reports).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(t["count"] for t in tasks) == 400
