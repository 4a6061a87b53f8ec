"""Reports over repair runs, histories and dependencies, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from conftest import rows
from corpusflow.functions.text import lines_of
from corpusflow.operators import facts, graph, lint, rounds, testlogs, updates
from corpusflow.schemas import INPUTS
from corpusflow.sources import runlogs
from corpusflow.sources.corpus import ingest_corpus

AT = dt.datetime(2026, 1, 5, 10)


def later(hours):
    return AT + dt.timedelta(hours=hours)


def tuples(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def source_files(spark, texts: dict):
    return spark.createDataFrame(
        [("r", path, path.rsplit("/", 1)[-1], ".py", len(text), AT, AT, bytearray(text.encode()), None)
         for path, text in texts.items()], INPUTS["source_files"])


def test_dependency_inventory(spark):
    files = source_files(spark, {
        "app/core.py": "import os.path, numpy as np\nimport numpy\nfrom app.util import x\nfrom . import util\n",
        "app/util.py": "import helpers, Yaml\n", "lib/deep/helpers.py": "from __future__ import annotations\n",
        "test_app.py": "import pytest, numpy.linalg\n", "broken.py": "import (\n"})
    parsed = facts.parsed_python(ingest_corpus(files))
    got = {r[1]: r[2:] for r in tuples(facts.dependency_inventory(parsed, files))}
    assert got == {"os": ("standard", 1, False), "__future__": ("standard", 1, False), "app": ("internal", 1, False),
                   "helpers": ("internal", 1, False), "numpy": ("external", 2, False), "Yaml": ("external", 1, False),
                   "pytest": ("external", 1, True)}


def test_affected_tests(spark):
    sources = ingest_corpus(source_files(spark, {
        "a/core.py": "from .util import f\n", "a/util.py": "from . import loop\n", "a/loop.py": "from .core import f\n",
        "a/b/far.py": "from ..core import f\nfrom ....beyond import g\n", "test_far.py": "from a.b import far\n",
        "test_top.py": "from . import setup\n", "setup.py": "", "test_other.py": "import os\n"}))
    imports = facts.extract_imports(facts.parsed_python(sources), with_level=True)
    relative = graph.relative_import_edges(imports, sources)
    assert {r[1:] for r in tuples(relative)} == {
        ("a/core.py", "a/util.py"), ("a/util.py", "a/loop.py"), ("a/loop.py", "a/core.py"), ("a/b/far.py", "a/core.py"),
        ("test_top.py", "setup.py")}
    edges = relative.unionByName(graph.internal_import_edges(imports, sources))
    changes = spark.createDataFrame([("r", p) for p in ["a/loop.py", "a/util.py", "a/util.py", "setup.py", "test_top.py",
                                                        "nowhere.py"]], "repo string, path string")
    got = tuples(graph.affected_tests(sources, edges, changes))
    assert got == [("r", "test_far.py", 2, 3), ("r", "test_top.py", 2, 0)]


def test_issue_lifecycle(spark):
    def message(symbol, line):
        return f'{{"type": "warning", "symbol": "{symbol}", "line": {line}, "message": "m"}}'

    def report(hour, *messages, tail="", error=None):
        return ("r", "f.py", later(hour), "[" + ", ".join(messages) + "]" + tail, 0, 0.1, error)

    reports = [report(1, message("a", 1), message("a", 9), message("b", 2)), report(2, message("b", 3)), report(3),
               report(3), report(4, message("a", 1), tail="\nYour code has been rated at 5/10"),
               report(5, message("c", 1), error="timed out"), ("r", "f.py", later(6), '[{"symbol": "a"', 0, 0.1, None)]
    got = tuples(lint.issue_lifecycle(spark.createDataFrame(reports, INPUTS["lint_reports"])), "symbol")
    assert [r[2:] for r in got] == [("a", "", "m", later(1), later(4), 2, 1, True),
                                    ("b", "", "m", later(1), later(2), 2, 0, False)]


def log(run, iteration, raw, hour=0):
    return (run, iteration, "test_f.py", later(hour), raw, 0, 0.1, None)


def test_reconciled_verdicts(spark):
    def update(seq, step, iteration=None, passed=None, run="r"):
        return (run, seq, later(seq), step, iteration, None, None, None if passed is None else (1.0, 0, passed), None)

    data = [update(0, "load", 0), update(1, "audit", 1), update(2, "judge", passed=True), update(3, "judge", passed=False),
            update(4, "audit", 2), update(5, "judge", passed=True), update(5, "judge", passed=True),
            update(6, "audit", 3), update(7, "judge", passed=True), update(8, "audit", 4), update(9, "judge", passed=False),
            update(10, "audit", 5), update(11, "judge", passed=False), update(0, "judge", passed=True, run="early")]
    logs = [log("r", 1, "= 1 passed in 1s ="), log("r", 2, "= 1 failed in 1s ="), log("r", 3, "= no tests ran in 1s ="),
            log("r", 4, "= 1 failed in 1s ="), log("s", 1, "= 1 passed in 1s =")]
    got = tuples(updates.reconcile_verdicts(spark.createDataFrame(data[::-1], INPUTS["run_updates"]), testlogs.test_results(
        spark.createDataFrame(logs, INPUTS["test_logs"]))))
    assert got == [("r", 1, False, True, "false_fail"), ("r", 2, True, False, "false_pass"),
                   ("r", 3, True, True, "empty_pass"), ("r", 4, False, False, "agreed"), ("r", 5, False, None, "no_log"),
                   ("s", 1, None, True, "no_verdict")]


def test_repair_sessions(spark):
    def entry(i, agent="Fixer", status="SUCCESS", **details):
        text = ", ".join(f'"{k}": "{v}"' for k, v in details.items())
        return (f'{{"id": "{i}", "timestamp": "2026-01-05T1{i[-1]}:00:00", "agent": "{agent}", "action": "FIX", '
                f'"details": {{{text}}}, "status": "{status}"}}')

    start = {"input_prompt": "startup", "output_response": "initialized"}
    log_text = "[" + ",".join([entry("e0"), entry("e1", status="FAILURE"), entry("e2", "System", **start), entry("e3"),
                               entry("e3"), entry("e4", "System", "FAILURE")]) + "]"
    files = spark.createDataFrame([("a", AT, log_text), ("copy", AT, log_text), ("bad", AT, "[{")], INPUTS["log_files"])
    got = tuples(runlogs.repair_sessions(runlogs.entry_rows(runlogs.parse_log_files(files))))
    hour = [dt.datetime(2026, 1, 5, 10 + h) for h in range(5)]
    assert got == [("e0", hour[0], hour[1], 2, 1, 0), ("e2", hour[2], hour[4], 1, 0, 1)]


def repair_tables(spark):
    """Four runs: one passes in round 2, one fails its fifth round, one is open, one has no log."""
    runs = spark.createDataFrame([(i, "b", "r", f"{i}.py", f"test_{i}.py", None, AT) for i in ("won", "lost", "open", "new")],
                                 INPUTS["repair_runs"])
    messages = '[{"type": "error", "symbol": "s", "message": "bad", "line": 3}, {"type": "warning", "line": 4}]'
    reports = spark.createDataFrame([("r", "open.py", AT, messages + "\nYour code has been rated at 2.5/10", 0, 0.1, None),
                                     ("r", "won.py", AT, None, None, None, "timed out")], INPUTS["lint_reports"])
    logs = spark.createDataFrame([
        log("won", 1, "FAILED t.py::test_a - ValueError: x\n= 1 failed, 1 passed in 1s ="), log("won", 2, "= 2 passed in 1s ="),
        log("lost", 5, "= 1 error in 1s ="), log("open", 1, "= 1 failed in 1s =", 2), log("open", 1, "= 9 passed in 1s =", 1)],
        INPUTS["test_logs"])
    return runs, lint.current_reports(reports), testlogs.test_results(logs)


def test_audit_judge_and_outcome(spark):
    runs, reports, results = repair_tables(spark)
    found = rounds.round_facts(runs, reports, results)
    audits = {(r["run_id"], r["iteration"]): r for r in rows(rounds.audit_report(found))}
    assert {k: (r["score"], r["issue_count"], r["failed"], r["status"], r["next_iteration"]) for k, r in audits.items()} == {
        ("won", 1): (0.0, 0, 1, "FAILED", 2), ("won", 2): (0.0, 0, 0, "PASSED", 3), ("lost", 5): (0.0, 0, 0, "FAILED", 6),
        ("open", 1): (2.5, 2, 1, "FAILED", 2), ("new", 0): (0.0, 0, None, "SKIPPED", 1)}
    judged = rounds.judge_report(found)
    assert {(r["run_id"], r["iteration"]): (r["test_passed"], r["is_success"]) for r in rows(judged)} == {
        ("won", 1): (False, False), ("won", 2): (True, True), ("lost", 5): (False, True), ("open", 1): (False, False)}
    outcomes = rounds.run_outcomes(runs, judged)
    assert {r["run_id"]: (r["iteration"], r["outcome"]) for r in rows(outcomes)} == {
        "won": (2, "passed"), "lost": (5, "exhausted"), "open": (1, "pending"), "new": (0, "pending")}
    responses = spark.createDataFrame([(run, 1, model, later(h), "x", None) for run, model, h in
                                       [("won", "m1", 1), ("won", "m2", 2), ("open", "m2", 1), ("lost", "m3", 1)]],
                                      INPUTS["responses"])
    by_model = {r["model"]: r for r in rows(rounds.repair_success_by_model(outcomes, responses))}
    assert {m: (r["runs"], r["passed"], r["exhausted"], r["pending"], r["pass_rate"], r["mean_rounds_to_pass"])
            for m, r in by_model.items()} == {"m2": (2, 1, 0, 1, 0.5, 2.0), "m3": (1, 0, 1, 0, 0.0, None)}


def test_prompts_hold_code_tests_and_findings(spark):
    runs, reports, results = repair_tables(spark)
    sources = spark.createDataFrame([("r", "open.py", "the code"), ("r", "test_open.py", "the tests")],
                                    "repo string, path string, content string")
    outcomes = rounds.run_outcomes(runs, rounds.judge_report(rounds.round_facts(runs, reports, results)))
    prompts = {r["run_id"]: r for r in rows(rounds.build_prompts(runs, outcomes, sources, lint.issue_digest(reports),
                                                                 testlogs.failure_digest(results)))}
    assert {k: r["iteration"] for k, r in prompts.items()} == {"open": 2, "new": 1}
    known, new = prompts["open"], prompts["new"]
    assert (known["code"], known["test_source"], new["test_source"], new["issue_digest"]) == \
        ("the code", "the tests", "", "none")
    assert all(part in known["prompt"] for part in ("the code", "the tests", "bad")) and "%s" not in known["prompt"]
    assert known["prompt_chars"] == len(known["prompt"])


def test_issue_groups_and_trend(spark):
    _, reports, _ = repair_tables(spark)
    issues = lint.issues_table(reports)
    assert [(r["ord"], r["type"], r["line"], r["severity"]) for r in rows(issues, "ord")] == [
        (0, "error", 3, lint.SEVERITY["error"]), (1, "warning", 4, lint.SEVERITY["warning"])]
    digest = {r["path"]: r["digest"] for r in rows(lint.issue_digest(reports))}
    assert "bad" in digest["open.py"]


def test_lines_keep_their_empty_ends(spark):
    df = spark.createDataFrame([("a\n\n",)], "t string")
    assert df.select(lines_of(df["t"])).first()[0] == ["a", "", ""]
