"""Repair rounds as tables: audit, judge, stop rule, model candidates, prompts, events.

A model-driven round is a composition of these steps over the run table:
audit report -> prompt -> model response -> accepted code -> test log ->
judge report -> outcome.  Model calls and test runs are outside the engine;
their results arrive as the ``responses`` and ``test_logs`` tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import PY_SPACE, py_strip, row_digest

MAX_ROUNDS = 5
MIN_CODE_CHARS = 10
REPORT_CHARS = 500

PYTHON_FENCE = rf"(?sU)```python{PY_SPACE}*(.*?){PY_SPACE}*```"
ANY_FENCE = rf"(?sU)```{PY_SPACE}*(.*?){PY_SPACE}*```"


# --------------------------------------------------------------------------- model responses

def fence_kind(response: Column) -> Column:
    return (F.when(response.rlike(PYTHON_FENCE), F.lit("python"))
            .when(response.rlike(ANY_FENCE), F.lit("other"))
            .otherwise(F.lit("none")))


def extract_code(response: Column) -> Column:
    """First python fence, else first fence of any kind, else the whole text; stripped."""
    inner = (F.when(response.rlike(PYTHON_FENCE), F.regexp_extract(response, PYTHON_FENCE, 1))
             .when(response.rlike(ANY_FENCE), F.regexp_extract(response, ANY_FENCE, 1))
             .otherwise(response))
    return py_strip(inner)


def extract_code_blocks(responses: DataFrame) -> DataFrame:
    """Code of every distinct response row; the code is extracted before the distinct, which runs on
    a digest of the whole row, so full response texts are not shuffled."""
    return (responses.filter(F.col("response").isNotNull())
            .select("run_id", "iteration", "requested_at",
                    extract_code(F.col("response")).alias("code"), fence_kind(F.col("response")).alias("fence"),
                    row_digest(responses).alias("_row"))
            .dropDuplicates(["_row"]).drop("_row"))


def response_format_stats(responses: DataFrame) -> DataFrame:
    # Distinct calls by a digest of the whole row, so response texts are not shuffled.
    rows = (responses.withColumn("_fence", F.when(F.col("response").isNotNull(), fence_kind(F.col("response"))))
            .withColumn("_code", extract_code(F.col("response")))
            .select("model", "error", "_fence", "_code", row_digest(responses).alias("_row"))
            .dropDuplicates(["_row"]))
    return rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("error").isNotNull()).alias("failed"),
        F.count_if(F.col("_fence") == "python").alias("python_fence"),
        F.count_if(F.col("_fence") == "other").alias("other_fence"),
        F.count_if(F.col("_fence") == "none").alias("no_fence"),
        F.count_if(F.col("_code") == "").alias("empty_code"),
        F.count_if(F.length("_code") < MIN_CODE_CHARS).alias("short_code"))


def accept_candidates(runs: DataFrame, sources: DataFrame, responses: DataFrame) -> DataFrame:
    """Per responded round: the latest successful call's code if long enough, else the current code."""
    # Exact repeats change neither the rounds nor the latest call, so no whole-row dedup.
    rounds = responses.select("run_id", "iteration").distinct()
    w = Window.partitionBy("run_id", "iteration").orderBy(F.col("requested_at").desc(),
                                                          F.col("response").desc_nulls_last())
    cand = (responses.filter(F.col("error").isNull()).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .select("run_id", "iteration", extract_code(F.col("response")).alias("_cand"),
                    F.lit(True).alias("_has")))
    current = (runs.select("run_id", "repo", "path")
               .join(sources.select("repo", "path", F.col("content").alias("_current")), ["repo", "path"], "left")
               .select("run_id", "_current"))
    joined = rounds.join(cand, ["run_id", "iteration"], "left").join(current, "run_id", "left")
    accepted = F.coalesce(F.col("_has") & (F.length("_cand") >= MIN_CODE_CHARS), F.lit(False))
    return joined.select(
        "run_id", "iteration", accepted.alias("accepted"),
        F.when(accepted, F.col("_cand")).otherwise(F.col("_current")).alias("code"),
        F.when(accepted, F.lit("SUCCESS")).otherwise(F.lit("FAILURE")).alias("status"))


# --------------------------------------------------------------------------- audit and judge

def _lint_of_runs(runs: DataFrame, current_reports: DataFrame) -> DataFrame:
    rep = current_reports.select("repo", "path", F.col("success").alias("lint_success"),
                                 "score", "issue_count")
    return (runs.select("run_id", "repo", "path", "test_file").join(rep, ["repo", "path"], "left")
            .withColumn("score", F.coalesce("score", F.lit(0.0)))
            .withColumn("issue_count", F.coalesce("issue_count", F.lit(0).cast("bigint"))))


def round_facts(runs: DataFrame, current_reports: DataFrame, results: DataFrame) -> DataFrame:
    """Every (run, round) with a test log, plus iteration 0 for runs with none."""
    lint = _lint_of_runs(runs, current_reports)
    res = results.select("run_id", "iteration", F.col("success").alias("test_success"), "all_tests_passed",
                         "vacuous", "total", "failed", "raw_output", F.lit(True).alias("_logged"))
    logged = lint.join(res, "run_id")
    unlogged = (lint.join(res.select("run_id").distinct(), "run_id", "left_anti")
                .withColumn("iteration", F.lit(0)))
    return logged.unionByName(unlogged, allowMissingColumns=True)


def audit_report(facts: DataFrame) -> DataFrame:
    status = (F.when(F.col("_logged").isNull(), F.lit("SKIPPED"))
              .when(~F.col("test_success") | ~F.col("all_tests_passed"), F.lit("FAILED"))
              .otherwise(F.lit("PASSED")))
    return facts.select("run_id", "iteration", "score", "issue_count", "total", "failed",
                        status.alias("status"), (F.col("iteration") + 1).alias("next_iteration"))


def judge_report(facts: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Verdict of every round; one without a test log or a test file never passes."""
    passed = F.coalesce(F.col("all_tests_passed") & F.col("test_file").isNotNull(), F.lit(False))
    return (facts.filter(F.col("iteration") >= 1)
            .select("run_id", "iteration", "score", "issue_count", passed.alias("test_passed"),
                    F.coalesce("vacuous", F.lit(False)).alias("vacuous"),
                    F.substring(F.coalesce("raw_output", F.lit("")), 1, REPORT_CHARS).alias("test_report"),
                    (passed | (F.col("iteration") >= max_rounds)).alias("is_success")))


def run_outcomes(runs: DataFrame, judged: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """First terminal round, else the latest, else 0: passed, exhausted or pending."""
    terminal = F.col("test_passed") | (F.col("iteration") >= max_rounds)
    info = F.struct("iteration", "test_passed", "vacuous")
    per_run = judged.groupBy("run_id").agg(F.min(F.when(terminal, info)).alias("_first"),
                                           F.max(info).alias("_last"))
    chosen = F.coalesce(F.col("_first"), F.col("_last"))
    out = runs.select("run_id").join(per_run, "run_id", "left").withColumn("_c", chosen)
    outcome = (F.when(F.col("_c.test_passed"), F.lit("passed"))
               .when(F.col("_c.iteration") >= max_rounds, F.lit("exhausted"))
               .otherwise(F.lit("pending")))
    return out.select("run_id", F.coalesce(F.col("_c.iteration"), F.lit(0)).alias("iteration"),
                      outcome.alias("outcome"), F.coalesce(F.col("_c.vacuous"), F.lit(False)).alias("vacuous"))


# --------------------------------------------------------------------------- prompts and events

PROMPT_TEMPLATE = (
    "Repair the Python module below so that its tests pass and the linter has less to report.\n"
    "Answer with the whole corrected module in one python code block.\n\n"
    "## Module\n%s\n\n## Tests\n%s\n\n## Lint findings\n%s\n\n## Test failures\n%s\n")


def build_prompts(runs: DataFrame, outcomes: DataFrame, sources: DataFrame, digests: DataFrame,
                  failure_digests: DataFrame) -> DataFrame:
    """Batch-inference input for every pending run at its next iteration."""
    pending = outcomes.filter(F.col("outcome") == "pending").select("run_id", "iteration")
    content = sources.select("repo", "path", "content")
    latest = (failure_digests.withColumn("_rn", F.row_number().over(
        Window.partitionBy("run_id").orderBy(F.col("iteration").desc())))
        .filter(F.col("_rn") == 1).select("run_id", F.col("details").alias("failure_digest")))
    joined = (pending.join(runs.select("run_id", "repo", "path", "test_file"), "run_id")
              .join(latest, "run_id", "left")
              .join(digests.select("repo", "path", F.col("digest").alias("issue_digest")), ["repo", "path"], "left")
              # Texts join last, so they cross no other shuffle; the code needs no new one after the digests.
              .join(content.withColumnRenamed("content", "code"), ["repo", "path"], "left")
              .join(content.select("repo", F.col("path").alias("test_file"), F.col("content").alias("test_source")),
                    ["repo", "test_file"], "left"))
    out = joined.select(
        "run_id", (F.col("iteration") + 1).alias("iteration"), "code",
        F.coalesce("test_source", F.lit("")).alias("test_source"),
        F.coalesce("issue_digest", F.lit("none")).alias("issue_digest"),
        F.coalesce("failure_digest", F.lit("none")).alias("failure_digest"))
    prompt = F.format_string(PROMPT_TEMPLATE, F.coalesce("code", F.lit("")), "test_source", "issue_digest",
                             "failure_digest")
    return out.withColumn("prompt", prompt).withColumn("prompt_chars", F.length("prompt"))


def event_id(run_id: Column, iteration: Column, agent: Column) -> Column:
    return F.sha2(F.concat_ws(":", run_id, iteration.cast("string"), agent), 256)


def round_events(facts: DataFrame, accepted: DataFrame, judged: DataFrame) -> DataFrame:
    """Audit, fix and judge steps projected into one event table with stable ids."""
    audits = facts.filter(F.col("iteration") >= 1).select(
        "run_id", "iteration", F.lit("Auditor").alias("agent"), F.lit("CODE_ANALYSIS").alias("action"),
        F.when(F.coalesce("lint_success", F.lit(False)), F.lit("SUCCESS")).otherwise(F.lit("FAILURE")).alias("status"),
        F.format_string("Audit of round %d", "iteration").alias("input_prompt"),
        F.format_string("Lint: %d issues, score %.2f; tests: %d run, %d failed", "issue_count", "score",
                        F.coalesce("total", F.lit(0)), F.coalesce("failed", F.lit(0))).alias("output_response"))
    fixes = accepted.select(
        "run_id", "iteration", F.lit("Fixer").alias("agent"), F.lit("FIX").alias("action"), "status",
        F.format_string("Fix for round %d", "iteration").alias("input_prompt"),
        F.format_string("Candidate %s, %d characters", F.when(F.col("accepted"), "accepted").otherwise("rejected"),
                        F.coalesce(F.length("code"), F.lit(0))).alias("output_response"))
    judges = judged.select(
        "run_id", "iteration", F.lit("Judge").alias("agent"), F.lit("DEBUG").alias("action"),
        F.when(F.col("test_passed"), F.lit("SUCCESS")).otherwise(F.lit("FAILURE")).alias("status"),
        F.format_string("Verdict of round %d", "iteration").alias("input_prompt"),
        F.format_string("Tests %s; success %s", F.when(F.col("test_passed"), "passed").otherwise("failed"),
                        F.col("is_success").cast("string")).alias("output_response"))
    events = audits.unionByName(fixes).unionByName(judges)
    return events.select(
        event_id(F.col("run_id"), F.col("iteration"), F.col("agent")).alias("id"), "run_id", "iteration",
        "agent", "action", "status",
        F.create_map(F.lit("input_prompt"), F.col("input_prompt"),
                     F.lit("output_response"), F.col("output_response")).alias("details"))


def repair_success_by_model(outcomes: DataFrame, responses: DataFrame) -> DataFrame:
    model_of = (responses.groupBy("run_id")
                .agg(F.max(F.struct("requested_at", "model")).alias("_m"))
                .select("run_id", F.col("_m.model").alias("model")))
    joined = outcomes.join(model_of, "run_id")
    return joined.groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("outcome") == "passed").alias("passed"),
        F.count_if(F.col("outcome") == "exhausted").alias("exhausted"),
        F.count_if(F.col("outcome") == "pending").alias("pending"),
        F.avg(F.when(F.col("outcome") == "passed", F.col("iteration"))).alias("mean_rounds_to_pass")
    ).withColumn("pass_rate", F.col("passed") / F.col("runs")).select(
        "model", "runs", "passed", "exhausted", "pending", "pass_rate", "mean_rounds_to_pass")
