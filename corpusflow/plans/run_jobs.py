"""Jobs over test logs, repair runs and model responses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.operators import compatibility, lint, pairing, rounds, testlogs, triage, updates
from corpusflow.plans.corpus_jobs import sources_of
from corpusflow.plans.lint_jobs import current_of
from corpusflow.session import new_output_dir, stored
from corpusflow.tables import read_table

DEFAULT_BATCH = "default"


def results_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return testlogs.test_results(read_table(spark, data_dir, "test_logs"))


def mine_test_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write test_results and failures, return test_results."""
    results = results_of(spark, data_dir)
    out = new_output_dir(spark, "tests")
    results.select(*testlogs.TEST_RESULT_COLUMNS).write.parquet(os.path.join(out, "test_results"))
    testlogs.failed_tests(results).write.parquet(os.path.join(out, "failures"))
    return spark.read.parquet(os.path.join(out, "test_results"))


def failed_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return testlogs.failed_tests(results_of(spark, data_dir))


def reconcile_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.reconcile_verdicts(read_table(spark, data_dir, "run_updates"), results_of(spark, data_dir))


def all_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return testlogs.all_test_failures(testlogs.latest_logs(read_table(spark, data_dir, "test_logs")))


def failure_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return testlogs.failure_digest(results_of(spark, data_dir))


def flaky_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    return testlogs.flaky_tests(results_of(spark, data_dir))


def failure_error_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return testlogs.failure_error_types(results_of(spark, data_dir), read_table(spark, data_dir, "repair_runs"))


def slow_test_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return testlogs.slow_test_runs(read_table(spark, data_dir, "test_logs"),
                                   read_table(spark, data_dir, "repair_runs"))


def paired_of(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    files = read_table(spark, data_dir, "source_files")
    from corpusflow.sources.corpus import ingest_corpus
    sources = ingest_corpus(files)
    return pairing.pair_sources(sources, files), sources


def plan_repair_runs(spark: SparkSession, data_dir: str, batch: str = DEFAULT_BATCH) -> DataFrame:
    """Seed a run for every paired source; write the runs table and return it."""
    paired, sources = paired_of(spark, data_dir)
    out = new_output_dir(spark, "runs")
    pairing.plan_repair_runs(paired, sources, batch).write.parquet(out)
    return spark.read.parquet(out)


def untested_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.untested_sources(paired_of(spark, data_dir)[0])


def test_coverage_by_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairing.test_coverage_by_repo(paired_of(spark, data_dir)[0])


def round_facts_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounds.round_facts(read_table(spark, data_dir, "repair_runs"), current_of(spark, data_dir),
                              results_of(spark, data_dir))


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounds.audit_report(round_facts_of(spark, data_dir))


def judge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounds.judge_report(round_facts_of(spark, data_dir))


def outcomes_of(spark: SparkSession, data_dir: str, max_rounds: int = rounds.MAX_ROUNDS) -> DataFrame:
    judged = rounds.judge_report(round_facts_of(spark, data_dir), max_rounds)
    return rounds.run_outcomes(read_table(spark, data_dir, "repair_runs"), judged, max_rounds)


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes_of(spark, data_dir)


def extract_code_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounds.extract_code_blocks(read_table(spark, data_dir, "responses"))


def response_format_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounds.response_format_stats(read_table(spark, data_dir, "responses"))


def accept_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounds.accept_candidates(read_table(spark, data_dir, "repair_runs"), sources_of(spark, data_dir),
                                    read_table(spark, data_dir, "responses"))


def check_model_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Functions that accepted model code drops, or whose signature or docstring it changes."""
    return compatibility.check_model_edits(read_table(spark, data_dir, "repair_runs"), sources_of(spark, data_dir),
                                           accept_candidates(spark, data_dir))


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "repair_runs")
    return rounds.build_prompts(runs, outcomes_of(spark, data_dir), sources_of(spark, data_dir),
                                lint.issue_digest(current_of(spark, data_dir)),
                                testlogs.failure_digest(results_of(spark, data_dir)))


def round_events(spark: SparkSession, data_dir: str) -> DataFrame:
    facts = round_facts_of(spark, data_dir)
    return rounds.round_events(facts, accept_candidates(spark, data_dir), rounds.judge_report(facts)) \
        .drop("details")


def repair_success_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounds.repair_success_by_model(outcomes_of(spark, data_dir), read_table(spark, data_dir, "responses"))


def repair_round(spark: SparkSession, data_dir: str, max_rounds: int = rounds.MAX_ROUNDS) -> DataFrame:
    """One model-driven round over every run still open before its latest recorded round.

    For each such run and round r: the audit of the round before, the prompt,
    the accepted model code of round r, its test result and verdict, the
    route after it, and whether its code is published.  Passing, non-vacuous
    rounds with accepted code are written as a new corpus version.
    """
    from corpusflow.plans.version_jobs import publish
    from corpusflow.session import checkpoint, work_dir

    runs = read_table(spark, data_dir, "repair_runs")
    sources = sources_of(spark, data_dir)
    results = results_of(spark, data_dir)
    facts = rounds.round_facts(runs, current_of(spark, data_dir), results)
    judged = rounds.judge_report(facts, max_rounds)
    responded = read_table(spark, data_dir, "responses").select("run_id", "iteration")
    recorded = results.select("run_id", "iteration").unionByName(responded)
    latest = recorded.filter(F.col("iteration") >= 1).groupBy("run_id").agg(F.max("iteration").alias("round"))
    closed = (judged.join(latest, "run_id")
              .filter((F.col("iteration") < F.col("round"))
                      & (F.col("test_passed") | (F.col("iteration") >= max_rounds)))
              .select("run_id").distinct())
    open_rounds = latest.join(closed, "run_id", "left_anti")
    before = open_rounds.select("run_id", (F.col("round") - 1).alias("iteration"),
                                F.lit("pending").alias("outcome"))
    earlier_digests = (testlogs.failure_digest(results).join(open_rounds, "run_id")
                       .filter(F.col("iteration") < F.col("round")).drop("round"))
    prompts = rounds.build_prompts(runs, before, sources, lint.issue_digest(current_of(spark, data_dir)),
                                   earlier_digests).select("run_id", "iteration", "prompt_chars")
    accepted = rounds.accept_candidates(runs, sources, read_table(spark, data_dir, "responses"))
    answered = (read_table(spark, data_dir, "responses").filter(F.col("error").isNull())
                .groupBy("run_id", "iteration").agg(F.max("requested_at").alias("answered_at")))
    summary = (prompts
               .join(accepted.select("run_id", "iteration", "accepted", "code"), ["run_id", "iteration"], "left")
               .join(judged.select("run_id", "iteration", "test_passed", "vacuous", "is_success"),
                     ["run_id", "iteration"], "left")
               .withColumn("accepted", F.coalesce("accepted", F.lit(False)))
               .withColumn("test_passed", F.coalesce("test_passed", F.lit(False)))
               .withColumn("vacuous", F.coalesce("vacuous", F.lit(False)))
               .withColumn("is_success", F.col("test_passed") | (F.col("iteration") >= max_rounds))
               .withColumn("outcome", F.when(F.col("test_passed"), F.lit("passed"))
                           .when(F.col("iteration") >= max_rounds, F.lit("exhausted")).otherwise(F.lit("pending")))
               .withColumn("_ready", F.col("accepted") & F.col("test_passed") & ~F.col("vacuous"))
               .join(runs.select("run_id", "repo", "path"), "run_id")
               .join(answered, ["run_id", "iteration"], "left"))
    # Several runs of one file may pass; the latest answer is published.
    newest = Window.partitionBy("repo", "path", "_ready").orderBy(F.desc("answered_at"), F.desc("run_id"))
    summary = checkpoint(summary.withColumn("published", F.col("_ready") & (F.row_number().over(newest) == 1)))
    changes = (summary.filter("published")
               .select(F.xxhash64("run_id", "iteration").alias("change_id"), "repo", "path",
                       F.lit("write").alias("kind"), F.col("code").alias("content"),
                       F.col("answered_at").alias("changed_at"), F.lit("repair").alias("batch")))
    publish(sources, changes, new_output_dir(spark, "repaired"), os.path.join(work_dir(spark), "history"))
    return summary.select("run_id", "iteration", "prompt_chars", "accepted", F.length("code").alias("code_length"),
                          "test_passed", "vacuous", "is_success", "outcome", "published")


def repair_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of every run to pass its tests at the first attempt; the learned model is stored for later batches."""
    first = judge_report(spark, data_dir).filter("iteration = 1").select("run_id", F.col("test_passed").alias("passed"))
    lines = sources_of(spark, data_dir).select("repo", "path", "line_count")
    issues = current_of(spark, data_dir).select("repo", "path", "issue_count")
    runs = stored(read_table(spark, data_dir, "repair_runs").select("run_id", "repo", "path").join(first, "run_id", "left")
                  .join(lines, ["repo", "path"], "left").join(issues, ["repo", "path"], "left")
                  .select("run_id", "passed", *triage.FEATURES), "runs")
    return triage.estimate(runs, stored(triage.learn(runs), "triage-model"), triage.fold())
