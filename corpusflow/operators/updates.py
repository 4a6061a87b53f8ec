"""Run state from the stream of partial updates, in batch form.

Each update sets some fields; null means "not set".  The state after an
update holds, per field, the value of the highest ``seq`` at or before it
that set the field.  Ordering is by ``seq`` only, never by arrival or ``ts``.
Replays repeat an earlier row exactly, so dropping duplicate (run_id, seq)
keys is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.operators.ranking import running_last_within

FIELDS = ["iteration", "code_content", "audit", "verdict", "is_success"]
MAX_ROUNDS = 5


def distinct_updates(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["run_id", "seq"])


def run_state(updates: DataFrame) -> DataFrame:
    """State after every update.  Fields are cut to what the output shows before
    any shuffle (code to its length; a struct keeps the nullness of the field),
    and the running merge is skew-safe, so one very long run is not one task."""
    reduced = distinct_updates(updates).select(
        "run_id", "seq", "step", "iteration", F.length("code_content").alias("code_length"),
        F.when(F.col("audit").isNotNull(), F.struct(F.col("audit.issue_count").alias("issue_count")))
        .alias("audit"),
        F.when(F.col("verdict").isNotNull(), F.struct(F.col("verdict.issue_count").alias("issue_count"),
                                                      F.col("verdict.test_passed").alias("test_passed")))
        .alias("verdict"),
        "is_success")
    state = running_last_within(reduced, ["run_id"], "seq",
                                ["iteration", "code_length", "audit", "verdict", "is_success"])
    return state.select("run_id", "seq", "step", "iteration", F.col("code_length").cast("int"),
                        F.col("audit.issue_count").alias("audit_issue_count"),
                        F.col("verdict.issue_count").alias("verdict_issue_count"),
                        F.col("verdict.test_passed").alias("test_passed"), "is_success")


def fix_regressions(updates: DataFrame) -> DataFrame:
    u = distinct_updates(updates)
    per_run = u.groupBy("run_id").agg(
        F.min_by("audit.issue_count", F.when(F.col("audit").isNotNull(), F.col("seq"))).alias("first_issues"),
        F.max_by("verdict.issue_count", F.when(F.col("verdict").isNotNull(), F.col("seq"))).alias("last_issues"))
    return (per_run.filter(F.col("first_issues").isNotNull() & F.col("last_issues").isNotNull()
                           & (F.col("last_issues") > F.col("first_issues")))
            .withColumn("increase", F.col("last_issues") - F.col("first_issues")))


def reconcile_verdicts(updates: DataFrame, results: DataFrame) -> DataFrame:
    """The recorded verdict of every round beside what its test log shows."""
    judged = distinct_updates(updates).select("run_id", "seq", "iteration", F.col("verdict.test_passed").alias("passed"))
    recorded = (running_last_within(judged, ["run_id"], "seq", ["iteration"])
                .filter(F.col("passed").isNotNull() & F.col("iteration").isNotNull())
                .groupBy("run_id", "iteration").agg(F.max_by("passed", "seq").alias("recorded")))
    logged = results.select("run_id", "iteration", F.col("all_tests_passed").alias("shown"), "vacuous")
    finding = (F.when(F.col("shown").isNull(), "no_log").when(F.col("recorded").isNull(), "no_verdict")
               .when(F.col("recorded") & ~F.col("shown"), "false_pass")
               .when(~F.col("recorded") & F.col("shown"), "false_fail")
               .when(F.col("recorded") & F.col("vacuous"), "empty_pass").otherwise("agreed"))
    return (recorded.join(logged, ["run_id", "iteration"], "full")
            .select("run_id", "iteration", "recorded", "shown", finding.alias("finding")))


def final_run_state(updates: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Latest state and outcome per run: the batch form of the live feed."""
    u = distinct_updates(updates).withColumn("_context", F.when(F.col("step") == "audit", F.col("iteration")))
    u = running_last_within(u, ["run_id"], "seq", ["_context"])
    judge = F.col("step") == "judge"

    def latest(c):
        return F.max_by(c, F.when(F.col(c.split(".")[0]).isNotNull(), F.col("seq")))
    per_run = u.groupBy("run_id").agg(
        F.max("seq").alias("last_seq"),
        latest("iteration").alias("iteration"),
        F.length(latest("code_content")).alias("code_length"),
        latest("audit.issue_count").alias("audit_issue_count"),
        latest("verdict.issue_count").alias("verdict_issue_count"),
        latest("verdict.test_passed").alias("test_passed"),
        latest("is_success").alias("is_success"),
        F.bool_or(judge & F.coalesce(F.col("verdict.test_passed"), F.lit(False))).alias("_passed"),
        F.bool_or(judge & (F.coalesce(F.col("_context"), F.lit(0)) >= max_rounds)).alias("_exhausted"),
        F.max(F.when(F.col("step") == "audit", F.col("iteration"))).alias("rounds"))
    outcome = (F.when(F.col("_passed"), F.lit("passed")).when(F.col("_exhausted"), F.lit("exhausted"))
               .otherwise(F.lit("pending")))
    return per_run.withColumn("outcome", outcome).drop("_passed", "_exhausted")


# Reference SQL (DuckDB): runs whose latest judged issue count exceeds their first audited count.
FIX_REGRESSIONS_SQL = """
WITH u AS (SELECT DISTINCT ON (run_id, seq) * FROM run_updates ORDER BY run_id, seq),
per AS (SELECT run_id,
               arg_min(audit.issue_count, seq) FILTER (WHERE audit IS NOT NULL) AS first_issues,
               arg_max(verdict.issue_count, seq) FILTER (WHERE verdict IS NOT NULL) AS last_issues
        FROM u GROUP BY run_id)
SELECT run_id, first_issues, last_issues, last_issues - first_issues AS increase
FROM per WHERE first_issues IS NOT NULL AND last_issues IS NOT NULL AND last_issues > first_issues
"""

# Reference SQL (DuckDB): the state of every run after each update, last write per field winning.
RUN_STATE_SQL = """
WITH u AS (SELECT DISTINCT ON (run_id, seq) * FROM run_updates ORDER BY run_id, seq),
s AS (SELECT run_id, seq, step,
             last_value(iteration IGNORE NULLS) OVER w AS iteration,
             last_value(code_content IGNORE NULLS) OVER w AS code_content,
             last_value(audit IGNORE NULLS) OVER w AS audit,
             last_value(verdict IGNORE NULLS) OVER w AS verdict,
             last_value(is_success IGNORE NULLS) OVER w AS is_success
      FROM u
      WINDOW w AS (PARTITION BY run_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT run_id, seq, step, iteration, length(code_content) AS code_length, audit.issue_count AS audit_issue_count,
       verdict.issue_count AS verdict_issue_count, verdict.test_passed AS test_passed, is_success
FROM s
"""
