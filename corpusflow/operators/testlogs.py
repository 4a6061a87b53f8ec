"""Test-runner output mining: per-round stats, failure lines and what they add up to.

Counts are the last case-insensitive '<n> <status>' match anywhere in the
output, as the runner's summary reader does; failure lines are the short
summary's 'FAILED file::test - message' lines.  All regex work is JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.arrays import exploded
from corpusflow.functions.text import py_strip, row_digest

# Output words and the stat they set; a bare 'error' prefix also matches 'errors'.
STAT_WORDS = [("passed", "passed"), ("failed", "failed"), ("skipped", "skipped"), ("error", "errors")]
# Words of the '=== ... in 0.1s ===' summary line, taken only when spelled exactly so.
SUMMARY_WORDS = ["passed", "failed", "skipped", "errors"]
SUMMARY_LINE = r"=+\s*([\d\s\w,]+)\s+in\s+[\d\.]+s"
FAILED_LINE = r"(?dU)FAILED\s+([\w\/\.]+)::([\w_]+)\s*-\s*(.+)"
SUMMARY_FAILURE = r"(?dm)^FAILED (.*?)::(.*)$"
FAILURE_SECTION = r"(?dms)^=+ FAILURES =+$(.*?)(?=^=|\z)"
FAILURE_TITLE = r"(?dm)^_{3,}\s(.+)\s_{3,}$"
ERROR_LINE = r"(?dm)^E\s(.*)$"
ERROR_TYPE = r"(?U)(\w+Error|\w+Exception)"


def latest_logs(test_logs: DataFrame) -> DataFrame:
    """One log per round: latest executed_at, ties greater raw_output.

    Exact repeats cannot change which row wins, so they need no separate
    dedup (a shuffle of every raw output); the pick itself is reduced
    map-side as a window group limit.
    """
    w = Window.partitionBy("run_id", "iteration").orderBy(F.col("executed_at").desc(),
                                                          F.col("raw_output").desc_nulls_last())
    return (test_logs.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).drop("_rn"))


def _last_number(raw: Column, pattern: str) -> Column:
    found = F.regexp_extract_all(raw, F.lit(pattern), 1)
    return F.coalesce(F.try_element_at(found, F.lit(-1)).try_cast("bigint"), F.lit(0).cast("bigint"))


def with_test_stats(logs: DataFrame) -> DataFrame:
    raw = F.coalesce(F.col("raw_output"), F.lit(""))
    out = logs
    for word, stat in STAT_WORDS:
        out = out.withColumn(f"_m_{stat}", _last_number(raw, rf"(?i)(\d+)\s+{word}"))
    summary = F.regexp_extract(raw, SUMMARY_LINE, 1)
    pairs = F.arrays_zip(F.regexp_extract_all(summary, F.lit(r"(\d+)\s+(\w+)"), 1).alias("n"),
                         F.regexp_extract_all(summary, F.lit(r"(\d+)\s+(\w+)"), 2).alias("w"))
    out = out.withColumn("_pairs", pairs)
    first_total = sum((F.col(f"_m_{s}") for _, s in STAT_WORDS[1:]), F.col("_m_passed"))
    out = out.withColumn("_first_total", first_total)
    for stat in SUMMARY_WORDS:
        alt = F.try_element_at(F.filter("_pairs", lambda p: p["w"] == F.lit(stat)), F.lit(-1))["n"]
        out = out.withColumn(stat, F.when(F.col("_first_total") == 0,
                                          F.coalesce(alt.try_cast("bigint"), F.lit(0).cast("bigint")))
                             .otherwise(F.col(f"_m_{stat}")))
    out = (out.withColumn("total", F.col("passed") + F.col("failed") + F.col("skipped") + F.col("errors"))
           .withColumn("success", F.col("error").isNull())
           .withColumn("vacuous", F.col("total") == 0)
           .withColumn("all_tests_passed", F.col("success") & ((F.col("failed") + F.col("errors")) == 0))
           .withColumn("success_rate", F.when(F.col("total") > 0, F.col("passed") * 100.0 / F.col("total"))
                       .otherwise(F.lit(0.0))))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


TEST_RESULT_COLUMNS = ["run_id", "iteration", "success", "all_tests_passed", "vacuous", "total", "passed",
                       "failed", "skipped", "errors", "success_rate"]


def test_results(test_logs: DataFrame) -> DataFrame:
    """One row per (run_id, iteration) with its stats and the raw text kept alongside."""
    return with_test_stats(latest_logs(test_logs)).withColumn("failures", failure_array(F.col("raw_output")))


def failure_array(raw: Column) -> Column:
    """Failure lines in text order as structs (test_file, test_name, error_type, error_message)."""
    text = F.coalesce(raw, F.lit(""))
    files = F.regexp_extract_all(text, F.lit(FAILED_LINE), 1)
    names = F.regexp_extract_all(text, F.lit(FAILED_LINE), 2)
    rests = F.regexp_extract_all(text, F.lit(FAILED_LINE), 3)
    zipped = F.arrays_zip(files.alias("f"), names.alias("t"), rests.alias("r"))
    return F.transform(zipped, lambda z: F.struct(
        z["f"].alias("test_file"), z["t"].alias("test_name"),
        F.regexp_extract(z["r"], ERROR_TYPE, 1).alias("error_type"),
        py_strip(z["r"]).alias("error_message")))


def failed_tests(results: DataFrame) -> DataFrame:
    return (exploded(results, ["run_id", "iteration"], "failures", "f", "ord")
            .select("run_id", "iteration", F.col("ord").cast("int"), "f.test_file", "f.test_name",
                    "f.error_type", "f.error_message"))


def all_test_failures(logs: DataFrame) -> DataFrame:
    """Every failing test of the chosen logs, whatever its id looks like.

    Reads the short summary's 'FAILED file::id - message' lines, where ids may
    name classes and carry parameters with ' - ' in them; a log without such
    lines is read from its failure section, one block per test.  A test that is
    listed twice in a round counts once, as first listed.
    """
    raw = F.coalesce(F.col("raw_output"), F.lit(""))
    heads = F.regexp_extract_all(raw, F.lit(SUMMARY_FAILURE), 1)
    rests = F.regexp_extract_all(raw, F.lit(SUMMARY_FAILURE), 2)

    def from_summary(pair: Column) -> Column:
        parts = F.split(pair["rest"], " - ", -1)
        prefixes = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), " - "))
        whole = F.filter(prefixes, lambda p: ~p.contains("[") | p.endswith("]"))
        test_id = F.coalesce(F.get(whole, F.lit(0)), pair["rest"])
        return F.struct(pair["file"].alias("test_file"), test_id.alias("test_id"),
                        F.substring(pair["rest"], F.length(test_id) + 4, F.length(pair["rest"])).alias("message"))

    section = F.regexp_extract(raw, FAILURE_SECTION, 1)
    titles = F.regexp_extract_all(section, F.lit(FAILURE_TITLE), 1)
    blocks = F.slice(F.split(section, FAILURE_TITLE, -1), F.lit(2), F.size(titles))
    from_blocks = F.transform(F.arrays_zip(titles.alias("id"), blocks.alias("text")), lambda b: F.struct(
        F.col("test_file"), b["id"].alias("test_id"), F.regexp_extract(b["text"], ERROR_LINE, 1).alias("message")))
    listed = F.transform(F.arrays_zip(heads.alias("file"), rests.alias("rest")), from_summary)
    found = (exploded(logs, ["run_id", "iteration"], F.when(F.size(heads) > 0, listed).otherwise(from_blocks), "f", "ord")
             .groupBy("run_id", "iteration", "f.test_file", "f.test_id").agg(F.min_by("f.message", "ord").alias("m")))
    name = F.regexp_replace("test_id", r"(?s)\[.*\]$", "")
    return found.select("run_id", "iteration", "test_file", "test_id",
                        F.regexp_replace(name, r"(?s)^.*(?:::|\.)", "").alias("test_name"),
                        F.regexp_extract("m", ERROR_TYPE, 1).alias("error_type"), py_strip(F.col("m")).alias("error_message"))


def failure_digest(results: DataFrame, limit: int = 500) -> DataFrame:
    """Failure lines joined by LF (cut to ``limit``) and the failed names, per round; no shuffle."""
    lines = F.transform("failures", lambda f: F.concat(F.lit("FAILED: "), f["test_name"], F.lit(" - "),
                                                       f["error_message"]))
    names = F.transform("failures", lambda f: f["test_name"])
    empty = F.size("failures") == 0
    return results.select(
        "run_id", "iteration",
        F.when(empty, F.lit("none")).otherwise(F.substring(F.array_join(lines, "\n"), 1, limit)).alias("details"),
        F.when(empty, F.lit("none")).otherwise(F.array_join(names, ", ")).alias("names"))


def flaky_tests(results: DataFrame) -> DataFrame:
    """Tests failing in a round of a run whose later round passed."""
    last_pass = (results.filter("all_tests_passed").groupBy("run_id")
                 .agg(F.max("iteration").alias("_pass_at")))
    fails = failed_tests(results).select("run_id", "iteration", "test_file", "test_name")
    return (fails.join(last_pass, "run_id").filter(F.col("iteration") < F.col("_pass_at"))
            .groupBy("test_file", "test_name").agg(F.count_distinct("run_id").alias("runs")))


def failure_error_types(results: DataFrame, runs: DataFrame) -> DataFrame:
    fails = failed_tests(results).join(runs.select("run_id", "repo"), "run_id")
    etype = F.when(F.col("error_type") == "", F.lit("none")).otherwise(F.col("error_type"))
    return (fails.withColumn("error_type", etype).groupBy("repo", "error_type")
            .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct("run_id").alias("runs"),
                 F.count_distinct("test_file", "test_name").alias("tests")))


def slow_test_runs(test_logs: DataFrame, runs: DataFrame, quantile: float = 0.99) -> DataFrame:
    """Logs slower than their repository's ``quantile`` of test times (sketch per repo)."""
    logs = (test_logs.filter(F.col("execution_time").isNotNull())
            .select("run_id", "iteration", "execution_time", row_digest(test_logs).alias("_row"))
            .dropDuplicates(["_row"])
            .join(runs.select("run_id", "repo"), "run_id")
            .select("run_id", "iteration", "repo", "execution_time"))
    limits = logs.groupBy("repo").agg(F.percentile_approx("execution_time", quantile, 10000).alias("_limit"))
    return (logs.join(limits, "repo").filter(F.col("execution_time") > F.col("_limit"))
            .select("run_id", "iteration", "repo", "execution_time"))


_LATEST_LOGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM test_logs),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, iteration
                                                 ORDER BY executed_at DESC, raw_output DESC NULLS LAST) AS rn
                     FROM d) WHERE rn = 1)"""

# Reference SQL (DuckDB): per-round test stats mined from the raw runner output.
TEST_RESULTS_SQL = _LATEST_LOGS_SQL + r""",
m AS (SELECT run_id, iteration, error IS NULL AS success, coalesce(raw_output, '') AS raw FROM l),
c AS (SELECT *,
        coalesce(TRY_CAST(regexp_extract_all(raw, '(?i)(\d+)\s+passed', 1)[-1] AS BIGINT), 0) AS m_passed,
        coalesce(TRY_CAST(regexp_extract_all(raw, '(?i)(\d+)\s+failed', 1)[-1] AS BIGINT), 0) AS m_failed,
        coalesce(TRY_CAST(regexp_extract_all(raw, '(?i)(\d+)\s+skipped', 1)[-1] AS BIGINT), 0) AS m_skipped,
        coalesce(TRY_CAST(regexp_extract_all(raw, '(?i)(\d+)\s+error', 1)[-1] AS BIGINT), 0) AS m_errors,
        regexp_extract(raw, '=+\s*([\d\s\w,]+)\s+in\s+[\d\.]+s', 1) AS summary
      FROM m),
z AS (SELECT *, list_zip(regexp_extract_all(summary, '(\d+)\s+(\w+)', 1),
                         regexp_extract_all(summary, '(\d+)\s+(\w+)', 2)) AS pairs,
             m_passed + m_failed + m_skipped + m_errors = 0 AS fallback
      FROM c),
f AS (SELECT run_id, iteration, success,
        CASE WHEN fallback THEN coalesce(TRY_CAST(list_filter(pairs, lambda x: x[2] = 'passed')[-1][1] AS BIGINT), 0)
             ELSE m_passed END AS passed,
        CASE WHEN fallback THEN coalesce(TRY_CAST(list_filter(pairs, lambda x: x[2] = 'failed')[-1][1] AS BIGINT), 0)
             ELSE m_failed END AS failed,
        CASE WHEN fallback THEN coalesce(TRY_CAST(list_filter(pairs, lambda x: x[2] = 'skipped')[-1][1] AS BIGINT), 0)
             ELSE m_skipped END AS skipped,
        CASE WHEN fallback THEN coalesce(TRY_CAST(list_filter(pairs, lambda x: x[2] = 'errors')[-1][1] AS BIGINT), 0)
             ELSE m_errors END AS errors
      FROM z)
SELECT run_id, iteration, success, success AND failed + errors = 0 AS all_tests_passed,
       passed + failed + skipped + errors = 0 AS vacuous, passed + failed + skipped + errors AS total,
       passed, failed, skipped, errors,
       CASE WHEN passed + failed + skipped + errors > 0 THEN passed * 100.0 / (passed + failed + skipped + errors)
            ELSE 0.0 END AS success_rate
FROM f
"""

# Reference SQL (DuckDB): one row per short-summary failure line of each round's log.
FAILED_TESTS_SQL = _LATEST_LOGS_SQL + r""",
m AS (SELECT run_id, iteration,
             regexp_extract_all(coalesce(raw_output, ''), 'FAILED\s+([\w\/\.]+)::([\w_]+)\s*-\s*(.+)', 1) AS f,
             regexp_extract_all(coalesce(raw_output, ''), 'FAILED\s+([\w\/\.]+)::([\w_]+)\s*-\s*(.+)', 2) AS t,
             regexp_extract_all(coalesce(raw_output, ''), 'FAILED\s+([\w\/\.]+)::([\w_]+)\s*-\s*(.+)', 3) AS r
      FROM l),
u AS (SELECT run_id, iteration, unnest(range(len(f))) AS i, f, t, r FROM m)
SELECT run_id, iteration, CAST(i AS INTEGER) AS ord, f[i + 1] AS test_file, t[i + 1] AS test_name,
       regexp_extract(r[i + 1], '(\w+Error|\w+Exception)', 1) AS error_type,
       regexp_replace(r[i + 1], '^\s+|\s+$', '', 'g') AS error_message
FROM u
"""
