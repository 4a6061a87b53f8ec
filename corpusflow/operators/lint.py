"""Lint facts: mining raw linter reports, and linting the corpus from its parse facts.

Raw reports are JSON arrays of messages, possibly after a banner and before a
score line.  Everything here is built-in Spark SQL; the per-file issue lists
stay inside the file's row as arrays until a fact table needs them flat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.arrays import exploded
from corpusflow.functions.text import lines_of
from corpusflow.operators.ranking import dense_rank_all
from corpusflow.schemas import LINT_MESSAGE

ISSUE_TYPES = ["fatal", "error", "warning", "refactor", "convention"]
# Severity weight per message type, as the linter's own scale orders them.
SEVERITY = {"fatal": 10, "error": 8, "warning": 5, "refactor": 3, "convention": 1}

MAX_LINE = 100
MAX_ARGS = 5


def type_count(issues, name: str) -> Column:
    """Number of issues whose type equals ``name`` exactly."""
    return F.size(F.filter(issues, lambda m: m["type"] == F.lit(name))).cast("bigint")


def severity_of(type_col: Column) -> Column:
    expr = F.lit(0)
    for name, weight in reversed(list(SEVERITY.items())):
        expr = F.when(type_col == name, F.lit(weight)).otherwise(expr)
    return expr


# --------------------------------------------------------------------------- reports

def message_array(raw: Column) -> Column:
    """The message array that starts the output as the linter wrote it; null without a complete one.

    The array is the first line that begins with '['; banners before it and
    text after it are ignored.
    """
    start = F.call_function("regexp_instr", raw, F.lit(r"(?md)^[ \t]*\["))
    body = F.when(start > 0, F.call_function("substr", raw, start))
    return F.from_json(body, LINT_MESSAGE)


def report_messages(raw: Column) -> Column:
    """The messages of a report with the documented defaults; none without a complete array."""
    return F.transform(
        F.coalesce(message_array(raw), F.array().cast(LINT_MESSAGE)),
        lambda m: F.struct(
            F.coalesce(m["type"], F.lit("unknown")).alias("type"),
            F.coalesce(m["line"], F.lit(0)).alias("line"),
            F.coalesce(m["column"], F.lit(0)).alias("column"),
            F.coalesce(m["message"], F.lit("")).alias("message"),
            F.coalesce(m["symbol"], F.lit("")).alias("symbol"),
            F.coalesce(m["message-id"], F.lit("")).alias("message_id"),
            F.coalesce(m["obj"], F.lit("")).alias("obj"),
        ))


def issue_lifecycle(lint_reports: DataFrame) -> DataFrame:
    """Each issue through the successive reports of its file.

    Lines move, so an issue is its file, symbol, object and message.  Failed
    and incomplete reports say nothing and are left out; an empty one is clean.
    """
    file = ["repo", "path"]
    issue = [*file, "symbol", "obj", "message"]
    usable = (lint_reports.filter(F.col("error").isNull()).select(*file, "linted_at", "raw_output")
              .withColumn("found", message_array(F.col("raw_output"))).filter(F.col("found").isNotNull())
              .dropDuplicates([*file, "linted_at", "raw_output"]))
    known = F.array_distinct(F.transform("found", lambda m: F.struct(*[
        F.coalesce(m[name], F.lit("")).alias(name) for name in issue[2:]])))
    reports = (usable.withColumn("number", F.row_number().over(
        Window.partitionBy(*file).orderBy("linted_at", "raw_output")))
        .withColumn("reports_of_file", F.count(F.lit(1)).over(Window.partitionBy(*file)))
        .select(*file, "linted_at", "number", "reports_of_file", known.alias("known")))
    seen = exploded(reports, [*file, "linted_at", "number", "reports_of_file"], "known", "m").select("*", "m.*").drop("m")
    gap = F.col("number") - F.lag("number").over(Window.partitionBy(*issue).orderBy("number"))
    return (seen.withColumn("gap", gap).groupBy(*issue)
            .agg(F.min("linted_at").alias("first_seen"), F.max("linted_at").alias("last_seen"),
                 F.count(F.lit(1)).alias("reports"), F.count_if(F.col("gap") > 1).alias("reopened"),
                 (F.max("number") == F.max("reports_of_file")).alias("is_open")))


def with_report_facts(reports: DataFrame) -> DataFrame:
    """Per report: success, messages, score and the type counts."""
    score_text = F.regexp_extract(F.coalesce("raw_output", F.lit("")), r"rated at ([\d\.-]+)/10", 1)
    score_value = F.expr("try_cast(score_text as double)")
    out = (reports
           .withColumn("success", F.col("error").isNull())
           .withColumn("issues", report_messages(F.col("raw_output")))
           .withColumn("score_text", score_text)
           .withColumn("score_value", score_value)
           .withColumn("score_found", F.col("score_value").isNotNull())
           .withColumn("score", F.when(F.col("success") & F.col("score_found"), F.col("score_value"))
                       .otherwise(F.lit(0.0)))
           .withColumn("issue_count", F.size("issues").cast("bigint")))
    for name in ISSUE_TYPES:
        out = out.withColumn(name, type_count("issues", name))
    return out.drop("score_text", "score_value")


def current_reports(lint_reports: DataFrame) -> DataFrame:
    """The latest report per file (ties: greater raw_output), with its facts.

    Reports are sorted to find the latest.  They compress so well that adaptive
    execution, which goes by stored bytes, would put very many in one task; a
    stated number of partitions keeps every sort small.
    """
    w = Window.partitionBy("repo", "path").orderBy(F.col("linted_at").desc(),
                                                   F.col("raw_output").desc_nulls_last())
    partitions = int(lint_reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    latest = (lint_reports.repartition(partitions, "repo", "path").withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))
    return with_report_facts(latest)


ANALYSIS_COLUMNS = ["repo", "path", "success", "issue_count", "score", "score_found", *ISSUE_TYPES]


def analyses(current: DataFrame) -> DataFrame:
    return current.select(*ANALYSIS_COLUMNS)


def issues_table(reports: DataFrame) -> DataFrame:
    """One row per message, ord in array order, with severity."""
    return (exploded(reports, ["repo", "path"], "issues", "m", "ord")
            .select("repo", "path", F.col("ord").cast("int"), "m.type", "m.line", "m.column",
                    "m.message", "m.symbol", "m.message_id", severity_of(F.col("m.type")).alias("severity")))


def group_issues(current: DataFrame) -> DataFrame:
    """Ordered issue lists per file and type, and per file and symbol; no shuffle."""
    def grouped(grouping: str, key):
        groups = F.array_distinct(F.transform("issues", key))
        return (exploded(current, ["repo", "path", "issues"], groups, "group")
                .select("repo", "path", F.lit(grouping).alias("grouping"), "group",
                        F.filter("issues", lambda m: key(m) == F.col("group")).alias("_g"))
                .select("repo", "path", "grouping", "group",
                        F.size("_g").cast("bigint").alias("n"),
                        F.transform("_g", lambda m: m["line"]).alias("lines"),
                        F.transform("_g", lambda m: m["message"]).alias("messages")))
    def by_symbol(m):
        return F.when(m["symbol"] == "", F.lit("unknown")).otherwise(m["symbol"])

    return grouped("type", lambda m: m["type"]).unionByName(grouped("symbol", by_symbol))


def issue_digest(current: DataFrame, k: int = 5) -> DataFrame:
    """The first k issues in report order as 'L<line>: <message>' joined by '; '."""
    parts = F.transform(F.slice("issues", 1, k),
                        lambda m: F.concat(F.lit("L"), m["line"].cast("string"), F.lit(": "), m["message"]))
    return current.select("repo", "path",
                          F.when(F.size("issues") == 0, F.lit("none"))
                          .otherwise(F.array_join(parts, "; ")).alias("digest"))


def top_symbols_per_repo(current: DataFrame, k: int = 3) -> DataFrame:
    symbols = (exploded(current, ["repo"], "issues", "m")
               .select("repo", F.when(F.col("m.symbol") == "", F.lit("unknown"))
                       .otherwise(F.col("m.symbol")).alias("symbol"))
               .groupBy("repo", "symbol").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("repo").orderBy(F.col("n").desc(), F.col("symbol").asc())
    return (symbols.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k).select("repo", "symbol", "n", "rank"))


def weekly_issue_trend(lint_reports: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Issues per ISO week (Monday, UTC) and type over every lint run."""
    facts = with_report_facts(lint_reports)
    week = F.to_date(F.date_trunc("week", F.to_utc_timestamp("linted_at", time_zone)))
    return (exploded(facts, ["repo", "path", "linted_at", week.alias("week")], "issues", "m")
            .groupBy("week", F.col("m.type").alias("type"))
            .agg(F.count(F.lit(1)).alias("issues"),
                 F.count_distinct("repo", "path", "linted_at").alias("reports")))


def repo_lint_scores(current: DataFrame) -> DataFrame:
    per_repo = current.groupBy("repo").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("score_found").alias("scored"),
        F.avg(F.when(F.col("score_found"), F.col("score"))).alias("mean_score"),
        F.count_if(~F.col("success")).alias("failed"))
    return dense_rank_all(per_repo, "mean_score", "rank")


def stale_lint_worklist(sources: DataFrame, current: DataFrame) -> DataFrame:
    """Source files never linted, whose lint failed, or modified after their report."""
    src = sources.filter(F.col("kind") == "source").select("repo", "path", "modified_time")
    rep = current.select("repo", "path", "success", "linted_at")
    joined = src.join(rep, ["repo", "path"], "left")
    reason = (F.when(F.col("linted_at").isNull(), F.lit("never"))
              .when(~F.col("success"), F.lit("failed"))
              .when(F.col("modified_time") > F.col("linted_at"), F.lit("stale")))
    return joined.select("repo", "path", reason.alias("reason")).filter(F.col("reason").isNotNull())


def issue_density_top_files(sources: DataFrame, current: DataFrame, k: int = 10) -> DataFrame:
    joined = (current.select("repo", "path", "issue_count")
              .join(sources.select("repo", "path", "line_count"), ["repo", "path"]))
    dens = joined.withColumn("density", F.col("issue_count") * 100.0 / F.col("line_count"))
    w = Window.partitionBy("repo").orderBy(F.col("density").desc(), F.col("path").asc())
    return (dens.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("repo", "rank", "path", "issue_count", "line_count", "density"))


def compare_analyses(lint_reports: DataFrame) -> DataFrame:
    """First against latest report per file with two or more reports.

    The first and latest report are picked by a min/max over (linted_at,
    raw_output) structs, which combine map-side, so a file with a very long
    report history is not sorted in one task; only those two reports are
    then parsed.
    """
    order = F.struct("linted_at", "raw_output", "error")
    picked = (lint_reports.groupBy("repo", "path")
              .agg(F.min(order).alias("_before"), F.max(order).alias("_after"), F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") >= 2))

    def facts_of(df: DataFrame, side: str, suffix: str) -> DataFrame:
        report = df.withColumn("raw_output", F.col(f"{side}.raw_output")).withColumn("error", F.col(f"{side}.error"))
        return (with_report_facts(report)
                .withColumnRenamed("score", f"score_{suffix}").withColumnRenamed("issue_count", f"issues_{suffix}")
                .select(*df.columns, f"score_{suffix}", f"issues_{suffix}"))

    both = facts_of(facts_of(picked, "_before", "before"), "_after", "after")
    return both.select("repo", "path", "score_before", "score_after",
                       (F.col("score_after") - F.col("score_before")).alias("delta"),
                       (F.col("score_after") > F.col("score_before")).alias("improved"),
                       "issues_before", "issues_after",
                       (F.col("issues_before") - F.col("issues_after")).alias("issues_fixed"))


# --------------------------------------------------------------------------- corpus lint

def _issue(line, type_, symbol, message_id, message) -> Column:
    return F.struct(line.cast("int").alias("line"), F.lit(type_).alias("type"), F.lit(symbol).alias("symbol"),
                    F.lit(message_id).alias("message_id"), message.alias("message"))


def corpus_issue_array(parsed: DataFrame) -> Column:
    """The rule-based lint issues of each parsed file, sorted by line, symbol, message.

    A file that does not parse gets a single syntax-error.  Other files get a
    missing docstring per function or class, long lines, function names with
    an upper-case letter, unused imported names and long positional lists.
    """
    fn_doc = F.transform(F.filter("functions", lambda f: ~f["has_docstring"]),
                         lambda f: _issue(f["line_number"], "convention", "missing-function-docstring", "C0116",
                                          F.lit("Missing function or method docstring")))
    cls_doc = F.transform(F.filter("classes", lambda c: ~c["has_docstring"]),
                          lambda c: _issue(c["line_number"], "convention", "missing-class-docstring", "C0115",
                                           F.lit("Missing class docstring")))
    numbered = F.transform(lines_of(F.col("content")), lambda x, i: F.struct((i + 1).alias("n"),
                                                                                F.length(x).alias("len")))
    long_lines = F.transform(F.filter(numbered, lambda x: x["len"] > MAX_LINE),
                             lambda x: _issue(x["n"], "convention", "line-too-long", "C0301",
                                              F.format_string(f"Line too long (%d/{MAX_LINE})", x["len"])))
    bad_names = F.transform(F.filter("functions", lambda f: f["name"].rlike(r"\p{IsUppercase}")),
                            lambda f: _issue(f["line_number"], "convention", "invalid-name", "C0103",
                                             F.format_string(
                                                 "Function name \"%s\" doesn't conform to snake_case naming style",
                                                 f["name"])))
    unused = F.transform(
        F.filter("bindings", lambda b: ~F.array_contains("used_names", b["name"])
                 & ~F.array_contains("exported", b["name"])),
        lambda b: _issue(b["line"], "warning", "unused-import", "W0611",
                         F.concat(F.lit("Unused import "), b["name"])))
    many_args = F.transform(F.filter("functions", lambda f: F.size(f["parameters"]) > MAX_ARGS),
                            lambda f: _issue(f["line_number"], "refactor", "too-many-arguments", "R0913",
                                             F.format_string(f"Too many arguments (%d/{MAX_ARGS})",
                                                             F.size(f["parameters"]))))
    broken = F.array(_issue(F.col("syntax_error.line"), "error", "syntax-error", "E0001",
                            F.concat(F.lit("Syntax error: "), F.col("syntax_error.message"))))
    found = F.concat(fn_doc, cls_doc, long_lines, bad_names, unused, many_args)
    return F.array_sort(F.when(F.col("parses"), found).otherwise(broken))


def lint_corpus(parsed: DataFrame) -> DataFrame:
    """Issue rows (the schema of mined reports) found by querying the parse facts."""
    return (exploded(parsed, ["repo", "path"], corpus_issue_array(parsed), "m", "ord")
            .select("repo", "path", F.col("ord").cast("int"), "m.type", "m.line",
                    F.lit(0).alias("column"), "m.message", "m.symbol", "m.message_id",
                    severity_of(F.col("m.type")).alias("severity")))


def corpus_issue_counts(parsed: DataFrame) -> DataFrame:
    """Per-file issue counts by type from the corpus lint (no flattening)."""
    issues = corpus_issue_array(parsed)
    out = parsed.select("repo", "path", "line_count", issues.alias("_issues"))
    for name in ISSUE_TYPES:
        out = out.withColumn(name, type_count("_issues", name))
    return out.drop("_issues")


def repo_issue_summary(parsed: DataFrame) -> DataFrame:
    """Which repositories have the most issues, and of what type.

    Files of kind 'source' and 'test'; per-file counts are computed in the
    row, then one partial-then-final aggregate per repo.
    """
    counts = corpus_issue_counts(parsed.filter(F.col("kind").isin("source", "test")))
    summary = counts.groupBy("repo").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("line_count").cast("bigint").alias("total_lines"),
        *[F.sum(name).cast("bigint").alias(name) for name in ISSUE_TYPES])
    return summary.withColumn("issues", sum((F.col(n) for n in ISSUE_TYPES[1:]), F.col(ISSUE_TYPES[0])))


_CURRENT_REPORTS_SQL = """
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY repo, path
                                                   ORDER BY linted_at DESC, raw_output DESC NULLS LAST) AS rn
                       FROM lint_reports) WHERE rn = 1)"""

# Reference SQL (DuckDB): source files needing a new lint run and why.
STALE_LINT_WORKLIST_SQL = "WITH" + _CURRENT_REPORTS_SQL + """,
src AS (SELECT repo, path, modified_time FROM source_files
        WHERE bytes IS NOT NULL AND extension = '.py'
          AND NOT (starts_with(filename, 'test_') OR filename = 'tests.py')),
w AS (SELECT src.repo, src.path,
             CASE WHEN cur.repo IS NULL THEN 'never' WHEN cur.error IS NOT NULL THEN 'failed'
                  WHEN src.modified_time > cur.linted_at THEN 'stale' END AS reason
      FROM src LEFT JOIN cur ON cur.repo = src.repo AND cur.path = src.path)
SELECT repo, path, reason FROM w WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB): repositories ranked by the mean score of their files' current reports.
REPO_LINT_SCORES_SQL = "WITH" + _CURRENT_REPORTS_SQL + r""",
f AS (SELECT repo, error IS NULL AS success,
             TRY_CAST(regexp_extract(coalesce(raw_output, ''), 'rated at ([\d\.-]+)/10', 1) AS DOUBLE) AS v
      FROM cur),
g AS (SELECT repo, count(*) AS files, count(v) AS scored,
             avg(CASE WHEN v IS NOT NULL THEN CASE WHEN success THEN v ELSE 0.0 END END) AS mean_score,
             count(*) FILTER (WHERE NOT success) AS failed
      FROM f GROUP BY repo)
SELECT repo, files, scored, mean_score, failed, dense_rank() OVER (ORDER BY mean_score DESC NULLS LAST) AS rank
FROM g
"""
