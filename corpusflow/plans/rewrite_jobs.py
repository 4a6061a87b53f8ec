"""Jobs that rewrite the corpus: single rules, applying them, and bulk fixing."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import facts, lint, renaming, rewrite
from corpusflow.plans.corpus_jobs import sources_of
from corpusflow.plans.lint_jobs import current_of
from corpusflow.session import checkpoint, stored

K = ["repo", "path"]


def files_with_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """ingest_corpus rows joined to the issues of their current lint report."""
    current = current_of(spark, data_dir).select(*K, "issues")
    return sources_of(spark, data_dir).select(*K, "content").join(current, K)


def _rule(spark, data_dir, rule, columns):
    return rewrite.rule_edits(files_with_issues(spark, data_dir), rule).select(*columns)


def fix_docstrings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, rewrite.DOCSTRING_RULE,
                 K + ["issue_ord", "line_number", "fix_type", "original_code", "fixed_code"])


def fix_unused_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, rewrite.IMPORT_RULE, K + ["line_number", "fix_type", "original_code", "fixed_code"])


def fix_long_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, rewrite.LONG_LINE_RULE,
                 K + ["line_number", "fix_type", "original_code", "fixed_code"])


def fix_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, rewrite.NAME_RULE,
                 K + ["issue_ord", "line_number", "fix_type", "original_code", "fixed_code"])


def flag_many_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rule(spark, data_dir, rewrite.ARGUMENTS_RULE, K + ["issue_ord", "line_number", "fix_type", "original_code"])


def applied_fixes(spark: SparkSession, data_dir: str, rules=rewrite.DEFAULT_RULES) -> DataFrame:
    """Parseable '.py' files with a current report, rebuilt from their rule edits."""
    current = current_of(spark, data_dir).select(*K, "issues")
    files = facts.python_files(sources_of(spark, data_dir)).select(*K, "content")
    return rewrite.apply_to_reported(files.join(current, K), rules)


def apply_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return applied_fixes(spark, data_dir).select(
        *K, "fixed_code", "changed", "reverted", "edit_count", F.size("fixed_ords").alias("fixes"))


def fix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_of(spark, data_dir).select(*K, "issue_count")
    fixed = applied_fixes(spark, data_dir).select(*K, F.size("fixed_ords").cast("bigint").alias("fixed"))
    out = current.join(fixed, K, "left").withColumn("fixed", F.coalesce("fixed", F.lit(0).cast("bigint")))
    return out.select(*K, F.col("issue_count").alias("processed"), "fixed",
                      F.when(F.col("issue_count") > 0, F.col("fixed") / F.col("issue_count"))
                      .otherwise(F.lit(0.0)).alias("rate"))


def bulk_fix(parsed: DataFrame, max_rounds: int = 5, rules=rewrite.DEFAULT_RULES) -> DataFrame:
    """Lint with the corpus rules and fix, repeatedly, the files that still change; one row per file of ``parsed``.

    ``fixed_code`` is null for a file that no round changed.  Each round works
    on the files the round before changed and writes only their texts; of the
    others it notes the number of remaining issues.  Unparseable files are
    refused and keep their one syntax error.
    """
    facts_of_text = ["functions", "classes", "imports", "bindings", "used_names", "exported", "syntax_error"]
    current = parsed.select(*K, "content", *facts_of_text, "parses", F.lit(0).alias("rounds"))
    settled = []
    for r in range(1, max_rounds + 1):
        files = current.withColumn("issues", lint.corpus_issue_array(current))
        applied = rewrite.apply_edits(files, rules)
        changed = F.col("changed") & F.col("parses")
        touched = changed | (F.col("rounds") > 0)
        applied = checkpoint(applied.select(
            *K, changed.alias("changed"), F.when(changed, r).otherwise(F.col("rounds")).alias("rounds"),
            F.size("issues").cast("bigint").alias("remaining_issues"), F.when(touched, F.col("fixed_code")).alias("content"),
            *[F.when(changed, F.col(c)).alias(c) for c in facts_of_text]))
        result = [*K, F.col("content").alias("fixed_code"), "rounds", "remaining_issues"]
        settled.append(applied.filter(~F.col("changed")).select(*result))
        current = applied.filter("changed").withColumn("parses", F.lit(True)).drop("changed", "remaining_issues")
        if current.isEmpty():
            break
    else:
        left = F.size(lint.corpus_issue_array(current)).cast("bigint")
        settled.append(current.withColumn("remaining_issues", left).select(*result))
    return functools.reduce(DataFrame.unionByName, settled)


def bulk_fix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = sources_of(spark, data_dir)
    fixed = bulk_fix(facts.parsed_python(sources))
    # Unchanged texts come from the corpus itself; they were never written.
    return (facts.python_files(sources).select(*K, "content").join(fixed, K)
            .select(*K, F.coalesce("fixed_code", "content").alias("fixed_code"), "rounds",
                    F.coalesce(F.col("fixed_code") != F.col("content"), F.lit(False)).alias("changed"), "remaining_issues"))


def rename_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plan of all renames and skipped names; return the rewritten files."""
    sources = facts.python_files(sources_of(spark, data_dir))
    found = stored(renaming.names_of_files(sources), "names")
    plan = stored(renaming.planned_names(found), "renames")
    return renaming.rename_functions(sources, found, plan)
