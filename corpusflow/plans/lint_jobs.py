"""Jobs over raw linter reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import lint
from corpusflow.plans.corpus_jobs import sources_of
from corpusflow.session import new_output_dir
from corpusflow.tables import read_table


def current_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return lint.current_reports(read_table(spark, data_dir, "lint_reports"))


def issue_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return lint.issue_lifecycle(read_table(spark, data_dir, "lint_reports"))


def write_lint_tables(current: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the issues fact table and the per-file analyses."""
    paths = {"issues": os.path.join(out_dir, "issues"), "analyses": os.path.join(out_dir, "analyses")}
    lint.issues_table(current).write.parquet(paths["issues"])
    lint.analyses(current).write.parquet(paths["analyses"])
    return paths


def mine_lint_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_of(spark, data_dir)
    out = write_lint_tables(current, new_output_dir(spark, "lint"))
    return spark.read.parquet(out["analyses"])


def group_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return lint.group_issues(current_of(spark, data_dir))


def issue_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    return lint.issue_digest(current_of(spark, data_dir))


def top_symbols_per_repo(spark: SparkSession, data_dir: str) -> DataFrame:
    return lint.top_symbols_per_repo(current_of(spark, data_dir))


def weekly_issue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    return lint.weekly_issue_trend(read_table(spark, data_dir, "lint_reports"), tz)


def repo_lint_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return lint.repo_lint_scores(current_of(spark, data_dir))


def stale_lint_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return lint.stale_lint_worklist(sources_of(spark, data_dir), current_of(spark, data_dir))


def issue_density_top_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return lint.issue_density_top_files(sources_of(spark, data_dir), current_of(spark, data_dir))


def compare_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    return lint.compare_analyses(read_table(spark, data_dir, "lint_reports"))
