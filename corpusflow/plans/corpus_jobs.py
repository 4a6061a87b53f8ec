"""Jobs over the scanned corpus: ingestion, facts, corpus lint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import facts, lint
from corpusflow.session import new_output_dir
from corpusflow.sources import corpus
from corpusflow.tables import read_table


def sources_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.ingest_corpus(read_table(spark, data_dir, "source_files"))


def parsed_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.parsed_python(sources_of(spark, data_dir))


def ingest_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and classify the corpus, write it and its quarantine, return the table."""
    files = read_table(spark, data_dir, "source_files")
    out = corpus.write_sources(files, new_output_dir(spark, "sources"))
    return spark.read.parquet(out["sources"]).select(*corpus.SOURCE_COLUMNS)


def extract_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.extract_functions(parsed_of(spark, data_dir))


def extract_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.extract_classes(parsed_of(spark, data_dir))


def extract_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.extract_imports(parsed_of(spark, data_dir))


def imported_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.imported_modules(parsed_of(spark, data_dir))


def approx_distinct_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.approx_distinct_modules(parsed_of(spark, data_dir))


def syntax_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "source_files")
    return facts.syntax_errors(files, facts.parsed_python(corpus.ingest_corpus(files)))


def repo_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lint.repo_issue_summary(parsed_of(spark, data_dir))


def dependency_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.dependency_inventory(parsed_of(spark, data_dir), read_table(spark, data_dir, "source_files"))


def code_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.code_metrics(parsed_of(spark, data_dir), read_table(spark, data_dir, "source_files"))


def lint_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return lint.lint_corpus(parsed_of(spark, data_dir))
