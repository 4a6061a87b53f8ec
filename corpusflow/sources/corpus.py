"""Corpus ingestion: scanned file bytes to the decoded, classified ``sources`` table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import decode_text, line_count, normalize_newlines

SOURCE_COLUMNS = ["repo", "path", "kind", "content", "encoding", "size_bytes", "line_count"]


def classify(extension, filename):
    """'other' unless the extension is exactly '.py'; then 'test' or 'source'."""
    return (F.when(extension.isNull() | (extension != ".py"), F.lit("other"))
            .when(filename.startswith("test_") | (filename == "tests.py"), F.lit("test"))
            .otherwise(F.lit("source")))


def ingest_corpus(files: DataFrame, keep_meta: bool = True) -> DataFrame:
    """Decode every readable file (UTF-8, else Latin-1), fold newlines, classify.

    Narrow: no shuffle.  Empty, dot and underscore files are kept.  With
    ``keep_meta`` the scan metadata (filename, extension, modified_time) is
    carried along for later steps; the contract columns come first.
    """
    text, encoding = decode_text(F.col("bytes"))
    out = (files.filter(F.col("bytes").isNotNull())
           .withColumn("content", normalize_newlines(text))
           .select(
               "repo", "path",
               classify(F.col("extension"), F.col("filename")).alias("kind"),
               "content",
               encoding.alias("encoding"),
               F.length("bytes").cast("bigint").alias("size_bytes"),
               line_count(F.col("content")).alias("line_count"),
               "filename", "extension", "modified_time"))
    return out if keep_meta else out.select(*SOURCE_COLUMNS)


def quarantine(files: DataFrame) -> DataFrame:
    """Unreadable files with their scan error."""
    return files.filter(F.col("bytes").isNull()).select("repo", "path", "filename", "error")


def write_sources(files: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the sources table and the quarantine to a new location."""
    paths = {"sources": os.path.join(out_dir, "sources"), "quarantine": os.path.join(out_dir, "quarantine")}
    ingest_corpus(files).write.mode("errorifexists").parquet(paths["sources"])
    quarantine(files).write.mode("errorifexists").parquet(paths["quarantine"])
    return paths
