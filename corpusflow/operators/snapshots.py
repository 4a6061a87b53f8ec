"""Backups of chosen files under a label.

A snapshot store has two tables: ``contents`` holds each distinct content once,
by its digest, and ``files`` the keys saved under every label, each pointing to
its content.  Saving the same label again adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import paths
from corpusflow.session import checkpoint
from corpusflow.sources.runlogs import path_exists

K = ["repo", "path"]
INDEX = "repo string, path string, size_bytes bigint, digest string, label string"


def requested_files(confined: DataFrame, files: DataFrame) -> DataFrame:
    """Every request with its state and, if it can be saved, the size and digest of the file's bytes.

    ``confined`` comes from ``confine_paths``.  The states are 'rejected',
    'missing', 'directory', 'unreadable' and 'saved'.
    """
    resolved = paths.resolve_paths(confined, files).select("request_id", "status")
    known = files.select(*K, F.col("bytes").isNotNull().alias("_readable"), F.length("bytes").cast("bigint").alias("size_bytes"),
                         F.sha2("bytes", 256).alias("digest")).dropDuplicates(K)
    joined = (confined.select("request_id", "repo", F.col("relative_path").alias("path"), "accepted")
              .join(resolved, "request_id", "left").join(known, K, "left"))
    state = (F.when(~F.col("accepted"), "rejected").when(F.col("status") != "file", F.col("status"))
             .when(F.col("_readable"), "saved").otherwise("unreadable"))
    return joined.select("request_id", "repo", F.col("path").alias("relative_path"), state.alias("state"),
                         "size_bytes", "digest")


def save(requests: DataFrame, files: DataFrame, store: str, label: str) -> None:
    """Add the files of 'saved' ``requests`` to the store under ``label``; what it has is not written again."""
    spark = files.sparkSession
    contents, index = os.path.join(store, "contents"), os.path.join(store, "files")
    chosen = (requests.filter(F.col("state") == "saved")
              .select("repo", F.col("relative_path").alias("path"), "size_bytes", "digest").distinct())
    new = chosen.select("digest").distinct()
    if path_exists(spark, contents):
        new = new.join(spark.read.parquet(contents).select("digest"), "digest", "left_anti")
    # One file for each new digest, picked by key: only the bytes to be written are moved.
    picked = chosen.join(new, "digest").groupBy("digest").agg(F.min(F.struct(*K)).alias("k")).select("digest", "k.*")
    files.select(*K, "bytes").join(picked, K).dropDuplicates(["digest"]).select("digest", "bytes") \
        .write.mode("append").parquet(contents)
    # Contents come first, so a key never points to a content that is not there.
    if path_exists(spark, index):
        saved = spark.read.schema(INDEX).parquet(index).filter(F.col("label") == label).select(*K)
        chosen = chosen.join(saved, K, "left_anti")
    chosen.withColumn("label", F.lit(label)).write.mode("append").partitionBy("label").parquet(index)


def restored(spark: SparkSession, store: str, label: str) -> DataFrame:
    """The files saved under ``label``: ``repo``, ``path`` and their ``bytes`` as they were scanned."""
    index = spark.read.schema(INDEX).parquet(os.path.join(store, "files"))
    saved = index.filter(F.col("label") == label).select(*K, "digest")
    return saved.join(spark.read.parquet(os.path.join(store, "contents")), "digest").select(*K, "bytes")


def snapshot(requests: DataFrame, files: DataFrame, store: str, label: str, errors: str,
             root: str = paths.DEFAULT_ROOT) -> DataFrame:
    """Back up the requested files; requests that can't be saved go to the ``errors`` table, and all are returned."""
    found = checkpoint(requested_files(paths.confine_paths(requests, root), files))
    save(found, files, store, label)
    found.filter(F.col("state") != "saved").select("request_id", "repo", "relative_path", "state") \
        .write.mode("overwrite").parquet(errors)
    return found
