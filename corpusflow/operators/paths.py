"""Path requests against the corpus: lexical confinement, existence and test presence.

Paths are normalised as data (split, a segment stack in ``aggregate``, join),
not through the file system, so this is a data check, not a security boundary.
Folder questions are answered by equi-joins against the distinct ancestor
folders of the corpus files, never by prefix (theta) joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROOT = "/srv/corpus"


def _normalise(full: Column) -> Column:
    def step(acc, seg):
        return (F.when((seg == "") | (seg == "."), acc)
                .when(seg == "..", F.when(F.size(acc) == 0, acc).otherwise(F.slice(acc, 1, F.size(acc) - 1)))
                .otherwise(F.concat(acc, F.array(seg))))
    segments = F.aggregate(F.split(full, "/", -1), F.array().cast("array<string>"), step)
    return F.concat(F.lit("/"), F.array_join(segments, "/"))


def confine_paths(requests: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Normalised absolute path per request, accepted when it stays under root/repo."""
    row_root = F.concat(F.lit(root), F.lit("/"), F.col("repo"))
    full = F.when(F.col("path").startswith("/"), F.col("path")).otherwise(
        F.concat(row_root, F.lit("/"), F.col("path")))
    normalized = F.when(F.col("path").isNull() | F.col("repo").isNull(), F.lit(None).cast("string")) \
        .otherwise(_normalise(full))
    out = requests.withColumn("_root", row_root).withColumn("normalized", normalized)
    inside = (F.col("normalized") == F.col("_root")) | F.col("normalized").startswith(F.concat(F.col("_root"),
                                                                                            F.lit("/")))
    accepted = F.col("path").isNotNull() & (F.col("path") != "") & F.col("repo").isNotNull() & inside
    reason = (F.when(accepted, F.lit(None).cast("string"))
              .when(F.col("path").isNull() | F.col("repo").isNull(), F.lit("null"))
              .when(F.col("path") == "", F.lit("empty"))
              .otherwise(F.lit("outside")))
    return (out.withColumn("accepted", F.coalesce(accepted, F.lit(False))).withColumn("reason", reason)
            .withColumn("relative_path",
                        F.when(F.col("accepted"),
                               F.when(F.col("normalized") == F.col("_root"), F.lit(""))
                               .otherwise(F.expr("substr(normalized, length(_root) + 2)"))))
            .drop("_root"))


def ancestors(path: Column) -> Column:
    """Proper ancestor folders of a relative file path: 'a/b/c.py' -> ['a', 'a/b']."""
    parts = F.split(path, "/", -1)
    return F.when(F.size(parts) > 1,
                  F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                              lambda i: F.array_join(F.slice(parts, 1, i), "/"))
                  ).otherwise(F.array().cast("array<string>"))


def resolve_paths(confined: DataFrame, files: DataFrame) -> DataFrame:
    """'file', 'directory' or 'missing' for each accepted request."""
    keys = files.select("repo", "path").distinct().withColumn("_file", F.lit(True))
    dirs = (files.select("repo", F.explode(ancestors(F.col("path"))).alias("path")).distinct()
            .withColumn("_dir", F.lit(True)))
    req = confined.filter("accepted").select("request_id", "repo", F.col("relative_path").alias("path"))
    joined = req.join(keys, ["repo", "path"], "left").join(dirs, ["repo", "path"], "left")
    status = (F.when(F.col("_file"), F.lit("file"))
              .when((F.col("path") == "") | F.col("_dir"), F.lit("directory"))
              .otherwise(F.lit("missing")))
    return joined.select("request_id", "repo", F.col("path").alias("relative_path"), status.alias("status"))


def tests_exist(confined: DataFrame, files: DataFrame) -> DataFrame:
    """True for a test_*.py file, or a folder (or the root) holding one at any depth."""
    tests = files.filter(F.col("filename").startswith("test_") & F.col("filename").endswith(".py"))
    holders = (tests.select("repo", F.concat(F.array(F.lit(""), F.col("path")),
                                             ancestors(F.col("path"))).alias("p"))
               .select("repo", F.explode("p").alias("path")).distinct().withColumn("_has", F.lit(True)))
    req = confined.filter("accepted").select("request_id", "repo", F.col("relative_path").alias("path"))
    return (req.join(holders, ["repo", "path"], "left")
            .select("request_id", F.coalesce(F.col("_has"), F.lit(False)).alias("has_tests")))
