"""Pairing sources with their tests and seeding repair runs.

A source's own test is 'test_<name>' in its folder, else the folder's
'tests.py'.  Pairing works on keys only (two left joins against the corpus
keys, whose exchange Spark reuses); the content joins in once at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions.text import prefix_dir, sha256_hex


def pair_sources(sources: DataFrame, files: DataFrame) -> DataFrame:
    """repo, path, test_file, pairing ('own', 'fallback' or null) for every readable source."""
    src = (sources.filter(F.col("kind") == "source")
           .select("repo", "path", prefix_dir(F.col("path")).alias("_dir"), "filename"))
    own = src.withColumn("_own", F.concat("_dir", F.lit("test_"), "filename")) \
             .withColumn("_fb", F.concat("_dir", F.lit("tests.py")))
    keys = files.select("repo", "path").distinct()
    own_keys = keys.select("repo", F.col("path").alias("_own"), F.lit(True).alias("_has_own"))
    fb_keys = keys.select("repo", F.col("path").alias("_fb"), F.lit(True).alias("_has_fb"))
    paired = own.join(own_keys, ["repo", "_own"], "left").join(fb_keys, ["repo", "_fb"], "left")
    return paired.select(
        "repo", "path",
        F.when(F.col("_has_own"), F.col("_own")).when(F.col("_has_fb"), F.col("_fb")).alias("test_file"),
        F.when(F.col("_has_own"), F.lit("own")).when(F.col("_has_fb"), F.lit("fallback")).alias("pairing"))


def run_id(repo, path, batch) -> F.Column:
    return sha256_hex(F.concat_ws("\u0000", repo, path, batch))


def plan_repair_runs(paired: DataFrame, sources: DataFrame, batch: str) -> DataFrame:
    runs = paired.filter(F.col("pairing").isNotNull())
    code = sources.select("repo", "path", F.col("content").alias("code_content"))
    return (runs.join(code, ["repo", "path"])
            .select(run_id(F.col("repo"), F.col("path"), F.lit(batch)).alias("run_id"),
                    F.lit(0).alias("iteration"), "repo", "path", "test_file", "pairing", "code_content",
                    F.lit(False).alias("is_success")))


def untested_sources(paired: DataFrame) -> DataFrame:
    return paired.filter(F.col("pairing").isNull()).select("repo", "path")


def test_coverage_by_repo(paired: DataFrame) -> DataFrame:
    return (paired.groupBy("repo").agg(
        F.count(F.lit(1)).alias("sources"),
        F.count_if(F.col("pairing") == "own").alias("own"),
        F.count_if(F.col("pairing") == "fallback").alias("fallback"),
        F.count_if(F.col("pairing").isNull()).alias("untested"))
        .withColumn("untested_share", F.col("untested") / F.col("sources")))


_PAIRED_SQL = """
WITH src AS (SELECT repo, path, filename, regexp_extract(path, '^(.*/)', 1) AS dir FROM source_files
             WHERE bytes IS NOT NULL AND extension = '.py'
               AND NOT (starts_with(filename, 'test_') OR filename = 'tests.py')),
keys AS (SELECT DISTINCT repo, path FROM source_files),
p AS (SELECT s.repo, s.path,
             CASE WHEN o.path IS NOT NULL THEN 'own' WHEN f.path IS NOT NULL THEN 'fallback' END AS pairing
      FROM src s
      LEFT JOIN keys o ON o.repo = s.repo AND o.path = s.dir || 'test_' || s.filename
      LEFT JOIN keys f ON f.repo = s.repo AND f.path = s.dir || 'tests.py')"""

# Reference SQL (DuckDB): readable sources with neither their own test nor a folder tests.py.
UNTESTED_SOURCES_SQL = _PAIRED_SQL + """
SELECT repo, path FROM p WHERE pairing IS NULL
"""

# Reference SQL (DuckDB): per repository, how sources are paired with tests.
TEST_COVERAGE_BY_REPO_SQL = _PAIRED_SQL + """
SELECT repo, count(*) AS sources, count(*) FILTER (WHERE pairing = 'own') AS own,
       count(*) FILTER (WHERE pairing = 'fallback') AS fallback, count(*) FILTER (WHERE pairing IS NULL) AS untested,
       count(*) FILTER (WHERE pairing IS NULL) / count(*) AS untested_share
FROM p GROUP BY repo
"""
