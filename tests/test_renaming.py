"""Repository-wide renames: f-strings, clashes, exported names, and the corpus itself."""

from __future__ import annotations

import ast

from pyspark.sql import functions as F

import brute
from corpusflow.operators import renaming
from corpusflow.plans import rewrite_jobs
from corpusflow.session import PARSE_PARTITIONS

HELPERS = """def loadData(path, *, asText=False):
    # loadData stays in comments
    return f"loadData {loadData!r:>{asText}} {'asText'}"

def sameName(): ...
def SameName(): ...
def Class(): ...
def takenName(): ...
def Exported(): ...
async def parseÄrger(x): return x
__all__ = ["Exported"]
"""
CALLERS = """from .helpers import loadData as other, parseÄrger
taken_name = 1
class A:
    loadData = staticmethod(other)
value = A.loadData(loadData=2); text = "loadData is a word"
"""


def _run(spark, files):
    sources = spark.createDataFrame(files, "repo string, path string, content string")
    found = renaming.names_of_files(sources).cache()
    plan = renaming.planned_names(found).cache()
    done = {(r["repo"], r["path"]): r for r in renaming.rename_functions(sources, found, plan).collect()}
    return done, {(r["repo"], r["name"]): (r["new_name"], r["reason"]) for r in plan.collect()}


def test_callers_and_imports_follow(spark):
    files = [("r", "helpers.py", HELPERS), ("r", "callers.py", CALLERS), ("r", "broken.py", "def loadData(:"),
             ("other", "same.py", "loadData = 1\n")]
    done, plan = _run(spark, files)
    assert plan == {("r", "loadData"): ("load_data", None), ("r", "sameName"): ("same_name", "shared"),
                    ("r", "SameName"): ("same_name", "shared"), ("r", "Class"): ("class", "keyword"),
                    ("r", "takenName"): ("taken_name", "in_use"), ("r", "Exported"): ("exported", "quoted"),
                    ("r", "parseÄrger"): ("parseärger", None)}
    assert set(done) == {("r", "helpers.py"), ("r", "callers.py")}
    want = (HELPERS.replace("def loadData", "def load_data").replace("{loadData", "{load_data")
            .replace("parseÄrger", "parseärger"))
    assert (done["r", "helpers.py"]["content"], done["r", "helpers.py"]["replaced"]) == (want, 3)
    want = CALLERS.replace("loadData", "load_data").replace("parseÄrger", "parseärger").replace('"load_data is', '"loadData is')
    assert (done["r", "callers.py"]["content"], done["r", "callers.py"]["replaced"]) == (want, 5)


def test_names_are_found_in_many_tasks(spark):
    """Also where the files come as one part and the session sets no number of tasks."""
    parts = spark.conf.get(PARSE_PARTITIONS)
    spark.conf.unset(PARSE_PARTITIONS)
    try:
        texts = spark.range(20000).select(F.lit("r").alias("repo"), F.concat("id", F.lit(".py")).alias("path"),
                                          F.concat(F.lit("# "), F.sha2(F.col("id").cast("string"), 512)).alias("content"))
        tasks = renaming.names_of_files(texts.coalesce(1)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(PARSE_PARTITIONS, parts)
    assert len(tasks) > 1 and sum(t["count"] for t in tasks) == 20000


def test_corpus_parses_after_renaming_and_settles(spark, sf_mid):
    done = {(r["repo"], r["path"]): r["content"] for r in rewrite_jobs.rename_functions(spark, sf_mid).collect()}
    assert len(done) > 5 and all(ast.parse(text) for text in done.values())
    before = {(r["repo"], r["path"]): r["content"] for r in brute.sources(sf_mid) if r["extension"] == ".py"}
    assert all(before[key] != text for key, text in done.items())
    again, _ = _run(spark, [(*key, done.get(key, text)) for key, text in before.items()])
    assert again == {}
