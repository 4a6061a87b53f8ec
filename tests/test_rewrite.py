"""Rule edits, their composition, and bulk fixing."""

from __future__ import annotations

import ast

from pyspark.sql import functions as F

from conftest import rows
from corpusflow.operators import facts
from corpusflow.plans import rewrite_jobs

ISSUE = "array<struct<type:string,line:int,column:int,message:string,symbol:string,message_id:string,obj:string>>"


def _files(spark, items):
    data = [("r", path, text, [("convention", line, 0, msg, sym, "", "") for line, sym, msg in issues])
            for path, text, issues in items]
    return spark.createDataFrame(data, f"repo string, path string, content string, issues {ISSUE}")


def test_apply_fixes_output_parses(spark, sf_mid):
    out = rows(rewrite_jobs.applied_fixes(spark, sf_mid))
    assert out
    for r in out:
        ast.parse(r["fixed_code"])
        if r["reverted"]:
            assert r["fixed_code"] == r["content"]


def test_bulk_fix_is_idempotent(spark, sf_small):
    first = rewrite_jobs.bulk_fix_corpus(spark, sf_small)
    done = {(r["repo"], r["path"]): r for r in rows(first)}
    assert any(r["changed"] for r in done.values())
    again_in = spark.createDataFrame([(k[0], k[1], r["fixed_code"]) for k, r in done.items()],
                                     "repo string, path string, content string")
    parsed = facts.parse_sources(again_in).withColumn("parses", F.col("syntax_error").isNull())
    again = {(r["repo"], r["path"]): r for r in rows(rewrite_jobs.bulk_fix(parsed))}
    assert all(r["fixed_code"] is None for r in again.values())  # nothing left to change
    assert {k: r["remaining_issues"] for k, r in again.items()} == {k: r["remaining_issues"] for k, r in done.items()}
