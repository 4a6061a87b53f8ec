"""Renaming functions to snake_case throughout a repository.

A first pass over the texts finds every repository's badly named functions,
identifiers and one-word strings.  Joins on (repository, name) decide which
functions get their new name; only names are moved for that.  A second pass
rewrites the files that use a renamed function, callers and imports included.
"""

from __future__ import annotations

import keyword

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions import pynames, ship_task_modules
from corpusflow.operators.rewrite import snake_case
from corpusflow.tables import gathered

K = ["repo", "path"]


def names_of_files(sources: DataFrame) -> DataFrame:
    """``named``, ``names`` and ``quoted`` of each Python file (see ``pynames.file_names``)."""
    ship_task_modules()
    names_batch = pynames.names_batch

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *names_batch(batch.column(2))],
                                             names=["repo", "path", "named", "names", "quoted"])

    return gathered(sources.select(*K, "content"), "content").mapInArrow(
        run, "repo string, path string, named array<string>, names array<string>, quoted array<string>")


def planned_names(found: DataFrame) -> DataFrame:
    """Every badly named function: ``repo``, ``name``, ``new_name`` and why it is skipped (null: it is renamed).

    A new name must be free: no keyword ('keyword'), not in use in the
    repository ('in_use') and wanted by one function only ('shared').  A name
    that is also the whole of a string, as in ``__all__`` or ``getattr``, stays
    ('quoted').
    """
    wanted = (found.select("repo", F.explode("named").alias("name")).distinct()
              .withColumn("new_name", snake_case(F.col("name")))
              .filter(F.col("name") != F.col("new_name")))

    def present(names: str, column: str, flag: str) -> DataFrame:
        """The wanted names (old or new) that occur among the files' ``names``."""
        asked = wanted.select("repo", F.col(column)).distinct()
        return (found.select("repo", F.explode(names).alias(column)).join(asked, ["repo", column], "left_semi").distinct()
                .withColumn(flag, F.lit(True)))

    shared = wanted.groupBy("repo", "new_name").agg((F.count(F.lit(1)) > 1).alias("_shared"))
    reason = (F.when(F.col("new_name").isin(keyword.kwlist), "keyword").when(F.col("_in_use"), "in_use")
              .when(F.col("_shared"), "shared").when(F.col("_quoted"), "quoted"))
    return (wanted.join(present("names", "new_name", "_in_use"), ["repo", "new_name"], "left")
            .join(shared, ["repo", "new_name"]).join(present("quoted", "name", "_quoted"), ["repo", "name"], "left")
            .select("repo", "name", "new_name", reason.alias("reason")))


def rename_functions(sources: DataFrame, found: DataFrame, plan: DataFrame) -> DataFrame:
    """The files that change, with their new ``content`` and the number of identifiers ``replaced``.

    Every identifier equal to a renamed function changes, whatever it stands
    for; strings, comments and all other characters stay.
    """
    ship_task_modules()
    renamed_batch = pynames.renamed_batch
    renames = plan.filter(F.col("reason").isNull()).select("repo", "name", "new_name")
    used = (found.select(*K, F.explode("names").alias("name")).join(renames, ["repo", "name"])
            .groupBy(*K).agg(F.map_from_entries(F.collect_list(F.struct("name", "new_name"))).alias("new_names")))

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *renamed_batch(batch.column(2), batch.column(3))],
                names=["repo", "path", "content", "replaced"])

    return (sources.select(*K, "content").join(used, K)
            .mapInArrow(run, "repo string, path string, content string, replaced bigint"))
