"""Checks made before changed files are published: do their callers still work?"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.functions import pyapi, ship_task_modules
from corpusflow.operators import versions
from corpusflow.operators.graph import absolute_module, module_name
from corpusflow.session import stored
from corpusflow.tables import dealt, gathered

K = ["repo", "path"]
IMPORT = ["repo", "path", "module", "name"]


def module_interfaces(texts: DataFrame) -> DataFrame:
    """Names offered and imported by each '.py' file that parses; the other columns of ``texts`` but its content stay.

    Equal texts are brought together and parsed once.
    """
    ship_task_modules()
    parsed, offered, imported = pyapi.parsed, pyapi.offered_names, pyapi.imported_names
    texts = gathered(texts.filter(F.col("path").endswith(".py") & F.col("content").isNotNull())
                     .select(*K, "before", "after", "content"), "content")
    asked = pa.list_(pa.struct([("level", pa.int32()), ("module", pa.string()), ("name", pa.string())]))

    def run(batches):
        last, facts = None, None
        for batch in batches:
            rows, names, imports = [], [], []
            for i, text in enumerate(batch.column(4)):
                text = text.as_py()
                if text != last:
                    tree, last = parsed(text), text
                    facts = tree and (sorted(offered(tree)),
                                      [dict(zip(("level", "module", "name"), i)) for i in sorted(imported(tree))])
                if facts:
                    rows.append(i)
                    names.append(facts[0])
                    imports.append(facts[1])
            kept = batch.select([0, 1, 2, 3]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names, pa.list_(pa.string())),
                                              pa.array(imports, asked)],
                                             names=[*kept.schema.names, "names", "imports"])

    return texts.mapInArrow(run, "repo string, path string, before boolean, after boolean, names array<string>, "
                                 "imports array<struct<level:int,module:string,name:string>>")


def _offers(files: DataFrame) -> DataFrame:
    """Names each module offers, and in which version; '' is the module itself.

    A folder above any file is a module too, without names of its own.
    """
    parts = F.split("path", "/")
    folders = F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1),
                          lambda _, i: F.array_join(F.slice(parts, F.lit(1), i + 1), "."))
    itself = F.array(F.lit(""), F.lit("*"))
    own = files.select("repo", module_name(F.col("path")).alias("module"), F.concat("names", itself).alias("names"),
                       "before", "after")
    above = (files.select("repo", F.explode(folders).alias("module"), "before", "after")
             .groupBy("repo", "module").agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after"))
             .withColumn("names", itself))
    return (own.unionByName(above).select("repo", "module", F.explode("names").alias("name"), "before", "after")
            .groupBy("repo", "module", "name")
            .agg(F.bool_or("before").alias("before"), F.bool_or("after").alias("after")))


def _ways(imports: DataFrame) -> DataFrame:
    """The offers that would each meet an import: the name, every name, or a module called so."""
    inner = F.when(F.col("module") == "", F.col("name")).otherwise(F.concat_ws(".", "module", "name"))
    return imports.select(*IMPORT, F.explode(F.array(
        F.struct(F.col("module").alias("m"), F.col("name").alias("n")),
        F.struct(F.col("module").alias("m"), F.lit(pyapi.EVERY_NAME).alias("n")),
        F.struct(inner.alias("m"), F.lit("").alias("n")))).alias("way"))


def broken_imports(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Imports of the next version that its own repository met before the changes and no longer meets.

    An import can only break if an offer that met it is lost.  Lost offers are
    as few as the changes, so they pick the imports that are then looked up
    among all offers of the next version.
    """
    plan = versions.publish_plan(base, changes)
    old = plan.select(*K, "content", F.lit(True).alias("before"), F.col("kind").isNull().alias("after"))
    new = (versions.new_version(plan, changes, base).filter(F.col("origin") != "kept")
           .select(*K, "content", F.lit(False).alias("before"), F.lit(True).alias("after")))
    files = stored(module_interfaces(old.unionByName(new)), "interfaces")
    offers = stored(_offers(files), "offers")

    imports = (files.filter("after").select(*K, F.explode("imports").alias("i"))
               .filter(F.size(F.split("path", "/")) >= F.col("i.level"))
               .select(*K, F.when(F.col("i.level") == 0, F.col("i.module"))
                       .otherwise(absolute_module(F.col("path"), F.col("i.level"), F.col("i.module"))).alias("module"),
                       F.col("i.name").alias("name")))

    def met_by(asked: DataFrame, some: DataFrame) -> DataFrame:
        keys = some.select("repo", F.struct(F.col("module").alias("m"), F.col("name").alias("n")).alias("way"))
        return _ways(asked).join(keys, ["repo", "way"], "left_semi").select(*IMPORT).distinct()

    suspects = stored(met_by(imports, offers.filter("before AND NOT after")), "suspects")
    return suspects.join(met_by(suspects, offers.filter("after")), IMPORT, "left_anti")


def check_model_edits(runs: DataFrame, sources: DataFrame, accepted: DataFrame) -> DataFrame:
    """Functions whose signature or docstring the accepted code of a repair round drops or changes.

    Both texts of a round meet in one row and are compared inside a task.
    """
    ship_task_modules()
    findings = pyapi.edit_findings
    rounds = (accepted.filter("accepted").select("run_id", "iteration", F.col("code").alias("new"))
              .join(runs.select("run_id", *K), "run_id")
              .join(sources.select(*K, F.col("content").alias("old")), K)
              .select("run_id", "iteration", "old", "new"))

    def run(batches):
        for batch in batches:
            found = [(run_id.as_py(), iteration.as_py(), *finding)
                     for run_id, iteration, old, new in zip(*batch.columns)
                     for finding in findings(old.as_py(), new.as_py())]
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.string()))],
                names=["run_id", "iteration", "function", "finding"])

    return dealt(rounds, "run_id", "iteration").mapInArrow(
        run, "run_id string, iteration int, function string, finding string")
