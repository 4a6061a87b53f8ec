"""Code facts: parse each distinct Python text once, then project fact tables from it.

``parse_sources`` is the only Python stage: a ``mapInArrow`` over the files,
equal texts side by side, passing the input columns through untouched and
adding the fact arrays of ``functions.pyfacts``.  The fact tables are then
``posexplode``s and array expressions over those columns, so one parse serves
every downstream projection of the same DataFrame.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.functions import pyfacts, ship_task_modules
from corpusflow.functions.arrays import exploded
from corpusflow.tables import dealt, gathered


def parse_sources(sources: DataFrame, text_col: str = "content", parses: Accumulator | None = None) -> DataFrame:
    """Add the parse facts of ``text_col`` to every row.

    Parsing costs far more than moving a text, and corpora are full of copies.
    Rows with equal texts are therefore brought together, and each distinct text
    is parsed once.  ``parses`` counts the texts parsed.
    """
    sources = gathered(sources, text_col)
    ship_task_modules()
    repeated_facts = pyfacts.RepeatedFacts
    fact_schema = T._parse_datatype_string(pyfacts.FACT_DDL)
    out_schema = T.StructType(list(sources.schema.fields) + list(fact_schema.fields))
    names = sources.columns
    position = names.index(text_col)
    out_arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in sources.schema.fields]
                          + [pa.field(n, t) for n, t in pyfacts.FACT_FIELDS])

    def run(batches):
        facts_of = repeated_facts(parses.add if parses is not None else None)
        for batch in batches:
            facts = facts_of(batch.column(position))
            yield pa.RecordBatch.from_arrays(list(batch.columns) + facts, schema=out_arrow)

    return sources.mapInArrow(run, out_schema)


def reparse_flagged(parsed: DataFrame, text_col: str, flag_col: str) -> DataFrame:
    """Re-parse ``text_col`` only where ``flag_col`` is true; other rows keep their facts.

    The fact columns of ``parsed`` (as added by ``parse_sources``) are replaced
    in place, so the output has the input's schema.
    """
    parsed = dealt(parsed, *[c for c in ("repo", "path") if c in parsed.columns])
    ship_task_modules()
    facts_batch = pyfacts.facts_batch
    names = parsed.columns
    text_at, flag_at = names.index(text_col), names.index(flag_col)
    fact_at = [names.index(n) for n, _ in pyfacts.FACT_FIELDS]
    out_arrow = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in parsed.schema.fields])

    def run(batches):
        import pyarrow.compute as pc
        for batch in batches:
            flags = pc.fill_null(batch.column(flag_at), False)
            if not pc.any(flags).as_py():
                yield pa.RecordBatch.from_arrays(list(batch.columns), schema=out_arrow)
                continue
            texts = pc.if_else(flags, batch.column(text_at), pa.nulls(len(batch), pa.string()))
            fresh = facts_batch(texts)
            columns = list(batch.columns)
            for at, new in zip(fact_at, fresh):
                columns[at] = pc.if_else(flags, new, batch.column(at))
            yield pa.RecordBatch.from_arrays(columns, schema=out_arrow)

    return parsed.mapInArrow(run, parsed.schema)


def _arrow_type(dt):
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dt)


def python_files(sources: DataFrame) -> DataFrame:
    """ingest_corpus rows with extension exactly '.py'."""
    return sources.filter(F.col("extension") == ".py")


def parsed_python(sources: DataFrame) -> DataFrame:
    """Parse facts of the '.py' files, with ``parses`` telling whether they parsed."""
    cols = ["repo", "path", "kind", "content", "line_count", "filename", "modified_time"]
    return (parse_sources(python_files(sources).select(*cols))
            .withColumn("parses", F.col("syntax_error").isNull()))


def extract_functions(parsed: DataFrame) -> DataFrame:
    return (parsed.filter("parses")
            .select("repo", "path", F.explode("functions").alias("f"))
            .select("repo", "path", "f.ord", "f.name", "f.line_number", "f.parameters",
                    "f.has_docstring", "f.is_async", "f.decorators"))


def extract_classes(parsed: DataFrame) -> DataFrame:
    return (parsed.filter("parses")
            .select("repo", "path", F.explode("classes").alias("c"))
            .select("repo", "path", "c.ord", "c.name", "c.line_number", "c.base_classes",
                    "c.methods", "c.has_docstring"))


def extract_imports(parsed: DataFrame, with_level: bool = False) -> DataFrame:
    cols = ["i.ord", "i.module", "i.line_number", "i.names", "i.alias", "i.is_from_import"]
    if with_level:
        cols.append("i.level")
    return (parsed.filter("parses")
            .select("repo", "path", F.explode("imports").alias("i"))
            .select("repo", "path", *cols))


def imported_modules(parsed: DataFrame) -> DataFrame:
    """Ordered non-empty module names per file; computed inside the row, no shuffle."""
    modules = F.transform(F.filter("imports", lambda i: i["module"] != ""), lambda i: i["module"])
    return (parsed.filter("parses")
            .select("repo", "path", modules.alias("modules"))
            .filter(F.size("modules") > 0))


def approx_distinct_modules(parsed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per repo: importing files (exact) and distinct modules (HyperLogLog++).

    ``rsd`` 0.02 keeps the relative error under 5% at two standard deviations.
    Partial aggregation happens before the shuffle, so a hot repo costs one
    sketch per task, not its rows.
    Each file is one row with (repo, path) unique, so its first module
    (position 0) counts the file; no exact distinct aggregate is planned
    beside the sketch.
    """
    mods = imported_modules(parsed)
    return (exploded(mods, ["repo"], "modules", "module", "pos")
            .groupBy("repo")
            .agg(F.count_if(F.col("pos") == 0).alias("files"),
                 F.approx_count_distinct("module", rsd).alias("modules")))


def dependency_inventory(parsed: DataFrame, files: DataFrame,
                         standard: frozenset[str] = sys.stdlib_module_names) -> DataFrame:
    """Packages each repository imports: standard, internal (a file or folder of its own) or external.

    ``standard`` defaults to the standard library of the Python that runs this.
    """
    imported = (parsed.filter("parses").select("repo", "path", "kind", F.explode("imports").alias("i"))
                .filter((F.col("i.level") == 0) & (F.col("i.module") != ""))
                .select("repo", F.substring_index("i.module", ".", 1).alias("package"), "path", "kind").distinct())
    packages = imported.groupBy("repo", "package").agg(F.count(F.lit(1)).alias("files"),
                                                       F.bool_and(F.col("kind") == "test").alias("tests_only"))
    # Every folder above a '.py' file, and the file's own name without its ending.
    own = (files.filter(F.col("extension") == ".py")
           .select("repo", F.explode(F.split(F.regexp_replace("path", r"\.py$", ""), "/")).alias("package")).distinct()
           .withColumn("_own", F.lit(True)))
    origin = (F.when(F.col("package").isin(*sorted(standard)), "standard").when(F.col("_own"), "internal")
              .otherwise("external"))
    return (packages.join(own, ["repo", "package"], "left")
            .select("repo", "package", origin.alias("origin"), "files", "tests_only"))


def syntax_errors(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per unreadable or unparseable '.py' file."""
    unreadable = (files.filter((F.col("extension") == ".py") & F.col("bytes").isNull())
                  .select("repo", "path", F.lit(0).alias("line"),
                          F.coalesce(F.col("error"), F.lit("unreadable")).alias("message"),
                          F.lit("").alias("preview"), F.lit(True).alias("unreadable")))
    broken = (parsed.filter(~F.col("parses"))
              .select("repo", "path", F.col("syntax_error.line").alias("line"),
                      F.col("syntax_error.message").alias("message"),
                      F.substring("content", 1, 200).alias("preview"),
                      F.lit(False).alias("unreadable")))
    return broken.unionByName(unreadable)


def code_metrics(parsed: DataFrame, files: DataFrame) -> DataFrame:
    """Per '.py' file: total, code and comment lines, structure counts and the longest line.

    Lines come from splitting on LF; a comment line starts with '#' after
    stripping.  Files that do not parse keep their line metrics with zero
    structure counts; unreadable ones (no ``bytes`` in ``files``) have zeros only.
    """
    from corpusflow.functions.text import lines_of, py_strip

    stripped = F.transform(lines_of(F.col("content")), lambda x: py_strip(x))
    structure = F.col("parses")
    readable = parsed.select(
        "repo", "path",
        F.size(lines_of(F.col("content"))).cast("bigint").alias("total_lines"),
        F.size(F.filter(stripped, lambda x: (x != "") & ~x.startswith("#"))).cast("bigint").alias("code_lines"),
        F.size(F.filter(stripped, lambda x: x.startswith("#"))).cast("bigint").alias("comment_lines"),
        F.when(structure, F.size("functions")).otherwise(0).cast("bigint").alias("function_count"),
        F.when(structure, F.size("classes")).otherwise(0).cast("bigint").alias("class_count"),
        F.when(structure, F.size("imports")).otherwise(0).cast("bigint").alias("import_count"),
        F.array_max(F.transform(lines_of(F.col("content")), lambda x: F.length(x))).alias("max_line_length"))
    unreadable = files.filter((F.col("extension") == ".py") & F.col("bytes").isNull())
    return readable.unionByName(unreadable.select("repo", "path", *[
        F.lit(0).cast(kind).alias(name) for name, kind in readable.dtypes if name not in ("repo", "path")]))
