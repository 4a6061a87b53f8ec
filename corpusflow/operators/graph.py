"""The internal import graph of each repository: edges, closure, rank, dead files.

Iterative algorithms (closure, PageRank) are Spark loops over DataFrames:
each round is a join and an aggregate, and lineage is cut with reliable
checkpoints in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.operators.ranking import row_number_within
from corpusflow.session import checkpoint

ENTRY_FILES = ["__init__.py", "__main__.py", "conftest.py"]


def module_name(path: Column) -> Column:
    """Path without '.py', '/' as '.', no trailing '.__init__'."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(path, r"\.py$", ""), "/", "."), r"\.__init__$", "")


def absolute_module(path: Column, level: Column, module: Column) -> Column:
    """Module of a from-import with leading dots, read from the importer's folder; '' at the top of a repository."""
    parts = F.split(path, "/")
    folders = F.slice(parts, F.lit(1), F.greatest(F.lit(0), F.size(parts) - level))
    return F.array_join(F.filter(F.concat(folders, F.array(module)), lambda part: part != ""), ".")


def module_names(sources: DataFrame) -> DataFrame:
    """Module name of every '.py' file."""
    return sources.filter(F.col("extension") == ".py").select("repo", F.col("path").alias("to_path"),
                                                             module_name(F.col("path")).alias("target"))


def internal_import_edges(imports: DataFrame, sources: DataFrame) -> DataFrame:
    """Absolute imports resolved to files of the same repository."""
    absolute = imports.filter(F.col("level") == 0)
    targets = F.when(F.col("is_from_import"),
                     F.concat(F.array("module"), F.transform("names", lambda n: F.concat(F.col("module"), F.lit("."), n))))\
        .otherwise(F.array("module"))
    wanted = absolute.select("repo", F.col("path").alias("from_path"), F.explode(targets).alias("target")) \
        .filter(F.col("target") != "").distinct()
    edges = wanted.join(module_names(sources), ["repo", "target"])
    return (edges.filter(F.col("from_path") != F.col("to_path"))
            .select("repo", "from_path", "to_path").distinct())


def relative_import_edges(imports: DataFrame, sources: DataFrame) -> DataFrame:
    """From-imports with leading dots, read as absolute ones from the importer's folder."""
    relative = imports.filter((F.col("level") > 0) & (F.size(F.split("path", "/")) >= F.col("level")))
    absolute = (relative.withColumn("module", absolute_module(F.col("path"), F.col("level"), F.col("module")))
                .withColumn("level", F.lit(0)))
    # At the top of a repository there is no module to name first.
    top = absolute.filter(F.col("module") == "").select("*", F.explode("names").alias("_name"))
    top = top.withColumn("module", F.col("_name")).withColumn("names", F.array().cast("array<string>")).drop("_name")
    return internal_import_edges(absolute.filter(F.col("module") != "").unionByName(top), sources)


def affected_tests(sources: DataFrame, edges: DataFrame, changes: DataFrame) -> DataFrame:
    """Test files that are changed or reach a changed file: how many of them, and how far the nearest is.

    The search starts from the changed files and follows ``edges`` backwards, a
    round per step, so its work grows with what the changes touch.
    """
    nodes = sources.filter(F.col("extension") == ".py").select("repo", "path", "kind")
    back = edges.select("repo", F.col("to_path").alias("path"), F.col("from_path").alias("next"))
    frontier = checkpoint(nodes.join(changes.select("repo", "path").distinct(), ["repo", "path"], "left_semi")
                          .select("repo", F.col("path").alias("changed"), "path", F.lit(0).alias("distance")))
    reached, distance = frontier, 0
    while not frontier.isEmpty():
        distance += 1
        frontier = checkpoint(frontier.join(back, ["repo", "path"]).select("repo", "changed", F.col("next").alias("path"))
                              .distinct().join(reached, ["repo", "changed", "path"], "left_anti")
                              .withColumn("distance", F.lit(distance)))
        reached = reached.unionByName(frontier)
    return (reached.join(nodes.filter(F.col("kind") == "test"), ["repo", "path"]).groupBy("repo", "path")
            .agg(F.count(F.lit(1)).alias("changed_files"), F.min("distance").alias("distance")))


def import_closure(edges: DataFrame) -> DataFrame:
    """Every file reachable from each file, with the fewest edges needed (breadth-first)."""
    step = edges.select("repo", F.col("from_path").alias("node"), F.col("to_path").alias("next"))
    frontier = checkpoint(edges.select("repo", F.col("from_path").alias("path"), F.col("to_path").alias("node"),
                                       F.lit(1).alias("depth")).distinct())
    reached = frontier
    depth = 1
    while True:
        depth += 1
        nxt = (frontier.join(step, ["repo", "node"]).select("repo", "path", F.col("next").alias("node"))
               .filter(F.col("path") != F.col("node")).distinct()
               .join(reached.select("repo", "path", "node"), ["repo", "path", "node"], "left_anti")
               .withColumn("depth", F.lit(depth)))
        nxt = checkpoint(nxt)
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt)  # each depth has its own checkpoint
        frontier = nxt
    return reached.select("repo", "path", F.col("node").alias("depends_on"), "depth")


def _within_cycles(edges: DataFrame) -> DataFrame:
    """Edges (a, b) left when files that nothing leads to, or that lead nowhere, are taken off until none is left."""
    edges, before = checkpoint(edges), -1
    while (size := edges.count()) != before:
        starts = edges.select("repo", F.col("a").alias("b")).distinct()
        ends = edges.select("repo", F.col("b").alias("a")).distinct()
        before, edges = size, checkpoint(edges.join(ends, ["repo", "a"], "left_semi").join(starts, ["repo", "b"], "left_semi"))
    return edges


def import_cycles(edges: DataFrame) -> DataFrame:
    """Files that import each other in a circle, with the first file of their circle and its number of files.

    Every file learns the first file that leads to it.  Those that lead back
    to that file are in one circle with it.  They are set aside, and the search goes on with the
    edges between the others; each step is a join over all repositories at once.
    """
    found, edges = None, edges.select("repo", F.col("from_path").alias("a"), F.col("to_path").alias("b")) \
        .filter("a != b").distinct()
    while not (edges := _within_cycles(edges)).isEmpty():
        first = checkpoint(edges.select("repo", F.col("a").alias("path"), F.col("a").alias("cycle")).distinct())
        moved = True
        while moved:
            sent = (edges.join(first.withColumnRenamed("path", "a"), ["repo", "a"])
                    .groupBy("repo", F.col("b").alias("path")).agg(F.min("cycle").alias("_sent")))
            new = checkpoint(first.join(sent, ["repo", "path"], "left")
                             .select("repo", "path", F.least("cycle", "_sent").alias("cycle"),
                                     F.coalesce(F.col("_sent") < F.col("cycle"), F.lit(False)).alias("_moved")))
            first, moved = new.drop("_moved"), not new.filter("_moved").isEmpty()
        back = checkpoint(edges.join(first.withColumnRenamed("path", "a"), ["repo", "a"])
                          .join(first.withColumnRenamed("path", "b"), ["repo", "b", "cycle"])
                          .select("repo", "cycle", F.col("b").alias("path"), F.col("a").alias("next")))
        reached = frontier = checkpoint(first.filter("path = cycle").select("repo", "cycle", "path"))
        while not frontier.isEmpty():
            frontier = checkpoint(frontier.join(back, ["repo", "cycle", "path"])
                                  .select("repo", "cycle", F.col("next").alias("path")).distinct()
                                  .join(reached, ["repo", "cycle", "path"], "left_anti"))
            reached = reached.unionByName(frontier)
        found = reached if found is None else found.unionByName(reached)
        done = reached.select("repo", "path")
        edges = (edges.join(done.withColumnRenamed("path", "a"), ["repo", "a"], "left_anti")
                 .join(done.withColumnRenamed("path", "b"), ["repo", "b"], "left_anti"))
    if found is None:
        found = edges.select("repo", F.col("a").alias("cycle"), F.col("b").alias("path"))
    # A file on the way from one circle to another is in none.
    sizes = found.groupBy("repo", "cycle").agg(F.count(F.lit(1)).alias("files")).filter("files > 1")
    return found.join(sizes, ["repo", "cycle"]).select("repo", "path", "cycle", "files")


def module_rank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                check_every: int = 5, max_iter: int = 1000) -> DataFrame:
    """PageRank per repository; dangling files spread their rank over the repository.

    Repositories are independent graphs, so each stops on its own: at every
    check, repositories whose ranks all moved by at most ``tol`` of the mean rank are set
    aside (checkpointed) and later iterations join only the ranks and edges
    of the repositories still moving.
    """
    nodes = nodes.select("repo", "path").distinct()
    counts = nodes.groupBy("repo").agg(F.count(F.lit(1)).alias("_n"))
    outdeg = edges.groupBy("repo", F.col("from_path").alias("path")).agg(F.count(F.lit(1)).alias("_out"))
    base = checkpoint(nodes.join(counts, "repo").join(outdeg, ["repo", "path"], "left")
                      .withColumn("_dangling", F.col("_out").isNull()))
    weights = checkpoint(edges.join(outdeg.withColumnRenamed("path", "from_path"), ["repo", "from_path"])
                         .select("repo", F.col("from_path").alias("path"), "to_path",
                                 (1.0 / F.col("_out")).alias("_w")))
    ranks = checkpoint(base.select("repo", "path", "_n", "_dangling", (1.0 / F.col("_n")).alias("rank")))
    settled = []
    for it in range(1, max_iter + 1):
        contrib = (ranks.select("repo", "path", "rank").join(weights, ["repo", "path"])
                   .groupBy("repo", F.col("to_path").alias("path"))
                   .agg(F.sum(F.col("rank") * F.col("_w")).alias("_in")))
        dangling = ranks.groupBy("repo").agg(F.sum(F.when(F.col("_dangling"), F.col("rank")).otherwise(0.0))
                                             .alias("_dm"))
        new = (ranks.join(contrib, ["repo", "path"], "left").join(dangling, "repo")
               .select("repo", "path", "_n", "_dangling", F.col("rank").alias("_old"),
                       ((1.0 - damping) / F.col("_n")
                        + damping * (F.coalesce("_in", F.lit(0.0)) + F.col("_dm") / F.col("_n"))).alias("rank")))
        if it == 1 or it % check_every == 0:
            moved = new.groupBy("repo").agg(F.max(F.abs(F.col("rank") - F.col("_old")) * F.col("_n")).alias("_moved"))
            new = checkpoint(new.join(moved, "repo"))
            settled.append(new.filter(F.col("_moved") <= tol).select("repo", "path", "rank", "_n"))
            ranks = new.filter(F.col("_moved") > tol).drop("_old", "_moved")
            if ranks.isEmpty():
                break
            weights = checkpoint(weights.join(ranks.select("repo").distinct(), "repo", "left_semi"))
        else:
            ranks = new.drop("_old")
    else:
        raise RuntimeError(f"ranks still move after {max_iter} rounds")
    final = settled[0]
    for part in settled[1:]:
        final = final.unionByName(part)
    # Ranks are about 1 / files and exact to a small part of that; only closer ones are ties.
    order = [F.round(F.col("rank") * F.col("_n"), 8).desc(), F.col("path").asc()]
    return (row_number_within(final, ["repo"], order, "position")
            .withColumn("position", F.col("position").cast("int")).drop("_n"))


def dead_modules(paired: DataFrame, edges: DataFrame) -> DataFrame:
    """Untested source files that no other file of their repository imports."""
    imported = edges.select("repo", F.col("to_path").alias("path")).distinct()
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return (paired.filter(F.col("pairing").isNull()).select("repo", "path")
            .filter(~name.isin(*ENTRY_FILES))
            .join(imported, ["repo", "path"], "left_anti"))
