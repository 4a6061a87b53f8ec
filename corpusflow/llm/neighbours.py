"""Approximate nearest neighbours by NN-descent and greedy graph search.

The graph links every vector to its nearest known vectors.  It starts from
random projections (vectors on the same side of the same planes are compared
with each other) and improves by joining each vector's neighbours with one
another, since a neighbour of a neighbour is likely a neighbour, until few
links change.  A query then walks the graph, always on from the best vectors
found, until none of them leads to a better one.

Nearness is the inner product.  Vectors of unequal length are linked as if one
more component made them equally long; it leaves inner products with queries
as they are and turns "largest inner product" into "smallest angle".
Equal vectors are one node of the graph, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.tasks import ship_code
from corpusflow.session import checkpoint

LINKS = "neighbours array<bigint>, scores array<double>"
ROWS = 512  # rows of a block compared at a time, which bounds the memory


def usable(vector: Column) -> Column:
    """Not null or zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(packed: pa.Array | pa.ChunkedArray | list) -> np.ndarray:
    """Single-precision vectors stored as binary, as one matrix in double precision, which tells near copies apart."""
    rows = packed if isinstance(packed, list) else packed.to_pylist()
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1).astype(np.float64)


def _packed(vectors: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in vectors.astype(np.float32)]


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(v) for v in values])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*values, np.zeros(0)]), kind))


def best(nodes: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of distinct nodes, best first; equal scores by node."""
    order = np.lexsort((nodes, -scores))
    _, first = np.unique(nodes[order], return_index=True)
    kept = order[np.sort(first)[:k]]
    return nodes[kept], scores[kept]


def _compared(nodes: np.ndarray, vectors: np.ndarray, least: np.ndarray, k: int, longest: float) -> pa.Table:
    """Compare all vectors of one bounded block; each keeps its ``k`` best above its ``least`` score.

    Odd nodes stand for queries: they get neighbours but are nobody's neighbour.
    """
    asks = nodes % 2 == 1
    missing = np.where(asks, 0.0, np.sqrt(np.maximum(0.0, longest ** 2 - (vectors ** 2).sum(axis=1))))
    level = np.column_stack([vectors, missing])
    found, scores, owners = [], [], []
    for at in range(0, len(nodes), ROWS):
        products = level[at:at + ROWS] @ level.T
        products[np.arange(len(products)), np.arange(at, at + len(products))] = -np.inf
        products[:, asks] = -np.inf
        products[products <= least[at:at + ROWS, None]] = -np.inf
        top = np.argpartition(-products, min(k, len(nodes)) - 1, axis=1)[:, :k]
        for i, near in enumerate(top):
            near = near[products[i, near] > -np.inf]
            if len(near):
                owners.append(nodes[at + i])
                found.append(nodes[near])
                scores.append(products[i, near])
    return pa.table({"node": pa.array(owners, pa.int64()), "neighbours": _lists(found, pa.int64()),
                     "scores": _lists(scores, pa.float64())})


def _merged(lists: DataFrame, k: int) -> DataFrame:
    """One list of the ``k`` best neighbours per node out of several."""
    ship_code()

    @F.arrow_udf(f"struct<{LINKS.replace(' ', ':').replace(',:', ',')}>")
    def merge(neighbours: pa.Array, scores: pa.Array) -> pa.Array:
        found = []
        for i in range(len(neighbours)):
            found.append(best(neighbours[i].values.flatten().to_numpy(zero_copy_only=False),
                              scores[i].values.flatten().to_numpy(zero_copy_only=False), k))
        return pa.StructArray.from_arrays([_lists([f[0] for f in found], pa.int64()),
                                           _lists([f[1] for f in found], pa.float64())],
                                          names=["neighbours", "scores"])

    return (lists.groupBy("node").agg(F.collect_list("neighbours").alias("n"), F.collect_list("scores").alias("s"))
            .select("node", merge("n", "s").alias("m")).select("node", "m.neighbours", "m.scores"))


def graph_nodes(vectors: DataFrame) -> tuple[DataFrame, float]:
    """The nodes of the graph, ``node, unit, asks``, from rows of ``id, vector, asks``; and the largest length.

    Equal vectors are node 2 * (their smallest id), stored at single
    precision and scaled by a power of two to lengths of at most 1.  A query shorter than
    the longest vector is also a node of its own (that number plus 1), whose
    links lead to the largest inner products; no link leads to it.  ``asks``
    marks the node that stands for a query.
    """
    ship_code()
    distinct = vectors.groupBy("vector").agg(F.min("id").alias("id"), F.bool_or("asks").alias("asks"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    longest, power = np.frexp(distinct.agg(F.max(norm)).first()[0] or 0.5)

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asks = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            x = np.ldexp(np.array(batch.column(1).to_pylist(), np.float64).reshape(batch.num_rows, -1), -power)
            apart = asks & (np.sqrt((x ** 2).sum(axis=1)) < 0.99999 * longest)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([2 * ids, 2 * ids[apart] + 1])),
                 pa.array(_packed(x) + _packed(x[apart]), pa.binary()),
                 pa.array(np.concatenate([asks & ~apart, asks[apart]]))], names=["node", "unit", "asks"])

    nodes = distinct.select("id", "vector", "asks").mapInArrow(unit, "node bigint, unit binary, asks boolean")
    return checkpoint(nodes), float(longest)


def _projected_start(nodes: DataFrame, longest: float, count: int, k: int, projections: int, block: int,
                     seed: int) -> DataFrame:
    """First neighbour lists: compare vectors that lie on the same side of a few random planes.

    Once more they are dealt at random, so a vector that is alone on its side has neighbours too.
    """
    planes = max(0, int(np.ceil(np.log2(max(1, count) / block))))

    def dealt(batch: pa.RecordBatch, number: int, code: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(code), number), pa.int32()), pa.array(code, pa.int64()), *batch.columns],
            names=["projection", "side", "node", "unit"])

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            normals = np.random.default_rng(seed).normal(size=(projections, x.shape[1], planes)).astype(np.float32)
            for number in range(projections):
                side = np.linalg.qr(normals[number])[0] if 0 < planes <= x.shape[1] else normals[number]
                code = ((x @ side) > 0) @ (1 << np.arange(planes)).astype(np.int64)
                yield dealt(batch, number, code)
            mixed = batch.column(0).to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
            yield dealt(batch, projections, (mixed % np.uint64(1 << planes)).astype(np.int64))

    coded = nodes.mapInArrow(sides, "projection int, side bigint, node bigint, unit binary")
    # A crowded side is divided by hash into parts of about one block; no task gets more than that.
    sizes = (coded.groupBy("projection", "side").agg(F.count(F.lit(1)).alias("_size"))
             .withColumn("parts", F.ceil(F.col("_size") / (2 * block))).drop("_size"))
    parts = coded.join(sizes, ["projection", "side"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))

    def compare(group: pa.Table) -> pa.Table:
        ids = group["node"].to_numpy()
        return _compared(ids, _matrix(group["unit"]), np.full(len(ids), -2.0), k, longest)

    lists = parts.groupBy("projection", "side", "part").applyInArrow(compare, f"node bigint, {LINKS}")
    return _merged(lists, k)


def _joined_neighbours(graph: DataFrame, nodes: DataFrame, longest: float, k: int, block: int) -> DataFrame:
    """Neighbours of neighbours: compare all that are linked to the same node, by either end."""
    to = graph.select("node", F.explode("neighbours").alias("member"))
    # A node that very many lists name meets them in several parts; its own list goes to each part.
    crowd = to.groupBy(F.col("member").alias("node")).agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    own = graph.select("node", F.array_append("neighbours", F.col("node")).alias("members")).join(crowd, "node", "left")
    around = (own.select("node", "members", F.explode(F.sequence(F.lit(1), F.coalesce("parts", F.lit(1)))).alias("part"))
              .select("node", "part", F.explode("members").alias("member")))
    back = (to.select(F.col("member").alias("node"), F.col("node").alias("member")).join(crowd, "node")
            .select("node", (F.pmod(F.xxhash64("member"), F.col("parts")) + 1).alias("part"), "member"))
    least = F.when(F.size("scores") >= k, F.element_at("scores", -1)).otherwise(F.lit(-2.0))
    known = nodes.join(graph.select("node", least.alias("least")), "node").withColumnRenamed("node", "member")

    def compare(group: pa.Table) -> pa.Table:
        ids, first = np.unique(group["member"].to_numpy(), return_index=True)
        group = group.take(pa.array(first))
        return _compared(ids, _matrix(group["unit"]), group["least"].to_numpy(), k, longest)

    lists = (around.unionByName(back).join(known, "member").groupBy("node", "part")
             .applyInArrow(compare, f"node bigint, {LINKS}"))
    return _merged(lists.unionByName(graph), k)


def neighbour_graph(nodes: DataFrame, longest: float, k: int = 20, projections: int = 16, block: int = 2048,
                    settled: float = 0.05, seed: int = 11) -> DataFrame:
    """``node, neighbours, scores``: about the ``k`` nearest of every node, improved until few links change.

    Rounds end when fewer than the share ``settled`` of all links is new.
    """
    ship_code()
    count = nodes.count()
    graph = checkpoint(_projected_start(nodes, longest, count, k, projections, block, seed))
    while count > block:
        better = checkpoint(_joined_neighbours(graph, nodes, longest, k, 2 * k))
        new = F.size(F.array_except(F.col("b.neighbours"), F.col("g.neighbours")))
        changed = (better.alias("b").join(graph.alias("g"), "node").agg(F.sum(new)).first()[0] or 0)
        graph = better
        if changed < settled * k * count:
            break
    return graph


def greedy_search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, beam: int) -> DataFrame:
    """The best ``beam`` nodes found for each query: ``query, found array<bigint>``.

    ``queries`` has ``query`` (its node as a stored vector), ``start`` (the node
    with its own links) and ``unit`` (in the form of ``nodes``).  The walk sets
    out from the first and from the neighbours of the second.  Each round moves
    on from every node of the beam that has not been left yet, until all have.
    """
    ship_code()

    @F.arrow_udf("struct<found:array<bigint>,scores:array<double>,fresh:array<bigint>>")
    def advance(unit: pa.Array, found: pa.Array, scores: pa.Array, reached: pa.Array) -> pa.Array:
        out = []
        for i in range(len(unit)):
            old, have = found[i].values.to_numpy(), scores[i].values.to_numpy()
            near = reached[i].values
            if near is None or len(near) == 0:
                out.append((old, have, old[:0]))
                continue
            ids = near.field("node").to_numpy()
            got = _matrix(near.field("unit")) @ _matrix([unit[i].as_py()])[0]
            kept, top = best(np.concatenate([old, ids]), np.concatenate([have, got]), beam)
            out.append((kept, top, kept[~np.isin(kept, old)]))
        return pa.StructArray.from_arrays([_lists([o[0] for o in out], pa.int64()),
                                           _lists([o[1] for o in out], pa.float64()),
                                           _lists([o[2] for o in out], pa.int64())], names=["found", "scores", "fresh"])

    nothing = F.array().cast("array<bigint>")
    beams = queries.select("query", "unit", nothing.alias("found"), F.array().cast("array<double>").alias("scores"))
    linked = queries.join(graph, F.col("start") == F.col("node")).select("query", F.explode("neighbours").alias("node"))
    reached = queries.select("query", F.col("query").alias("node")).unionByName(linked)
    while True:
        near = (reached.join(nodes, "node").groupBy("query")
                .agg(F.collect_list(F.struct("node", "unit")).alias("reached")))
        moved = beams.drop("fresh").join(near, "query", "left").withColumn(
            "reached", F.coalesce("reached", F.array().cast("array<struct<node:bigint,unit:binary>>")))
        beams = checkpoint(moved.select("query", "unit", advance("unit", "found", "scores", "reached").alias("m"))
                           .select("query", "unit", "m.*"))
        fresh = beams.select("query", "found", F.explode("fresh").alias("node"))
        if fresh.isEmpty():
            return beams.select("query", "found")
        reached = (fresh.join(graph.select("node", "neighbours"), "node")
                   .select("query", F.explode(F.array_except("neighbours", "found")).alias("node")).distinct())


def nearest(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20,
            beam: int = 64, **graph_options) -> DataFrame:
    """The ``k`` nearest other rows of every query row: ``query_id, rank, key, score``.

    ``is_query`` picks the queries among the rows; all rows are searched.  The
    score is the inner product of the original vectors in double precision,
    equal scores rank by the smaller key, and ranks start at 1.  Rows whose
    vector is null, zero or holds a null or non-finite component take no part;
    all others must have equal dimensions.  Fewer than ``k`` other rows give
    fewer results; an empty table gives none.  Repeated rows are rows of their
    own.  Keys must lie within 62 bits.  Other columns are not read.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter(usable(F.col("vector")))
    nodes, longest = graph_nodes(rows)
    units = nodes.select("node", "unit")
    graph = neighbour_graph(units, longest, **graph_options)
    of = rows.groupBy("vector").agg((2 * F.min("id")).alias("node"))
    placed = checkpoint(rows.join(of, "vector"))
    # Equal queries are searched once.
    queries = nodes.filter("asks").select((F.col("node") - F.pmod("node", F.lit(2))).alias("query"),
                                          F.col("node").alias("start"), "unit")
    found = greedy_search(graph, units, queries, beam).select("query", F.explode("found").alias("node"))
    # Of equal vectors only the k + 1 smallest keys can be among a query's k nearest.
    few = (placed.withColumn("_turn", F.row_number().over(Window.partitionBy("node").orderBy("id")))
           .filter(F.col("_turn") <= k + 1))
    product = F.aggregate(F.zip_with("q.vector", "c.vector", lambda a, b: a.cast("double") * b.cast("double")),
                          F.lit(0.0), lambda total, x: total + x)
    distinct = few.filter(F.col("_turn") == 1).select("node", "vector")
    scored = (found.join(distinct.select(F.col("node").alias("query"), "vector").alias("q"), "query")
              .join(distinct.alias("c"), "node").select("query", "node", product.alias("score")))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    listed = (scored.join(few.select("node", "id"), "node")
              .withColumn("_rank", F.row_number().over(ranked)).filter(F.col("_rank") <= k + 1))
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (placed.filter("asks").select(F.col("id").alias("query_id"), F.col("node").alias("query"))
            .join(listed, "query").filter(F.col("id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(by_query)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))
