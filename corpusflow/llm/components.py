"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.tasks import ship_code
from corpusflow.session import checkpoint, stored

LINKS_PER_TASK = 250_000


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them (``a`` is the larger end)."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").filter(F.col("b") != F.col("least")).select(F.col("b").alias("a"),
                                                                              F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link.

    ``links`` has columns a and b; direction, repeats and self-links do not
    matter.  Only minima are aggregated, so a node with very many links is
    combined before the shuffle, and its links are spread by the skew join.
    Both steps alternate until the links no longer change, which takes about
    log(nodes) rounds; each round is written to the shared folder.
    """
    current = checkpoint(links.filter(F.col("a") != F.col("b"))
                         .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        current = checkpoint(_smaller_to_smallest(_larger_to_smallest(current).distinct()).distinct())
    found = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def smallest_reachable(links: Iterator[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that each node of ``links`` reaches."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = up
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        above[high] = low
    return {node: root(node) for node in above}


def contracted_components(links: DataFrame) -> DataFrame:
    """``connected_components`` of whole-number nodes with far fewer stages for small link tables.

    Every task first ties the nodes of its own links, ``LINKS_PER_TASK`` or so, to the
    smallest they reach.  If one task had all links, that is the result; else
    the shorter table goes through the star contraction.
    """
    ship_code()
    links = stored(links.select("a", "b"), "component-links")
    tasks = 1 + links.count() // LINKS_PER_TASK

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = smallest_reachable(pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns)))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())],
                                         ["node", "component"])

    spread = links.coalesce(1) if tasks == 1 else links.repartition(tasks)
    tied = spread.mapInArrow(contract, "node bigint, component bigint")
    return tied if tasks == 1 else connected_components(tied.toDF("a", "b"))
