"""Circular imports against reachability worked out in plain Python."""

from __future__ import annotations

import random
from datetime import datetime

from corpusflow.operators import graph
from corpusflow.schemas import INPUTS

SCHEMA = "repo string, from_path string, to_path string"


def plain_cycles(edges):
    after = {}
    for repo, a, b in edges:
        after.setdefault((repo, a), set()).add((repo, b))
    reach = {}
    for start in after:
        seen, open_nodes = set(), [start]
        while open_nodes:
            for node in after.get(open_nodes.pop(), set()) - seen:
                seen.add(node)
                open_nodes.append(node)
        reach[start] = seen
    groups = {n: {m for m in reach[n] if n in reach.get(m, ())} | {n} for n in reach}
    return {(*n, min(g)[1], len(g)) for n, g in groups.items() if len(g) > 1}


def test_cycles_match_reachability(spark):
    rng = random.Random(5)
    edges = [(f"r{r}", *rng.choices("abcdefghijklmn", k=2)) for r in range(12) for _ in range(4 + 2 * r)]
    edges += [("chain", "a", "b"), ("chain", "b", "c"), ("self", "a", "a"),
              # b stands between two circles, and the first file of all leads to both
              *(("between", *e) for e in ["cd", "dc", "db", "be", "ef", "fe", "ac"])]
    got = [tuple(r) for r in graph.import_cycles(spark.createDataFrame(edges + edges[:9], SCHEMA)).collect()]
    want = plain_cycles(edges)
    assert set(got) == want and len(got) == len(want)
    assert {g for g in got if g[0] == "between"} == {("between", "c", "c", 2), ("between", "d", "c", 2),
                                                     ("between", "e", "e", 2), ("between", "f", "e", 2)}
    assert {n for *_, n in want} > {2, 3}


def test_no_edges(spark):
    assert graph.import_cycles(spark.createDataFrame([], SCHEMA)).collect() == []
