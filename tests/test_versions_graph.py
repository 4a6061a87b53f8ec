"""Corpus versions, the import graph and duplicate detection."""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import random
import tempfile
import time
import tracemalloc

import numpy as np
import pytest

import brute
from conftest import rows
from corpusflow.functions.linediff import common_lines, line_diff
from corpusflow.operators import facts, graph, snapshots
from corpusflow.sources.corpus import ingest_corpus
from corpusflow.tables import read_table


def _lcs(a, b):
    dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            dp[i + 1][j + 1] = dp[i][j] + 1 if x == y else max(dp[i][j + 1], dp[i + 1][j])
    return dp[-1][-1]


def test_line_diff_is_a_longest_common_subsequence():
    rng = random.Random(7)
    for _ in range(500):
        a = [rng.choice("ab+-") for _ in range(rng.randint(0, 10))]
        b = [rng.choice("ab+-") for _ in range(rng.randint(0, 10))]
        added, removed = line_diff("\n".join(a), "\n".join(b))
        common = _lcs("\n".join(a).split("\n"), "\n".join(b).split("\n"))
        assert len(added) == len("\n".join(b).split("\n")) - common
        assert len(removed) == len("\n".join(a).split("\n")) - common


def test_line_diff_of_unrelated_long_texts_is_quick_and_small():
    tracemalloc.start()
    started = time.process_time()
    added, removed = line_diff("\n".join(f"a{i}" for i in range(10_000)), "\n".join(f"b{i}" for i in range(10_000)))
    assert (len(added), len(removed)) == (10_000, 10_000)
    rng = random.Random(1)
    texts = [[str(rng.randrange(40)) for _ in range(10_000)] for _ in range(2)]
    added, removed = line_diff(*map("\n".join, texts))
    assert len(added) == len(removed)
    assert time.process_time() - started < 30 and tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
    halved = common_lines([int(x) for x in texts[0][:300]], [int(x) for x in texts[1][:300]], table_bits=100)
    assert len(halved) == len(common_lines([int(x) for x in texts[0][:300]], [int(x) for x in texts[1][:300]]))


def _graph_sources(spark):
    files = {
        "app/__init__.py": "", "app/core.py": "import app.util\nfrom app import models\n",
        "app/util.py": "from app.models import Thing\nimport os\n", "app/models.py": "import app.core\n",
        "app/cli.py": "from . import core\nimport app.nothere\n", "lone.py": "x = 1\n",
    }
    data = [("r", p, p.rsplit("/", 1)[-1], ".py", len(t), None, None, bytearray(t.encode()), None)
            for p, t in files.items()]
    return ingest_corpus(spark.createDataFrame(data, "repo string, path string, filename string, extension string, "
                                                     "size_bytes bigint, created_time timestamp, modified_time "
                                                     "timestamp, bytes binary, error string"))


def test_edges_closure_and_rank(spark):
    sources = _graph_sources(spark)
    imports = facts.extract_imports(facts.parsed_python(sources), with_level=True)
    edges = graph.internal_import_edges(imports, sources)
    got = {(r["from_path"], r["to_path"]) for r in rows(edges)}
    assert got == {("app/core.py", "app/util.py"), ("app/core.py", "app/__init__.py"),
                   ("app/core.py", "app/models.py"), ("app/util.py", "app/models.py"),
                   ("app/models.py", "app/core.py")}
    closure = {(r["path"], r["depends_on"]): r["depth"] for r in rows(graph.import_closure(edges))}
    adj = {}
    for a, b in got:
        adj.setdefault(a, set()).add(b)
    want = {}
    for start in adj:
        seen, frontier, d = {start}, {start}, 0
        while frontier:
            d += 1
            frontier = {n for f in frontier for n in adj.get(f, ())} - seen
            seen |= frontier
            want.update({(start, n): d for n in frontier})
    assert closure == want
    nodes = sources.select("repo", "path")
    ranks = {r["path"]: (r["rank"], r["position"]) for r in rows(graph.module_rank(nodes, edges))}
    names = sorted(ranks)
    index = {n: i for i, n in enumerate(names)}
    n = len(names)
    m = np.zeros((n, n))
    for a, b in got:
        m[index[b], index[a]] = 1.0 / len(adj[a])
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = sum(r[index[x]] for x in names if x not in adj)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    assert sum(v for v, _ in ranks.values()) == pytest.approx(1.0)
    for x in names:
        assert ranks[x][0] == pytest.approx(r[index[x]], abs=1e-9)
    order = sorted(names, key=lambda x: (-round(r[index[x]], 12), x))
    assert [ranks[x][1] for x in order] == list(range(1, n + 1))


def _numpy_pagerank(names, pairs):
    index = {x: i for i, x in enumerate(names)}
    out = {}
    for a, b in pairs:
        out.setdefault(a, set()).add(b)
    n = len(names)
    m = np.zeros((n, n))
    for a, b in pairs:
        m[index[b], index[a]] = 1.0 / len(out[a])
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = sum(r[index[x]] for x in names if x not in out)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    return {x: r[index[x]] for x in names}


def test_module_rank_repositories_converge_on_their_own(spark):
    # "fast": no edges at all (converges in one step); "slow": a long chain feeding a cycle.
    fast = [("fast", f"f{i}.py") for i in range(4)]
    slow_names = [f"s{i:02d}.py" for i in range(30)]
    slow_pairs = [(slow_names[i], slow_names[i + 1]) for i in range(29)] + [(slow_names[29], slow_names[20])]
    nodes = spark.createDataFrame(fast + [("slow", x) for x in slow_names], "repo string, path string")
    edges = spark.createDataFrame([("slow", a, b) for a, b in slow_pairs],
                                  "repo string, from_path string, to_path string")
    got = {(r["repo"], r["path"]): (r["rank"], r["position"]) for r in rows(graph.module_rank(nodes, edges))}
    want = {("slow", x): v for x, v in _numpy_pagerank(slow_names, slow_pairs).items()}
    want.update({k: 0.25 for k in fast})
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == pytest.approx(v, abs=1e-9), k
    for repo in ("fast", "slow"):
        order = sorted((k for k in want if k[0] == repo), key=lambda k: (-round(want[k], 12), k[1]))
        assert [got[k][1] for k in order] == list(range(1, len(order) + 1))


def test_snapshots_keep_each_content_once(spark):
    files = [("r", "a.py", b"x\r\n\xff"), ("r", "b.py", b"x\r\n\xff"), ("r", "empty.py", b""), ("r", "d/gone.py", None),
             ("q", "a.py", b"other")]
    files = spark.createDataFrame([(r, p, b, p) for r, p, b in files * 2],
                                  "repo string, path string, bytes binary, filename string")
    wanted = ["a.py", "./a.py", "b.py", "empty.py", "d/gone.py", "d", "nowhere.py", "../q/a.py", None, ""]
    requests = spark.createDataFrame([(i, "r", p) for i, p in enumerate(wanted)], "request_id int, repo string, path string")
    store, errors = tempfile.mkdtemp(prefix="snapshots-"), tempfile.mkdtemp(prefix="errors-")
    for label in ("007", "007", "second"):
        found = rows(snapshots.snapshot(requests, files, store, label, errors), "request_id")
    assert [r["state"] for r in found] == ["saved"] * 4 + ["unreadable", "directory", "missing"] + ["rejected"] * 3
    assert [r["relative_path"] for r in found[:3]] == ["a.py", "a.py", "b.py"] and found[9]["relative_path"] is None
    digest = hashlib.sha256(b"x\r\n\xff").hexdigest()
    assert [(r["size_bytes"], r["digest"]) for r in found[:3]] == [(4, digest)] * 3
    assert {(r["size_bytes"], r["digest"]) for r in found[4:]} == {(None, None)}
    assert spark.read.parquet(f"{store}/contents").count() == 2 and spark.read.parquet(f"{store}/files").count() == 6
    for label in ("007", "second"):
        back = {r["path"]: bytes(r["bytes"]) for r in rows(snapshots.restored(spark, store, label))}
        assert back == {"a.py": b"x\r\n\xff", "b.py": b"x\r\n\xff", "empty.py": b""}
    assert spark.read.parquet(errors).count() == 6
