"""SimHash groups, connected components and additive fingerprints against plain Python."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from corpusflow.llm import fingerprints as fp
from corpusflow.llm import simhash
from corpusflow.llm import components
from corpusflow.llm.components import connected_components, contracted_components

SCHEMA = "doc_id bigint, text string, fingerprint string"  # the last clashes with a result column


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def documents():
    """Made-up texts: exact copies, one-word edits of long texts, odd and repeated rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=5)) for _ in range(300)]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([2, 3, 40, 900]))
        rows.append((10 * i, " ".join(words), "x"))
        if i % 3 == 0:
            rows.append((10 * i + 1, " ".join(words).upper() if i % 2 else "\n".join(words), None))
            words[len(words) // 2] = "changed"
            rows += [(10 * i + 2, " ".join(words), "y")] * (1 + i % 2)
    return [*rows, (9001, None, "n"), (9002, "", None), (9003, " \t\n", "w"), (9004, "one", "1"), (9005, "ÀB c", "2")]


def test_groups_match_all_pairs(spark):
    rows = documents()
    want = {doc_id: plain_simhash(text) for doc_id, text, _ in rows}
    group = {i: i for i in want}
    for _ in want:
        for a in want:
            for b in want:
                if (want[a] ^ want[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in got} == want
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert len(set(group.values())) < len(group) - 20


def test_pairs_at_the_distance_limit(spark):
    rng = random.Random(1)
    values = set()
    for _ in range(40):
        base = rng.getrandbits(64)
        values |= {base} | {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(6)}
    values |= {0, 1, 3, 7, 2**64 - 1, 2**64 - 2, 1 << 63, 3 << 62}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    want = {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) % 2**64).bit_count() <= 2}
    pairs = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")).collect()
    assert {frozenset((r["a"], r["b"])) for r in pairs} == want
    assert len(pairs) == len(want)


def test_one_of_each_group_stays_whole(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    groups = simhash.near_duplicate_groups(docs)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r[0] for r in kept.collect()) == sorted({r[0] for r in groups.select("component_id").collect()})
    assert kept.exceptAll(docs).count() == 0


def test_repeated_and_missing_keys(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "y"), (1, "other words stay here", None), (1, "A  b c d", "z"),
            (None, "no key at all", "n"), (None, "no key at all", "m"), (None, "another text", "n"), (4, "a b c d", "w")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, SCHEMA)).collect()
    texts = sorted(" ".join(r["text"].lower().split()) for r in kept)
    assert texts == ["a b c d", "another text", "no key at all", "other words stay here"]


def test_empty_table(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("links_per_task", [250_000, 40])
def test_components_tied_inside_tasks_first(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = [(-i, -i - 1) for i in range(1, 60)]
    links = [*chain, *((500, 500 + i) for i in range(1, 90)), (7, 8), (8, 9), (9, 7), (7, 8), (300, 300)]
    got = contracted_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = {-i: -60 for i in range(1, 61)} | {500 + i: 500 for i in range(90)} | {7: 7, 8: 7, 9: 7}
    assert {r["node"]: r["component"] for r in got if r["node"] != 300} == want
    assert len(got) == len({r["node"] for r in got})
    assert contracted_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_components_of_chains_stars_and_cycles(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 400)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    links += [(b, a) for a, b in links[:30]]
    got = {r["node"]: r["component"]
           for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in [7, *range(200, 400)]}, 1: 1, 2: 1, 3: 1}


@pytest.fixture(scope="module")
def prints(spark):
    lines = ["The first paragraph. It has two sentences.", "A second one!", "Drittes über Öl."]
    texts = {"all": "\n".join(lines), "turned": "\n\n".join(reversed(lines)), "less": "\n".join(lines[:2]),
             "third": lines[2], "twice": "\n".join(lines + lines[2:]), "none": None, "blank": " \n\t\n"}
    texts |= {"long": "\n".join(f"Line {i} of a very long text." for i in range(5000))}
    texts |= {"part": "\n".join(f"Line {i} of a very long text." for i in range(1250, 5000))}
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    row = (rows.select("name", fp.fingerprint(F.col("text")).alias("print")).groupBy()
           .pivot("name", list(texts)).agg(F.first("print")))
    return row.cache()


def test_fingerprints_ignore_order_and_add_up(prints):
    c = F.col
    got = prints.select(
        (c("all") == c("turned")).alias("order"), (fp.add(c("less"), c("third")) == c("all")).alias("insert"),
        (fp.remove(c("all"), c("third")) == c("less")).alias("delete"),
        (fp.remove(c("twice"), c("all")) == c("third")).alias("repeat"), (c("twice") != c("all")).alias("counts"),
        (c("none") == c("blank")).alias("blank"), (fp.remove(c("all"), c("all")) == c("none")).alias("zero")).first()
    assert all(got), got


def test_likeness_follows_shared_text(prints):
    c = F.col
    same, near, far, zero = prints.select(
        fp.likeness(c("all"), c("turned")), fp.likeness(c("long"), c("part")), fp.likeness(c("long"), c("all")),
        fp.likeness(c("none"), c("all"))).first()
    assert (same, zero) == (1.0, 0.0)
    assert 0.6 < near < 1.0
    assert far < 0.4


def test_likeness_of_one_line_and_repetitive_texts(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(3000)]
    line, signs = " ".join(words), "".join(chr(rng.randint(0x4E00, 0x5FFF)) for _ in range(9000))
    repeated = ["The same line of sixty-four characters comes over and over again"] * 1200
    rows = [(text, text[:3 * len(text) // 4] + other[:len(text) // 4], "new " + text, other)
            for text, other in ((line, line[::-1]), (signs, signs[::-1]))]
    rows.append(("\n".join(repeated), "\n".join(repeated[:900]), "new\n" + "\n".join(repeated), line))
    prints = [fp.fingerprint(F.col(c)).alias(c) for c in ("text", "edited", "moved", "other")]
    got = (spark.createDataFrame(rows, "text string, edited string, moved string, other string").select(*prints)
           .select(*[fp.likeness(F.col("text"), F.col(c)) for c in ("edited", "moved", "other")]).collect())
    for edited, moved, other in got:
        assert edited > 0.6 and moved > 0.9 and other < 0.4
