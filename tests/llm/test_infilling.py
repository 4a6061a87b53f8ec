"""Fill-in-the-middle documents against a plain version, and back again."""

from __future__ import annotations

import hashlib
import random
import re

from corpusflow.llm import infilling, jobs

LINE = re.compile(r"[^\n]*\n|[^\n]+")


def plain_output(doc_id, text):
    """The output of one text, its form and cuts, over code points."""
    units = LINE.findall(text or "")
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text:
        return len(units), "plain", None, None, text or ""
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def documents():
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice(["wörd ", "𝒳", "\n", "line\n", "\r\n"]) for _ in range(rng.randint(0, 60)))) for i in range(300)]
    rows += [(1000, None), (1001, ""), (1002, "\n"), (1003, "one <M> two\nthree"), (1004, "no end"), (1005, "\n\n\n")]
    rows += [(1006, "long lines " * 20_000 + "\n" + "short\n" * 30_000 + "é" * 100_000), (5, "same id\nother text\n")]
    return [(*r, "extra") for r in rows + rows[:3]]


def test_outputs_match_and_come_back(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, document string")  # the last clashes with a column
    pieces = infilling.arranged_pieces(docs)
    want = sorted(repr((str(i), *plain_output(i, t))) for i, t, _ in rows)
    got = infilling.texts(pieces).collect()
    assert sorted(repr(tuple(r)) for r in got) == want
    back = infilling.texts(infilling.restored_pieces(pieces)).collect()
    assert sorted((r["key"], r["text"]) for r in back) == sorted((str(i), t or "") for i, t, _ in rows)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert infilling.texts(infilling.arranged_pieces(docs.limit(0))).count() == 0


def test_digests_of_all_documents(spark, sf_mid):
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = {}
    for r in jobs.table(spark, sf_mid, "documents").select("doc_id", "text").collect():
        *cuts, output = plain_output(r["doc_id"], r["text"])
        want[r["doc_id"]] = (r["doc_id"], *cuts, sha(output), sha(r["text"] or ""))
    got = jobs.infilling_documents(spark, sf_mid).collect()
    assert {r["doc_id"]: tuple(r) for r in got} == want and len(got) == len(want)


def test_pieces_are_runs_of_whole_lines():
    text = b"aaaa\nbb\ncccccccccccc\n\nd"
    assert list(infilling.chunks(text, 8)) == [b"aaaa\nbb\n", b"cccccccc", b"cccc\n\nd"]
    assert list(infilling.chunks(b"")) == [b""]


def test_python_returns_no_texts(spark, capsys):
    """Texts going both ways between Spark and a worker can block each other for ever."""
    docs = spark.createDataFrame([(1, "a\nb\n")], "doc_id bigint, text string")
    infilling.digests(infilling.arranged_pieces(docs)).explain()
    infilling.texts(infilling.restored_pieces(infilling.arranged_pieces(docs))).explain()
    returned = re.findall(r"(?:MapInArrow|ArrowEvalPython) .*\[([^\[\]]*)\]", capsys.readouterr().out)
    assert returned and not [r for r in returned if re.search(r"\b(piece|text)#", r)]
