"""Documents linked by shared shingles, against all pairs."""

from __future__ import annotations

import random
import re

import pytest

from corpusflow.llm import jaccard, jobs


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def plain_groups(texts):
    """Smallest reachable id per document from all pairs."""
    sets = {i: plain_set(t) for i, t in texts.items()}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets, key=lambda i: len(sets[i]))
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            if 100 * len(sets[a]) < 85 * len(sets[b]):
                break
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def documents():
    """Made-up texts of many lengths with edits around the limit, chains of edits, and a passage most texts share."""
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeé", k=4)) for _ in range(400)]
    passage = rng.choices(vocabulary, k=40)
    texts = []
    for _ in range(70):
        words = rng.choices(vocabulary, k=rng.choice([1, 3, 4, 8, 12, 20, 35, 60, 150, 400]))
        if rng.random() < 0.6:
            words = words[:len(words) // 2] + passage + words[len(words) // 2:]
        texts.append(words)
        for _ in range(rng.choice([0, 1, 1, 6])):
            words = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 30))):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(words)
    rng.shuffle(texts)
    rows = {i: rng.choice([" ", "\n", " \t"]).join(words) for i, words in enumerate(texts)}
    return rows | {5000: None, 5001: "", 5002: " \n", 5003: rows[3].upper(), 5004: "one one one one one one", 5005: "one one one one"}


def test_groups_match_all_pairs(spark):
    texts = documents()
    rows = [(i, t, i) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, *rows[:5]], "doc_id bigint, text string, set bigint")
    got = jaccard.linked_documents(docs).collect()
    assert len(got) == len(rows) + 5
    want = plain_groups(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == want
    assert len({c for _, c in want.values()}) < len(want) - 60
    assert jaccard.linked_documents(docs.limit(0)).count() == 0


def test_boxes_of_a_crowded_cell(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BOX", 8)
    texts = {i: t for i, t in documents().items() if t}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.linked_documents(docs).collect()}
    assert got == plain_groups(texts)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_given_documents_match_all_pairs(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in jobs.table(spark, data_dir, "documents").select("doc_id", "text").collect()}
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jobs.linked_documents(spark, data_dir).collect()}
    assert got == plain_groups(texts)


def test_the_same_sets_are_compared_in_one_cell(spark, monkeypatch):
    compared = []

    def watched(members, nearest=False, close_pairs=jaccard.close_pairs):
        sets = {}
        for row in members.select("cell", "set").collect():
            sets.setdefault(row["cell"], []).append(row["set"])
        compared.append([tuple(sorted(found)) for found in sets.values()])
        return close_pairs(members, nearest)

    monkeypatch.setattr(jaccard, "close_pairs", watched)
    rows = list(documents().items())
    jaccard.linked_documents(spark.createDataFrame(rows + rows[:40], "doc_id bigint, text string"))
    assert compared and all(len(cells) == len(set(cells)) for cells in compared)


def test_open_cells_with_repeated_rows(spark):
    cells = {1: [10, 10, 11, 11, 13, 13], 2: [10, 10, 12, 12, 13, 13], 3: [10, 10, 12, 12, 13, 13], 4: [10, 13], 5: [14, 15]}
    rows = [(cell, number, min(number, 14)) for cell, sets in cells.items() for number in sets]
    members = spark.createDataFrame(rows, "cell bigint, set bigint, component bigint")
    assert sorted(r["cell"] for r in jaccard.open_cells(members).collect()) == [1, 2, 4]


def test_only_pairs_with_room_are_verified(spark):
    words = [f"w{i}" for i in range(300)]
    texts = {1: " ".join(words), 2: " ".join(words[:295]), 3: " ".join(words[:30] + words[:29:-1]), 4: None, 5: ""}
    found = jaccard.shingle_sets(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), "doc_id", "text")
    number = {r["key"]: r["set"] for r in found.collect()}
    pairs = spark.createDataFrame([(number[1], number[2]), (number[1], number[3])], "a bigint, b bigint")
    kept = jaccard.with_room(pairs, found.filter("size > 0").unionByName(found.filter("size > 0")))
    assert [tuple(r) for r in kept.collect()] == [(number[1], number[2])]
