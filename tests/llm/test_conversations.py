"""Conversation repair against an exhaustive search over all edits."""

from __future__ import annotations

import functools
import hashlib
import random
import re

from corpusflow.llm import conversations

WHOLE = re.compile(r"(s?(ua)+)?")


def faults(turns):
    """The first fault of every (turn, role, text), by the written rules."""
    found, seen = [], set()
    for _, role, text in turns:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        found.append("blank" if not visible else "duplicate" if (role, text) in seen
                     else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Cost and edits of the best repair, from trying every edit at every turn and up to two insertions before each."""
    found = faults(turns)

    @functools.cache
    def search(i, last, inserted):
        """``last`` is the initial of the last turn kept, '' at the start."""
        options = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def follow(cost, edit, initial):
            if last + initial in ("s", "u", "su", "ua", "au"):
                rest = search(i, initial, inserted + 1) if edit == "I" else search(i + 1, initial, 0)
                options.append((cost + rest[0], edit + rest[1]))

        if i < len(turns):
            rest = search(i + 1, last, 0)
            options.append((4 + rest[0], "D" + rest[1]))
            if found[i] not in ("blank", "duplicate"):
                cut = 3 * (found[i] == "truncated")
                follow(cut, "K", turns[i][1][:1] or "?")
                follow(3 + cut, "R", "u")
                follow(3 + cut, "R", "a")
        if inserted < 2:
            follow(3, "I", "u")
            follow(3, "I", "a")
        return min(options, default=(10**6, ""))

    return search(0, "", 0)


def test_repairs_are_the_cheapest(spark):
    # Made-up chat turns, with faults of every kind.
    rng = random.Random(2)
    rows = []
    for conv in range(250):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "", "tool"])
            rows.append((conv, turn, role, rng.choice(["Yes.", "No!", "Why?", "Cut", " ", "", f"Own {conv} {turn}. \n"])))
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = {r["conv_id"]: r for r in conversations.repair_report(df).collect()}
    turns = {}
    for conv, *turn in rows:
        turns.setdefault(conv, []).append(tuple(turn))
    assert set(got) == set(turns)
    for conv, these in turns.items():
        r, found = got[conv], faults(these)
        assert (r["cost"], r["audit"]) == cheapest(these), these
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [found.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(these, these[1:])]
        assert r["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs) and r["gaps"] == 0
    texts = {}
    for r in sorted(conversations.repaired_turns(df).collect(), key=lambda r: (r["conv_id"], r["position"])):
        texts.setdefault(r["conv_id"], []).append(r)
    for conv, r in got.items():
        after = texts.get(conv, [])
        assert WHOLE.fullmatch("".join(t["role"][:1] for t in after))
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{t['role']}:{t['text']}" for t in after).encode()).hexdigest()
        assert "".join(t["edit"] for t in after) == r["audit"].replace("D", "")


def test_gaps_missing_numbers_and_repeats(spark):
    rows = [(1, 9, "assistant", "B."), (1, None, "system", "S."), (1, 3, "user", "A."), (1, 3, "user", "A."),
            (2, None, None, None), (None, 0, "user", "Hi."), (None, 1, "assistant", "Ho.")]
    df = spark.createDataFrame([(*r, 5) for r in rows], "conv_id bigint, turn int, role string, text string, cost int")
    got = {r["conv_id"]: (r["gaps"], r["duplicate"], r["blank"], r["cost"], r["audit"])
           for r in conversations.repair_report(df).collect()}
    assert got == {1: (5, 1, 0, 4, "KKDK"), 2: (0, 0, 1, 4, "D"), None: (0, 0, 0, 0, "KK")}
    assert conversations.repair_report(df.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    n = 40_000
    df = spark.range(n).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                   "concat('Turn ', id, if(id % 1000 = 0, '', '.')) AS text")
    [r] = conversations.repair_report(df).collect()
    assert (r["cost"], r["truncated"], r["audit"]) == (3 * n // 1000, n // 1000, "K" * n)
