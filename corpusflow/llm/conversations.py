"""Repairing the structure of conversations at the least cost.

A conversation may start with a system turn and then alternates between user
and assistant, ending with the assistant.  A generalised LR parser reads the
turns of a damaged one with every edit at once: a turn may be kept, given
another role or deleted, and empty turns may be inserted.  Its stacks share
their lower parts, and of stacks that are equal only the cheapest reading stays
(ties: the first edits in alphabetical order), so the work is linear in turns.

A conversation's turns are brought together in order by one shuffle and are
streamed, first to find the edits and, sorted again inside the task, to apply
them.  A very long conversation is one task's work, because the digest of its
text can't be divided, but only its edits are ever held in memory.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.tasks import stream_rows

ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}  # initials that may follow each other
RETELL, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs of another role, a deletion, an insertion and a cut-off text

# The LR automaton of  C -> (nothing) | T | s T,  T -> P | T P,  P -> u a.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (5, "u"): 2, (6, "u"): 2}
REDUCE = {3: ("P", 2), 4: ("T", 1), 7: ("T", 2)}
GOTO = {(0, "P"): 4, (1, "P"): 4, (5, "P"): 7, (6, "P"): 7, (0, "T"): 5, (1, "T"): 6}
ACCEPT = {0, 5, 6}

Stack = tuple  # (state, stack below); equal stacks are one
VISIBLE = re.compile(r"[^\x20\x09-\x0D]")


def shifted(stack: Stack, initial: str) -> Stack | None:
    """The stack after reading a role initial and all reductions; None if it can't come here."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        symbol, length = REDUCE[stack[0]]
        for _ in range(length):
            stack = stack[1]
        stack = (GOTO[stack[0], symbol], stack)
    return stack


class Repair:
    """The cheapest edits of a conversation, turn by turn: K keep, R other role, D delete, I insert."""

    def __init__(self):
        self.readings: dict[Stack, tuple[int, str]] = {(0, None): (0, "")}
        self.settled: list[str] = []  # edits all readings agree on
        self._insert()

    def _insert(self) -> None:
        """Any number of inserted turns; more than two never pay."""
        todo = list(self.readings)
        while todo:
            stack = todo.pop()
            cost, edits = self.readings[stack]
            for initial in ROLES:
                self._offer(self.readings, shifted(stack, initial), (cost + INSERT, edits + "I"), todo)

    @staticmethod
    def _offer(readings: dict, stack: Stack | None, reading: tuple[int, str], changed: list | None = None) -> None:
        if stack is not None and (stack not in readings or reading < readings[stack]):
            readings[stack] = reading
            if changed is not None:
                changed.append(stack)

    def read(self, initial: str, fault: str | None) -> None:
        after: dict[Stack, tuple[int, str]] = {}
        extra = CUT_OFF if fault == "truncated" else 0
        for stack, (cost, edits) in self.readings.items():
            self._offer(after, stack, (cost + DELETE, edits + "D"))
            if fault in ("blank", "duplicate"):
                continue
            self._offer(after, shifted(stack, initial), (cost + extra, edits + "K"))
            for role in ROLES:
                self._offer(after, shifted(stack, role), (cost + RETELL + extra, edits + "R"))
        self.readings = after
        self._insert()
        if min(len(edits) for _, edits in self.readings.values()) > 64:
            common = os.path.commonprefix([edits for _, edits in self.readings.values()])
            self.settled.append(common)
            self.readings = {s: (cost, edits[len(common):]) for s, (cost, edits) in self.readings.items()}

    def best(self) -> tuple[int, str]:
        cost, edits = min(reading for stack, reading in self.readings.items() if stack[0] in ACCEPT)
        return cost, "".join(self.settled) + edits


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal"]
SUMMARY = f"{', '.join(f'{c} bigint' for c in COUNTS)}, cost bigint, audit string"


def planned(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """All turns in order, each conversation led by a row (``position`` -1) with its counts and its cheapest edits.

    ``conversations`` needs ``key``, ``turn``, ``role`` and ``text``.  Turns go
    by their number, those without one first, then by role and text.  Null
    roles and texts count as empty.  A turn is 'blank' without a visible
    character, 'duplicate' if its role and text came before, or 'truncated' if
    it doesn't end with '.', '!' or '?'.
    """
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn"))
    rows = conversations.select(
        F.col(key).alias("key"), F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("said", F.xxhash64("role", "text"))
    # Only what is said more than once; copies are counted before they are moved.
    firsts = (rows.groupBy("key", "said").agg(F.min(turn).alias("first"), F.count(F.lit(1)).alias("times"))
              .filter("times > 1").select(F.col("key").alias("_key"), F.col("said").alias("_said"), "first"))
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("said") == F.col("_said"))
    order = ["key", F.asc_nulls_first("turn"), "role", "text"]
    ordered = (rows.join(firsts, same, "left")
               .select("key", "turn", "role", "text", F.coalesce(turn > F.col("first"), F.lit(False)).alias("repeated"))
               .repartition("key").sortWithinPartitions(*order))

    def find(turns: Iterator[dict]) -> Iterator[dict]:
        row = next(turns, None)
        while row is not None:
            key, before, position = row["key"], None, 0
            repair, numbers, count = Repair(), [], dict.fromkeys(COUNTS, 0)
            while row is not None and row["key"] == key:
                visible = VISIBLE.findall(row["text"][-64:]) or VISIBLE.findall(row["text"])
                same = before is not None and all(before[c] == row[c] for c in ("turn", "role", "text"))
                fault = ("blank" if not visible else "duplicate" if row["repeated"] or same
                         else "truncated" if visible[-1] not in ".!?" else None)
                if fault:
                    count[fault] += 1
                count["illegal"] += before is not None and before["role"][:1] + row["role"][:1] not in LEGAL
                if row["turn"] is not None:
                    if not numbers:
                        numbers = [row["turn"], row["turn"], 1]
                    elif numbers[1] != row["turn"]:
                        numbers = [numbers[0], row["turn"], numbers[2] + 1]
                repair.read(row["role"][:1], fault)
                yield {"key": key, "position": position, "turn": row["turn"], "role": row["role"], "text": row["text"]}
                before, position, row = row, position + 1, next(turns, None)
            if numbers:
                count["gaps"] = numbers[1] - numbers[0] + 1 - numbers[2]
            cost, audit = repair.best()
            yield {"key": key, "position": -1, **count, "cost": cost, "audit": audit}

    kind = dict(rows.dtypes)["key"]
    return stream_rows(ordered, find, f"key {kind}, position bigint, turn bigint, role string, text string, {SUMMARY}") \
        .sortWithinPartitions("key", "position")


def _applied(rows: Iterator[dict]) -> Iterator[tuple[dict, Iterator[dict]]]:
    """Each conversation's leading row with the stream of its repaired turns, which must be read before the next."""
    lead = next(rows, None)
    while lead is not None:
        def repaired() -> Iterator[dict]:
            expected, position = "u", 0
            for edit in lead["audit"]:
                row = {"turn": None, "role": "", "text": ""} if edit == "I" else next(rows)
                if edit == "D":
                    continue
                role = row["role"] if edit == "K" else ROLES[expected]
                expected = "a" if role[:1] == "u" else "u"
                yield {"key": lead["key"], "position": position, "turn": row["turn"], "role": role, "text": row["text"],
                       "edit": edit}
                position += 1

        yield lead, repaired()
        lead = next(rows, None)


def repaired_turns(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns of the repaired conversations: ``key``, ``position``, ``turn``, ``role``, ``text`` and ``edit``."""
    def turns(rows: Iterator[dict]) -> Iterator[dict]:
        for _, repaired in _applied(rows):
            yield from repaired

    plan = planned(conversations, key)
    kind = dict(plan.dtypes)["key"]
    return stream_rows(plan, turns, f"key {kind}, position bigint, turn bigint, role string, text string, edit string") \
        .withColumnRenamed("key", key)


def repair_report(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation its faults, the cost and edits of the repair, and the SHA-256 of the repaired text."""
    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        for lead, repaired in _applied(rows):
            text = hashlib.sha256()
            for turn in repaired:
                text.update(f"{chr(10) if turn['position'] else ''}{turn['role']}:{turn['text']}".encode())
            yield {**lead, "repaired_sha256": text.hexdigest()}

    plan = planned(conversations, key)
    kind = dict(plan.dtypes)["key"]
    return stream_rows(plan, digest, f"key {kind}, {SUMMARY}, repaired_sha256 string").withColumnRenamed("key", key)
