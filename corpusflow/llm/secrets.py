"""Finding and redacting secrets in documents.

Three kinds have a fixed form: assignments to a name such as ``password``,
access-key ids and long runs of hexadecimal digits.  A fourth kind,
``random``, is found by how badly a byte-pair vocabulary compresses a string:
words, names and paths take few tokens for their length, random keys about one
token for every one or two characters.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.tasks import ship_code
from corpusflow.llm.vocabulary import encoding_of

KINDS = ["assign", "access", "hex", "random"]  # also the order of spans with equal starts
SPANS = "array<struct<kind:string,start:int,end:int>>"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")  # one of them is in every assignment
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Everything of the last two kinds and every random string lies inside such a run.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

DIGEST = re.compile(r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}"
                    r"|[0-9a-fA-F]{128})")
UUID = re.compile(r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
# What separators leave of a run; a UUID is one piece.
PIECE = re.compile(rf"(?<![A-Za-z0-9]){UUID.pattern}(?![A-Za-z0-9])|[A-Za-z0-9]+")
WORD_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SHORTEST = 20  # characters of a random string


def known_piece(piece: str, count_tokens: Callable[[str], int]) -> bool:
    """Digests, UUIDs, numbers, and names made of vocabulary words: random-looking or not, no secret."""
    if DIGEST.fullmatch(piece) or UUID.fullmatch(piece):
        return True
    parts = WORD_PARTS.findall(piece)
    # Nearly all strings of one or two letters are in a vocabulary, so a long piece of such parts is no name.
    if len(piece) > 3 and sum(map(len, parts)) < 3 * len(parts):
        return False
    return all(count_tokens(part.lower()) == 1 or count_tokens(" " + part.lower()) == 1 for part in parts)


def random_strings(run: str, count_tokens: Callable[[str], int], most_chars_per_token: float) -> list[tuple[int, int]]:
    """Random strings in a run, tried as all of it, stretches between known pieces, and single pieces.

    Of several pieces at least half the characters must be unknown and one a
    digit: separators alone make names such as constants look badly compressed.
    """
    pieces = [(m.start(), m.end(), known_piece(m.group(), count_tokens)) for m in PIECE.finditer(run)]
    stretches = [list(group) for known, group in groupby(pieces, key=lambda p: p[2]) if not known]
    if not stretches:
        return []
    unknown = [(a, b) for stretch in stretches for a, b, _ in stretch]
    tried = [(s[0][0], s[-1][1]) for s in stretches if len(s) > 1]
    if 2 * sum(b - a for a, b in unknown) >= len(run):
        tried.insert(0, (0, len(run)))
    tried = [(a, b) for a, b in tried if any(map(str.isdigit, run[a:b]))] + unknown
    return [(a, b) for a, b in tried
            if b - a >= SHORTEST and b - a < most_chars_per_token * count_tokens(run[a:b])]


def find_spans(text: str | None, count_tokens: Callable[[str], int], most_chars_per_token: float) -> list[tuple]:
    """(start, rank of kind, end) of every secret in one text, sorted; offsets in code points."""
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 6]
    runs = [(m.start(), m.end()) for m in RUN.finditer(text)]
    if runs:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        base = sorted(found)
        for at, end in runs:
            inside = []
            for a, b in random_strings(text[at:end], count_tokens, most_chars_per_token):
                if not any(start < at + b and at + a < stop for spans in (base, inside) for start, _, stop in spans):
                    inside.append((at + a, 3, at + b))
            found += inside
    return sorted(found)


def secret_spans(text: Column, vocabulary: dict[bytes, int], most_chars_per_token: float = 2.0) -> Column:
    """Spans of secrets in a text column: ``array<struct<kind, start, end>>`` in order of start.

    A null or empty text has no spans.  Kinds may overlap each other; a
    ``random`` span never overlaps one of a fixed form.  The vocabulary (under
    a megabyte) travels with the job.
    """
    ship_code()

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        encoding = []

        def count_tokens(run: str) -> int:
            if not encoding:  # built for the first candidate only
                encoding.append(encoding_of(vocabulary))
            return len(encoding[0].encode_ordinary(run))

        spans = [[{"kind": KINDS[kind], "start": start, "end": end}
                  for start, kind, end in find_spans(t.as_py(), count_tokens, most_chars_per_token)] for t in texts]
        return pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                                   ("end", pa.int32())])))

    return scan(text)


def redact(docs: DataFrame, vocabulary: dict[bytes, int], text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The same documents with every secret replaced by ``mask``; texts without secrets stay as they are.

    Overlapping spans are replaced as one.
    """
    spans = F.col("_spans")
    # The text after each merged group of spans starts where the furthest end so far lies.
    step = F.aggregate(
        spans, F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda acc, s: F.when(s["start"] >= acc["at"], F.struct(
            F.concat(acc["done"], F.substring(F.col(text), acc["at"] + 1, s["start"] - acc["at"]),
                     F.lit(mask)).alias("done"), s["end"].alias("at")))
        .otherwise(F.struct(acc["done"].alias("done"), F.greatest(acc["at"], s["end"]).alias("at"))),
        lambda acc: F.concat(acc["done"], F.substring(F.col(text), acc["at"] + 1, F.length(text))))
    cleaned = F.when(F.size("_spans") > 0, step).otherwise(F.col(text))
    return (docs.withColumn("_spans", secret_spans(F.col(text), vocabulary))
            .withColumn(text, cleaned).drop("_spans"))
