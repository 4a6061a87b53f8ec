"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Each paragraph is hashed to a vector of numbers, and a document's fingerprint is
the sum of its paragraphs' vectors modulo powers of two.  So the order of the
paragraphs does not matter, and adding or deleting one is an addition or
subtraction that needs no other text.

The vector has two parts.  ``WIDE`` numbers of 60 bits come from hashes of the
whole paragraph and tell different documents apart.  The others count, for
each bit of the hashes of the paragraph's pieces, how much text has it set; two
such 29-bit counters share one number, each with a spare bit for its carry.
Documents with much text in common have close counters.  Pieces are short and
end where the text itself says so, so an edit changes only those around it,
also in a long paragraph without sentences or blanks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = 8
GROUPS = 30  # bits i and i + 30 of a piece's hash are counted in group i
FIELDS = 2
FIELD = 30
LANE = 1 << 29
WIDE_MASK = (1 << 60) - 1
ONES = sum(1 << (FIELD * f) for f in range(FIELDS))
LANES_MASK = ONES * (LANE - 1)
LENGTH = WIDE + GROUPS + 1  # the last number is the total weight of all pieces
PARAGRAPH_ENDS = r"[\x20\x09\x0B-\x0D]*\n[\x20\x09-\x0D]*"
# About every tenth character of a text in Latin, Cyrillic, Chinese or Japanese script can end a piece.
PIECES = r"(?s).{32,128}?(?<=[dluDLU05\p{P}\u0434\u043B\u3044\u306E\u306F\u4E00-\u4EFF])|.{1,128}"


def _masks() -> list[int]:
    return [WIDE_MASK] * WIDE + [LANES_MASK] * GROUPS + [LANE - 1]


def _numbers(values: list[int]) -> Column:
    return F.array(*[F.lit(v).cast("bigint") for v in values])


def fingerprint(text: Column) -> Column:
    """``array<bigint>`` of the text's paragraphs (its non-blank lines, outer blanks removed).

    Null, empty and blank texts have the zero vector.
    """
    paragraphs = F.filter(F.split(F.trim(F.coalesce(text, F.lit(""))), PARAGRAPH_ENDS), lambda p: p != "")
    wide = F.aggregate(
        paragraphs, _numbers([0] * WIDE),
        lambda total, p: F.array(*[(F.get(total, F.lit(i)) + F.xxhash64(F.lit(i), p).bitwiseAND(F.lit(WIDE_MASK)))
                                   .bitwiseAND(F.lit(WIDE_MASK)) for i in range(WIDE)]))
    # A piece weighs the root of its length: squared distances then measure text.
    pieces = F.transform(
        F.flatten(F.transform(paragraphs, lambda p: F.regexp_extract_all(p, F.lit(PIECES), F.lit(0)))),
        lambda s: F.struct(F.xxhash64(s).alias("hash"), F.ceil(F.sqrt(F.length(s))).alias("weight")))
    counted = F.aggregate(
        pieces, _numbers([0] * (GROUPS + 1)),
        lambda total, s: F.array(
            *[(F.get(total, F.lit(i)) + F.shiftrightunsigned(s["hash"], i).bitwiseAND(F.lit(ONES)) * s["weight"])
              .bitwiseAND(F.lit(LANES_MASK)) for i in range(GROUPS)],
            (F.get(total, F.lit(GROUPS)) + s["weight"]).bitwiseAND(F.lit(LANE - 1))))
    return F.concat(wide, counted)


def add(left: Column, right: Column) -> Column:
    """The fingerprint of both documents' paragraphs together."""
    masks = _masks()
    return F.array(*[(F.get(left, F.lit(i)) + F.get(right, F.lit(i))).bitwiseAND(F.lit(masks[i]))
                     for i in range(LENGTH)])


def remove(whole: Column, part: Column) -> Column:
    """The fingerprint that is left when the paragraphs of ``part`` are deleted from ``whole``."""
    masks = _masks()
    # Every counter first gets its modulus (the spare bit), so none borrows from the next.
    spare = [WIDE_MASK + 1] * WIDE + [ONES * LANE] * GROUPS + [LANE]
    return F.array(*[(F.get(whole, F.lit(i)) + F.lit(spare[i]) - F.get(part, F.lit(i))).bitwiseAND(F.lit(masks[i]))
                     for i in range(LENGTH)])


def _balances(vector: Column) -> Column:
    """Per counter, the weight of text with the bit set minus that without, between -LANE/2 and LANE/2."""
    total = F.get(vector, F.lit(LENGTH - 1))

    def balance(packed: Column, field: int) -> Column:
        count = F.shiftrightunsigned(packed, FIELD * field).bitwiseAND(F.lit(LANE - 1))
        return F.pmod(count * 2 - total + LANE // 2, F.lit(LANE)) - LANE // 2

    return F.flatten(F.transform(F.slice(vector, WIDE + 1, GROUPS),
                                 lambda packed: F.array(*[balance(packed, f) for f in range(FIELDS)])))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of text the two documents have in common, from 0 to 1; equal fingerprints give 1."""
    pairs = F.zip_with(_balances(left), _balances(right), lambda a, b: F.struct(
        (a * b).cast("double").alias("common"), (a * a + b * b).cast("double").alias("both")))
    sums = F.aggregate(pairs, F.struct(F.lit(0.0).alias("common"), F.lit(0.0).alias("both")),
                       lambda acc, x: F.struct((acc["common"] + x["common"]).alias("common"),
                                               (acc["both"] + x["both"]).alias("both")),
                       lambda acc: F.when(acc["both"] > 0, 2 * acc["common"] / acc["both"]).otherwise(F.lit(0.0)))
    return F.when(left == right, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), sums)))


def as_text(vector: Column) -> Column:
    """The fingerprint in hexadecimal digits, fifteen per number."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 15, "0")), ""))
