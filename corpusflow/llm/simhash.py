"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; a bit is set when it is set in more than
half of the hashes of the document's word shingles.  Documents whose
fingerprints differ in at most two bits are near copies.

Candidates come from a segment-popcount embedding: the number of set bits in
each of thirty-two 2-bit segments.  One differing bit moves one count by one, so
two fingerprints at two bits or fewer lie within Manhattan distance two, a lower
bound on their Hamming distance.  Two such points always share a grid cell
when each is entered in its own cell and in the cells one step away, which
makes the range join an equality join; the bits decide afterwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.components import connected_components
from corpusflow.llm.tasks import map_text, utf8_values
from corpusflow.session import checkpoint

MAX_BITS = 2  # the grid below is exact up to this distance
LOW_BITS = 0x5555555555555555  # the low bit of every 2-bit segment


def text_fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of one UTF-8 text over its lower-cased word shingles; 0 without words."""
    words = (text or b"").lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[:len(words) - span].tolist(),
                                                                 ends[span:].tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    major = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(major, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` and ``digest`` (Spark's xxhash64 of the text, both long) of every document; null counts as empty."""
    def batch(rows: pa.RecordBatch) -> list:
        texts = utf8_values(rows.column(1))
        prints = [text_fingerprint(t, shingle_words) for t in texts]
        digests = np.array([xxhash.xxh64_intdigest(t or b"", 42) for t in texts], np.uint64).view(np.int64)
        return [rows.column(0), pa.array(prints, pa.int64()), pa.array(digests)]

    kind = dict(docs.dtypes)[key]
    return map_text(docs, [key, text], f"`{key}` {kind}, fingerprint bigint, digest bigint", batch)


def segment_counts(fingerprint: Column) -> Column:
    """The set bits of each 2-bit segment, as the thirty-two 2-bit digits of one long."""
    low, high = F.lit(LOW_BITS), F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(LOW_BITS))
    low = fingerprint.bitwiseAND(low)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of distinct ``fingerprint`` values that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 0 to {MAX_BITS}")
    points = prints.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"),
                           F.bit_count("fingerprint").alias("ones"))

    def neighbours(step: int) -> list[Column]:
        """The cells one step up or down each segment; null where its count (0 to 2) is at the end."""
        cells = []
        for i in range(32):
            digit = F.shiftrightunsigned("counts", 2 * i).bitwiseAND(F.lit(3))
            near, far = (0, 1) if step > 0 else (1, 2)  # 0 and 1 differ in the low bit, 1 and 2 in both
            flip = F.when(digit == near, F.shiftleft(F.lit(1).cast("bigint"), 2 * i)) \
                .when(digit == far, F.shiftleft(F.lit(3).cast("bigint"), 2 * i))
            cells.append(F.when(flip.isNotNull(), F.struct(F.col("counts").bitwiseXOR(flip).alias("cell"),
                                                           F.lit(step).alias("step"))))
        return cells

    up, down = neighbours(1), neighbours(-1)
    own = F.struct(F.col("counts").alias("cell"), F.lit(0).alias("step"))

    def entered(cells: list[Column], side: str) -> DataFrame:
        return (points.select("*", F.explode(F.array(own, *cells)).alias("at")).filter(F.col("at").isNotNull())
                .select("at.cell", F.col("at.step").alias(f"step_{side}"), F.col("counts").alias(f"counts_{side}"),
                        F.col("ones").alias(f"ones_{side}"), F.col("fingerprint").alias(side)))

    # The pair is taken from the side with fewer set bits (ties: the smaller value), which reaches the
    # other by no step (same cell) or by one step up; further shared cells only repeat the pair.
    first = (F.col("ones_a") < F.col("ones_b")) | ((F.col("ones_a") == F.col("ones_b")) & (F.col("a") < F.col("b")))
    same_cell = F.col("counts_a") == F.col("counts_b")
    route = F.when(same_cell, (F.col("step_a") == 0) & (F.col("step_b") == 0)).otherwise(F.col("step_a") == 1)
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (entered(up, "a").join(entered(up + down, "b"), "cell").filter(near & first & route)
            .select("a", "b").distinct())


def _grouped(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """The fingerprints of all documents with the smallest key of each one's group as ``component_id``."""
    prints = checkpoint(fingerprints(docs, key, text, shingle_words))
    # One row per distinct fingerprint: a hundred thousand exact copies are one node.
    nodes = checkpoint(prints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    pairs = near_pairs(nodes, max_bits)
    groups = connected_components(pairs).select(F.col("node").alias("fingerprint"), "component")
    labelled = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(labelled.join(least, "component").select("fingerprint", "component", "component_id"), "fingerprint")


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Every document with its fingerprint and the group of documents it is linked to, directly or not.

    Returns ``key``, ``fingerprint`` (long) and ``component_id``, the smallest
    key of the group (its own without links; null if no row of the group has a
    key).  Documents with equal fingerprints are linked; texts that are null,
    empty or without words share fingerprint 0 and so form one group.  Repeated
    rows come back as often as they are given; an empty table gives an empty
    result.  Other columns are not read.
    """
    return _grouped(docs, key, text, shingle_words, max_bits).select(key, "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near copies stays, whole: the one with the smallest key (ties: any one text).

    Of rows that repeat key and text one stays; different texts under one key
    are different documents.
    """
    row = [F.col(key).alias("_key"), F.col("digest").alias("_digest")]
    found = checkpoint(_grouped(docs, key, text, shingle_words, max_bits).groupBy("component", *row)
                       .agg(F.count(F.lit(1)).alias("_rows")))
    best = found.groupBy("component").agg(F.min(F.struct(F.col("_key").isNull(), "_key", "_digest")).alias("_best"))
    stays = F.col("_best._key").eqNullSafe(F.col("_key")) & (F.col("_best._digest") == F.col("_digest"))
    # Documents without copies are not in this table, so it is small where copies are rare.
    fate = checkpoint(found.join(best, "component").withColumn("_stays", stays)
                      .filter(~F.col("_stays") | (F.col("_rows") > 1)).select("_key", "_digest", "_stays"))
    # Packed into one column, the documents may have columns of any name.
    packed = docs.select(F.struct("*").alias("_doc"), F.col(key).alias("_key"),
                         F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_digest"))

    def same(other: DataFrame) -> Column:
        return packed["_key"].eqNullSafe(other["_key"]) & (packed["_digest"] == other["_digest"])

    repeated = fate.filter("_stays")
    alone = packed.join(fate, same(fate), "left_anti")
    once = packed.join(repeated, same(repeated), "left_semi").dropDuplicates(["_key", "_digest"])
    return alone.unionByName(once).select("_doc.*")
