"""Splitting a corpus into output shards under a byte limit by extendible hashing.

A shard is a prefix of the bits of the documents' key hashes.  Only a prefix
whose documents exceed the limit is split on one more bit, so shards differ in
depth, and a corpus that grows splits the full shards and leaves the rest.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.operators.ranking import running_sum_within
from corpusflow.session import checkpoint

HASH_BITS = 64


def _prefix(depth: Column) -> Column:
    """The first ``depth`` bits of ``_hash`` as a number."""
    return F.when(depth == 0, F.lit(0).cast("bigint")).otherwise(
        F.call_function("shiftrightunsigned", F.col("_hash"), F.lit(HASH_BITS) - depth))


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text", spare_bits: int = 5,
                  ) -> DataFrame:
    """``key``, ``bytes`` (UTF-8 length; null: 0), ``shard``, ``shard_bytes`` and ``shard_rows`` of every document.

    ``shard`` is the bit string of the prefix, empty when everything fits into
    one shard.  Every shard holds at most ``max_bytes`` unless it is a single
    larger document.  Rows that repeat a key cannot be told apart by their
    hash; where they alone exceed the limit, they are divided into pages named
    ``bits/page``.  Null keys are one key.  Other columns are not read.
    """
    rows = checkpoint(docs.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint").alias("bytes"),
                                  F.xxhash64(key).alias("_hash")))
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    top, low = max(0, math.ceil(math.log2(max(1.0, total / max_bytes)))) + spare_bits, 0
    open_rows, done = rows, None
    while True:
        high = min(HASH_BITS, top)
        # One row per fine cell, then the sums of all its ancestors: the shallowest that fits is the shard.
        cells = (open_rows.groupBy(_prefix(F.lit(high)).alias("_cell"))
                 .agg(F.sum("bytes").alias("_bytes"), F.count(F.lit(1)).alias("_rows")))
        above = (cells.withColumn("_depth", F.explode(F.sequence(F.lit(low), F.lit(high))))
                 .withColumn("_at", F.call_function("shiftrightunsigned", F.col("_cell"), F.lit(high) - F.col("_depth"))))
        sums = (above.groupBy("_depth", "_at").agg(F.sum("_bytes").alias("shard_bytes"),
                                                   F.sum("_rows").alias("shard_rows"))
                .filter((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1)))
        leaves = (above.select("_cell", "_depth", "_at").join(sums, ["_depth", "_at"])
                  .groupBy("_cell").agg(F.min_by(F.struct("_depth", "_at", "shard_bytes", "shard_rows"), "_depth")
                                        .alias("_leaf")))
        found = checkpoint(open_rows.withColumn("_cell", _prefix(F.lit(high))).join(leaves, "_cell", "left").drop("_cell"))
        bits = F.when(F.col("_leaf._depth") == 0, "").otherwise(
            F.expr("right(lpad(bin(_leaf._at), 64, '0'), _leaf._depth)"))
        settled = found.filter(F.col("_leaf").isNotNull()).select(
            key, "bytes", bits.alias("shard"), "_leaf.shard_bytes", "_leaf.shard_rows")
        done = settled if done is None else done.unionByName(settled)
        open_rows = found.filter(F.col("_leaf").isNull()).drop("_leaf")
        if open_rows.isEmpty():
            return done
        if high == HASH_BITS:
            return done.unionByName(_pages(open_rows, max_bytes, key))
        low, top = high + 1, high + 1 + spare_bits


def _pages(rows: DataFrame, max_bytes: int, key: str) -> DataFrame:
    """Overflow pages for rows of equal hashes: a page starts where the running size enters its half of the limit."""
    summed = running_sum_within(rows, ["_hash"], [F.col("bytes").asc()], F.col("bytes"), "_end")
    # Rows up to half the limit start inside a page of half the limit, so a page never exceeds the whole;
    # larger rows get a page each.
    large = F.col("bytes") > max_bytes // 2
    page = F.floor((F.col("_end") - F.col("bytes")) / F.greatest(F.lit(1), F.lit(max_bytes // 2)))
    named = summed.withColumn("shard", F.concat(F.lpad(F.bin("_hash"), 64, "0"), F.lit("/"),
                                                F.when(large, F.concat(F.lit("row-"), F.col("_end"))).otherwise(page.cast("string"))))
    sizes = named.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count(F.lit(1)).alias("shard_rows"))
    return named.join(sizes, "shard").select(key, "bytes", "shard", "shard_bytes", "shard_rows")
