"""Packing documents into training batches with little padding.

Documents are cut into pieces of at most ``max_length`` tokens.  A dynamic
program over the histogram of piece lengths picks the bucket lengths for which
padding every piece up to its bucket costs the fewest tokens; batches inside a
bucket then hold as many pieces as the token budget allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.session import stored


def bucket_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """The at most ``buckets`` lengths that minimise total padding of ``{length: pieces}``, ascending."""
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if len(lengths) == 0:
        return []
    counts = np.array([histogram[n] for n in lengths.tolist()], dtype=np.float64)
    pieces = np.concatenate([[0.0], np.cumsum(counts)])
    tokens = np.concatenate([[0.0], np.cumsum(counts * lengths)])
    n = len(lengths)
    # padding[i, j]: lengths i..j-1 all padded to the longest of them.
    padding = np.full((n + 1, n + 1), np.inf)
    for j in range(1, n + 1):
        padding[:j, j] = (pieces[j] - pieces[:j]) * lengths[j - 1] - (tokens[j] - tokens[:j])
    best = np.full(n + 1, np.inf)
    best[0] = 0.0
    cuts = []
    for _ in range(min(buckets, n)):
        total = best[:, None] + padding
        cuts.append(total.argmin(axis=0))
        best = np.minimum(total.min(axis=0), np.inf)
    chosen, at = [], n
    for cut in reversed(cuts):
        chosen.append(int(lengths[at - 1]))
        at = int(cut[at])
        if at == 0:
            break
    return sorted(chosen)


def packed(docs: DataFrame, key: str = "doc_id", tokens: str = "tokens", max_length: int = 2048, buckets: int = 8,
           batch_tokens: int = 32_768, batches_per_slice: int = 256, seed: int = 17,
           ids: str | None = None, copy: str | None = None) -> DataFrame:
    """Assign every piece of every document to a batch.

    ``docs`` needs ``key`` and the document's number of ``tokens``.  Returns one
    row per piece: ``key``, ``piece`` (from 0), ``start`` and ``length`` in
    tokens, ``bucket_length`` (the length it is padded to), and the batch as
    ``slice`` and ``batch``, numbered within the bucket.  No batch exceeds
    ``batch_tokens`` after padding.  Batches form in seeded order within slices
    of about ``batches_per_slice`` batches, so only a slice's last batch can be
    short and no bucket is sorted in one task.  Documents without tokens (null
    or 0) keep one row of length 0 outside any batch.  Repeated rows are packed
    each on its own.

    ``ids`` names a column with the document's tokens themselves; every row then
    has those of its piece.  ``copy`` names a column that tells repeated
    documents apart; it is kept, and copies are placed independently.
    """
    if batch_tokens < max_length:
        raise ValueError("batch_tokens must hold at least one piece of max_length")
    total = F.coalesce(F.col(tokens), F.lit(0)).cast("bigint")
    count = F.greatest(F.lit(1), F.ceil(total / max_length)).cast("int")
    names, content = [key, *([copy] if copy else [])], [ids] if ids else []

    def part(piece: Column) -> Column:
        return F.struct(piece.alias("piece"), *[F.slice(c, piece * max_length + 1, F.lit(max_length)).alias(c)
                                                for c in content])

    pieces = (docs.select(*names, total.alias("_total"),
                          F.explode(F.transform(F.sequence(F.lit(0), count - 1), part)).alias("_part"))
              .select(*names, "_total", "_part.*")
              .withColumn("start", F.col("piece").cast("bigint") * max_length)
              .withColumn("length", F.least(F.lit(max_length), F.col("_total") - F.col("start")).cast("int"))
              .drop("_total"))
    # Token counts are dear, and the histogram and the batches both need them; the histogram reads lengths alone.
    pieces = stored(pieces, "pieces")
    # At most max_length rows, however large the corpus is.
    histogram = {r["length"]: r["count"] for r in pieces.filter("length > 0").groupBy("length").count().collect()}
    chosen = bucket_lengths(histogram, buckets)
    bucket, slices = F.lit(None).cast("int"), F.lit(1)
    for low, high in reversed(list(zip([0, *chosen], chosen))):
        rows = sum(n for length, n in histogram.items() if low < length <= high)
        inside = (F.col("length") > low) & (F.col("length") <= high)
        bucket = F.when(inside, high).otherwise(bucket)
        slices = F.when(inside, -(-rows // (batch_tokens // high * batches_per_slice))).otherwise(slices)
    place = F.xxhash64(F.lit(seed), *names, F.col("piece"))
    order = Window.partitionBy("bucket_length", "slice").orderBy("_place", *names, "piece")
    placed = (pieces.withColumn("bucket_length", bucket).withColumn("_place", place)
              .withColumn("slice", F.pmod(F.col("_place"), slices).cast("int")))
    filled = placed.filter("length > 0").withColumn(
        "batch", F.floor((F.row_number().over(order) - 1) / F.floor(F.lit(batch_tokens) / F.col("bucket_length"))))
    empty = placed.filter("length = 0").withColumn("batch", F.lit(None).cast("bigint"))
    columns = [*names, "piece", "start", "length", *content, "bucket_length"]
    return filled.select(*columns, "slice", "batch").unionByName(
        empty.select(*columns, F.lit(None).cast("int").alias("slice"), "batch"))
