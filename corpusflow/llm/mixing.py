"""Mixing documents of several sources to target weights.

Every source's documents, in a seeded order, form one stream of words that is
cut into equal blocks.  The mix has a fixed number of blocks, which
Sainte-Lague apportionment hands out: a source with target t claims its j-th
block at quotient t / (2j - 1), and the highest quotients win.  Output shards
take the winners in turn, so each shard has a whole number of blocks of every
source and is itself a mix near the weights.  A source may pass through its
stream again up to ``max_repeats`` times.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.operators.ranking import running_sum_within

WORD = r"[^\x20\x09-\x0D]+"
MAX_SOURCES = 100_000  # rows of the one table that is handled outside Spark; more is an error, never a cut

Weights = Callable[[list[str | None]], list[float]]


def repeating_weights(*pattern: float) -> Weights:
    """Weights given in turn to the sources in code-point order, the null source last."""
    return lambda sources: [pattern[i % len(pattern)] for i in range(len(sources))]


def source_targets(sizes: list[int], weights: list[float], share: float, max_repeats: float) -> list[float]:
    """Words wanted of each source: ``share`` of all words by weight, none above ``max_repeats`` times its size.

    What a source cannot give is shared again among the others by weight.
    """
    left, targets = share * sum(sizes), [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    while open_sources:
        unit = left / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if unit * weights[i] > max_repeats * sizes[i]]
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def apportion(targets: list[float], blocks: int) -> np.ndarray:
    """Blocks per target when the ``blocks`` highest quotients t / (2j - 1) win (ties: the earlier target).

    The winners are all quotients above some bound, so a search for the bound
    finds every quota by division, however many blocks there are.
    """
    t = np.asarray(targets, float)
    quotas = np.zeros(len(t), np.int64)
    if not t.sum() > 0:
        return quotas
    low, high = 0.0, 4 * t.max()  # divisors: t / low gives too many blocks, t / high none
    for _ in range(200):
        middle = (low + high) / 2
        if not low < middle < high:
            break
        quotas = np.floor(t / middle + 0.5).astype(np.int64)
        low, high = (low, middle) if quotas.sum() <= blocks else (middle, high)
    quotas = np.floor(t / high + 0.5).astype(np.int64)
    for _ in range(int(blocks - quotas.sum())):  # only ties at the bound are left
        quotas[np.argmax(t / (2 * quotas + 1))] += 1
    return quotas


def block_plan(docs: DataFrame, weights: Weights, share: float = 1.5, max_repeats: float = 2.0,
               block_words: int = 32, shards: int = 64, seed: int = 17, key: str = "doc_id", text: str = "text",
               source: str = "source") -> DataFrame:
    """What the mix takes of every document, one row per document and pass over its source.

    Returns ``key``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``copy`` (pass, from 0), ``taken`` (words of this pass; only the last
    document a source gives is taken in part, from its start) and ``shard``.
    Documents the mix leaves out keep one row with ``taken`` 0 and a null
    ``shard``; so do null, empty and wordless texts.  A null source is a source
    of its own.  Equal seeds give equal plans.  Other columns are not read.
    """
    sized = docs.select(F.col(key), F.col(source).alias("source"),
                        F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("bigint").alias("size"))
    order = [F.xxhash64(F.lit(seed), F.col(key)).asc(), F.col(key).asc(), F.col("size").asc()]
    stream = running_sum_within(sized, ["source"], order, F.col("size"), "_end")
    totals = stream.groupBy("source").agg(F.max("_end").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    targets = source_targets(sizes, weights([r["source"] for r in totals]), share, max_repeats)
    blocks = round(sum(targets) / block_words)
    # Blocks of each source in the first shards together; more blocks never take one from a source.
    upto = np.array([apportion(targets, blocks * (s + 1) // shards) for s in range(shards)]).T.tolist()
    plan = docs.sparkSession.createDataFrame(
        [(r["source"], n, t, min(u[-1] * block_words, int(max_repeats * n)), u)
         for r, n, t, u in zip(totals, sizes, targets, upto)],
        "_source string, source_size bigint, target double, _quota bigint, _upto array<bigint>")
    placed = stream.join(plan, F.col("source").eqNullSafe(F.col("_source")))
    start = F.col("_end") - F.col("size") + F.col("copy") * F.col("source_size")
    taken = F.least(F.col("size"), F.greatest(F.lit(0), F.col("_quota") - F.col("_start")))
    # The block that holds a document's first word decides its shard.
    shard = F.size(F.filter("_upto", lambda n: n <= F.floor(F.col("_start") / block_words)))
    passes = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.col("_quota") / F.col("source_size")) - 1).cast("int"))
    passes = F.when(F.col("source_size") > 0, passes).otherwise(F.array(F.lit(0)))
    return (placed.withColumn("copy", F.explode(passes)).withColumn("_start", start).withColumn("taken", taken)
            .filter((F.col("taken") > 0) | (F.col("copy") == 0))
            .select(key, "source", "size", "source_size", "target", "copy", "taken",
                    F.when(F.col("taken") > 0, shard).cast("int").alias("shard")))


def taken_words(docs: DataFrame, weights: Weights, key: str = "doc_id", **options) -> DataFrame:
    """Per document, the words the mix takes of it in all passes together."""
    plan = block_plan(docs, weights, key=key, **options)
    first = F.col("copy") == 0
    # A second pass starts with the documents of the first, so a document's rows differ in copy alone.
    return (plan.groupBy(key, "source", "size", "source_size", "target")
            .agg(F.sum("taken").alias("taken"), F.sum(first.cast("int")).alias("_rows"))
            .withColumn("taken", (F.col("taken") / F.col("_rows")).cast("bigint"))
            .withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int"))))
            .select(key, "size", "source_size", "target", "taken", "source"))


def mix(docs: DataFrame, weights: Weights, key: str = "doc_id", text: str = "text", copy: str | None = None,
        **options) -> DataFrame:
    """The mixed documents themselves, with the columns of ``docs``: left-out ones go, repeated ones come twice.

    A document taken in part keeps its text up to its last taken word.  Rows
    that repeat a key are taken alike.  ``copy`` names a further column for the
    number of the copy, from 0.
    """
    plan = (block_plan(docs, weights, key=key, text=text, **options).filter(F.col("taken") > 0)
            .groupBy(F.col(key).alias("_key"), F.col("copy").alias("_copy")).agg(F.max("taken").alias("_taken"), F.max("size").alias("_size")))
    word_ends = F.split(F.col(text), r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", (F.col("_taken") + 1).cast("int"))
    part = F.array_join(F.slice(word_ends, F.lit(1), F.col("_taken").cast("int")), "")
    return (docs.join(plan, F.col(key).eqNullSafe(F.col("_key")))
            .withColumn(text, F.when(F.col("_taken") < F.col("_size"), part).otherwise(F.col(text)))
            .select(*docs.columns, *([F.col("_copy").alias(copy)] if copy else [])))
