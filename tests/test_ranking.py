"""Skew-safe positions within groups, against a plain window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows
from corpusflow.operators.ranking import dense_rank_all, row_number_within, running_last_within


def test_hot_group_positions_match_window(spark):
    data = [("hot", i % 37, f"p{i:04d}") for i in range(2000)] + [("cold", i % 3, f"q{i}") for i in range(15)]
    data += [(None, 1, "z1"), (None, 0, "z0")]
    df = spark.createDataFrame(data, "g string, score int, path string")
    order = [F.col("score").desc(), F.col("path").asc()]
    got = {(r["g"], r["path"]): r["position"] for r in rows(row_number_within(df, ["g"], order, partitions=8))}
    want = {(r["g"], r["path"]): r["position"] for r in rows(df.withColumn(
        "position", F.row_number().over(Window.partitionBy("g").orderBy(*order))))}
    assert got == want


def test_dense_rank_all_with_nulls(spark):
    df = spark.createDataFrame([("a", 2.0), ("b", 3.0), ("c", 2.0), ("d", None), ("e", 1.0)], "k string, v double")
    got = {r["k"]: r["rank"] for r in rows(dense_rank_all(df, "v"))}
    assert got == {"b": 1, "a": 2, "c": 2, "e": 3, "d": 4}


def test_running_last_spans_slices_of_a_hot_group(spark):
    # A hot group of 3000 rows over 8 slices, sparse fields, a null group key, and a cold group
    # whose first rows set nothing.
    data = [("hot", i, i if i % 7 == 0 else None, None if i % 11 else {"n": i}) for i in range(3000)]
    data += [("cold", i, None if i < 2 else i, None) for i in range(5)] + [(None, 1, 5, None), (None, 2, None, None)]
    df = spark.createDataFrame(data, "g string, seq int, a int, s struct<n:int>")
    got = {(r["g"], r["seq"]): (r["a"], r["s"]) for r in rows(running_last_within(df, ["g"], "seq", ["a", "s"],
                                                                                   partitions=8))}
    want, last = {}, {}
    for g, seq, a, s in sorted(data, key=lambda r: (str(r[0]), r[1])):
        prev = last.get(g, (None, None))
        cur = (a if a is not None else prev[0], s if s is not None else prev[1])
        last[g] = cur
        want[(g, seq)] = cur
    assert got == want


def test_many_rows_with_a_column_the_order_ignores(spark):
    # Enough rows that range boundaries come from a sample, plus a column no ordering uses.
    n = 120_000
    df = spark.range(n).select((F.col("id") % 3).cast("string").alias("g"), F.col("id").alias("seq"),
                               F.when(F.col("id") % 5 == 0, F.col("id")).alias("a"),
                               F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    numbered = row_number_within(df, ["g"], [F.col("seq").asc()], partitions=13)
    wrong = numbered.filter(F.col("position") != F.floor(F.col("seq") / 3) + 1)
    assert (numbered.count(), wrong.count()) == (n, 0)
    filled = running_last_within(df, ["g"], "seq", ["a"], partitions=13)
    # The last multiple of 5 at or before seq within the same residue class of 3.
    last = F.expr("filter(transform(sequence(0, 4), k -> seq - 3 * k), x -> x % 5 = 0)[0]")
    expected = F.when(last >= 0, last)
    assert (filled.count(), filled.filter(~F.col("a").eqNullSafe(expected)).count()) == (n, 0)
