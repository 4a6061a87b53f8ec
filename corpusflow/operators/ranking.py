"""Positions within groups without sending a whole group to one task.

``Window.partitionBy(group).orderBy(...)`` sorts each group in a single task,
so a group holding a third of all rows becomes one task's work.  Here the rows
are range-partitioned on (group, order) instead: every task holds a bounded
slice of the global order, numbers its rows per group locally, and adds the
count of that group's rows in earlier slices (a small table of one row per
slice and group).

Range boundaries come from a sample, so running the same shuffle twice can cut
the rows differently.  ``range_slices`` therefore writes the sliced rows once
and every later branch reads that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.session import checkpoint


def range_slices(df: DataFrame, order: list[Column], name: str = "_slice",
                 partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned by ``order`` with their slice number, written once to the shared folder."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint(df.repartitionByRange(n, *order).withColumn(name, F.spark_partition_id()))


def running_sum_within(df: DataFrame, group: list[str], order: list[Column], value: Column, name: str,
                       partitions: int | None = None) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the rows of ``group`` up to and including this one by ``order``."""
    ranged = range_slices(df.withColumn("_summed", value), [*[F.col(g) for g in group], *order], partitions=partitions)
    upto = (Window.partitionBy("_slice", *group).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum("_summed").over(upto))
    sums = ranged.groupBy("_slice", *group).agg(F.sum("_summed").alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sums.withColumn("_offset", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
               .select(F.col("_slice").alias("_o_slice"), *[F.col(g).alias(f"_o_{g}") for g in group], "_offset"))
    cond = F.col("_slice") == F.col("_o_slice")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    return (local.join(offsets, cond).withColumn(name, F.col("_offset") + F.col("_local"))
            .select(*df.columns, name))


def row_number_within(df: DataFrame, group: list[str], order: list[Column], name: str = "position",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based row number within ``group`` by ``order`` (ties broken by ``order`` only)."""
    return running_sum_within(df, group, order, F.lit(1).cast("bigint"), name, partitions)


def dense_rank_all(df: DataFrame, value: str, name: str = "rank", descending: bool = True) -> DataFrame:
    """Dense rank of ``value`` over all rows (nulls last), computed on the distinct values."""
    distinct = df.select(F.col(value).alias("_value")).distinct().withColumn("_all", F.lit(0))
    order = [F.col("_value").desc_nulls_last() if descending else F.col("_value").asc_nulls_last()]
    ranked = (row_number_within(distinct, ["_all"], order, name).drop("_all")
              .withColumn(name, F.col(name).cast("int")))
    return (df.join(ranked, df[value].eqNullSafe(ranked["_value"]))
            .select(*[df[c] for c in df.columns], ranked[name]))


def running_last_within(df: DataFrame, group: list[str], order: str, fields: list[str],
                        partitions: int | None = None) -> DataFrame:
    """Replace each of ``fields`` by its last non-null value up to and including the row.

    The same result as ``last(f, ignorenulls=True)`` over
    ``Window.partitionBy(group).orderBy(order)`` from the first row, but a
    group is never sorted in one task: rows are range-partitioned on
    (group, order), each slice runs the window locally, and the value a
    group carries into a slice comes from a small table of one row per
    slice and group (its last non-null value per field in that slice).
    ``order`` must be unique within a group.
    """
    ranged = range_slices(df, [*[F.col(g) for g in group], F.col(order)], partitions=partitions)
    upto = Window.partitionBy("_slice", *group).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                           Window.currentRow)
    local = ranged.select(*[F.last(c, ignorenulls=True).over(upto).alias(c) if c in fields else F.col(c)
                            for c in ranged.columns])
    ends = local.groupBy("_slice", *group).agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col(order))).alias(f) for f in fields])
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = ends.select(F.col("_slice").alias("_c_slice"), *[F.col(g).alias(f"_c_{g}") for g in group],
                        *[F.last(f, ignorenulls=True).over(before).alias(f"_c_{f}") for f in fields])
    cond = F.col("_slice") == F.col("_c_slice")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_c_{g}"))
    return (local.join(carry, cond)
            .select(*[F.coalesce(F.col(c), F.col(f"_c_{c}")).alias(c) if c in fields else F.col(c)
                      for c in df.columns]))
