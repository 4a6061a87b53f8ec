"""Live run state from the update stream.

Spark folds the updates of every run and day in its keyed state: per field the
value with the highest ``seq``, and the rounds its judges belong to.  An
event-time watermark on ``ts`` ends a day's state once no update can come that
late any more, so state stays small however long the stream lives, while a run
may rest for any time and go on later in a new day.

Each micro-batch writes the days it touched under its batch id (a retry
overwrites them), and the live table merges a run's days in order.  From time
to time all finished days of a run are merged into one stored row, which bounds
the rows kept and read for each run.  Late, repeated and unordered updates do
not change the result as long as they are at most ``LATENESS`` late and a run's
``ts`` never falls as its ``seq`` rises.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.schemas import INPUTS

MAX_ROUNDS = 5
LATENESS = "2 days"
MERGE_EVERY = 20  # batches between two merges of finished days

# Field of the live table: its value in an update, and the column that says whether the update set it.
FIELDS = {
    "iteration": ("iteration", "iteration"),
    "code_length": ("length(code_content)", "code_content"),
    "audit_issue_count": ("audit.issue_count", "audit"),
    "verdict_issue_count": ("verdict.issue_count", "verdict"),
    "test_passed": ("verdict.test_passed", "verdict"),
    "is_success": ("is_success", "is_success"),
}
# What a stretch of a run tells about its rounds: the last audit's, the latest one judged, and whether a judge came
# before any audit, so that it belongs to the stretch before.
ROUNDS = "struct<audited:int,judged:int,open_judge:boolean>"


def _rounds_in_order(parts: Column) -> Column:
    """``ROUNDS`` of consecutive stretches together, in one pass."""
    def join(whole: Column, part: Column) -> Column:
        carried = F.when(part["open_judge"], whole["audited"])
        return F.struct(F.coalesce(part["audited"], whole["audited"]).alias("audited"),
                        F.greatest(whole["judged"], part["judged"], carried).alias("judged"),
                        (whole["open_judge"] | (part["open_judge"] & whole["audited"].isNull())).alias("open_judge"))

    nothing = F.struct(F.lit(None).cast("int").alias("audited"), F.lit(None).cast("int").alias("judged"),
                       F.lit(False).alias("open_judge")).cast(ROUNDS)
    return F.aggregate(parts, nothing, lambda whole, part: join(whole, part).cast(ROUNDS))


def fold_updates(updates: DataFrame) -> DataFrame:
    """One row per run and day of its updates; works on a table and on a stream with a watermark."""
    def latest(value: str, setter: str) -> Column:
        return F.max(F.when(F.col(setter).isNotNull(), F.struct("seq", F.expr(value).alias("value"))))

    audit, judge = (F.col("step") == "audit") & F.col("iteration").isNotNull(), F.col("step") == "judge"
    step = F.struct("seq", F.when(audit, F.col("iteration")).alias("audited"), F.lit(None).cast("int").alias("judged"),
                    judge.alias("open_judge"))
    steps = F.transform(F.array_sort("steps"), lambda s: F.struct(s["audited"], s["judged"], s["open_judge"]).cast(ROUNDS))
    return (updates.groupBy("run_id", F.window("ts", "1 day").alias("day"))
            .agg(F.max("ts").alias("seen"), F.max("seq").alias("last_seq"),
                 *[latest(value, setter).alias(name) for name, (value, setter) in FIELDS.items()],
                 F.max(F.when(audit, F.col("iteration"))).alias("rounds"),
                 F.bool_or(judge & F.coalesce("verdict.test_passed", F.lit(False))).alias("passed"),
                 F.collect_set(F.when(audit | judge, step)).alias("steps"))
            .select("run_id", F.col("day.end").alias("day_end"), "seen", "last_seq", *FIELDS, "rounds", "passed",
                    _rounds_in_order(steps).alias("judging")))


def merge_days(days: DataFrame, *also_by: str) -> DataFrame:
    """The days of every run as one row of the same layout, in order of time."""
    largest = ["day_end", "seen", "last_seq", *FIELDS, "rounds", "passed"]
    ordered = F.transform(F.array_sort("_days"), lambda d: d["judging"])
    return (days.groupBy("run_id", *also_by)
            .agg(*[F.max(name).alias(name) for name in largest],
                 F.collect_list(F.struct("day_end", "judging")).alias("_days"))
            .select("run_id", *also_by, *largest, _rounds_in_order(ordered).alias("judging")))


def run_states(days: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """State and outcome of every run from its folded days."""
    outcome = (F.when(F.col("passed"), "passed").when(F.col("judging.judged") >= max_rounds, "exhausted")
               .otherwise("pending"))
    return merge_days(days).select("run_id", "last_seq", *[F.col(f"{name}.value").alias(name) for name in FIELDS],
                                   outcome.alias("outcome"), "rounds")


def read_update_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The update table as a stream; ``path`` is a file or a folder of part files.

    A batch takes all files that are there, or the ``max_files`` oldest, which
    must then arrive in about the order of their updates.
    """
    # A plain path must be a folder; a pattern, even one that fits a single name, may be a file too.
    path = f"{path[:-1]}[{path[-1]}]"
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.schema(INPUTS["run_updates"]).options(**options).parquet(path)


class _Store:
    """Folded days under ``<folder>/days`` and merged runs under ``<folder>/merged``, both by batch."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.made: set[str] = set()

    def path(self, kind: str, batch: int) -> str:
        return os.path.join(self.folder, kind, f"batch={batch}")

    def batches(self, kind: str) -> list[int]:
        """The batches whose folder is complete."""
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, kind, "batch=*", "_SUCCESS"))
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        return sorted(int(re.search(r"batch=(\d+)", str(f.getPath())).group(1)) for f in found or [])

    def write(self, rows: DataFrame, kind: str, batch: int) -> None:
        self.made.add(self.path(kind, batch))
        rows.write.mode("overwrite").parquet(self.path(kind, batch))

    def days(self, upto: int | None = None) -> DataFrame:
        """The latest state of every run's days: the last merge and what came after it."""
        merges = [b for b in self.batches("merged") if upto is None or b < upto]
        base = merges[-1] if merges else -1
        later = [b for b in self.batches("days") if b > base and (upto is None or b <= upto)]
        schema = fold_updates(self.spark.createDataFrame([], INPUTS["run_updates"])).schema
        rows = self.spark.createDataFrame([], schema).withColumn("batch", F.lit(0))
        for kind, batches in (("merged", merges[-1:]), ("days", later)):
            if batches:
                read = self.spark.read.schema(schema).parquet(*[self.path(kind, b) for b in batches])
                number = F.regexp_extract(F.input_file_name(), r"batch=(\d+)", 1).cast("int")
                rows = rows.unionByName(read.withColumn("batch", number))
        # A day is folded as a whole, so its latest batch replaces the earlier ones.
        row = F.struct(*[c for c in rows.columns if c not in ("run_id", "day_end", "batch")])
        return (rows.groupBy("run_id", "day_end").agg(F.max_by(row, "batch").alias("r"))
                .select("run_id", "day_end", "r.*"))

    def merge(self, batch: int, lateness: str) -> None:
        """Store every run's finished days as one row; its last days, which may still change, stay as they are."""
        days = self.days(batch)
        newest = F.lit(days.agg(F.max("seen")).first()[0])
        finished = F.col("day_end") <= newest - F.expr(f"INTERVAL {lateness}")
        keyed = days.withColumn("_open", F.when(~finished, F.col("day_end")))
        self.write(merge_days(keyed, "_open").drop("_open"), "merged", batch)

    def drop_replaced(self, batch: int) -> None:
        """Remove what this run of the stream wrote before the last merge of a finished batch."""
        merges = [b for b in self.batches("merged") if b < batch]
        old = {self.path("days", b) for b in self.batches("days") if merges and b <= merges[-1]}
        old |= {self.path("merged", b) for b in merges[:-1]}
        for path in sorted(old & self.made):
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
            self.made.discard(path)


def run_live_state(stream: DataFrame, out_dir: str, lateness: str = LATENESS, merge_every: int = MERGE_EVERY) -> str:
    """Process all updates available and keep the folded days under ``out_dir``; returns the folder to read them from.

    Calling it again with the same ``out_dir`` goes on where the last call stopped.
    """
    folder = os.path.join(out_dir, "runs")
    store = _Store(stream.sparkSession, folder)

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.drop_replaced(batch_id)  # this batch starts only after the one before it has ended
        store.write(batch, "days", batch_id)
        if batch_id % merge_every == merge_every - 1:
            store.merge(batch_id, lateness)

    query = (fold_updates(stream.withWatermark("ts", lateness)).writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", os.path.join(out_dir, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return folder


def live_table(spark: SparkSession, folder: str, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The latest state of every run the stream has seen."""
    return run_states(_Store(spark, folder).days(), max_rounds)


def outcome_counts(state_rows: DataFrame) -> DataFrame:
    return state_rows.groupBy("outcome").agg(F.count(F.lit(1)).alias("runs"))
