"""Run-log files: JSON arrays of step entries, validated into the run-event table.

Blank files give no rows; files that are not one complete JSON array are
quarantined whole.  Entries keep ``details`` as map<string,string> (numbers,
booleans and objects arrive as JSON text).  Copied files repeat entry ids, so
events are one per id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions.arrays import exploded
from corpusflow.functions.text import py_strip
from corpusflow.schemas import LOG_ENTRY
from corpusflow.session import checkpoint

# Actions the run log accepts, spelled exactly so.
ACTIONS = ["CODE_ANALYSIS", "CODE_GEN", "DEBUG", "FIX"]
REQUIRED_DETAILS = ["input_prompt", "output_response"]


def parse_log_files(log_files: DataFrame) -> DataFrame:
    """Per file: its state ('empty', 'corrupt', 'ok') and parsed entries (null unless ok)."""
    text = py_strip(F.col("content"))
    whole_array = text.startswith("[") & text.endswith("]")
    entries = F.when(whole_array, F.from_json(F.col("content"), LOG_ENTRY))
    state = (F.when(text == "", F.lit("empty"))
             .when(entries.isNull(), F.lit("corrupt"))
             .otherwise(F.lit("ok")))
    return log_files.select("path", "modified_time", state.alias("state"),
                            F.when(state == "ok", entries).alias("entries"))


def entry_rows(parsed: DataFrame) -> DataFrame:
    """One row per entry of every ok file, with position, validity and reason."""
    rows = exploded(parsed.filter(F.col("state") == "ok"), ["path"], "entries", "e", "idx")
    details = F.col("e.details")
    has_keys = F.coalesce(F.forall(F.array(*[F.lit(k) for k in REQUIRED_DETAILS]),
                                   lambda k: F.array_contains(F.map_keys(details), k)), F.lit(False))
    known = F.coalesce(F.col("e.action").isin(*ACTIONS), F.lit(False))
    return rows.select(
        "path", "idx", F.col("e.id").alias("id"),
        F.col("e.timestamp").try_cast("timestamp_ntz").alias("timestamp"),
        F.col("e.agent").alias("agent"), F.col("e.model").alias("model"), F.col("e.action").alias("action"),
        F.col("e.status").alias("status"), details.alias("details"),
        (known & has_keys).alias("valid"),
        F.when(~known, F.lit("unknown_action")).when(~has_keys, F.lit("missing_keys")).alias("reason"),
        F.coalesce(F.size(details), F.lit(0)).cast("int").alias("detail_count"))


def events_by_id(entries: DataFrame) -> DataFrame:
    """One entry per id (the first file by path, then array position)."""
    w = Window.partitionBy("id").orderBy("path", "idx")
    return entries.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


EVENT_COLUMNS = ["id", "timestamp", "agent", "model", "action", "status", "valid", "reason", "detail_count"]


def log_file_summary(parsed: DataFrame, entries: DataFrame) -> DataFrame:
    per_file = entries.groupBy("path").agg(
        F.count_if(~F.col("valid")).alias("rejected"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return (parsed.select("path", "state", F.coalesce(F.size("entries"), F.lit(0)).cast("bigint").alias("entries"))
            .join(per_file, "path", "left")
            .select("path", "state", "entries", F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
                    "first_ts", "last_ts"))


def repair_sessions(entries: DataFrame) -> DataFrame:
    """Sessions of the run logs, each from a file's first entry or a start-up to the next start-up.

    Log files may be copied: sessions that begin with the same entry are one, and
    an entry counts once in it.
    """
    in_file = Window.partitionBy("path").orderBy("idx")
    of_system = F.coalesce(F.col("agent") == "System", F.lit(False))
    started = (of_system & F.coalesce(F.col("details")["input_prompt"] == "startup", F.lit(False))
               & F.coalesce(F.col("details")["output_response"] == "initialized", F.lit(False)))
    known = entries.filter(F.col("id").isNotNull()).select(
        "path", "idx", "id", "timestamp", "status", of_system.alias("of_system"), started.alias("started"))
    begins = F.col("started") | (F.row_number().over(in_file) == 1)
    numbered = (known.withColumn("_begin", F.when(begins, F.col("id")))
                .withColumn("session_id", F.last("_begin", ignorenulls=True).over(in_file)))
    once = numbered.groupBy("session_id", "id").agg(
        F.min_by(F.struct("timestamp", "status", "of_system"), F.struct("path", "idx")).alias("e"))
    failed = F.coalesce(F.col("e.status") == "FAILURE", F.lit(False))
    return once.groupBy("session_id").agg(
        F.min("e.timestamp").alias("started"), F.max("e.timestamp").alias("ended"),
        F.count_if(~F.col("e.of_system")).alias("steps"), F.count_if(~F.col("e.of_system") & failed).alias("failed_steps"),
        F.count_if(F.col("e.of_system") & failed).alias("crashes"))


def daily_event_counts(events: DataFrame) -> DataFrame:
    return (events.filter("valid").groupBy(F.to_date("timestamp").alias("day"), "agent", "action", "status")
            .agg(F.count(F.lit(1)).alias("n")))


def step_latency_percentiles(events: DataFrame) -> DataFrame:
    """Gap to the previous valid entry of the same file, summarised per agent (sketch)."""
    w = Window.partitionBy("path").orderBy("idx")
    gaps = (events.filter("valid")
            .withColumn("_prev", F.lag("timestamp").over(w))
            .withColumn("gap", F.timestamp_diff("MICROSECOND", F.col("_prev"), F.col("timestamp")) / 1e6)
            .filter(F.col("gap").isNotNull() & F.col("agent").isNotNull()))
    return (gaps.groupBy("agent")
            .agg(F.count(F.lit(1)).alias("steps"),
                 F.percentile_approx("gap", [0.5, 0.95], 10000).alias("_p"))
            .select("agent", "steps", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95")))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def append_new(rows: DataFrame, table: str) -> None:
    """Append entries to a table partitioned by date, leaving out those it has; a replay adds nothing.

    Copies of an entry carry its time, so only the dates at hand are looked at.
    An entry without an id counts as known if its date has one.  ``rows`` must
    give the same rows each time they are read.
    """
    spark = rows.sparkSession
    fresh = rows.withColumn("date", F.to_date("timestamp"))
    if path_exists(spark, table):
        dates = [r["date"] for r in fresh.select("date").distinct().collect()]  # one per day of the new logs
        at_hand = F.col("date").isin([d for d in dates if d is not None]) | (F.col("date").isNull() if None in dates
                                                                             else F.lit(False))
        known = (spark.read.schema(fresh.schema).parquet(table).filter(at_hand)
                 .select(F.col("id").alias("_id"), F.col("date").alias("_date")))
        same = F.col("id").eqNullSafe(F.col("_id")) & F.col("date").eqNullSafe(F.col("_date"))
        fresh = fresh.join(known, same, "left_anti")
    # One file per date, or several where a date has very many entries.
    fresh.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(table)


def ingest_run_logs(spark: SparkSession, log_files: DataFrame, event_table: str, out_dir: str) -> DataFrame:
    """Validate entries, quarantine corrupt files, append new valid events, write rejects.

    Valid events go to ``event_table``, partitioned by date, unless they are
    there already.  Returns one row per id.  The parsed files are checkpointed
    once, so the JSON is parsed a single time for the three writes and the
    returned table.
    """
    parsed = checkpoint(parse_log_files(log_files))
    events = events_by_id(entry_rows(parsed))
    parsed.filter(F.col("state") == "corrupt").select("path", "modified_time") \
        .write.parquet(os.path.join(out_dir, "quarantine"))
    events.filter(~F.col("valid")).write.parquet(os.path.join(out_dir, "rejected"))
    append_new(events.filter("valid").drop("valid", "reason"), event_table)
    return events.select(*EVENT_COLUMNS)
