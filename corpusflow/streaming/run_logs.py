"""Run logs loaded while they are being written.

Log files arrive as rows of a stream.  A file may arrive several times: the
logger rewrites it for every entry, and it may be cut off when it is read.
Entries already stored are left out, so neither repeats nor order nor the
split into batches change the tables, and a file that was quarantined gives
its entries once it arrives complete.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.schemas import INPUTS
from corpusflow.session import checkpoint
from corpusflow.sources import runlogs


def read_log_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Arriving log files as a stream; ``path`` is a Parquet file or a folder of part files."""
    path = f"{path[:-1]}[{path[-1]}]"  # a pattern may be a file too, a plain path may not
    options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.schema(INPUTS["log_files"]).options(**options).parquet(path)


def load_run_logs(stream: DataFrame, out_dir: str) -> str:
    """Process all log files available; returns the folder with ``events``, ``rejected`` and ``quarantine``.

    Valid and rejected entries are partitioned by date, quarantined paths by
    batch.  Calling it again with the same ``out_dir`` goes on where the last
    call stopped.
    """
    folder = os.path.join(out_dir, "logs")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(runlogs.parse_log_files(batch))
        corrupt = parsed.filter(F.col("state") == "corrupt").select("path", "modified_time")
        corrupt.write.mode("overwrite").parquet(os.path.join(folder, "quarantine", f"batch={batch_id}"))
        entries = checkpoint(runlogs.events_by_id(runlogs.entry_rows(parsed)))
        runlogs.append_new(entries.filter("valid"), os.path.join(folder, "events"))
        runlogs.append_new(entries.filter(~F.col("valid")), os.path.join(folder, "rejected"))

    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", os.path.join(out_dir, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return folder


def loaded_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One row per entry id of all files loaded so far, valid or rejected."""
    schema = runlogs.entry_rows(runlogs.parse_log_files(spark.createDataFrame([], INPUTS["log_files"]))).schema
    parts = [os.path.join(folder, name) for name in ("events", "rejected")]
    rows = spark.createDataFrame([], schema)
    for path in parts:
        if runlogs.path_exists(spark, path):
            rows = rows.unionByName(spark.read.schema(schema).parquet(path).drop("date"))
    return runlogs.events_by_id(rows).select(*runlogs.EVENT_COLUMNS)
