"""Jobs over run-log files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corpusflow.session import new_output_dir, work_dir
from corpusflow.sources import runlogs
from corpusflow.streaming import run_logs
from corpusflow.tables import read_table


def _events(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    parsed = runlogs.parse_log_files(read_table(spark, data_dir, "log_files"))
    entries = runlogs.entry_rows(parsed)
    return parsed, entries, runlogs.events_by_id(entries)


def ingest_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.ingest_run_logs(spark, read_table(spark, data_dir, "log_files"),
                                   os.path.join(work_dir(spark), "run_events"), new_output_dir(spark, "run-logs"))


def stream_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entries of all log files, loaded as a stream of arriving files."""
    stream = run_logs.read_log_stream(spark, os.path.join(data_dir, "log_files.parquet"))
    return run_logs.loaded_entries(spark, run_logs.load_run_logs(stream, new_output_dir(spark, "live-logs")))


def log_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed, entries, _ = _events(spark, data_dir)
    return runlogs.log_file_summary(parsed, entries)


def repair_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.repair_sessions(_events(spark, data_dir)[1])


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.daily_event_counts(_events(spark, data_dir)[2])


def step_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlogs.step_latency_percentiles(_events(spark, data_dir)[2])
