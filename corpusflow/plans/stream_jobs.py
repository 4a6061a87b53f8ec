"""Jobs over the run-update table, in batch and as a stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import updates
from corpusflow.session import new_output_dir
from corpusflow.streaming import run_state as live
from corpusflow.tables import read_table


def run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.run_state(read_table(spark, data_dir, "run_updates"))


def fix_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return updates.fix_regressions(read_table(spark, data_dir, "run_updates"))


def stream_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = live.read_update_stream(spark, os.path.join(data_dir, "run_updates.parquet"))
    return live.live_table(spark, live.run_live_state(stream, new_output_dir(spark, "live-state")))


def stream_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.outcome_counts(stream_run_state(spark, data_dir))
