"""Reading the input tables with their declared schemas (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.schemas import INPUTS
from corpusflow.session import PARSE_PARTITIONS


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by key into as many tasks as ``spark.corpusflow.parse.partitions`` says; as read without it.

    For single-machine sessions, whose tables are often one row group and so
    one task, before work that is costly per row.
    """
    n = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(n), *keys) if n else df


def gathered(df: DataFrame, text: str) -> DataFrame:
    """Rows with equal texts side by side in one task; adaptive execution splits only what is far too large for one."""
    n = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    # The hint takes the names of columns only.  Within a task a hash orders the rows faster than their texts.
    spread = df.repartition(int(n), text) if n else df.hint("rebalance", text)
    return spread.sortWithinPartitions(F.xxhash64(text), text)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUTS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
