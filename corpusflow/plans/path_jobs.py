"""Jobs over path requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators import paths
from corpusflow.tables import read_table


def confine_paths(spark: SparkSession, data_dir: str, root: str = paths.DEFAULT_ROOT) -> DataFrame:
    return paths.confine_paths(read_table(spark, data_dir, "path_requests"), root) \
        .select("request_id", "normalized", "accepted", "reason")


def resolve_paths(spark: SparkSession, data_dir: str, root: str = paths.DEFAULT_ROOT) -> DataFrame:
    confined = paths.confine_paths(read_table(spark, data_dir, "path_requests"), root)
    return paths.resolve_paths(confined, read_table(spark, data_dir, "source_files"))


def tests_exist(spark: SparkSession, data_dir: str, root: str = paths.DEFAULT_ROOT) -> DataFrame:
    confined = paths.confine_paths(read_table(spark, data_dir, "path_requests"), root)
    return paths.tests_exist(confined, read_table(spark, data_dir, "source_files"))
