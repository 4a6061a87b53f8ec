"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that cut lineage or write intermediate tables use the folder the cluster
names in ``spark.checkpoint.dir``.  Only when that setting is absent (a local
run, as in tests) do we create a fresh folder of our own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

PARSE_PARTITIONS = "spark.corpusflow.parse.partitions"  # tasks for costly work on rows as read; unset: one per split

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Local inputs are small but their rows are CPU-heavy (parsing, rewriting);
    # smaller coalesced partitions keep every core busy after a shuffle.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "16g",
    PARSE_PARTITIONS: "16",
}


def local_session(cores: str = "*", app: str = "corpusflow", extra: dict | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` from the session.  If it is unset and the
    master is local, a new folder is created and registered; on a cluster an
    unset value is an error, because a machine-local folder is not shared.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="corpusflow-")
        spark.conf.set("spark.checkpoint.dir", path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    return path


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused location under the work folder."""
    return os.path.join(work_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def checkpoint(df):
    """Reliable checkpoint to the shared work folder (survives executor loss)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, label: str):
    """The rows written once as Parquet to the shared work folder: compact, and read back by column."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
