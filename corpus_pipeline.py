"""From raw documents to training batches.

Each stage takes the documents the stage before it kept and returns documents
with the same columns (mixing adds the number of the copy); the last returns the
batches, with the tokens themselves.  ``run`` writes the result
of every stage as Parquet to the shared work folder and reads it again, so a
lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import jobs, mixing, packing, secrets, simhash
from corpusflow.llm.vocabulary import read_vocabulary, token_ids
from corpusflow.session import new_output_dir


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents the quality classifier rejects go; it learns from the labels of those at hand."""
    return jobs.good_documents(docs, jobs.table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies the document with the smallest id stays."""
    return simhash.keep_one_per_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document stays; secrets in it are masked."""
    return _with_length(secrets.redact(docs, read_vocabulary()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources are brought to their target weights; documents the mix takes twice are there twice."""
    return _with_length(mixing.mix(docs, jobs.SOURCE_WEIGHTS, copy="copy"))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training batches of pieces of like length, each with its tokens."""
    encoded = docs.select("doc_id", "copy", token_ids(F.col("text"), read_vocabulary()).alias("token_ids"))
    return packing.packed(encoded.withColumn("tokens", F.size("token_ids")), ids="token_ids", copy="copy")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-").lower())
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
