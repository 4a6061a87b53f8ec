"""Named jobs over a folder of document tables (``documents``, ``labels``, ``embeddings``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import infilling, jaccard, language, licenses, mixing, neighbours, packing, quality, secrets, sharding, simhash
from corpusflow.llm.vocabulary import read_vocabulary, token_count
from corpusflow.tables import dealt

SOURCE_WEIGHTS = mixing.repeating_weights(3, 1, 2)
GOOD = 0.3  # documents with at least this quality score are kept


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return dealt(table(spark, data_dir, "documents"), "doc_id")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies: documents linked by fingerprints at two bits or fewer."""
    groups = simhash.near_duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the fixed forms, and every span as kind:start:end."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), read_vocabulary()).alias("found"))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def documents_with_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in each document, with the places of the naming phrases."""
    docs = documents(spark, data_dir)
    phrase = F.when(F.col("is_phrase"), F.col("start"))
    found = (licenses.license_spans(docs).groupBy("doc_id")
             .agg(F.count(phrase).alias("n_base"), F.min(phrase).cast("bigint").alias("first_word"),
                  F.max(phrase).cast("bigint").alias("last_word"),
                  F.array_join(F.array_sort(F.collect_set(F.when(F.col("is_phrase"), F.col("label")))), ",")
                  .alias("base_labels"),
                  F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
                  F.max("score").alias("score")))
    return (docs.select("doc_id", licenses.word_count(F.col("text")).alias("n_words")).join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                    F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"),
                    F.coalesce("score", F.lit(0.0)).alias("score")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at source weights 3, 1, 2, repeating."""
    return mixing.taken_words(documents(spark, data_dir), SOURCE_WEIGHTS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of documents of like length, measured in tokens."""
    docs = documents(spark, data_dir)
    lengths = docs.select("doc_id", token_count(F.col("text"), read_vocabulary()).alias("tokens"))
    return packing.packed(lengths)


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: its form, cuts and digests, also of the text restored."""
    found = infilling.digests(infilling.arranged_pieces(documents(spark, data_dir)))
    return found.select(F.col("key").cast("bigint").alias("doc_id"), F.col("lines").alias("n"), "form", "prefix_chars",
                        "middle_chars", "output_sha256", "restored_sha256")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85 percent or more of their four-word shingles."""
    return jaccard.linked_documents(documents(spark, data_dir))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The output shard of each document, none above four megabytes of text."""
    return sharding.assign_shards(documents(spark, data_dir), max_bytes=4 << 20)


def _remainder(divisor: int):
    """Where a document falls in a fixed split of all ids."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is kept back to measure the classifier."""
    docs = documents(spark, data_dir)
    held_out = _remainder(5) == 0
    model = quality.train(docs, table(spark, data_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score is high enough, whole and with all their columns."""
    return docs.filter(quality.quality_score(F.col("text"), quality.train(docs, labels)) >= GOOD)


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is kept back to measure the model."""
    docs = documents(spark, data_dir)
    held_out = _remainder(3) == 1
    model = language.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return neighbours.nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
