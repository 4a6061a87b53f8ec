"""Licence notices in documents, found by diagonal voting over word k-grams.

All rolling k-grams of a text's words are joined to the k-grams of the notice
templates.  A hit at word p of the text and word t of the template votes for
the diagonal p - t: a verbatim copy puts all its votes on one diagonal, an added
or missing word moves the rest to a neighbouring one.  Neighbouring diagonals
that continue each other are merged, and a span counts when enough of the
template's k-grams are in it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusflow.functions.arrays import exploded

K = 3
MAX_GRAMS = 63  # template positions are kept as the bits of a long
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``phrase`` is matched word for word; a longer notice when ``share`` of its k-grams are there."""

    label: str
    words: str
    share: float = 1.0

    @property
    def is_phrase(self) -> bool:
        return self.share == 1.0


# Short phrases that name a licence.
PHRASES = [
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
]
# Opening sentences of common licences, as their authors ask them to be quoted.
NOTICES = [
    Template("agpl-3", "gnu affero general public license version 3", 0.75),
    Template("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of "
                         "the license at http www apache org licenses license 2 0", 0.6),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", 0.6),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", 0.75),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", 0.75),
    Template("gpl-2", "gnu general public license version 2", 0.99),
    Template("gpl-3", "gnu general public license version 3", 0.99),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without "
                    "fee is hereby granted", 0.6),
    Template("lgpl", "gnu lesser general public license", 0.99),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files the software to deal in the software without restriction", 0.6),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", 0.75),
    Template("unlicense", "this is free and unencumbered software released into the public domain", 0.75),
]


def lowered(text: Column) -> Column:
    """A-Z in lower case, every other letter as it is; null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lowered(text), NOT_WORD), "")


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("bigint")


def template_grams(spark: SparkSession, templates: list[Template], k: int = K) -> DataFrame:
    """One row per template and position: ``gram``, its ``hash``, and what the template asks for."""
    found = []
    for number, template in enumerate(templates):
        words = template.words.split()
        if not k <= len(words) < k + MAX_GRAMS:
            raise ValueError(f"a template needs {k} to {k + MAX_GRAMS - 1} words: {template.words!r}")
        found += [(number, template.label, template.is_phrase, float(template.share), len(words) - k + 1, at,
                   1 << at, " ".join(words[at:at + k])) for at in range(len(words) - k + 1)]
    rows = spark.createDataFrame(found, "template int, label string, is_phrase boolean, share double, grams int, "
                                        "template_at int, template_bit bigint, template_gram string")
    return rows.withColumn("hash", F.xxhash64("template_gram"))


def license_spans(docs: DataFrame, key: str = "doc_id", text: str = "text", templates: list[Template] | None = None,
                  slack: int = 3, k: int = K) -> DataFrame:
    """Licence notices as spans of words: ``key, label, is_phrase, start, end, score``.

    ``start`` counts words from 0 and ``end`` is exclusive; ``score`` is the share
    of the template's k-grams found.  A phrase gives one row per place.  In a
    notice up to ``slack`` words may be added or missing between two matching
    parts.  Null, empty and shorter texts give no rows; rows that repeat a key
    count as one document.  Other columns are not read.
    """
    wanted = template_grams(docs.sparkSession, templates if templates is not None else PHRASES + NOTICES, k)
    grams = F.when(F.size("_words") >= k, F.transform(F.sequence(F.lit(0), F.size("_words") - k),
                        lambda at: F.concat_ws(" ", *[F.get("_words", at + i) for i in range(k)])))
    # A filter on the number of words would split every text a second time.
    rolling = (exploded(docs.select(key, words_of(F.col(text)).alias("_words")), [key], grams, "gram", "at")
               .withColumn("hash", F.xxhash64("gram")))
    # The templates are a fixed list of at most a few thousand k-grams, whatever the corpus holds.
    hits = rolling.join(F.broadcast(wanted), "hash").filter(F.col("gram") == F.col("template_gram"))
    what = ["template", "label", "is_phrase", "share", "grams"]
    diagonals = (hits.groupBy(key, *what, (F.col("at") - F.col("template_at")).alias("diagonal"))
                 .agg(F.bit_or("template_bit").alias("seen"), F.min("at").alias("first"), F.max("at").alias("last")))
    in_order = Window.partitionBy(key, "template").orderBy("first", "diagonal")
    continues = (~F.col("is_phrase") & (F.abs(F.col("diagonal") - F.lag("diagonal").over(in_order)) <= slack)
                 & (F.col("first") <= F.lag("last").over(in_order) + k + slack))
    merged = (diagonals.withColumn("_new", F.when(continues, 0).otherwise(1))
              .withColumn("_span", F.sum("_new").over(in_order))
              .groupBy(key, *what, "_span")
              .agg(F.bit_count(F.bit_or("seen")).alias("votes"), F.min("first").alias("start"),
                   (F.max("last") + k).alias("end")))
    score = F.col("votes") / F.col("grams")
    return merged.filter(score >= F.col("share")).select(key, "label", "is_phrase", "start", "end",
                                                         score.alias("score"))
