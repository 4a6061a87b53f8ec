"""Language identification by sparse logistic regression on character n-grams.

A text's features are the relative frequencies of its hashed 1- to 3-character
n-grams, weighted by inverse document frequency.  One weight vector per
language is trained by follow-the-regularised-leader with L1 and L2 penalties,
which leaves most weights at exactly zero; a temperature fitted on documents
the training did not see makes the scores honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.tasks import ship_code

HASH_BITS = 15
NGRAMS = 3
UNDETERMINED = "und"
SCALE = 100.0  # relative frequencies are about 1/100; the learner expects values about 1
PIECE = 1 << 18  # characters hashed at a time, so a very long text needs no more memory


def ngram_codes(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of the lower-cased text, in pieces; white space is one kind of character."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    points = np.where((points <= 32) | (points == 160), 32, points)
    for at in range(0, len(points), PIECE):
        part = points[at:at + PIECE + NGRAMS - 1]
        code = np.zeros(len(part), np.uint64)
        for n in range(1, NGRAMS + 1):
            own = min(PIECE, len(part) - n + 1)
            if own <= 0:
                break
            code = code[:len(part) - n + 1] * np.uint64(1_000_003) + part[n - 1:] + np.uint64(n)
            mixed = code[:own] * np.uint64(0x9E3779B97F4A7C15)
            yield (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def frequencies(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text and their relative frequencies."""
    counts = np.zeros(1 << HASH_BITS)
    for codes in ngram_codes(text):
        counts += np.bincount(codes, minlength=len(counts))
    codes = np.flatnonzero(counts)
    return codes, counts[codes] / max(1.0, counts.sum())


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """``weights`` (n-gram code x language) include the inverse document frequencies."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        total, n = np.zeros(len(self.languages)), 0
        for codes in ngram_codes(text):
            total += self.weights[codes].sum(axis=0)
            n += len(codes)
        chance = _softmax((total / n + self.bias) / self.temperature)
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], idf: np.ndarray, alpha: float = 0.5,
        beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, epochs: int = 5, seed: int = 3) -> LanguageModel:
    """Train on (codes, frequencies) per text; every fifth text of each language only sets the temperature."""
    languages = sorted(set(labels))
    target = np.array([languages.index(label) for label in labels])
    held = np.zeros(len(texts), bool)
    for number in range(len(languages)):
        held[np.flatnonzero(target == number)[4::5]] = True
    shape = ((1 << HASH_BITS) + 1, len(languages))  # the last row is the bias
    z, n = np.zeros(shape), np.zeros(shape)

    def weights_at(rows: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[rows]) * np.maximum(0.0, np.abs(z[rows]) - l1)
        return -shrunk / ((beta + np.sqrt(n[rows])) / alpha + l2)

    rng = np.random.default_rng(seed)
    rows = [np.append(codes, len(idf)) for codes, _ in texts]
    values = [np.append(part * idf[codes] * SCALE, 1.0) for codes, part in texts]
    for _ in range(epochs):
        for i in rng.permutation(np.flatnonzero(~held)):
            w = weights_at(rows[i])
            error = _softmax(values[i] @ w)
            error[target[i]] -= 1.0
            gradient = np.outer(values[i], error)
            squares = gradient ** 2
            z[rows[i]] += gradient - (np.sqrt(n[rows[i]] + squares) - np.sqrt(n[rows[i]])) / alpha * w
            n[rows[i]] += squares
    w = weights_at(slice(None))
    logits = np.array([values[i] @ w[rows[i]] for i in np.flatnonzero(held)]).reshape(-1, len(languages))
    temperature = 1.0
    if len(logits):
        tried = np.geomspace(0.2, 20, 60)
        loss = [-np.log(_softmax(logits / t)[np.arange(len(logits)), target[held]] + 1e-12).mean() for t in tried]
        temperature = float(tried[int(np.argmin(loss))])
    return LanguageModel(languages, w[:-1] * idf[:, None] * SCALE, w[-1], temperature)


def even_quotas(sizes: dict[str, int], total: int) -> dict[str, float]:
    """Share ``total`` equally among the languages; what a small one cannot give goes to the others."""
    quotas, left = {}, float(total)
    for done, name in enumerate(sorted(sizes, key=lambda n: (sizes[n], n))):
        quotas[name] = min(float(sizes[name]), left / (len(sizes) - done))
        left -= quotas[name]
    return quotas


def inverse_frequencies(docs: DataFrame, text: str) -> np.ndarray:
    """Smoothed inverse document frequency of every n-gram code over all the documents."""
    ship_code()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((1 << HASH_BITS) + 1, np.int64)  # the last place counts the documents
        for batch in batches:
            for t in batch.column(0):
                present = np.zeros(len(seen), bool)
                for codes in ngram_codes(t.as_py()):
                    present[codes] = True
                present[-1] = True
                seen += present
        codes = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(seen[codes])], names=["code", "documents"])

    seen = np.zeros((1 << HASH_BITS) + 1)
    for r in (docs.select(text).mapInArrow(count, "code bigint, documents bigint")
              .groupBy("code").agg(F.sum("documents").alias("documents")).collect()):
        seen[r["code"]] = r["documents"]
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1.0


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", max_documents: int = 3000,
          min_documents: int = 30, seed: int = 3) -> LanguageModel:
    """Fit on about ``max_documents`` documents with a language, as many of each language as they allow.

    A language gives about ``min_documents`` at least, and all its documents if
    it has no more, so that rare languages can be predicted however many there
    are.  Document frequencies come from all usable rows.  Rows with a null
    language or without a letter are not used; the picked texts are read whole.
    Without any usable row every text is ``und``.
    """
    usable = docs.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    known = usable.select(key, F.col(lang).alias("_lang"), F.xxhash64(F.lit(seed), key).alias("_place"))
    sizes = {r["_lang"]: r["count"] for r in known.groupBy("_lang").count().collect()}
    # Hashes are even over all longs, so a threshold picks a known share of a language in any number of tasks.
    share = F.lit(0.0)
    for name, quota in even_quotas(sizes, max_documents).items():
        share = F.when(F.col("_lang") == name, min(1.0, max(quota, min_documents) / sizes[name])).otherwise(share)
    picked = (known.filter(F.col("_place").cast("double") / 2.0 ** 64 + 0.5 <= share).select(key, "_lang").distinct())
    rows = docs.select(key, text).join(F.broadcast(picked), key)
    ship_code()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(k, label, *frequencies(t)) for k, t, label in zip(*(c.to_pylist() for c in batch.columns))
                     if has_letter(t)]
            yield pa.RecordBatch.from_arrays([
                pa.array([f[0] for f in found], batch.schema.types[0]), pa.array([f[1] for f in found], pa.string()),
                pa.array([f[2].astype(np.int32).tobytes() for f in found], pa.binary()),
                pa.array([f[3].astype(np.float32).tobytes() for f in found], pa.binary())],
                names=["key", "lang", "codes", "parts"])

    kind = dict(docs.dtypes)[key]
    found = sorted(rows.mapInArrow(encode, f"key {kind}, lang string, codes binary, parts binary").collect(),
                   key=lambda r: (str(r["key"]), r["lang"], r["codes"]))
    if not found:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 0)), np.zeros(0))
    texts = [(np.frombuffer(r["codes"], np.int32), np.frombuffer(r["parts"], np.float32).astype(float)) for r in found]
    return fit(texts, [r["lang"] for r in found], inverse_frequencies(usable, text), seed=seed)


def language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang, score>`` of each whole text; ``und`` with score 0 for null and letterless texts."""
    ship_code()

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], names=["lang", "score"])

    return predict(text)
