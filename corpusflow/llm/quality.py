"""A document-quality classifier by attention over passages.

A document is a bag of passages with one label.  Every passage is described by
numbers read off its bytes and encoded by a small layer; a gated attention
layer learns from the document labels alone which passages matter, and the
weighted passage representation gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.tasks import ship_code

PASSAGE_WORDS = 64
PAIR_BUCKETS = 48
CHUNK_BYTES = 1 << 20  # documents are encoded together up to this size; a longer one on its own

# Byte classes: upper case, lower case, digit, blank, line end, sentence mark, other ASCII sign, beyond ASCII.
CLASSES = 8
_CLASS = np.full(256, 6, np.uint8)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 7
_CLASS[[9, 11, 12, 32]], _CLASS[[10, 13]], _CLASS[[33, 44, 46, 58, 59, 63]] = 3, 4, 5
_CODE = np.random.default_rng(5).integers(1, 2**62, 256).astype(np.int64)  # a word's code is the sum of its bytes'
FEATURES = CLASSES + 4 + PAIR_BUCKETS


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of all texts, and the number of passages of each text.

    A text without words is one passage of zeros.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    lengths = np.array([len(t) + 1 for t in texts])
    text_start = np.cumsum(lengths) - lengths
    kind = _CLASS[data]
    blank = (kind == 3) | (kind == 4)
    starts = np.flatnonzero(~blank & np.concatenate([[True], blank[:-1]]))
    text_of = np.searchsorted(text_start, starts, side="right") - 1
    words = np.bincount(text_of, minlength=len(texts))
    passages = np.maximum(1, -(-words // PASSAGE_WORDS))
    first_passage = np.cumsum(passages) - passages
    place = np.arange(len(starts)) - (np.cumsum(words) - words)[text_of]
    passage_of = first_passage[text_of] + place // PASSAGE_WORDS
    total = int(passages.sum())
    out = np.zeros((total, FEATURES), np.float32)
    if len(starts) == 0:
        return out, passages
    # Bytes before the first word of a text count to its first passage.
    at = first_passage[np.repeat(np.arange(len(texts)), lengths)]
    span = np.diff(np.append(starts, len(data)))
    at[starts[0]:] = np.maximum(at[starts[0]:], np.repeat(passage_of, span))
    size = np.maximum(1, np.bincount(at, minlength=total))[:, None]
    out[:, :CLASSES] = np.bincount(at * CLASSES + kind, minlength=total * CLASSES).reshape(total, -1) / size
    pair = (data.astype(np.int64) * 8191 + np.append(data[1:], 0).astype(np.int64) * 127) % PAIR_BUCKETS
    inside = np.ones(len(data), bool)
    inside[text_start + lengths - 1] = False  # the last byte of a text has no partner
    out[:, CLASSES + 4:] = np.bincount((at * PAIR_BUCKETS + pair)[inside],
                                       minlength=total * PAIR_BUCKETS).reshape(total, -1) / size
    codes = np.add.reduceat(np.where(blank, 0, _CODE[data]), starts)
    count = np.maximum(1, np.bincount(passage_of, minlength=total))
    again = np.concatenate([[False], (codes[1:] == codes[:-1]) & (passage_of[1:] == passage_of[:-1])])
    by_code = np.lexsort((codes, passage_of))
    new = np.ones(len(codes), bool)
    new[1:] = (codes[by_code][1:] != codes[by_code][:-1]) | (passage_of[by_code][1:] != passage_of[by_code][:-1])
    out[:, CLASSES] = np.bincount(passage_of, again, total) / count
    out[:, CLASSES + 1] = np.bincount(passage_of[by_code], new, total) / count
    out[:, CLASSES + 2] = size[:, 0] / count / 10
    out[:, CLASSES + 3] = np.minimum(count, PASSAGE_WORDS) / PASSAGE_WORDS
    out[first_passage[words == 0]] = 0.0
    return out, passages


def chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > CHUNK_BYTES:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder, gated attention and output layer; ``mean`` and ``scale`` normalise the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(passages) - passages
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        value, gate = np.tanh(h @ w["value"]), _sigmoid(h @ w["gate"])
        raw = (value * gate) @ w["attend"]
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), passages))
        a = e / np.repeat(np.add.reduceat(e, first), passages)
        z = np.add.reduceat(a[:, None] * h, first)
        return {"h": h, "value": value, "gate": gate, "a": a, "z": z, "p": _sigmoid(z @ w["out"] + w["out_bias"])}

    def normalised(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def score_texts(self, texts: list[bytes]) -> np.ndarray:
        scores = [np.zeros(0)]
        for chunk in chunks(texts):
            x, passages = passage_features(chunk)
            scores.append(self.forward(self.normalised(x), passages)["p"])
        return np.concatenate(scores)


def _gradients(model: AttentionModel, x: np.ndarray, passages: np.ndarray, labels: np.ndarray,
               decay: float) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss with L2 decay of the matrices."""
    w, s, first = model.weights, model.forward(x, passages), np.cumsum(passages) - passages
    error = (s["p"] - labels) / len(labels)
    dz = np.repeat(np.outer(error, w["out"]), passages, axis=0)
    da = (dz * s["h"]).sum(axis=1)
    raw = s["a"] * (da - np.repeat(np.add.reduceat(s["a"] * da, first), passages))
    both = np.outer(raw, w["attend"])
    dvalue = both * s["gate"] * (1 - s["value"] ** 2)
    dgate = both * s["value"] * s["gate"] * (1 - s["gate"])
    dh = (s["a"][:, None] * dz + dvalue @ w["value"].T + dgate @ w["gate"].T) * (1 - s["h"] ** 2)
    found = {"encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "value": s["h"].T @ dvalue, "gate": s["h"].T @ dgate,
             "attend": (s["value"] * s["gate"]).T @ raw, "out": s["z"].T @ error, "out_bias": error.sum()}
    return {k: g + decay * w[k] if not k.endswith("bias") else g for k, g in found.items()}


def fit(x: np.ndarray, passages: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 30,
        batch: int = 128, rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
    """Train with Adam on bags given as stacked passage features and passages per document."""
    rng = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], hidden), "encode_bias": (hidden,), "value": (hidden, hidden // 2),
              "gate": (hidden, hidden // 2), "attend": (hidden // 2,), "out": (hidden,), "out_bias": ()}
    weights = {k: np.zeros(s) if k.endswith("bias") else rng.normal(0, s[0] ** -0.5, s) for k, s in shapes.items()}
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + 0.01, weights)
    x, first = model.normalised(x), np.cumsum(passages) - passages
    moment, square, step = {k: 0.0 for k in shapes}, {k: 0.0 for k in shapes}, 0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            rows = np.concatenate([np.arange(first[i], first[i] + passages[i]) for i in chosen])
            step += 1
            for k, g in _gradients(model, x[rows], passages[chosen], labels[chosen], decay).items():
                moment[k] = 0.9 * moment[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                weights[k] = weights[k] - rate * (moment[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          max_documents: int = 4000, seed: int = 7) -> AttentionModel:
    """Fit the model on at most ``max_documents`` labelled documents, picked by a hash of the key.

    ``labels`` holds ``key`` and a 0/1 ``label``; rows with a null in either are
    not used.  The picked documents are read whole.  Without any labelled
    document every score is 0.5.
    """
    picked = (labels.select(key, F.col(label).cast("double").alias("_label")).dropna().distinct()
              .orderBy(F.xxhash64(F.lit(seed), key), key, "_label").limit(max_documents))
    rows = docs.select(key, F.col(text).cast("binary").alias("_text")).join(F.broadcast(picked), key)
    ship_code()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            x, passages = passage_features([t or b"" for t in rows.column(1).to_pylist()])
            bags = pa.array([part.tobytes() for part in np.split(x, np.cumsum(passages)[:-1])], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), bags], names=["key", "label", "bag"])

    kind = dict(docs.dtypes)[key]
    found = sorted(rows.mapInArrow(encode, f"key {kind}, label double, bag binary").collect())
    if not found:
        zero = {"encode": (FEATURES, 1), "encode_bias": (1,), "value": (1, 1), "gate": (1, 1), "attend": (1,),
                "out": (1,), "out_bias": ()}
        return AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), {k: np.zeros(s) for k, s in zero.items()})
    bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, FEATURES) for r in found]
    return fit(np.concatenate(bags).astype(np.float64), np.array([len(b) for b in bags]),
               np.array([r["label"] for r in found]), seed=seed)


def quality_score(text: Column, model: AttentionModel) -> Column:
    """Score from 0 to 1 of each whole text, higher for better; null counts as empty."""
    ship_code()

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score_texts([t or b"" for t in texts.cast(pa.binary()).to_pylist()]), pa.float64())

    return score(text)
