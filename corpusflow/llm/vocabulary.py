"""Byte-pair vocabularies: reading them once and counting tokens inside tasks."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusflow.llm.tasks import ship_code

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LONG_BLANK = 1 << 16  # characters; longer runs of white space are encoded on their own
LONG_RUN = re.compile(r"[^\S\x1c-\x1f]{%d,}" % (LONG_BLANK + 1))


def read_vocabulary(path: str | None = None) -> dict[bytes, int]:
    """Ranks of a tiktoken vocabulary file; by default the 50k byte-pair file in ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encoding_of(vocabulary: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})


def text_encoder(vocabulary: dict[bytes, int]) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its tokens (none for null), each text as one flat array.

    The split pattern looks ahead behind every run of white space, which needs
    stack for each of its characters.  Very long runs are therefore cut out
    where the pattern would cut them and encoded without it.
    """
    words = encoding_of(vocabulary)
    runs = tiktoken.Encoding("run", pat_str=r"(?s).+", mergeable_ranks=vocabulary, special_tokens={})

    def encode(text: str | None) -> np.ndarray:
        text = text or ""
        if len(text) <= LONG_BLANK:
            return words.encode_to_numpy(text)
        parts, at = [], 0
        for run in LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last blank belongs to what follows
            parts += [words.encode_to_numpy(text[at:run.start()]), runs.encode_to_numpy(text[run.start():end])]
            at = end
        return np.concatenate([*parts, words.encode_to_numpy(text[at:])])

    return encode


def token_lists(texts: pa.Array, encode: Callable[[str | None], np.ndarray]) -> pa.ListArray:
    """Tokens of a batch of texts: four bytes a token, never a Python object for each."""
    found = [encode(t.as_py()).astype(np.int32) for t in texts]
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))


def token_ids(text: Column, vocabulary: dict[bytes, int]) -> Column:
    """Tokens of a text column as ``array<int>`` (null: none)."""
    ship_code()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return token_lists(texts, text_encoder(vocabulary))

    return encode(text)


def token_count(text: Column, vocabulary: dict[bytes, int]) -> Column:
    """Tokens of a text column (null: 0).  The vocabulary, under a megabyte, travels with the job."""
    ship_code()

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        encode = text_encoder(vocabulary)
        return pa.array([len(encode(t.as_py())) for t in texts], pa.int64())

    return count(text)
