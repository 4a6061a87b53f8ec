"""Documents rearranged for fill-in-the-middle training, and restored again.

Every document is cut at two line ends, drawn from a hash of its key, into
prefix, middle and suffix.  The output names the parts with markers and puts
the middle last, so that a model learns to write it with both sides in view.

Texts travel as pieces of whole lines, keyed by document and output position.
One shuffle brings a document's pieces together in order (secondary sort).
Restoring sorts the same pieces by their place in the original.

Python reads texts but never sends any back: it returns where to cut, and
digests.  A worker that writes long texts while more are sent to it can wait for
ever, because both ends of its connection are full.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.tasks import ship_code, stream_rows

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ORIGINAL_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
PIECE_BYTES = 1 << 16

# What is known of a document; all its pieces carry it.
ABOUT = ["key", "lines", "form", "prefix_chars", "middle_chars"]
CUTS = pa.struct([("lines", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                  ("pieces", pa.list_(pa.struct([("marker", pa.string()), ("start", pa.int32()), ("size", pa.int32())])))])


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends (its line feed included), from 0 for the start of the text."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    last = [len(text)] if text and not text.endswith(b"\n") else []
    return np.concatenate([[0], ends, last]).astype(np.int64)


def arrangement(key: str, text: bytes, seed: int, rate: int, suffix_first: int) -> tuple[dict, list[tuple]]:
    """What is known of a document, and its output as parts: marker, start and end in the text (plain: one part)."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    ends = line_ends(text)
    lines = len(ends) - 1
    about = {"lines": lines, "form": "plain", "prefix_chars": None, "middle_chars": None}
    if not text or h3 % 100 >= rate or any(marker in text for marker in ORIGINAL_ORDER):
        return about, [(b"", 0, len(text))]
    first, second = (int(ends[h]) for h in sorted((h1 % (lines + 1), h2 % (lines + 1))))
    about |= {"prefix_chars": len(text[:first].decode()), "middle_chars": len(text[first:second].decode())}
    parts = [(PREFIX, 0, first), (SUFFIX, second, len(text))]
    form = "spm" if h4 % 100 < suffix_first else "psm"
    return about | {"form": form}, [*(reversed(parts) if form == "spm" else parts), (MIDDLE, first, second)]


def chunks(part: bytes, size: int = PIECE_BYTES) -> Iterator[bytes]:
    """Runs of whole lines of at most ``size`` bytes; a longer line is cut."""
    at = 0
    while at < len(part) or not at:
        end = min(at + size, len(part))
        if end < len(part):
            end = part.rfind(b"\n", at, end) + 1 or end
        yield part[at:end]
        if end == len(part):
            return
        at = end


def arranged_pieces(docs: DataFrame, key: str = "doc_id", text: str = "text", rate: int = 100, suffix_first: int = 50,
                    seed: int = 7) -> DataFrame:
    """The output of all documents as pieces, those of a document in one partition and in order.

    ``rate`` percent of the documents are rearranged, ``suffix_first`` percent
    of those with the suffix before the prefix.  Empty and null texts and those
    that hold a marker keep their form ('plain').  Repeated keys and rows are
    documents of their own; a null key counts as an empty string.
    """
    ship_code()

    @F.arrow_udf("struct<lines:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,"
                 "pieces:array<struct<marker:string,start:int,size:int>>>")
    def cuts(keys: pa.Array, texts: pa.Array) -> pa.Array:
        found = []
        for name, whole in zip(keys, texts, strict=True):
            content = whole.as_py()
            about, parts = arrangement(name.as_py(), content, seed, rate, suffix_first)
            pieces = []
            for marker, start, end in parts:
                for piece in chunks(content[start:end]):
                    pieces.append({"marker": marker.decode(), "start": start, "size": len(piece)})
                    marker, start = b"", start + len(piece)
            found.append({**about, "pieces": pieces})
        return pa.array(found, CUTS)

    def cut_out(whole: Column) -> Column:
        return F.transform("cuts.pieces", lambda p: F.concat(p["marker"].cast("binary"),
                                                             F.substring(whole, p["start"] + 1, p["size"])))

    rows = docs.select(F.monotonically_increasing_id().alias("document"),
                       F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    # As the element of an array the text is taken from its row once, not once for every piece.
    pieces = F.transform(F.array("text"), cut_out)[0]
    return (rows.withColumn("cuts", cuts("key", "text"))
            .select("document", "key", *(f"cuts.{c}" for c in ABOUT[1:]), F.posexplode(pieces).alias("position", "piece"))
            .select("document", F.lit(0).alias("place"), "position", "piece", *ABOUT)
            .repartition("document").sortWithinPartitions("document", "position"))


def texts(pieces: DataFrame) -> DataFrame:
    """Documents from their pieces: ``key``, ``lines``, ``form``, the lengths of the parts, and ``text``."""
    ordered = F.array_sort(F.collect_list(F.struct("place", "position", "piece")))
    return (pieces.groupBy("document").agg(*(F.first(c).alias(c) for c in ABOUT), ordered.alias("pieces"))
            .select(*ABOUT, F.array_join(F.transform("pieces", lambda p: p["piece"].cast("string")), "").alias("text")))


def restored_pieces(pieces: DataFrame, with_output: bool = False) -> DataFrame:
    """The pieces of the original documents in order, from the output and its form alone.

    Only a part's first piece starts with a marker, so the markers tell where a
    piece belongs.  ``with_output`` puts the pieces of the output, at place -1,
    before those of the original.
    """
    start = F.substring("piece", 1, 3)
    place = F.when(F.col("form") == "plain", 0)
    for marker, at in ORIGINAL_ORDER.items():
        place = place.when(start == F.lit(marker), at)
    so_far = Window.partitionBy("document").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = (F.col("form") != "plain") & F.col("starts").isNotNull()
    original = F.struct(F.last("starts", ignorenulls=True).over(so_far).alias("place"),
                        F.when(marked, F.expr("substring(piece, 4)")).otherwise(F.col("piece")).alias("piece"))
    output = F.struct(F.lit(-1).alias("place"), "piece")
    return (pieces.withColumn("starts", place)
            .select("document", "position", *ABOUT, original.alias("original"), output.alias("output"))
            .select("document", "position", *ABOUT, F.inline(F.array(*["output"] * with_output, "original")))
            .select("document", "place", "position", "piece", *ABOUT)
            .sortWithinPartitions("document", "place", "position"))


def digests(pieces: DataFrame) -> DataFrame:
    """SHA-256 of every output and of the text restored from it, in one pass over the pieces of both."""
    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        for _, group in itertools.groupby(rows, itemgetter("document")):
            output, restored = hashlib.sha256(), hashlib.sha256()
            for row in group:
                (output if row["place"] < 0 else restored).update(row["piece"])
            yield {**{c: row[c] for c in ABOUT}, "output_sha256": output.hexdigest(), "restored_sha256": restored.hexdigest()}

    return stream_rows(restored_pieces(pieces, with_output=True), digest,
                       "key string, lines bigint, form string, prefix_chars bigint, middle_chars bigint, "
                       "output_sha256 string, restored_sha256 string")
