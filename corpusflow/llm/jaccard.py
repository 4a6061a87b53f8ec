"""Documents that share most of their word shingles, found without comparing all pairs.

Two shingle sets with a Jaccard index of at least ``MIN_SHARED`` percent differ
in few shingles.  Hashed into one more group than that, they agree in a whole
group: documents of like size meet in the cells that equal groups form, which
is an equality join.  Copies of one set are a single point throughout.

Documents of a cell are first compared with one leader, then with the nearest
document of another component, so a large group of near copies costs a few
comparisons each.  An R-tree tells what is near, and which pairs are left where
a cell still holds several components: the numbers of shingles in ``COUNTS``
groups are a document's point, points are packed into boxes, and the sum of
coordinate minima bounds the overlap of two boxes and of two documents.  Pairs
that pass are verified on their shingles.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.components import contracted_components
from corpusflow.llm.tasks import map_text, ship_code, utf8_values
from corpusflow.session import stored

MIN_SHARED = 85  # percent of all shingles of two documents that both must have
SHINGLE_WORDS = 4
COUNTS = 256
BOX = 256  # documents in a box
ROUNDS = 2  # rounds of comparisons with the nearest document of another component, before all that are close
# A point has a byte per group: small counts as they are, larger ones rounded up, so that bounds stay bounds.
ROUNDED = np.unique(np.concatenate([np.arange(200), np.ceil(200 * 1.36 ** np.arange(56))])).astype(np.int64)


def shingle_hashes(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's lower-cased word shingles; the whole text is one if it has fewer words."""
    found = (text or b"").lower().split()  # bytes: lowers A-Z and splits at ASCII white space only
    if not found:
        return np.zeros(0, np.uint64)
    joined, span = b" ".join(found), min(words, len(found)) - 1
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    return np.unique(np.array([digest(joined[a:b]) for a, b in
                               zip(starts[:len(found) - span].tolist(), ends[span:].tolist())], np.uint64))


def size_classes(size: int) -> list[tuple[int, int]]:
    """Number and largest size of every class in which a set of this size can meet a linked one.

    Each class is 25/18 as wide as the one before, so linked sizes are in one class or in two that follow.
    """
    low, number = 1, 0
    while (end := low * 25 // 18 + 1) <= size:
        low, number = end, number + 1
    classes = [(number, end - 1)]
    if size * 100 // MIN_SHARED >= end:
        classes.append((number + 1, end * 25 // 18))
    return classes


def group_cells(hashes: np.ndarray) -> np.ndarray:
    """The cells of a shingle set: its groups, in the grouping of each of its size classes."""
    cells = []
    for number, largest in size_classes(len(hashes)):
        different = 2 * largest * (100 - MIN_SHARED) // (100 + MIN_SHARED)  # shingles linked sets can differ in
        if not different:
            continue  # only equal sets are linked
        # Spare groups leave a full one in common unless a set has unusually many empty ones.
        spare = 3 + different // 25
        groups = different + 1 + spare
        group = (hashes >> np.uint64(32)) % np.uint64(groups)
        order = np.argsort(group, kind="stable")
        present, starts = np.unique(group[order], return_index=True)
        sums = np.add.reduceat(hashes[order], starts)
        if groups - len(present) > spare:  # so many that only an empty one may be in common
            empty = np.setdiff1d(np.arange(groups, dtype=np.uint64), present)
            present, sums = np.concatenate([present, empty]), np.concatenate([sums, np.zeros(len(empty), np.uint64)])
        place = np.uint64(number * 100_000_007) + present
        cells.append((sums ^ (place * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93))
    return np.concatenate(cells) if cells else np.zeros(0, np.uint64)


def shingle_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document the size of its set, the set's number, its point and its cells."""
    def batch(rows: pa.RecordBatch) -> list:
        found = [shingle_hashes(t) for t in utf8_values(rows.column(1))]
        cells = [group_cells(h) if len(h) else h for h in found]
        ends = np.cumsum([0, *map(len, cells)])
        numbers = np.array([xxhash.xxh64_intdigest(h.tobytes()) for h in found], np.uint64)
        counts = [np.bincount((h % np.uint64(COUNTS)).astype(np.int64), minlength=COUNTS) for h in found]
        points = [np.searchsorted(ROUNDED, c).astype(np.uint8).tobytes() for c in counts]
        return [rows.column(0), pa.array([len(h) for h in found], pa.int64()), pa.array(numbers.view(np.int64)),
                pa.array(points, pa.binary()),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                         pa.array(np.concatenate([np.zeros(0, np.uint64), *cells]).view(np.int64)))]

    kind = dict(docs.dtypes)[key]
    return map_text(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), ["key", "text"],
                    f"key {kind}, size bigint, set bigint, point binary, cells array<bigint>", batch)


def verified(pairs: DataFrame, docs: DataFrame, keys: DataFrame, key: str, text: str) -> DataFrame:
    """The pairs (a, b) of set numbers with ``linked``, from the shingles themselves.

    ``keys`` names a document (``key``) for each ``set``; only those in pairs are read again.
    """
    asked = keys.join(pairs.select(F.explode(F.array("a", "b")).alias("set")), "set", "left_semi")
    # Written first, the asked keys have a known size: where they are few, no other text is shuffled.
    asked = stored(asked.select("key"), "asked-keys")
    texts = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    texts = texts.join(asked, F.col("_key").eqNullSafe(F.col("key")), "left_semi")

    def numbered(rows: pa.RecordBatch) -> list:
        found = [shingle_hashes(t) for t in utf8_values(rows.column(0))]
        return [pa.array(np.array([xxhash.xxh64_intdigest(h.tobytes()) for h in found], np.uint64).view(np.int64)),
                rows.column(0)]

    # A repeated key may bring other texts along; they find no pair.  Texts take less room than their hashes.
    texts = map_text(texts, ["text"], "set bigint, text string", numbered).dropDuplicates(["set"])

    def compare(rows: pa.RecordBatch) -> list:
        linked = []
        for pair in zip(utf8_values(rows.column(2)), utf8_values(rows.column(3))):
            a, b = map(shingle_hashes, pair)
            shared = len(a) + len(b) - len(np.union1d(a, b))
            linked.append(100 * shared >= MIN_SHARED * (len(a) + len(b) - shared))
        return [rows.column(0), rows.column(1), pa.array(linked, pa.bool_())]

    both = (pairs.join(texts.withColumnsRenamed({"set": "a", "text": "first"}), "a")
            .join(texts.withColumnsRenamed({"set": "b", "text": "second"}), "b"))
    return map_text(both, ["a", "b", "first", "second"], "a bigint, b bigint, linked boolean", compare)


def close(first: dict, second: dict, start: int = 0, nearest: bool = False) -> np.ndarray:
    """Pairs of sets of two boxes, in different components, whose points leave room for enough common shingles.

    A box has ``sets``, ``components``, ``sizes`` and ``points``; with ``start``
    1 both are the same box, and each of its pairs is looked at once.  With
    ``nearest`` each set has only the pair with the most room.
    """
    found = [np.zeros((2, 0), np.int64)]
    counts = ROUNDED[np.frombuffer(second["points"], np.uint8).reshape(-1, COUNTS)]
    own = ROUNDED[np.frombuffer(first["points"], np.uint8).reshape(-1, COUNTS)]
    sets, parts, sizes = (np.array(second[c], np.int64) for c in ("sets", "components", "sizes"))
    for i, (number, part, size) in enumerate(zip(first["sets"], first["components"], first["sizes"])):
        from_here = (i + 1) * start
        other = from_here + np.flatnonzero(parts[from_here:] != part)
        common = np.minimum(counts[other], own[i]).sum(axis=1)
        enough = (100 + MIN_SHARED) * common >= MIN_SHARED * (sizes[other] + size)
        other = other[enough]
        if nearest and len(other):
            other = other[[np.argmax(common[enough] / (sizes[other] + size))]]
        found.append(np.sort([np.full(len(other), number), sets[other]], axis=0))
    return np.concatenate(found, axis=1)


LISTS = ["sets", "components", "sizes"]


def close_pairs(members: DataFrame, nearest: bool = False) -> DataFrame:
    """Pairs of sets that share a cell but no component and whose points are close enough; ``members`` has a row per cell and set.

    A cell's documents are packed into boxes by size.  Most cells have one box
    and are done with it; of larger ones, boxes are joined where the minima of
    their largest counts leave room.  With ``nearest`` each set has one pair in
    its own box only.
    """
    ship_code()
    names = ["cell", "box", "smallest", "top", *LISTS, "points", "a", "b"]
    longs = pa.list_(pa.int64())
    arrow = pa.schema(list(zip(names, [pa.int64(), pa.int32(), pa.int64(), *[longs] * 4, pa.binary(), longs, longs])))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, number, held, done = None, 0, [], []

        def finish(last: bool) -> None:
            box = {c: [r[c[:-1]] for r in held] for c in LISTS} | {"points": b"".join(r["point"] for r in held)}
            a, b = close(box, box, int(not nearest), nearest).tolist()
            if not nearest and (number or not last):  # other boxes of the cell need this one
                top = ROUNDED[np.frombuffer(box["points"], np.uint8).reshape(-1, COUNTS).max(axis=0)].tolist()
                done.append({"cell": cell, "box": number, "smallest": held[0]["size"], "top": top, **box, "a": a, "b": b})
            elif a:
                done.append({"cell": cell, "box": number, "a": a, "b": b})

        for batch in batches:
            for row in batch.to_pylist():
                if held and (row["cell"] != cell or len(held) == BOX):
                    finish(row["cell"] != cell)
                    held, number = [], number + 1 if row["cell"] == cell else 0
                cell = row["cell"]
                held.append(row)
            if done:
                yield pa.RecordBatch.from_pylist(done, arrow)
                done = []
        if held:
            finish(True)
            yield pa.RecordBatch.from_pylist(done, arrow)

    boxes = stored(members.select("cell", "size", "set", "component", "point").repartition("cell")
                   .sortWithinPartitions("cell", "size", "set")
                   .mapInArrow(pack, "cell bigint, box int, smallest bigint, top array<bigint>, sets array<bigint>, "
                                     "components array<bigint>, sizes array<bigint>, points binary, a array<bigint>, "
                                     "b array<bigint>"), "boxes")
    inside = boxes.select(F.explode(F.arrays_zip("a", "b")).alias("p")).select("p.a", "p.b")
    if nearest:
        return inside.distinct()
    content = ["box", "smallest", "top", *LISTS, "points"]
    one, two = (boxes.filter("points IS NOT NULL").select("cell", *[F.col(c).alias(f"{c}_{side}") for c in content])
                for side in "ab")
    common = F.aggregate(F.zip_with("top_a", "top_b", lambda x, y: F.least(x, y)), F.lit(0).cast("bigint"),
                         lambda x, y: x + y)
    near = (100 + MIN_SHARED) * common >= MIN_SHARED * (F.col("smallest_a") + F.col("smallest_b"))
    columns = [*LISTS, "points"]

    def compare(rows: pa.RecordBatch) -> list:
        found = [np.zeros((2, 0), np.int64)]
        for i in range(len(rows)):
            values = [column[i].as_py() for column in rows.columns]
            found.append(close(dict(zip(columns, values[:4])), dict(zip(columns, values[4:]))))
        return list(map(pa.array, np.concatenate(found, axis=1)))

    across = map_text(one.join(two, "cell").filter((F.col("box_a") < F.col("box_b")) & near),
                      [f"{c}_{side}" for side in "ab" for c in columns], "a bigint, b bigint", compare)
    return inside.unionByName(across).distinct()


def led_pairs(members: DataFrame) -> DataFrame:
    """Every set with the leader it shares most cells with; ``members`` names the leader of each cell, its first set."""
    return (members.filter("set != leader").groupBy("set", "leader").agg(F.count(F.lit(1)).alias("times"))
            .groupBy("set").agg(F.max(F.struct("times", "leader"))["leader"].alias("leader"))
            .select(F.col("leader").alias("a"), F.col("set").alias("b")))  # a leader is smaller than those it leads


def with_room(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """The pairs (a, b) of set numbers whose points leave room for enough common shingles; others can't be linked."""
    def compare(rows: pa.RecordBatch) -> list:
        values = [column.to_pylist() for column in rows.columns]
        enough = []
        for size_a, size_b, *both in zip(*values[2:]):
            common = ROUNDED[np.minimum(*(np.frombuffer(point, np.uint8) for point in both))].sum()
            enough.append(bool((100 + MIN_SHARED) * common >= MIN_SHARED * (size_a + size_b)))
        return [column.filter(pa.array(enough, pa.bool_())) for column in rows.columns[:2]]

    first, second = (points.select(F.col("set").alias(side), F.col("size").alias(f"size_{side}"),
                                   F.col("point").alias(f"point_{side}")) for side in "ab")
    return map_text(pairs.join(first, "a").join(second, "b"), ["a", "b", "size_a", "size_b", "point_a", "point_b"],
                    "a bigint, b bigint", compare).distinct()


def open_cells(members: DataFrame) -> DataFrame:
    """The cells whose sets are in several components, one for all that hold the same sets.

    Near copies meet in very many cells, each of which would give the same pairs.
    """
    cells = members.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.min("set").alias("first"), F.max("set").alias("last"),
        F.sum(F.xxhash64("set").cast("decimal(38,0)")).alias("digest"),
        F.min("component").alias("low"), F.max("component").alias("high"))
    return (cells.filter("low != high").groupBy("n", "first", "last", "digest").agg(F.min("cell").alias("cell"))
            .select("cell"))


def _labelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    """``set`` and ``component`` of every set, its own without links."""
    groups = contracted_components(links.filter("linked").select("a", "b")).withColumnRenamed("node", "set")
    return sets.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))


def linked_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the size of its shingle set and its group of linked documents.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key that
    links reach.  Null and wordless texts have no shingles and are linked with
    nothing.  Repeated rows come back as often as they are given, an empty table
    gives an empty result, and other columns are not read.
    """
    found = stored(shingle_sets(docs, key, text), "shingle-sets")
    keys = stored(found.filter("size > 0").groupBy("set").agg(F.min("key").alias("key")), "set-keys")
    # One document stands for all copies of a set; rows that repeat it meet in its own cells and change nothing.
    # The others are listed, so that where copies are few no points and cells are shuffled to leave them out.
    worded = found.filter("size > 0")
    copies = stored(worded.select("set", "key").join(keys.withColumnRenamed("key", "least"), "set")
                    .filter(~F.col("key").eqNullSafe(F.col("least"))).select("set", "key"), "copies")
    theirs = worded["set"].eqNullSafe(copies["set"]) & worded["key"].eqNullSafe(copies["key"])
    sets = worded.join(copies, theirs, "left_anti")

    in_cell = Window.partitionBy("cell").orderBy("set")
    shared = stored(sets.select("set", F.explode("cells").alias("cell"))
                    .withColumn("_before", F.lag("set").over(in_cell)).withColumn("_after", F.lead("set").over(in_cell))
                    .withColumn("leader", F.first("set").over(in_cell))
                    .filter("_before IS NOT NULL OR _after IS NOT NULL").select("set", "cell", "leader"), "shared-cells")
    points = stored(sets.select("set", "size", "point"), "points")
    led = stored(with_room(led_pairs(shared), points), "pairs")
    checked = [stored(verified(led, docs, keys, key, text), "links")]
    parts = stored(_labelled(keys.select("set"), checked[0]), "components")
    for number in range(1, ROUNDS + 2):
        members = shared.select("set", "cell").join(parts, "set")
        members = stored(members.join(open_cells(members), "cell", "left_semi"), "open-cells")
        if members.isEmpty():  # documents that meet are all in one component
            break
        shared, known = members, functools.reduce(DataFrame.unionByName, checked)
        pairs = close_pairs(members.join(points, "set"), nearest=number <= ROUNDS)
        pairs = stored(pairs.join(known.select("a", "b"), ["a", "b"], "left_anti"), "pairs")
        if pairs.isEmpty():
            continue
        checked.append(stored(verified(pairs, docs, keys, key, text), "links"))
        parts = stored(_labelled(keys.select("set"), known.unionByName(checked[-1])), "components")

    whole = parts.join(keys, "set")
    least = whole.groupBy("component").agg(F.min("key").alias("component_id"))
    names = whole.join(least, "component").select("set", "component_id")
    in_group = found.filter("size > 0").join(names, "set").select("key", "size", "component_id")
    alone = found.filter("size = 0").select("key", "size", F.col("key").alias("component_id"))
    return in_group.unionByName(alone).select(F.col("key").alias(key), F.col("size").alias("n_shingles"), "component_id")
