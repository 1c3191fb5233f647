"""Removes passages that stand earlier in the corpus, to the byte.

A suffix index over a whole corpus fits no machine, so the text is first cut into
pieces that can be indexed apart.  Every string of the length that matters names
one place in itself, its anchor: the few bytes of lowest hash.  Neighbouring
strings with the same anchor form a piece, and equal strings always have equal
anchors.  Pieces whose anchor occurs once are unique.  The others are compared by
a run-length compressed index over each batch of anchors: the Burrows-Wheeler
transform of the pieces, kept as its runs, with text positions only where a run
begins.  From these samples the longest match of every position follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consentlake.llm.shingles import Hasher
from consentlake.llm.staging import stored
from consentlake.sources.tables import table_path

#: Bytes of the strings that must not occur twice.
LENGTH = 100
#: Bytes of an anchor.
ANCHOR = 16
#: Strings looked at together; longer texts are read in parts of this size.
PART = 1 << 20
#: Bytes of text in one index, and most bytes that a single anchor may bring into it.
INDEX_BYTES = 1 << 20

PIECE = T.StructType().add("anchor", "long").add("content", "long").add("at", "long").add("start", "long").add("size", "integer")
LEFT = T.StructType().add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")


def pieces_of(data: np.ndarray, hasher: Hasher) -> np.ndarray:
    """Pieces of a text as columns: hash of the anchor, hash of the piece, place of the anchor, start and size."""
    out = [np.empty((0, 5), np.int64)]
    for first in range(0, len(data) - LENGTH + 1, PART):
        part = data[first : first + PART + LENGTH - 1]
        sums = hasher.sums(part)
        places = np.arange(len(part) - ANCHOR + 1)
        anchors = hasher.parts(sums, places, places + ANCHOR)
        # Lowest hash of each string; of equal ones the first, as the low bits hold the place.
        lowest = anchors & ~np.uint64(2 * PART - 1) | places.astype(np.uint64)
        width, wanted = 1, LENGTH - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        at = (lowest & np.uint64(2 * PART - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(at, prepend=-1))
        ends = np.append(starts[1:], len(at)) + LENGTH - 1
        content = hasher.parts(sums, starts, ends)
        at = at[starts]
        out.append(np.stack([anchors[at].view(np.int64), content.view(np.int64), at + first, starts + first, ends - starts], 1))
    return np.concatenate(out)


@F.arrow_udf(T.ArrayType(PIECE))
def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    hasher = Hasher()
    names, kinds = PIECE.names, [pa.int64()] * 4 + [pa.int32()]
    for texts in batches:
        found = [pieces_of(np.frombuffer((text.as_py() or "").encode(), np.uint8), hasher) for text in texts]
        table = np.concatenate([*found, np.empty((0, 5), np.int64)])
        rows = pa.StructArray.from_arrays([pa.array(table[:, i]).cast(kind) for i, kind in enumerate(kinds)], names)
        yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), rows)


class RunLengthIndex:
    """The runs of a text's Burrows-Wheeler transform, sampled where they begin.

    For each sample: its place in the text, the place of the suffix sorted just
    before it, and how many bytes the two share.
    """

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        before = text[order - 1]  # the transform; the first suffix follows the last byte
        heads = np.flatnonzero(np.diff(before.astype(np.int16), prepend=-1) | (order == 0) | np.append(False, order[:-1] == 0))
        places, links = order[heads], order[heads - 1]
        links[heads == 0] = len(text)  # nothing is sorted before the first suffix
        by_place = np.argsort(places)
        self.size, self.places, self.links = len(text), places[by_place], links[by_place]
        self.shared = shared_bytes(text, self.places, self.links)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """For each position, the place of its longest match among smaller suffixes and its length.

        Between samples both simply move on with the text.
        """
        sample = np.repeat(np.arange(len(self.places)), np.diff(self.places, append=self.size))
        moved = np.arange(self.size) - self.places[sample]
        return self.links[sample] + moved, self.shared[sample] - moved


def packed(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    out = np.zeros(len(text), np.uint64)
    for i in range(8):
        out = out << np.uint64(8) | padded[i : i + len(text)]
    return out


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order.

    They are sorted by their first eight bytes; those that are still equal are
    sorted again by twice as many, and so on.
    """
    n, width, key = len(text), 8, packed(text)
    order = np.argsort(key)
    rank, slots, keys = np.empty(n, np.uint64), np.arange(n), key[order]
    while True:
        new = np.diff(keys, prepend=~keys[:1]) != 0
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        equal = ~(new & np.append(new[1:], True))
        slots = slots[equal]
        if not len(slots):
            return order
        open_ = order[slots]
        later = np.where(open_ + width < n, rank[np.minimum(open_ + width, n - 1)] + np.uint64(1), np.uint64(0))  # 0 is past the end
        keys = rank[open_] << np.uint64(32) | later
        by_key = np.argsort(keys)
        order[slots], keys, width = open_[by_key], keys[by_key], 2 * width


def shared_bytes(text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of the suffixes at a and b."""
    words = np.append(packed(text), np.zeros(1, np.uint64))
    out, left = np.zeros(len(a), np.int64), np.flatnonzero(b < len(text))
    while len(left):
        x, y = a[left] + out[left], b[left] + out[left]
        inside = np.maximum(x, y) + 8 <= len(text)
        same = inside & (words[np.minimum(x, len(text))] == words[np.minimum(y, len(text))])
        ends, left = left[~same], left[same]
        out[left] += 8
        for _ in range(7):
            x, y = a[ends] + out[ends], b[ends] + out[ends]
            inside = np.maximum(x, y) < len(text)
            ends = ends[inside][text[x[inside]] == text[y[inside]]]
            out[ends] += 1
    return out


def repeated_in(strings: list[bytes]) -> list[tuple[int, int, int]]:
    """Which parts of distinct strings, given in corpus order, are covered by strings of LENGTH bytes found earlier.

    Result: number of the string, start and end of the part.
    """
    text = np.frombuffer(b"\xff".join(strings), np.uint8)  # no byte of UTF-8 is 255
    link, shared = RunLengthIndex(text).matching_statistics()
    here = np.arange(len(text))
    first = np.where(shared >= LENGTH, link, here)
    while not np.array_equal(first, further := first[first]):
        first = further
    earliest = here.copy()
    np.minimum.at(earliest, first, here)
    ends = np.cumsum([len(s) + 1 for s in strings])
    begins = ends - [len(s) + 1 for s in strings]
    inside = here + LENGTH < np.repeat(ends, np.diff(ends, prepend=0))[: len(text)]
    repeated = inside & (earliest[first] < here)
    edges = np.diff(repeated.astype(np.int8), prepend=0, append=0)
    starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1 + LENGTH
    owner = np.searchsorted(ends, starts, side="right")
    return list(zip(owner.tolist(), (starts - begins[owner]).tolist(), (stops - begins[owner]).tolist()))


def compare_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans of documents that repeat earlier text, from all distinct pieces of some anchors."""
    rows = rows.sort_values(["doc_id", "at", "start"])
    found = repeated_in(rows["string"].tolist())
    owner = [i for i, _, _ in found]
    start = rows["start"].to_numpy()[owner]
    return pd.DataFrame({
        "doc_id": rows["doc_id"].to_numpy()[owner],
        "start": start + np.array([a for _, a, _ in found], np.int64),
        "end": start + np.array([b for _, _, b in found], np.int64),
    })


@F.arrow_udf(T.ArrayType(T.LongType()))
def string_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A hash of each string of LENGTH bytes in a piece, from left to right."""
    hasher = Hasher()
    for batch in batches:
        rows = []
        for piece in batch:
            data = np.frombuffer(piece.as_py(), np.uint8)
            starts = np.arange(len(data) - LENGTH + 1)
            rows.append(hasher.parts(hasher.sums(data), starts, starts + LENGTH).view(np.int64))
        yield pa.array(rows, pa.list_(pa.int64()))


def repeated_strings(strings: DataFrame) -> DataFrame:
    """What compare_pieces finds, without an index: each string of LENGTH bytes is looked up by its hash.

    This takes more rows, but no task has to hold all pieces of an anchor.
    """
    hashed = strings.select("anchor", "doc_id", "start", F.posexplode(string_hashes("string")).alias("i", "hash"))
    place = F.struct("doc_id", (F.col("start") + F.col("i")).alias("place"))
    first = hashed.groupBy("anchor", "hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    again = hashed.join(stored(first, "repeated_strings"), ["anchor", "hash"]).where(place > F.col("first"))
    # All strings of a piece hold its anchor, so they overlap: the outermost ones bound what they cover.
    covered = again.groupBy("doc_id", "start").agg(F.min("i").alias("left"), F.max("i").alias("right"))
    return covered.select("doc_id", (F.col("start") + F.col("left")).alias("start"), (F.col("start") + F.col("right") + LENGTH).alias("end"))


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def cut_out(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The bytes of a text at each of the given places."""
    for texts, places in batches:
        rows = []
        for text, spans in zip(texts, places):
            data = text.as_py().encode()
            rows.append([data[x["start"] : x["start"] + x["size"]] for x in spans.as_py()])
        yield pa.array(rows, pa.list_(pa.binary()))


@F.arrow_udf(LEFT)
def remove(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """A text without the given spans, and what was removed."""
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    for texts, spans in batches:
        rows = []
        for text, cuts in zip(texts, spans):
            data, kept, end, runs = (text.as_py() or "").encode(), [], -1, 0
            for cut in sorted(cuts.as_py() or [], key=lambda x: (x["start"], x["end"])):
                if cut["start"] > end:
                    kept.append(data[max(end, 0) : cut["start"]])
                    runs += 1
                end = max(end, cut["end"])
            kept = b"".join([*kept, data[max(end, 0) :]])
            rows.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": runs, "kept": kept})
        yield pa.array(rows, kind)


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id, start and end, in bytes, of text that also starts earlier in the corpus; spans may overlap.

    ``documents`` needs doc_id (unique) and text.  Earlier means in a document
    with a smaller doc_id, or further left in the same one.
    """
    cut = documents.select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")
    anchors = stored(cut.groupBy("anchor").count().where("count > 1").select("anchor"), "shared_anchors")
    shared = stored(cut.join(anchors, "anchor"), "shared_pieces")
    place = F.struct("doc_id", "at", "start")
    distinct = stored(shared.groupBy("anchor", "content", "size").agg(F.min(place).alias("first"), F.count("*").alias("n")), "distinct_pieces")
    # A piece found before as a whole goes; only the first of each kind is looked into.
    copies = shared.join(distinct.where("n > 1"), ["anchor", "content", "size"]).where(place > F.col("first"))
    several = distinct.groupBy("anchor").count().where("count > 1").select("anchor")
    open_pieces = distinct.join(several, "anchor").select("anchor", "size", "first.*")
    wanted = open_pieces.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at", "start", "size")).alias("places"))
    read = documents.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "places", cut_out("text", "places").alias("strings"))
    strings = stored(read.select("doc_id", F.explode(F.arrays_zip("places", "strings")).alias("x")).select("doc_id", "x.places.*", F.col("x.strings").alias("string")), "pieces")
    # An anchor with more text than one index should hold is left to hashes.
    large = stored(strings.groupBy("anchor").agg(F.sum("size").alias("n")).where(F.col("n") > INDEX_BYTES).select("anchor"), "large_anchors")
    indexed = strings.join(large, "anchor", "left_anti")
    batches = (indexed.agg(F.sum("size")).first()[0] or 0) // INDEX_BYTES + 1
    grouped = indexed.drop("size").groupBy(F.pmod("anchor", F.lit(batches)).alias("batch"))
    parts = grouped.applyInPandas(compare_pieces, "doc_id long, start long, end long")
    if not large.isEmpty():
        parts = parts.union(repeated_strings(strings.join(large, "anchor")))
    return parts.union(copies.select("doc_id", "start", (F.col("start") + F.col("size")).alias("end")))


def remove_repeats(documents: DataFrame, name: str = "deduplicated") -> DataFrame:
    """Adds the struct ``name``: n_bytes, n_removed, n_spans (runs removed) and the kept bytes of ``text``.

    A NULL text is empty.  What is left may end within a character, as strings
    are compared byte by byte.
    """
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = spans.toDF(f"{name}_id", f"{name}_spans")
    joined = documents.join(spans, F.col("doc_id") == F.col(f"{name}_id"), "left")
    return joined.withColumn(name, remove("text", f"{name}_spans")).drop(f"{name}_id", f"{name}_spans")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how much of it repeats earlier text, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"), "x")
    return left.select("doc_id", "x.n_bytes", "x.n_removed", "x.n_spans", F.sha2("x.kept", 256).alias("kept_sha256"))
