"""Finds benchmark questions and answers inside training documents.

Every run of ten words of a benchmark item is a pattern of one Aho-Corasick
automaton, which reads each document's words once and reports every pattern
at its place.  Places are given both in words and in characters of the
original text, so a caller can cut the passage out or drop the document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.sources.tables import table_path

#: Words in a pattern; a shorter item is one pattern as a whole.
WINDOW = 10
#: Benchmark text compiled into one automaton, which takes about 50 times as much memory.
BLOCK_BYTES = 4 << 20

OVERLAP = (
    "n_words long, words array<struct<start: int, end: int>>, "
    "chars array<struct<start: int, end: int>>, items array<long>"
)
# Lower-cases A-Z and turns every other ASCII character than a-z and 0-9 into a space.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
WORD_IN_TEXT = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def folded_words(text: str) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return text.encode().translate(FOLD).split()


def compile_patterns(items: list[tuple[int | None, str]], window: int):
    """The automaton over all windows of the items, and the number each word has in it."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[int]] = {}
    for item_id, text in items:
        words = tuple(numbers.setdefault(w, len(numbers) + 1) for w in folded_words(text))
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            owners.setdefault(words[start : start + window], set()).update([] if item_id is None else [item_id])
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for words, found in owners.items():
        automaton.add_word(words, (len(words), found))
    automaton.make_automaton()
    return automaton if owners else None, numbers


def merged(intervals: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted intervals without overlaps; touching ones are joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(intervals):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scanner(block, window: int) -> Callable[[Column, Column], Column]:
    @F.arrow_udf(OVERLAP)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        shared = block.value  # stays in a worker process from task to task
        if "patterns" not in shared:
            shared["patterns"] = compile_patterns(shared["items"], window)
        automaton, numbers = shared["patterns"]
        for texts, earlier in batches:
            rows = []
            for text, before in zip(texts, earlier):
                text, before = text.as_py() or "", before.as_py()
                words = folded_words(text)
                hits = [(x["start"], x["end"]) for x in before["words"]] if before else []
                items = set(before["items"]) if before else set()
                if automaton and words:
                    for last, (length, found) in automaton.iter(tuple(map(numbers.get, words, repeat(0)))):
                        hits.append((last + 1 - length, last + 1))
                        items |= found
                hits = merged(hits)
                at = [m.span() for m in WORD_IN_TEXT.finditer(text)] if hits else []
                rows.append({
                    "n_words": len(words),
                    "words": [{"start": a, "end": b} for a, b in hits],
                    "chars": [{"start": at[a][0], "end": at[b - 1][1]} for a, b in hits],
                    "items": sorted(items),
                })
            yield pa.array(rows, OVERLAP_TYPE)

    return scan


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
OVERLAP_TYPE = pa.struct([("n_words", pa.int64()), ("words", _SPANS), ("chars", _SPANS), ("items", pa.list_(pa.int64()))])


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, name: str = "overlap", window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Adds the struct ``name``: number of words, hit runs of words and characters, and the items found.

    ``documents`` needs ``text`` and ``benchmark`` needs ``item_id`` and
    ``text``; other columns are kept or ignored.  A NULL or empty text has no
    words and no hits.  Rows that repeat an item's id add to that item; an item
    without id counts as a hit but is not listed.  A benchmark of more than
    ``block_bytes`` is read in blocks of about that size, each scanned in turn
    within the same tasks, so memory stays bounded whatever its size.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    out = documents.withColumn(name, F.lit(None).cast(f"struct<{OVERLAP}>"))
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        block = spark.sparkContext.broadcast({"items": [tuple(row) for row in part.collect()]})
        out = out.withColumn(name, _scanner(block, window)(F.col("text"), F.col(f"`{name}`")))
    return out


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and of which items."""
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = benchmark_overlap(documents, spark.read.parquet(table_path(tables_dir, "benchmark")))
    hit = F.aggregate("overlap.words", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    names = F.array_sort(F.col("overlap.items").cast("array<string>"))
    return found.select(
        "doc_id",
        F.col("overlap.n_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("overlap.words") > 0).alias("contaminated"),
        F.col("overlap.chars").alias("passages"),
    )
