"""Joins documents whose sets of word shingles are similar, and groups them.

Similar sets must share one of their few rarest members, so only documents that
do are compared.  Documents with the same set, and those with the same rare
members and size, go through that search as one group.  What is asked for is
which documents hang together, not every pair: each list of documents that share
a rare member is first compared with its most typical document alone, and then
only documents that are still apart are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.components import connected_components
from consentlake.llm.shingles import Hasher
from consentlake.llm.staging import stored
from consentlake.sources.tables import table_path

#: Shingles known to be common; they count as less rare than all others.  More
#: would only save time: the order of rarity never changes the result.
COMMON = 100_000
#: Parts into which hashes are sorted to bound from above how much two sets share.
BUCKETS = 256
#: Documents of a batch that must share a shingle for it to be reported as common.
LEAST_COMMON = 4


def common_shingles(texts: DataFrame, width: int) -> list[tuple[int, int]]:
    """Shingles that many documents share, with the number seen, from all documents."""

    @F.arrow_udf("array<struct<shingle: long, n: int>>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = Hasher()
        for batch in batches:
            sets = [hasher.shingles(text.as_py() or "", width) for text in batch]
            found, n = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
            many = n >= LEAST_COMMON
            counts = [{"shingle": s, "n": c} for s, c in zip(found[many].view(np.int64).tolist(), n[many].tolist())]
            yield pa.array([counts] + [None] * (len(batch) - 1), pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int32())])))

    found = texts.select(F.explode(count("text")).alias("x")).groupBy("x.shingle").agg(F.sum("x.n").alias("n"))
    return [tuple(row) for row in found.orderBy(F.desc("n"), "shingle").limit(COMMON).collect()]


def signatures(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, size of the shingle set, a 128-bit digest of it, its rarest members, rarest first, and a sketch.

    The sketch counts the members in each of BUCKETS parts of the hash range.
    """
    known = texts.sparkSession.sparkContext.broadcast(common_shingles(texts, width))
    shape = pa.struct([("size", pa.int64()), ("digest", pa.list_(pa.int64())), ("rare", pa.list_(pa.int64())), ("sketch", pa.binary())])

    @F.arrow_udf("size long, digest array<long>, rare array<long>, sketch binary")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = Hasher()
        common = np.array(sorted(known.value), np.int64).reshape(-1, 2)
        shingle, order = common[:, 0].view(np.uint64), np.argsort(common[:, 0].view(np.uint64))
        shingle, times = np.append(shingle[order], np.uint64(2**64 - 1)), np.append(common[order, 1], 0)
        for batch in batches:
            rows = []
            for text in batch:
                members = hasher.shingles(text.as_py() or "", width)
                at = np.searchsorted(shingle, members)
                seen = np.where(shingle[at] == members, times[at], 0)
                size = len(members)
                first = np.argsort(seen, kind="stable")[: size - -(-percent * size // 100) + 1 if size else 0]
                digest = [int(members.sum()), int((members * (members >> np.uint64(7))).sum())]
                sketch = np.bincount((members >> np.uint64(56)).astype(np.int64), minlength=BUCKETS).astype(np.int32)
                rows.append({
                    "size": size, "digest": np.array(digest, np.uint64).view(np.int64),
                    "rare": members[first].view(np.int64), "sketch": sketch.tobytes(),
                })
            yield pa.array(rows, shape)

    return texts.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*")


def may_match(percent: int) -> Column:
    """Whether sets a and b can be similar if the given member is the first of their rarest that they share.

    Then at most the members from there on are shared.
    """
    shared = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return (100 + percent) * shared >= percent * (F.col("a.size") + F.col("b.size"))


def matching(pairs: DataFrame, texts: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs a, b of documents whose shingle sets are similar enough.

    Sets can't share more members in any part of the hash range than the smaller
    one has there.  Only pairs that pass by this bound are compared by their
    whole texts.
    """

    @F.arrow_udf("boolean")
    def possible(left: pa.Array, right: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), np.int32).reshape(-1, BUCKETS) for x in (left, right))
        most = np.minimum(a, b).sum(1, dtype=np.int64)
        return pa.array((100 + percent) * most >= percent * (a.sum(1, dtype=np.int64) + b.sum(1, dtype=np.int64)))

    @F.arrow_udf("boolean")
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = Hasher()
        for left, right in batches:
            out, last, a = [], None, None
            for x, y in zip(left, right):
                if x.as_py() != last:
                    last = x.as_py()
                    a = hasher.shingles(last, width)
                b = hasher.shingles(y.as_py(), width)
                both = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.array(out, pa.bool_())

    a, b = (sketches.select(F.col("doc_id").alias(x), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    pairs = stored(pairs.join(a, "a").join(b, "b").where(possible("sketch_a", "sketch_b")).select("a", "b"), "possible_pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    wanted = stored(texts.join(ids, "doc_id").select("doc_id", "text"), "compared_texts")
    a, b = wanted.toDF("a", "text_a"), wanted.toDF("b", "text_b")
    return pairs.join(a, "a").join(b, "b").where(similar("text_a", "text_b")).select("a", "b")


def similar_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, size of its shingle set, and the smallest doc_id it is linked with, directly or not.

    ``documents`` needs doc_id (unique) and text.  Two documents are linked if
    the intersection of their sets of ``width``-word shingles is at least
    ``percent`` % of the union.  A shorter text is one shingle; a NULL or blank
    one has none and is linked with nothing.
    """
    texts = documents.select("doc_id", "text")
    signed = stored(signatures(texts, width, percent), "signatures")
    same = stored(
        signed.where("size > 0").groupBy("digest", "size").agg(F.min(F.struct("doc_id", "rare")).alias("first")),
        "distinct_sets",
    )
    # Sets with the same rarest members and size are searched for as one group.
    group = F.xxhash64("size", "first.rare")
    members = stored(same.select(F.col("first.doc_id").alias("doc_id"), group.alias("group"), "size", F.col("first.rare").alias("rare")), "members")
    groups = members.groupBy("group").agg(F.min(F.struct("doc_id", "size", "rare")).alias("m"), F.min("doc_id").alias("first"), F.count("*").alias("n"))
    listed = groups.select(F.posexplode("m.rare").alias("place", "shingle"), F.struct("place", "m.size", "group").alias("entry"))
    typical = listed.groupBy("shingle").agg(F.min("entry").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    entries = stored(listed.join(stored(typical, "shared_shingles"), "shingle").select("shingle", "a", F.col("entry").alias("b")), "entries")

    # Each list, and each group, against its first: the document with the fewest members of its own.
    names = members.select("group", "doc_id")
    found = entries.where("a.group <> b.group").where(may_match(percent)).select(F.col("a.group").alias("g"), F.col("b.group").alias("h")).distinct()
    across = found.join(names.toDF("g", "x"), "g").join(names.toDF("h", "y"), "h").select("x", "y")
    within = members.join(groups.where("n > 1").select("group", "first"), "group").where("doc_id > first").select("first", "doc_id")
    pairs = stored(across.union(within).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "first_pairs")
    links = stored(matching(pairs, texts, signed, width, percent), "first_links")

    # What is still apart, against each other.
    parts = members.select("doc_id", "group").join(connected_components(links).toDF("doc_id", "part"), "doc_id", "left")
    parts = stored(parts.withColumn("part", F.coalesce("part", "doc_id")), "parts")
    place = entries.select(F.col("shingle").alias("list"), "b.place", "b.size", "b.group").join(parts, "group")
    place = place.unionByName(
        parts.join(groups.where("n > 1").select("group", "m.size"), "group").select(F.col("group").alias("list"), F.lit(0).alias("place"), "size", "group", "doc_id", "part")
    )
    open_lists = place.groupBy("list").agg((F.min("part") < F.max("part")).alias("open")).where("open").select("list")
    place = stored(place.join(open_lists, "list"), "open_entries")
    apart = (F.col("a.list") == F.col("b.list")) & (F.col("a.part") != F.col("b.part")) & (F.col("a.doc_id") < F.col("b.doc_id"))
    rest = place.alias("a").join(place.alias("b"), apart & may_match(percent)).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    more = matching(stored(rest.distinct().join(pairs, ["a", "b"], "left_anti"), "other_pairs"), texts, signed, width, percent)

    parts = connected_components(links.union(more)).toDF("first", "part")
    sets = same.select("digest", "size", F.col("first.doc_id").alias("first")).join(parts, "first", "left")
    return signed.select("doc_id", "digest", "size").join(sets, ["digest", "size"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("part", "first", "doc_id").alias("component_id")
    )


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many three-word shingles it has, and its group of documents that are 90 % alike."""
    return similar_groups(spark.read.parquet(table_path(tables_dir, "documents")), width=3, percent=90)
