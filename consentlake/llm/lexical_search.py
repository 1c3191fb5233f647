"""Ranks documents for queries by weighted term frequency, reading only as far into the lists as needed.

For each term of a query a list holds the documents with it, highest impact
first.  The lists are read side by side; each document met is looked up in all
of them, which also shows its position in each.  In every list some stretch from
the top has then been seen without a gap, mostly longer than what was read.  No
document beyond these stretches can score more than the impacts at their ends
add up to, so reading stops once that is less than the score of the last hit.

Lists are kept per block of documents.  A task goes through its blocks one after
another and takes its best hits along, which ends the reading of later blocks
early, often before it begins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consentlake.llm.staging import stored
from consentlake.sources.tables import table_path

#: Hits returned for each query.
HITS = 50
#: Query text searched for at once; more is searched in as many rounds as it takes.
ROUND_BYTES = 4 << 20
#: Documents in a block, and cells of its largest table (terms of a query times documents).
BLOCK_DOCUMENTS, BLOCK_CELLS = 4096, 1 << 23
#: Entries read from each list before the limit is first worked out; doubled each time.
FIRST_READ = 32

# Lower-cases A-Z and turns every other ASCII character than a-z and 0-9 into a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

COUNTS_TYPE = "doc_id long, length long, terms array<int>, counts array<int>"
HITS_TYPE = "item_id long, doc_id long, score long"


def words(text: str) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.encode().translate(FOLD).split()


def count_terms(numbers):
    """Function from documents to their length and how often each numbered term stands in them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.value
        for batch in batches:
            lengths, found = [], []
            for text in batch["text"]:
                terms = words(text.as_py() or "")
                lengths.append(len(terms))
                known = np.fromiter(map(number.get, terms, repeat(-1)), np.int32, len(terms))
                found.append(np.unique(known[known >= 0], return_counts=True))
            ends = pa.array(np.cumsum([0, *(len(terms) for terms, _ in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x).astype(np.int32))) for x in zip(*found)] if found else [[], []]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), *lists], names=["doc_id", "length", "terms", "counts"]
            )

    return count


class Block:
    """The impact lists of some documents: entries of all terms, term by term, highest impact first."""

    def __init__(self, doc_ids: np.ndarray, owners: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        order = np.lexsort((-impacts, terms))
        self.doc_ids, self.owners, self.impacts = doc_ids, owners[order], impacts[order]
        self.begin = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def search(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best k of the given hits and those in this block; higher scores first, then smaller ids."""
        begin, end = self.begin[query], self.begin[query + 1]
        begin, end = begin[end > begin], end[end > begin]
        if not len(begin):
            return ids, scores
        lengths = end - begin
        starts = np.cumsum(lengths + 1) - lengths - 1  # each list has an end mark of impact 0
        rows = np.repeat(np.arange(len(begin)), lengths)
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        entries = np.repeat(begin, lengths) + within
        impacts = np.zeros(lengths.sum() + len(begin), np.int64)
        impacts[starts[rows] + within] = self.impacts[entries]
        place = np.full((len(begin), len(self.doc_ids)), -1, np.int32)
        place[rows, self.owners[entries]] = starts[rows] + within
        seen = np.zeros(len(impacts), bool)
        met = np.zeros(len(self.doc_ids), bool)
        best, read, upto = starts.copy(), 0, FIRST_READ
        while True:
            limit = impacts[best].sum()
            if limit == 0 or len(scores) == k and limit < scores[-1]:
                return ids, scores
            fresh = np.unique(self.owners[np.concatenate([np.arange(a + read, min(a + upto, b)) for a, b in zip(begin, end)])])
            fresh = fresh[~met[fresh]]
            met[fresh] = True
            at = place[:, fresh]
            seen[at[at >= 0]] = True
            score = np.where(at >= 0, impacts[at], 0).sum(0)
            ids, scores = np.concatenate([ids, self.doc_ids[fresh[score > 0]]]), np.concatenate([scores, score[score > 0]])
            top = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top], scores[top]
            gaps = np.flatnonzero(~seen)  # end marks are never seen
            best = gaps[np.searchsorted(gaps, starts)]
            read, upto = upto, 2 * upto


def search_blocks(shared, documents: int, words_in_all: int, k: int):
    """Function from counted documents to the best hits of a task for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, df = shared.value["queries"], shared.value["df"]
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        none = np.zeros(0, np.int64)
        hits = {item: (none, none) for item, _ in queries}
        size = max(1, min(BLOCK_DOCUMENTS, BLOCK_CELLS // max((len(terms) for _, terms in queries), default=1)))
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                terms, tf = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy().astype(np.int64)
                owners = np.repeat(np.arange(part.num_rows), part["terms"].value_lengths().to_numpy())
                # Long documents count less: half of the damping is fixed, half grows with their length.
                damping = 50 + 50 * part["length"].to_numpy() * documents // words_in_all
                impacts = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * damping[owners]))
                block = Block(part["doc_id"].to_numpy(), owners, terms, impacts, len(df))
                for item, query in queries:
                    hits[item] = block.search(query, *hits[item], k)
        for item, (ids, scores) in hits.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], names=["item_id", "doc_id", "score"]
            )

    return search


def best_hits(hits: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query with their rank; first within parts of its hits, so that no task sorts all of them."""
    order = [F.desc("score"), "doc_id"]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    within = hits.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*order))).where(F.col("rank") <= k)
    return within.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)


def search_documents(documents: DataFrame, queries: DataFrame, k: int = HITS, round_bytes: int = ROUND_BYTES) -> DataFrame:
    """The ``k`` best documents of each query: item_id, rank, doc_id and score; equal scores by smaller doc_id.

    ``documents`` needs doc_id and text, ``queries`` item_id and text; other
    columns are ignored.  NULL and empty texts have no terms: such documents are
    never found, such queries find nothing.  Rows that share an item_id, or have
    none, are one query.  Documents without doc_id count in the statistics but
    can't be found.  Documents that share a doc_id are ranked one by one.
    """
    spark = documents.sparkSession
    items = queries.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text")
    rounds = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // round_bytes) or 1
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    out = None
    for number in range(rounds):
        asked: dict[int | None, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == number).collect():
            asked.setdefault(item, set()).update(words(text))
        asked = {item: found for item, found in asked.items() if found}
        numbers = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
        terms = spark.sparkContext.broadcast(numbers)
        counted = stored(texts.mapInArrow(count_terms(terms), COUNTS_TYPE), "term_counts")
        total = counted.where("length > 0").agg(F.count("*"), F.sum("length")).first()
        df = np.zeros(len(numbers), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            df[term] = n
        asked_terms = [(item, np.array(sorted(map(numbers.get, found)), np.int64)) for item, found in asked.items()]
        shared = spark.sparkContext.broadcast({"queries": asked_terms, "df": df})
        findable = counted.where("doc_id is not null and size(terms) > 0")
        hits = stored(findable.mapInArrow(search_blocks(shared, total[0], total[1] or 1, k), HITS_TYPE), "hits")
        out = hits if out is None else out.union(hits)
    return best_hits(out, k).select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def benchmark_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item, to see by eye what a model may have met before."""
    documents, benchmark = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return search_documents(documents, benchmark)
