"""Ranked search against scoring every document, on rows made up here."""

import math
import random
import re
from collections import Counter

from consentlake.llm.lexical_search import search_documents

TEXTS = "doc_id long, text string"
QUERIES = "item_id long, text string, score string"


def terms(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)


def expected(documents, queries, k):
    counted = [(doc, Counter(terms(text))) for doc, text in documents]
    n, total = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, words in asked.items():
        hits = []
        for doc, c in counted:
            m = 100 - 50 + 50 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (1000000000 * c[w] // (1000 * c[w] + 20 * m))
                for w in words if c[w]
            )
            if score > 0 and doc is not None:
                hits.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(hits)[:k], 1)}
    return out


def made_up_texts(n, seed):
    draw = random.Random(seed)
    vocabulary = [*"abcdefghijklmnop", "É", "é", "Zoo", "zoo", "7", "x1", "naïve"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    return [draw.choice(" _-\n").join(draw.choices(vocabulary, weights, k=draw.choice([1, 5, 20, 200]))) for _ in range(n)]


def test_hits_equal_scoring_every_document(spark):
    texts = [*made_up_texts(1500, 2), None, "", " \n", "word " * 20000, *["same zoo text"] * 80]
    documents = [*enumerate(texts), (None, "zoo zoo"), (7, "zoo 7"), (7, "zoo 7")]
    queries = [*enumerate(made_up_texts(12, 3)), (90, None), (91, ""), (92, "unheard"), (93, "ZOO!"), (93, "7"), (None, "x1 zoo"), (94, "same")]
    frame = spark.createDataFrame(documents, TEXTS)
    asked = spark.createDataFrame([(*q, "own") for q in queries], QUERIES)
    for k, round_bytes in ((5, 1 << 20), (50, 300)):
        got = search_documents(frame, asked, k, round_bytes)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected(documents, [q for q in queries if q[1] is not None], k) | set()))


def test_empty_tables(spark):
    documents, queries = spark.createDataFrame([(1, "a")], TEXTS), spark.createDataFrame([(1, "a", "")], QUERIES)
    assert search_documents(documents.limit(0), queries).count() == 0
    assert search_documents(documents, queries.limit(0)).count() == 0
