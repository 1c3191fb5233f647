"""Operators that compare documents with each other, against brute force on rows made up here."""

import hashlib
import random
import re
from collections import defaultdict

from consentlake.llm import repeated_passages, similar_documents, warc_archive
from consentlake.llm.components import connected_components
from consentlake.workspace import run_folder

EDGES = [(9000, None), (9001, ""), (9002, " \n"), (9003, "One"), (9004, "one"), (9005, "one two"), (9006, "One\ttwo")]


def test_components_of_chain_star_and_loop(spark):
    edges = [(i, i + 1) for i in range(60)] + [(101, i) for i in range(100, 130)] + [(7, 7), (500, 500), (None, 3)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)}


def groups(texts, width, percent):
    sets = {}
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}
    root = {doc: doc for doc in sets}
    for a in sorted(sets):
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return {doc: (len(sets[doc]), root[doc]) for doc in sets}


def test_similar_documents_equal_brute_force(spark):
    draw = random.Random(5)
    base = [[draw.choice("abcdefghijklmnop") * draw.randint(1, 3) for _ in range(n)] for n in (9, 12, 14, 30, 60)]
    rows = list(EDGES)
    for i in range(400):
        words = list(draw.choice(base))
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 5])):
            words[draw.randrange(len(words))] = draw.choice("xyzw") + str(draw.randint(0, 30))
        rows.append((i, " ".join(words[: draw.randint(len(words) - 2, len(words))])))
    documents = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, size int")
    for width, percent in ((3, 90), (5, 80)):
        found = similar_documents.similar_groups(documents, width, percent).collect()
        assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == groups(dict(rows), width, percent)
    assert similar_documents.similar_groups(documents.limit(0)).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    draw, words = random.Random(7), ["the", "of", "ñandú", "tion", "é", "x", "ha", "1"]
    passages = [" ".join(draw.choices(words, k=draw.randint(20, 80))) for _ in range(12)]
    rows = [*EDGES, (8000, "ha " * 400), (8001, "a" * 3000), (8002, "ha " * 900), (8003, "a" * 99), (8004, "a" * 101)]
    for i in range(300):
        parts = []
        for passage in draw.choices(passages, k=draw.randint(0, 5)):
            cut = draw.randrange(len(passage))
            parts.append(draw.choice([passage, passage[cut:], passage[:cut], " ".join(draw.choices(words, k=30))]))
        rows.append((i, "".join(parts)))
    seen, expected = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        runs = sum(bool(run) for run in bytes(gone).split(b"\0"))
        expected[doc] = (len(data), sum(gone), runs, bytes(c for c, x in zip(data, gone) if not x))
    left = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id: tuple(row.deduplicated) for row in left.collect()} == {k: (*v[:3], bytearray(v[3])) for k, v in expected.items()}
    assert repeated_passages.remove_repeats(left.drop("deduplicated").limit(0)).count() == 0


def test_pieces_of_a_very_common_anchor_are_not_indexed_together(spark, monkeypatch):
    draw, limit, compare = random.Random(8), 3000, repeated_passages.compare_pieces

    def bounded(rows):
        assert rows["string"].map(len).groupby(rows["anchor"]).sum().max() <= limit
        return compare(rows)

    common = "this line stands in every text of the table, "
    tails = ["".join(draw.choices("abcdefgh ", k=90)) for _ in range(40)]
    rows = [(i, draw.choice(tails)[draw.randrange(60) :] + common + draw.choice(tails)) for i in range(300)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {row.doc_id: row.deduplicated for row in repeated_passages.remove_repeats(documents).collect()}
    monkeypatch.setattr(repeated_passages, "INDEX_BYTES", limit)
    monkeypatch.setattr(repeated_passages, "compare_pieces", bounded)
    assert {row.doc_id: row.deduplicated for row in repeated_passages.remove_repeats(documents).collect()} == whole
    assert sum(row.n_removed for row in whole.values()) > 0


def test_archives_give_every_record_back(spark):
    # A payload that holds what looks like records of its own.
    inner = "a" * 90 + "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n" + "b" * 50
    html = ["x" * 200, inner, None, inner + "\r\n\r\n", "\r\n\r\n", inner, "x" * 200, "short", "short"]
    pages = spark.createDataFrame([(i, f"http://h/{i}\nz" if i % 2 else None, text) for i, text in enumerate(html)], "page_id long, url string, html string")
    path = run_folder(spark, "archive-test")
    warc_archive.write_warc(warc_archive.page_records(pages), path)
    records = warc_archive.read_warc(spark, path)
    headers, payloads = warc_archive.archive(records)
    assert sorted(warc_archive.restore(headers, payloads).collect()) == sorted(records.collect())
    assert headers.where("intact").count() == len(html)
    digests = defaultdict(list)
    for text in html:
        digests[hashlib.sha256((text or "").encode()).hexdigest()].append(text or "")
    assert {row.digest: row.payload for row in payloads.collect()} == {digest: texts[0] for digest, texts in digests.items()}
    revisits = records.where("header like '%WARC-Type: revisit%'").collect()
    assert len(revisits) == 2 and all(row.block == "" for row in revisits)
