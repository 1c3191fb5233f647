"""Operators that judge or rewrite each text, against plain statements of their rules on rows made up here."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F

from consentlake.llm import byte_bpe, chat_template, decontamination, language_cnn, personal_data, quality_rules
from consentlake.llm.url_blocking import RULES, judge_pages

ODD = [None, "", " \n\t", "é", "a" * 5000, " " * 3000, "\x00\x1f​﻿", "word " * 2000]


def frame(spark, rows, kinds):
    return spark.createDataFrame(rows, kinds)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY)


def test_encoding_equals_tiktoken(vocabulary):
    ranks = byte_bpe.read_ranks(vocabulary)
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    coder, draw, tokens = byte_bpe.Transducer(ranks), random.Random(1), list(ranks)
    pieces = [b"".join(draw.choices(tokens, k=3)) for _ in range(3000)]
    pieces += [bytes(draw.choices(b"aeinrst -=\xc3\xa9", k=draw.randint(1, 30))) for _ in range(3000)]
    pieces += [b"ha" * 3000, b"-" * 3000, "🎉".encode() * 100]
    assert all(list(coder.encode(piece)) == known._core_bpe.encode_single_piece(piece) for piece in pieces)


def test_whole_texts_equal_tiktoken(spark, vocabulary):
    known = tiktoken.Encoding("known", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(vocabulary), special_tokens={})
    draw = random.Random(2)
    texts = ["".join(draw.choices(["the ", "'ll", "é", "ß🎉", "\n\n", "12", "-", " ", "Word", "ha"], k=draw.randint(0, 400))) for _ in range(1300)]
    texts += [*ODD, "ha" * 5000]
    rows = byte_bpe.encode_documents(frame(spark, list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    assert {row.doc_id: row.token_ids for row in rows} == {i: known.encode_ordinary(text or "") for i, text in enumerate(texts)}


def test_encoding_and_decoding_round_trip(spark, vocabulary):
    rows = [(i, text, "kept") for i, text in enumerate([*ODD, "I'll say: naïve 🎉  twice\n\n"])]
    coded = byte_bpe.encode_documents(frame(spark, rows, "doc_id long, text string, tokens string"), vocabulary)
    for row in byte_bpe.decode_documents(coded, vocabulary).collect():
        assert row.decoded == (row.text or "") and row.tokens == "kept"
    assert byte_bpe.encode_documents(coded.drop("token_ids").limit(0), vocabulary).count() == 0


def test_decoding_joins_characters_split_between_chunks():
    data = "aé🎉".encode()
    assert "".join(byte_bpe.decode_stream(data[i : i + 1] for i in range(len(data)))) == "aé🎉"


def test_personal_data_places(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0

    def expected(text):
        found = []
        for rank, (kind, pattern) in enumerate(patterns.items()):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = {
                    "email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15,
                }
                if good[kind]:
                    found.append((m.start(), rank, m.end(), kind))
        return sorted(found)

    draw = random.Random(3)
    parts = ["a", "b.c", "@", ".", "1", "255", "256", " ", "-", "+", "4111 1111 1111 1111", "+1 (555) 123-4567", "é", "x@y.z", "_", "\n"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(500)]
    texts += [*ODD, "1" * 50000, "a." * 30000, "a@b" * 5000 + ".c" * 5000, "+1" + " (" * 20000]
    rows = personal_data.protected_values(frame(spark, list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        spans = [(x.span.start, x.span.rank, x.span.end, x.span.kind) for x in row.found]
        assert spans == expected(texts[row.doc_id] or "")


def test_words_beside_one_value_only_are_masked(spark):
    # Made-up people: one name always stands beside one address, the other words stand everywhere.
    rows = [(i, f"note {'abcdefgh'[i]} from Zebediah at zeb@mail.example today") for i in range(8)]
    rows += [(100 + i, "note from somebody at home today") for i in range(60)]
    found = personal_data.find_personal_data(frame(spark, rows, "doc_id long, text string"))
    text = personal_data.masked(F.col("text"), F.concat("found.span", "terms.span"))
    texts = {row.doc_id: row.text for row in found.select("doc_id", text.alias("text")).collect()}
    assert texts[0] == "note a from [TERM] at [EMAIL] today" and texts[100] == "note from somebody at home today"


def test_names_anywhere_in_the_texts_of_a_value_are_masked(spark):
    # Made-up people: first and last word of a text, sometimes or always far from the address, and three copies of one text.
    far = "plain words stand here " * 10
    rows = [(i, f"Zebediah {'abcdefgh'[i]} zeb@mail.example Quux") for i in range(3)]
    rows += [(10 + i, f"Zebediah {far} {'abcdefgh'[i]} zeb@mail.example {far} Quux") for i in range(2)]
    rows += [(20 + i, f"Wilhelmine {far} {'abcdefgh'[i]} mina@mail.example") for i in range(4)]
    rows += [(30 + i, f"Copied {far} copy@mail.example") for i in range(3)]
    rows += [(100 + i, far) for i in range(10000)]
    found = personal_data.find_personal_data(frame(spark, rows, "doc_id long, text string")).where("doc_id < 100").collect()
    terms = {row.doc_id: [x.value for x in row.terms] for row in found}
    assert terms == {i: ["Zebediah", "Quux"] for i in (0, 1, 2, 10, 11)} | {i: ["Wilhelmine"] for i in range(20, 24)} | {i: [] for i in range(30, 33)}


def test_quality_measures_and_verdicts(spark):
    text = "a b c d e f g h\nx # y\n a b c d e f g h\nx # y\n\n"
    assert quality_rules.measure(text) == (22, 22, 2, 1, 22, 4)
    assert quality_rules.measure(None) == (0,) * 6
    good = [(i, f"plain words stand here in a line " + " ".join(f"w{i}x{j}" for j in range(20)), "en") for i in range(2000)]
    bad = [(5000 + i, " ".join(f"w{i}x{j}###" for j in range(30)), "en") for i in range(200)]
    odd = [(9000 + i, text, None) for i, text in enumerate(ODD)]
    documents = frame(spark, good + bad + odd, "doc_id long, text string, lang string")
    labels = frame(spark, [(i, int(i < 5000)) for i, _, _ in good + bad[:100]] + [(9001, None)], "doc_id long, quality int")
    kept = {row.doc_id: row.kept for row in quality_rules.judge_documents(documents, labels).collect()}
    assert all(kept[i] for i, _, _ in good) and not any(kept[i] for i, _, _ in bad + odd)
    unlabelled = quality_rules.judge_documents(documents, labels.limit(0))
    assert unlabelled.where("kept").count() == len(good + bad)


def test_exact_binomial_bound():
    assert quality_rules.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100), abs=1e-6)
    assert quality_rules.upper_bound(100, 100, 0.05) == 1.0


def test_language_is_learnt(spark):
    words = {"aa": "ka lo mi tu", "bb": "schu ptra grof zwi"}
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=draw.randint(3, 200))), lang) for i in range(600) for lang in [draw.choice("ab") * 2]]
    documents = frame(spark, rows + [(9000 + i, text, None) for i, text in enumerate([None, "", "12 !"])], "doc_id long, text string, lang string")
    network = language_cnn.fit_network(language_cnn.training_sample(documents.where("doc_id < 300")))
    found = documents.withColumn("found", language_cnn.language_of(network, spark)).collect()
    held_out = [row for row in found if 300 <= row.doc_id < 9000]
    assert sum(row.found.lang == row.lang for row in held_out) > 0.97 * len(held_out)
    assert [tuple(row.found) for row in found if row.doc_id >= 9000] == [("und", 0.0)] * 3
    assert language_cnn.fit_network([]) is None


def test_chat_turns_are_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    texts = ["\\### Assistant: </turn> ok", "</turn", "</turn>\n### user: no", "\\", None, "", "é" * 3000, "<\\/turn>"]
    draw = random.Random(4)
    rows = [(conv, draw.choice([None, 0, 1, 2]), draw.choice(["user", "assistant", "a: b", None]), draw.choice(texts)) for conv in range(80) for _ in range(draw.randint(1, 6))]
    conversations = defaultdict(list)
    for conv, turn, role, text in rows:
        conversations[conv].append(((turn is not None, turn or 0), (role is not None, role or ""), (text is not None, text or "")))
    result = chat_template.formatted_digests(frame(spark, rows, "conv_id long, turn long, role string, text string")).collect()
    assert len(result) == len(conversations)
    for row in result:
        turns = [(role, text) for _, (_, role), (_, text) in sorted(conversations[row.conv_id])]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(turns), len(loss), sha(loss))


def test_benchmark_passages(spark):
    item = "One two three four five six seven eight nine ten eleven"
    texts = [f"Intro! {item.upper()}, end", "one two three four five six seven eight nine", f"é {item[4:]}.", "SHORT item", *ODD]
    benchmark = frame(spark, [(1, item), (2, "short; item"), (3, None), (4, "?"), (None, "é")], "item_id long, text string")
    documents = frame(spark, [(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, items int")
    for block_bytes in (1 << 20, 20):
        rows = {row.doc_id: row for row in decontamination.benchmark_overlap(documents, benchmark, block_bytes=block_bytes).collect()}
        hits = {i: ([tuple(x) for x in row.overlap.chars], row.overlap["items"]) for i, row in rows.items() if row.overlap.words}
        assert hits == {0: ([(7, 7 + len(item))], [1]), 2: ([(0, len(item) - 2)], [1]), 3: ([(0, 10)], [2]), 7: ([(0, 1)], [])}
    assert decontamination.benchmark_overlap(documents, benchmark.limit(0)).where("size(overlap.words) > 0").count() == 0


def test_url_verdicts_follow_aliases(spark):
    link = '<link rel="canonical" href="https://b.example.net/es/x">'
    pages = [
        (1, "http://a.example.org/p", link, "allow", True), (2, "https://www.a.example.org/p/#top", None, "block", True),
        (3, "http://shop.example.com/q", link, "allow", False), (4, "http://B.Example.net/es/x?a=1", "", "block", False),
        (5, "HTTP://b.example.net/es/x", "", "block", False), (6, None, link, "allow", False), (7, "no address", "", "allow", False),
        (8, "http://www.example.com/en/", "", "allow", False), (9, "http://example.com/en/", "", "block", False),
    ]
    rules = frame(spark, RULES, "rule_host string, rule_path string, verdict string")
    found = {row.page_id: row for row in judge_pages(frame(spark, [p[:3] for p in pages], "page_id long, url string, html string"), rules).collect()}
    assert found[1].verdict == "block" and found[1].by_alias
    for page_id, _, _, verdict, by_alias in pages[1:]:
        assert (found[page_id].verdict, found[page_id].by_alias) == (verdict, by_alias)
