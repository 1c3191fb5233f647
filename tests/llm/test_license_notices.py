"""Licence notices against a plain search, on texts made up here."""

import random
import re

from consentlake.llm.license_notices import LONGEST, PHRASES, RULES, license_notices

NOTICE = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return NOTICE.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(text):
    """Every match of every rule, less those within another one; ties go to the earlier rule."""
    words = words_of(text)
    joined, found = " " + " ".join(words) + " ", []
    for priority, (label, _, pattern, *_) in enumerate(RULES):
        for m in re.finditer(f"(?<= )(?:{pattern})(?= )", joined):
            start = joined.count(" ", 0, m.start()) - 1
            found.append((start, start + len(m[0].split(" ")), priority, label))
    found.sort(key=lambda x: (x[0], -x[1], x[2]))
    kept = [x for i, x in enumerate(found) if x[2] < len(PHRASES) or not any(y[1] >= x[1] for y in found[:i])]
    return len(words), kept


def notices(spark, texts):
    rows = spark.createDataFrame([(i, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, words string")
    found = license_notices(rows).collect()
    assert all(row.words == "own" for row in found)
    return [(row.license.n_words, [(x.start, x.end, x.priority, x.label) for x in row.license.notices]) for row in sorted(found)]


def test_notices_equal_plain_search(spark):
    draw = random.Random(4)
    parts = [
        "Under the MIT License", "under the mit", "license.", "Apache License, Version 2.0", "CC BY-NC 4.0", "cc-by-nc-sa-4.0", "licensed under",
        "GNU General Public License, version 3", "the", "SPDX-License-Identifier:", "GPL v2", "é", "BSD 3-Clause", "K", "All rights reserved", "\n * ", "license",
    ]
    texts = [" ".join(draw.choices(parts, k=draw.randint(0, 25))) for _ in range(300)]
    texts += [None, "", " \n", "x" * 5000, "word " * 5000, "under the mit license " * 1500, "licensed under cc by nc " * 500]
    assert notices(spark, texts) == [expected(text) for text in texts]


def test_typical_notices(spark):
    texts = {
        "// SPDX-License-Identifier: BSD-3-Clause": {"bsd-3"},
        "This work is licensed under the GNU General Public License, version 3.": {"gpl-3"},
        "Permission is hereby granted, free of charge, to any person obtaining a copy": {"mit"},
        "Released under the Creative Commons Attribution-ShareAlike 4.0 license": {"cc-by-sa"},
        "Er kam mit seiner Lizenz, not under any licence": set(),
    }
    assert [{x[3] for x in found} for _, found in notices(spark, texts)] == list(texts.values())


def test_no_rule_matches_more_words_than_assumed():
    assert all(len(re.findall(r"[a-z0-9]+", pattern)) <= LONGEST for _, _, pattern, *_ in RULES if "(" not in pattern)


def test_empty_table(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
