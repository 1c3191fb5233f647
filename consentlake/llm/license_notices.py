"""Finds licence notices in texts by ordered rules, as Spark SQL expressions only.

Texts are first reduced to lower-case words, so that punctuation, comment signs
and line breaks don't matter.  A rule is a regular expression over these words,
with two keywords without which it can't match: one of a few that mark a notice,
and one of the many names.  Names are looked for only beside such a mark, and
rules tried only where a text holds both keywords.  Notices found by several rules overlap: "GNU General Public License,
version 3" holds "General Public License".  One that lies within another is
dropped; of two at the same place the rule of higher priority wins.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.sources.tables import table_path

#: Phrases that always count, whatever they lie within: label, keyword, words.
PHRASES = [
    ("mit", "licen", "under the mit license"),
    ("apache-2", "licen", "apache license version 2"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
]

_VERSION = "(?: licen[cs]e)?(?: version| v)?"
_GPL = "(?:gnu )?(?:general public licen[cs]e|gpl)(?: version| v)?"
#: Names of licences: label, a keyword in every spelling of the name, and the spellings.
NAMES = [
    ("mit", "mit", "(?:mit|expat)"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("x11", "x11", "x11"),
    ("isc", "isc", "isc"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("apache-1", "apache", f"apache(?: software)?{_VERSION} 1(?: [01])?"),
    ("apache-2", "apache", f"apache(?: software)?{_VERSION} 2(?: 0)?"),
    ("apache", "apache", "apache(?: software)?"),
    ("bsd-0", "bsd", "(?:0 clause bsd|zero clause bsd|bsd 0 clause|0bsd)"),
    ("bsd-2", "bsd", "(?:2 clause bsd|two clause bsd|bsd 2 clause|simplified bsd|freebsd)"),
    ("bsd-3", "bsd", "(?:3 clause bsd|three clause bsd|bsd 3 clause|new bsd|revised bsd|modified bsd)"),
    ("bsd-4", "bsd", "(?:4 clause bsd|four clause bsd|bsd 4 clause|original bsd)"),
    ("bsd", "bsd", "bsd(?: style)?"),
    ("gpl-1", "general public", f"{_GPL} 1(?: 0)?"),
    ("gpl-2", "general public", f"{_GPL} 2(?: 0)?"),
    ("gpl-3", "general public", f"{_GPL} 3(?: 0)?"),
    ("gpl", "general public", "(?:gnu )?general public"),
    ("gpl-1", "gpl", f"{_GPL} 1(?: 0)?"),
    ("gpl-2", "gpl", f"(?:{_GPL} 2(?: 0)?|gplv2)"),
    ("gpl-3", "gpl", f"(?:{_GPL} 3(?: 0)?|gplv3)"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?(?:lgpl(?: version| v)? 2 1|lgplv2 1)"),
    ("lgpl-2", "lgpl", "(?:gnu )?(?:lgpl(?: version| v)? 2(?: 0)?|lgplv2)"),
    ("lgpl-3", "lgpl", "(?:gnu )?(?:lgpl(?: version| v)? 3(?: 0)?|lgplv3)"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser general public{_VERSION} 2 1"),
    ("lgpl-3", "lesser", f"(?:gnu )?lesser general public{_VERSION} 3(?: 0)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl-2", "library", f"(?:gnu )?library general public{_VERSION} 2(?: 0)?"),
    ("agpl-3", "agpl", "(?:gnu )?(?:agpl(?: version| v)? 3(?: 0)?|agplv3)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("agpl-3", "affero", f"(?:gnu )?affero general public{_VERSION} 3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero(?: general public)?"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation(?:{_VERSION} 1(?: [0-3])?)?"),
    ("mpl-1.1", "mozilla", f"mozilla public{_VERSION} 1 1"),
    ("mpl-2", "mozilla", f"mozilla public{_VERSION} 2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public"),
    ("mpl-2", "mpl", "mpl(?: version| v)? 2(?: 0)?"),
    ("epl-1", "eclipse", f"eclipse public{_VERSION} 1(?: 0)?"),
    ("epl-2", "eclipse", f"eclipse public{_VERSION} 2(?: 0)?"),
    ("eupl", "european union", f"european union public(?:{_VERSION} 1(?: [12])?)?"),
    ("cddl-1", "development and distribution", f"common development and distribution(?:{_VERSION} 1(?: [01])?)?"),
    ("artistic-2", "artistic", f"artistic{_VERSION} 2(?: 0)?"),
    ("artistic", "artistic", "artistic"),
    ("boost-1", "boost", "boost software(?: licen[cs]e(?: version)? 1 0)?"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0-1", "cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creative commons attribution", "creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "attribution share", "(?:creative commons )?attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc", "attribution non", "(?:creative commons )?attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commercial share", "(?:creative commons )?attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "attribution no", "(?:creative commons )?attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("odbl-1", "open database", "open database(?: licen[cs]e 1 0)?"),
    ("ofl-1.1", "open font", f"(?:sil )?open font(?:{_VERSION} 1 1)?"),
    ("osl-3", "open software", f"open software(?:{_VERSION} 3(?: 0)?)?"),
    ("ms-pl", "microsoft public", "microsoft public"),
    ("psf-2", "python software", "python software foundation"),
    ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"),
    ("php-3", "php", "php(?: licen[cs]e version 3 01?)?"),
    ("sspl-1", "server side", "server side public(?: licen[cs]e(?: version)? 1)?"),
    ("busl-1.1", "business source", "business source(?: licen[cs]e 1 1)?"),
]
#: Ways to name a licence in a notice, highest priority first: keyword, the words around the name, and how sure they are.
FORMS = [
    ("spdx", "spdx licen[cs]e identifier {}", 1.0),
    (" under ", "(?:licen[cs]ed|released|distributed|published|available|provided|covered|shared) under (?:the )?(?:terms of (?:the )?)?{}(?: licen[cs]e)?", 0.95),
    ("licen", "licen[cs]e (?:is )?(?:the )?{}(?: licen[cs]e)?", 0.8),
    ("licen", "(?:the )?{} licen[cs]e", 0.7),
]
#: Sentences found in the texts of licences themselves: label, keyword, words.
SENTENCES = [
    ("mit", "free of charge", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "without fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2", "in compliance", "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute it", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2", "source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
]
#: No rule matches more words than this.
LONGEST = 32

#: Every rule in order of priority: label, certainty, pattern, keyword that marks a notice, keyword of the name.
RULES = (
    [(label, 1.0, words, mark, "") for label, mark, words in PHRASES]
    + [(label, sure, around.replace("{}", name), mark, keyword) for mark, around, sure in FORMS for label, keyword, name in NAMES]
    + [(label, 0.9, words, mark, "") for label, mark, words in SENTENCES]
)

RULE = "struct<priority: int, label: string, certainty: double, pattern: string, mark: string, keyword: string>"
NOTICE = "struct<start: int, before_end: int, priority: int, label: string, certainty: double>"


def folded(text: Column) -> Column:
    """Lower-case words, each with one space on either side; a text without words is two spaces."""
    words = F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.concat(F.lit(" "), words, F.lit(" "))


def given(value: Column, use) -> Column:
    """``use`` applied to a value that is worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def rule_table() -> Column:
    rules = [dict(zip(("priority", "label", "certainty", "pattern", "mark", "keyword"), (i, *rule))) for i, rule in enumerate(RULES)]
    return F.from_json(F.lit(json.dumps(rules)), f"array<{RULE}>")


def matches(words: Column, rule: Column) -> Column:
    """Places where a rule matches: its matches are marked in the text, and the marks looked up among its words."""
    marked = F.split(F.regexp_replace(words, F.concat(F.lit("(?<= )("), rule["pattern"], F.lit(")(?= )")), F.lit("\x01$1\x02")), " ")
    marks = F.transform(marked, lambda word, i: F.struct((i - 1).alias("at"), F.startswith(word, F.lit("\x01")).alias("start"), F.endswith(word, F.lit("\x02")).alias("end")))

    def places(marks: Column) -> Column:
        starts, ends = F.filter(marks, lambda x: x["start"])["at"], F.filter(marks, lambda x: x["end"])["at"]
        return F.zip_with(starts, ends, lambda start, last: F.struct(
            start.alias("start"), (-1 - last).alias("before_end"), rule["priority"].alias("priority"),
            rule["label"].alias("label"), rule["certainty"].alias("certainty"),
        ))

    return given(F.filter(marks, lambda x: x["start"] | x["end"]), places)


def outermost(found: Column, rules: Column) -> Column:
    """Notices that lie within no other, and all phrases.

    Sorted by start, the longest first, a notice stands after all that hold it, and
    at most as far as so many rules can match within the longest match.
    """
    reach = F.size(rules) * LONGEST

    def keep(notices: Column) -> Column:
        def alone(x: Column, i: Column) -> Column:
            near = F.slice(notices, F.greatest(i - reach + 1, F.lit(1)), F.least(i, reach))
            return (x["priority"] < len(PHRASES)) | ~F.exists(near, lambda y: y["before_end"] <= x["before_end"])

        return F.filter(notices, alone)

    return given(F.array_sort(found), keep)


def license_notices(documents: DataFrame, name: str = "license") -> DataFrame:
    """Adds the struct ``name``: n_words, and notices as an array of start, end, label, certainty and priority.

    ``documents`` needs ``text``; other columns are kept.  Places count words from
    0, the end exclusive; a word is a run of letters, digits and characters beyond
    ASCII.  NULL and empty texts have neither words nor notices.
    """
    words = documents.select(F.struct(*[F.col(f"`{x}`") for x in documents.columns]).alias("row"), folded(F.coalesce("text", F.lit(""))).alias("words"))
    held = lambda keywords: F.filter(F.array(*map(F.lit, sorted(set(keywords)))), lambda x: F.contains("words", x))
    *_, marks, names = zip(*RULES)
    rules = lambda marks: given(held(names), lambda names: F.filter(
        rule_table(), lambda rule: F.array_contains(marks, rule["mark"]) & F.array_contains(names, rule["keyword"])
    ))
    tried = given(held(marks), lambda marks: F.when(F.size(marks) > 0, rules(marks)).otherwise(F.array().cast(f"array<{RULE}>")))
    found = given(tried, lambda rules: F.when(F.size(rules) > 0, outermost(
        F.flatten(F.transform(rules, lambda rule: matches(F.col("words"), rule))), rules
    )).otherwise(F.array().cast(f"array<{NOTICE}>")))
    notices = words.select("row", (F.length("words") - F.length(F.replace("words", F.lit(" "))) - 1).alias("n_words"), F.length("words").alias("length"), found.alias("found"))
    listed = F.transform("found", lambda x: F.struct(x["start"].alias("start"), (-x["before_end"]).alias("end"), x["label"].alias("label"), x["certainty"].alias("certainty"), x["priority"].alias("priority")))
    n_words = F.when(F.col("length") > 2, F.col("n_words")).otherwise(0).cast("long")
    return notices.select("row.*", F.struct(n_words.alias("n_words"), listed.alias("notices")).alias(name))


def licensed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its licence notices, to keep or drop texts by their terms of use."""
    found = license_notices(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    rows = found.select("doc_id", "license.n_words", "license.notices")
    rows = rows.withColumn("phrases", F.filter("notices", lambda x: x["priority"] < len(PHRASES)))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(f"{notices}.label")), ",")
    return rows.select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").cast("long").alias("first_word"),
        F.array_max("phrases.start").cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("notices").alias("labels"),
        F.coalesce(F.array_max("notices.certainty"), F.lit(0.0)).alias("score"),
        F.to_json("notices").alias("notices"),
    )
