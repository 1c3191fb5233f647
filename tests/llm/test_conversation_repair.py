"""Repaired conversations against a plain search over all edits, on turns made up here."""

import hashlib
import random
import re

import pytest

from consentlake.llm.conversation_repair import repair_conversations, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string"
WHITE = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """Cost, edits and repaired turns of (role, text, fault) rows; of equal costs the edits that sort first."""
    step = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
    names = {"u": "user", "a": "assistant"}

    def offer(found, last, way):
        if last not in found or way < found[last]:
            found[last] = way

    def with_inserts(found):
        found = dict(found)
        for _ in range(3):
            for last, (cost, edits, kept) in list(found.items()):
                for new in "ua":
                    if (last, new) in step:
                        offer(found, new, (cost + 5, edits + "I", [*kept, (names[new], "")]))
        return found

    ways = {"": (0, "", [])}
    for role, text, fault in rows:
        after = {}
        for last, (cost, edits, kept) in with_inserts(ways).items():
            offer(after, last, (cost + 2, edits + "D", kept))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 * (fault == "truncated")
            if (last, role[:1]) in step:
                offer(after, role[:1], (cost + extra, edits + "K", [*kept, (role, text)]))
            for new in "ua":
                if (last, new) in step:
                    offer(after, new, (cost + 1 + extra, edits + "R", [*kept, (names[new], text)]))
        ways = after
    return min(way for last, way in with_inserts(ways).items() if last in ("", "a"))


def expected(turns):
    """The report's row of one conversation."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    rows, seen = [], set()
    for _, role, text in turns:
        role, text = role or "", text or ""
        body = text.strip(WHITE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    cost, edits, kept = cheapest(rows)
    numbers = [t[0] for t in turns if t[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    pairs = [a[0][:1] + b[0][:1] for a, b in zip(rows, rows[1:])]
    count = lambda kind: sum(r[2] == kind for r in rows)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return gaps, count("blank"), count("duplicate"), count("truncated"), sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, digest


def made_up_conversations():
    draw = random.Random(5)
    texts = [None, "", " \n", "Yes.", "No", "Why?  ", "a\nb!", "é.", "x" * 3000]
    roles = ["system", "user", "user", "assistant", "assistant", "tool", "", None]
    return {
        conv: [(draw.choice([None, 0, *range(8)]), draw.choice(roles), draw.choice(texts)) for _ in range(draw.randint(1, 9))]
        for conv in range(120)
    } | {500: [(i // 2, roles[1 + i % 4], f"{i % 37}" + ".!?,"[i % 4]) for i in range(700)]}


@pytest.mark.parametrize("batch", [5, 10_000])
def test_report_equals_plain_search(spark, batch):
    conversations = made_up_conversations()
    rows = [(conv, *turn) for conv, turns in conversations.items() for turn in turns] + [(None, 1, "user", "Hi.")]
    random.Random(1).shuffle(rows)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, batch)  # small batches cut conversations into many stretches
    try:
        got = {row[0]: tuple(row)[1:] for row in repair_report(repair_conversations(spark.createDataFrame(rows, TURNS))).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {conv: expected(turns) for conv, turns in conversations.items()}


def test_repaired_turns_are_a_sound_conversation(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi?"), (1, 3, "assistant", "Yes."), (2, 0, "user", " ")]
    given = spark.createDataFrame([(*row, "own") for row in rows], TURNS + ", stretch string")
    kept = repaired_turns(repair_conversations(given)).orderBy("conv_id", "stretch", "number").collect()
    assert re.fullmatch("(s?(ua)+)?", "".join(row.role[0] for row in kept))
    assert {row.conv_id for row in kept} == {1}


def test_no_turns(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], TURNS))).count() == 0
