"""Repairs the order of speakers in conversations at the least cost.

A sound conversation is empty or has an optional system turn, then user and
assistant in turns, the assistant last.  Turns are kept, given another role or
deleted, and empty turns inserted, so that the sum of the costs is least.  Of
equally cheap repairs the one whose edits, written as letters, sort first wins.

What a stretch of turns costs depends on where in that pattern it begins and
ends, four places each.  The costs up to the end form a vector that changes with
each turn read backwards; up to a constant there are few such vectors.  So the
effect of every block of turns on every vector is worked out once, and a
conversation is read a block at a time by lookup.  Only to write the edits down
are blocks opened again.  Stretches of one conversation are read in different
tasks, and then joined by their costs alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.llm.staging import stored

#: Costs of the edits K (keep), R (give another role), D (delete) and I (insert).
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
#: What a cut-off turn costs on top if it stays.
CUT_OFF = 5
#: Turns in a block.
BLOCK = 3
#: Stretches whose edits a task remembers, as most conversations are built like others.
REMEMBERED = 10_000
NEVER = 1 << 20
WHITE = " \t\n\x0b\x0c\r"

# Places in the pattern: nothing said yet, after system, after user, after assistant.
# A turn by the speaker of the given initial leads from place to place.
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ROLES = {"u": "user", "a": "assistant"}
# The only inserted or renamed speaker that fits each place, and the inserts that make an end there sound.
NEXT = ("u", "u", "a", "u")
CLOSING = ("", "II", "I", "")

# Symbols of turns: 0 stands for no turn, 1 for one that must go, then initial by initial, whole and cut off.
INITIALS = "sua-"
SYMBOLS = 2 + 2 * len(INITIALS)


def choices(symbol: int, place: int) -> list[tuple[str, int, int]]:
    """Edits of one turn at a place, each with its cost and the place it leads to; in the order of their letters."""
    found = [("D", COST["D"], place)]
    if symbol > 1:
        initial, extra = INITIALS[(symbol - 2) // 2], CUT_OFF * (symbol % 2)
        if place in AFTER.get(initial, {}):
            found.append(("K", COST["K"] + extra, AFTER[initial][place]))
        found.append(("R", COST["R"] + extra, AFTER[NEXT[place]][place]))
    return found


def block_tables() -> tuple[list[list[int]], list[list[int]], list[list[int]]]:
    """All cost vectors, and for each of them and each block of symbols the vector before it and the constant.

    The first four vectors allow one place each as the end.
    """
    inserts = np.full((4, 4), NEVER)
    for place in range(4):
        inserts[place, place] = 0
        one = AFTER[NEXT[place]][place]
        two = AFTER[NEXT[one]][one]
        inserts[place, one] = COST["I"]
        inserts[place, two] = min(inserts[place, two], 2 * COST["I"])
    turn = np.full((SYMBOLS, 4, 4), NEVER)
    turn[0] = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for symbol, place in product(range(1, SYMBOLS), range(4)):
        for start in range(4):
            for _, cost, end in choices(symbol, place):
                turn[symbol, start, end] = min(turn[symbol, start, end], inserts[start, place] + cost)
    vectors = [tuple(row) for row in turn[0].tolist()]
    number = {vector: i for i, vector in enumerate(vectors)}
    before, constant = [], []
    for vector in vectors:  # grows while new vectors turn up
        costs = np.array(vector)
        for _ in range(BLOCK):
            costs = (turn.reshape(SYMBOLS, *[1] * (costs.ndim - 1), 4, 4) + costs[..., None, :]).min(-1)
        costs = costs.reshape(-1, 4)
        least = costs.min(1)
        rows = np.where(costs >= NEVER, NEVER, costs - least[:, None])
        for row in map(tuple, np.unique(rows, axis=0).tolist()):
            if row not in number:
                number[row] = len(vectors)
                vectors.append(row)
        before.append([number[tuple(row)] for row in rows.tolist()])
        constant.append(least.tolist())
    return vectors, before, constant


def cheapest_edits(symbols: bytes, tables) -> tuple[list[int], list[str | None]]:
    """Costs and edits of a stretch of turns from each place (slow index) to each place; NEVER and None where there is no way."""
    vectors, before, constant = tables
    codes = []
    for at in range(0, len(symbols), BLOCK):
        code = 0
        for symbol in symbols[at : at + BLOCK].rjust(BLOCK, b"\0"):
            code = code * SYMBOLS + symbol
        codes.append(code)
    costs, edits = [NEVER] * 16, [None] * 16
    for end in range(4):
        borders, total = [end], 0
        for code in reversed(codes):
            total += constant[borders[-1]][code]
            borders.append(before[borders[-1]][code])
        borders.reverse()
        for start in range(4):
            if vectors[borders[0]][start] < NEVER:
                costs[4 * start + end] = total + vectors[borders[0]][start]
                edits[4 * start + end] = written_edits(symbols, borders, start, tables)
    return costs, edits


def written_edits(symbols: bytes, borders: list[int], place: int, tables) -> str:
    """The edits that sort first among the cheapest, given the cost vector at each border between blocks."""
    vectors, before, constant = tables
    out = []
    for block, at in enumerate(range(0, len(symbols), BLOCK)):
        turns = symbols[at : at + BLOCK]
        inner = [(borders[block + 1], 0)]
        for symbol in reversed(turns):  # a lone symbol is a block of which the rest is no turn
            inner.append((before[inner[-1][0]][symbol], constant[inner[-1][0]][symbol]))
        inner.reverse()
        for i, symbol in enumerate(turns):
            (here, added), following = inner[i], inner[i + 1][0]
            while True:
                left = vectors[here][place] + added
                fits = [x for x in choices(symbol, place) if x[1] + vectors[following][x[2]] == left]
                other = AFTER[NEXT[place]][place]
                if fits and fits[0][0] == "D" or COST["I"] + vectors[here][other] + added != left:
                    break
                out.append("I")
                place = other
            out.append(fits[0][0])
            place = fits[0][2]
    return "".join(out)


TURN = pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string())])
STRETCH = pa.schema([
    ("conv_id", pa.int64()), ("stretch", pa.int64()), ("turns", pa.list_(TURN)), ("initials", pa.string()),
    ("costs", pa.list_(pa.int32())), ("edits", pa.list_(pa.string())),
])
STRETCH_TYPE = (
    "conv_id long, stretch long, turns array<struct<turn: long, role: string, text: string, fault: string>>, "
    "initials string, costs array<int>, edits array<string>"
)


def read_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts sorted turns where the conversation or the batch ends, and finds the cheapest edits of each stretch."""
    number, last = TaskContext.get().partitionId() << 40, None
    keys = ["conv_id", "turn", "role", "text"]
    tables, known = block_tables(), {}
    for batch in filter(len, batches):
        table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        same = np.ones(table.num_rows - 1, bool)
        for key in keys:
            column = table[key].combine_chunks()
            a, b = column[1:], column[:-1]
            equal = pc.fill_null(pc.equal(a, b), False)
            same &= pc.or_(equal, pc.and_(pc.is_null(a), pc.is_null(b))).to_numpy(zero_copy_only=False)
        again = same if last is not None else np.concatenate([[False], same])
        last = batch.slice(batch.num_rows - 1)
        faults = np.array(batch["fault"].to_pylist(), object)
        faults[again & (faults != "blank")] = "duplicate"
        initials = [x if x in AFTER else "-" for x in batch["initial"].to_pylist()]
        symbols = 2 + 2 * np.array([INITIALS.index(x) for x in initials]) + (faults == "truncated")
        symbols[(faults == "blank") | (faults == "duplicate")] = 1
        ids = batch["conv_id"].to_numpy()
        borders = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
        symbols, initials = symbols.astype(np.uint8).tobytes(), "".join(initials)
        found = []
        for a, b in zip(borders, borders[1:]):
            if symbols[a:b] not in known:
                if len(known) >= REMEMBERED:
                    known.clear()
                known[symbols[a:b]] = cheapest_edits(symbols[a:b], tables)
            found.append(known[symbols[a:b]])
        turns = pa.StructArray.from_arrays(
            [batch["turn"], batch["role"], batch["text"], pa.array(faults.tolist(), pa.string())], fields=list(TURN)
        )
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[borders[:-1]]),
            pa.array(range(number, number + len(found)), pa.int64()),
            pa.ListArray.from_arrays(pa.array(borders, pa.int32()), turns),
            pa.array([initials[a:b] for a, b in zip(borders, borders[1:])]),
            pa.array([costs for costs, _ in found], pa.list_(pa.int32())),
            pa.array([edits for _, edits in found], pa.list_(pa.string())),
        ], schema=STRETCH)
        number += len(found)


CHOSEN_TYPE = "array<struct<stretch: long, start: int, end: int, cost: int, closing: string>>"


def join_stretches(conversations: pa.Array) -> pa.Array:
    """Where in the pattern each stretch of a conversation begins and ends in the cheapest repair of the whole."""
    closing = [COST["I"] * len(x) for x in CLOSING]
    out = []
    for stretches in conversations.to_pylist():
        after = [closing]
        for part in reversed(stretches):
            after.append([min(part["costs"][4 * a + b] + after[-1][b] for b in range(4)) for a in range(4)])
        after.reverse()
        place, chosen = 0, []
        for part, later in zip(stretches, after[1:]):
            ways = range(4 * place, 4 * place + 4)
            end = min(range(4), key=lambda b: (part["costs"][ways[b]] + later[b], part["ranks"][ways[b]]))
            chosen.append({"stretch": part["stretch"], "start": place, "end": end, "cost": part["costs"][ways[end]], "closing": ""})
            place = end
        chosen[-1]["closing"] = CLOSING[place]
        chosen[-1]["cost"] += closing[place]
        out.append(chosen)
    return pa.array(out, pa.list_(pa.struct([
        ("stretch", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int32()), ("closing", pa.string())
    ])))


def edited(turns: pa.Array, edits: pa.Array, starts: pa.Array) -> pa.Array:
    """The turns that are left, with the roles they have after the edits."""
    out = []
    for said, letters, place in zip(turns.to_pylist(), edits.to_pylist(), starts.to_pylist()):
        rows, left = [], iter(said)
        for letter in letters:
            turn = {"role": "", "text": ""} if letter == "I" else next(left)
            if letter == "D":
                continue
            initial = turn["role"][:1] if letter == "K" else NEXT[place]
            rows.append({"role": turn["role"] if letter == "K" else ROLES[initial], "text": turn["text"]})
            place = AFTER[initial][place]
        out.append(rows)
    return pa.array(out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))


def turn_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text, the role's initial, and the first of a turn's faults that can be told without its neighbours."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    place = F.struct(F.col("turn").isNotNull().alias("known"), "turn")  # turns without a number come first
    rows = rows.withColumn("place", place).withColumn("said", F.sha2(F.to_json(F.struct("role", "text")), 256))
    # Most words are said once; what is said at several places is a small table that rows are compared with.
    several = rows.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    body = F.btrim("text", F.lit(WHITE))
    fault = (
        F.when(body == "", "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    return rows.join(several.drop("last"), ["conv_id", "said"], "left").select(
        "conv_id", "turn", "role", "text", F.substring("role", 1, 1).alias("initial"), fault.alias("fault")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Stretches of conversations with their faults, edits and repaired turns.

    ``turns`` has a row per turn: conv_id, turn, role and text; other columns are
    ignored.  Turns are taken by number, those without one first, and by role and
    text where numbers repeat.  Rows without conv_id belong to no conversation and
    are left out; a NULL role is no role and a NULL text is empty.  The first
    fault of a turn counts: ``blank`` (white space only), ``duplicate`` (role and
    text stand earlier in the conversation) or ``truncated`` (no final full stop,
    exclamation or question mark).  Blank and duplicate turns are always deleted.

    Result: conv_id, stretch (rising within a conversation, most have one only),
    turns as given with their faults, initials of their roles, edits (one of the
    letters K, R, D, I each, in order), cost, and ``repaired``, the turns that are left.
    """
    order = ["conv_id", "turn", "role", "text"]
    in_order = turn_faults(turns).repartitionByRange(*order).sortWithinPartitions(*order)
    stretches = stored(in_order.mapInArrow(read_stretches, STRETCH_TYPE), "conversation_stretches")
    # Edits to different places sort differently, so their ranks stand in for them here.
    rank = F.transform("edits", lambda x: F.coalesce(F.array_position(F.array_sort("edits"), x), F.lit(0)).cast("int"))
    parts = F.array_sort(F.collect_list(F.struct("stretch", "costs", rank.alias("ranks"))))
    chosen = stretches.groupBy("conv_id").agg(parts.alias("parts")).select("conv_id", F.explode(F.arrow_udf(join_stretches, CHOSEN_TYPE)("parts")).alias("way"))
    way = chosen.select("conv_id", "way.*")
    edits = F.concat(F.element_at("edits", 4 * F.col("start") + F.col("end") + 1), "closing")
    return stretches.join(way, ["conv_id", "stretch"]).select(
        "conv_id", "stretch", "turns", "initials", edits.alias("edits"), F.col("cost").cast("long").alias("cost"),
        F.arrow_udf(edited, "array<struct<role: string, text: string>>")("turns", edits, "start").alias("repaired"),
    )


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The repaired conversations, a row per turn: conv_id, stretch, number within it, role and text."""
    return repaired.select("conv_id", "stretch", F.posexplode("repaired").alias("number", "turn")).select(
        "conv_id", "stretch", "number", "turn.role", "turn.text"
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults by kind, neighbours that may not follow each other, edits and cost.

    ``repaired_sha256`` is the digest of the repaired conversation as lines of role:text.
    """
    count = lambda kind: F.size(F.filter("turns.fault", lambda x: x == kind)).cast("long").alias(kind)
    neighbours = F.transform(
        F.sequence(F.lit(1), F.length("initials")), lambda i: F.substr("initials", i, F.lit(2))
    )
    wrong = F.size(F.filter(neighbours, lambda x: (F.length(x) == 2) & ~x.isin("su", "ua", "au")))
    lines = F.transform("repaired", lambda x: F.concat(x["role"], F.lit(":"), x["text"]))
    per_stretch = repaired.select(
        "conv_id", "stretch", "edits", "cost", *map(count, ("blank", "duplicate", "truncated")), wrong.alias("wrong"),
        F.struct(F.left("initials", F.lit(1)).alias("first"), F.right("initials", F.lit(1)).alias("last")).alias("ends"),
        F.when(F.size("repaired") > 0, F.array_join(lines, "\n")).alias("lines"),
    )
    part = F.array_sort(F.collect_list(F.struct("stretch", "edits", "ends", "lines")))
    totals = per_stretch.groupBy("conv_id").agg(
        *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "wrong", "cost")], part.alias("parts")
    )
    between = F.zip_with(
        F.slice("parts.ends", 1, F.size("parts") - 1), F.slice("parts.ends", 2, F.size("parts")),
        lambda a, b: F.concat(a["last"], b["first"]),
    )
    numbers = repaired.select("conv_id", F.explode("turns.turn").alias("turn")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps")
    )
    return totals.join(numbers, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated",
        (F.col("wrong") + F.size(F.filter(between, lambda x: ~x.isin("su", "ua", "au")))).alias("illegal"),
        "cost",
        F.array_join("parts.edits", "").alias("audit"),
        F.sha2(F.array_join(F.filter("parts.lines", lambda x: x.isNotNull()), "\n"), 256).alias("repaired_sha256"),
    )
