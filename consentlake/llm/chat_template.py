"""Formats conversations as training text, with the assistant's words marked for the loss.

A turn becomes ``### role: text</turn>`` and a line break.  Where a text holds
one of these control strings, a backslash is put inside it, and backslashes are
doubled, so the turns can be read back exactly.  Whole batches are assembled at
once: segment lengths give offsets, and headers and texts are copied to their
places in one buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEAD, MIDDLE, FOOT = "### ", ": ", "</turn>\n"
#: Control strings and how they are written inside a role or text; the backslash itself comes first.
ESCAPES = (("\\", "\\\\"), ("### ", "##\\# "), ("</turn>", "<\\/turn>"))
LEARNT_ROLE = "assistant"
#: Conversations assembled in one buffer.
GROUP = 256

TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*?)</turn>\n", re.DOTALL)
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escaped(texts: pa.Array) -> pa.Array:
    for plain, written in ESCAPES:
        texts = pc.replace_substring(texts, plain, written)
    return texts


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescaped(m[1]), unescaped(m[2])) for m in TURN.finditer(formatted)]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the length of each."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, np.diff(ends)


def assemble(conversations: pa.ListArray) -> pa.StructArray:
    """Formatted text, and the spans of characters under the loss mask, of lists of (role, text) turns."""
    turns, ends = conversations.flatten(), conversations.offsets.to_numpy() - conversations.offsets[0].as_py()
    role = pc.fill_null(turns.field("role"), "")
    text = escaped(pc.fill_null(turns.field("text"), ""))
    name = pc.replace_substring(escaped(role), ":", "\\:")
    head = pc.binary_join_element_wise(HEAD, name, MIDDLE, "")
    foot = pa.array([FOOT] * len(text), pa.string())

    # Copy each kind of segment to its places: head, text, foot of every turn.
    parts = [text_bytes(part) for part in (head, text, foot)]
    lengths = np.stack([length for _, length in parts], 1)
    starts = np.concatenate([[0], np.cumsum(lengths.reshape(-1))])
    out = np.empty(starts[-1], np.uint8)
    for k, (data, length) in enumerate(parts):
        shift = starts[k:-1:3] - (np.cumsum(length) - length)
        out[np.arange(len(data)) + np.repeat(shift, length)] = data
    bounds = np.append(starts[:-1:3], starts[-1])[ends]
    formatted = pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(out)])

    chars = np.stack([pc.utf8_length(part).to_numpy() for part in (head, text, foot)], 1)
    after = np.cumsum(chars.reshape(-1)).reshape(-1, 3)
    first = np.append(0, after[:, 2])[ends]
    base = np.repeat(first[:-1], np.diff(ends))
    learnt = pc.equal(role, LEARNT_ROLE).to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays(
        [pa.array((after[:, k] - base)[learnt], pa.int32()) for k in (0, 1)], ["start", "end"]
    )
    masks = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(learnt))[ends], pa.int32()), spans)
    return pa.StructArray.from_arrays([formatted.cast(pa.string()), masks], ["formatted", "loss_spans"])


SPANS = T.ArrayType(T.StructType().add("start", "integer").add("end", "integer"))
TURNS = T.ArrayType(T.StructType().add("role", "string").add("text", "string"))


@F.arrow_udf(T.StructType().add("formatted", "string").add("loss_spans", SPANS))
def format_turns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for lists in batches:
        groups = [assemble(lists.slice(at, GROUP)) for at in range(0, max(len(lists), 1), GROUP)]
        yield pa.concat_arrays(groups)


@F.arrow_udf(T.StructType().add("turns", TURNS).add("loss", T.ArrayType(T.StringType())))
def parse_turns(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Turns, and texts under the loss mask, read from formatted conversations and their masks."""
    for texts, masks in batches:
        rows = []
        for text, spans in zip(texts, masks):
            text = text.as_py()
            rows.append({
                "turns": [{"role": role, "text": said} for role, said in read_turns(text)],
                "loss": [unescaped(text[span["start"] : span["end"]]) for span in spans.as_py()],
            })
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        yield pa.array(rows, pa.struct([("turns", pa.list_(turn)), ("loss", pa.list_(pa.string()))]))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, the formatted text and the spans under the loss mask.

    ``rows`` has conv_id, turn, role and text.  A conversation's turns are
    ordered by turn, NULL first; turns with equal numbers, repeated rows
    included, are all kept, ordered by role and text.  A NULL role or text
    counts as empty.  A conversation is one value of the result, so it has to
    fit into memory; its rows are gathered for that reason only.
    """
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")), before)
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", format_turns("turns").alias("chat")).select("conv_id", "chat.*")


def before(a: Column, b: Column) -> Column:
    """Order of two turns for sorting, NULL first."""
    result = F.lit(0)
    for name in ("text", "role", "turn"):
        x, y = a[name], b[name]
        result = (
            F.when(x.isNull() & y.isNotNull(), -1).when(x.isNotNull() & y.isNull(), 1)
            .when(x < y, -1).when(x > y, 1).otherwise(result)
        )
    return result


def formatted_digests(rows: DataFrame) -> DataFrame:
    """Formats conversations and, from the formatted text alone, sums up what each holds."""
    read = format_conversations(rows).withColumn("read", parse_turns("formatted", "loss_spans"))
    lines = F.transform("read.turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("read.loss", "")
    return read.select(
        "conv_id",
        F.size("read.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
