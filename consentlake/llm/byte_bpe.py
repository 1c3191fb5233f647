"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

A byte sequence has exactly one segmentation in which every two neighbouring
tokens are what merging their joined bytes would give, and that segmentation is
the BPE encoding.  So an encoder need not merge at all: it reads bytes from left
to right and, at each one, finds the only token that can end there.  Which tokens
can is decided by the token starts that are still open, never further back than
the longest token; the set of those starts is the state of a deterministic
transducer, whose transitions are worked out when first needed.  As soon as all
open starts agree on the tokens before them, those come out.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.sources.tables import table_path

#: How a text is cut into pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Entries that a task's transducer may hold before it starts afresh (about 100 bytes each), and pieces that are remembered.
MEMORY, PIECES = 800_000, 200_000
#: Bytes read between two looks at which tokens are settled; longer pieces aren't remembered.
LOOK = 64
#: Later than every merge.
NEVER = 1 << 31


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes byte pieces; states and transitions are made on demand.

    A state lists the token starts that are still open: for each, the node that
    the bytes since then have reached in the tree of all tokens, and the token
    that ends where it begins.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.children: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        self.depth = array("i", [0])
        for token, rank in ranks.items():
            node = 0
            for depth, byte in enumerate(token, 1):
                node = self.children.setdefault(node << 8 | byte, len(self.children) + 1)
                if node == len(self.depth):
                    self.depth.append(depth)
            self.token_at[node] = rank
        self.inner = {key >> 8 for key in self.children}
        self.forget()

    def forget(self) -> None:
        """Drops all that was learnt from texts."""
        self.edges: dict[tuple[int, int], list[tuple[bytes, int, int]]] = {}
        self.pairs: dict[int, bool] = {}
        self.states = [(0, NEVER)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, int] = {}

    def halves(self, token: bytes) -> list[bytes]:
        """The two parts that the last merge within a token joins."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """The parts that stand at the left (0) or right (-1) end of a token while it is merged.

        Each comes with the ranks of the merge that makes it and of the one that
        swallows it; a single byte is there from the beginning.
        """
        found = self.edges.get((token, side))
        if found is None:
            found, part, later = [], self.tokens[token], NEVER
            while len(part) > 1:
                found.append((part, self.ranks[part], later))
                later = self.ranks[part]
                part = self.halves(part)[side]
            found.append((part, -1, later))
            self.edges[token, side] = found
        return found

    def neighbours(self, left: int, right: int) -> bool:
        """Whether the second token may follow the first.

        It may not if parts that meet at their border at some time would be
        merged with each other before either is swallowed by its own token; of
        equal merges the leftmost comes first.
        """
        if left == NEVER:
            return True
        known = self.pairs.get(left << 32 | right)
        if known is None:
            known = self.pairs[left << 32 | right] = not any(
                (rank := self.ranks.get(a + b)) is not None and rank < a_end and rank <= b_end
                for a, a_made, a_end in self.edge(left, -1)
                for b, b_made, b_end in self.edge(right, 0)
                if a_made < b_end and b_made < a_end
            )
        return known

    def move(self, state: int, byte: int) -> int:
        """The state after a byte; the last entry of its list is the token that ends there, or None."""
        starts, opened, closed = self.states[state], [], None
        for at in range(0, len(starts), 2):
            node = self.children.get(starts[at] << 8 | byte)
            if node is None:
                continue
            if closed is None and (token := self.token_at.get(node)) is not None and self.neighbours(starts[at + 1], token):
                closed = token
            if node in self.inner:
                opened += node, starts[at + 1]
        key = (*opened, 0, closed)
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        self.moves[state << 8 | byte] = number
        return number

    def read_off(self, ends: list[int], at: int) -> list[int]:
        """The tokens of the first ``at`` bytes, given the token that ends at each byte."""
        out = []
        while at:
            out.append(ends[at - 1])
            at -= len(self.tokens[ends[at - 1]])
        return out[::-1]

    def settled(self, ends: list[int], state: int) -> int:
        """How many bytes from the start are followed by the same tokens wherever the current one began."""
        starts = {len(ends) - self.depth[node] for node in self.states[state][::2]}
        while len(starts) > 1:
            last = max(starts)
            starts.remove(last)
            starts.add(last - len(self.tokens[ends[last - 1]]))
        return starts.pop()

    def encode(self, piece: bytes) -> Iterator[int]:
        """The tokens of a piece, each once no later byte can change it."""
        state, ends, moves, states = 0, [], self.moves, self.states
        for at in range(0, len(piece), LOOK):
            for byte in piece[at : at + LOOK]:
                state = moves.get(state << 8 | byte) or self.move(state, byte)
                ends.append(states[state][-1])
            if at + LOOK < len(piece):
                known = self.settled(ends, state)
                yield from self.read_off(ends, known)
                del ends[:known]
        yield from self.read_off(ends, len(ends))
        if len(self.moves) + len(self.pairs) + len(self.edges) > MEMORY:
            self.forget()


class Pieces(dict):
    """Encodings of pieces already seen, as the bytes of 32-bit ids."""

    def __init__(self, transducer: Transducer):
        self.transducer = transducer

    def __missing__(self, piece: str) -> bytes:
        found = array("i", self.transducer.encode(piece.encode())).tobytes()
        if len(piece) <= LOOK:
            if len(self) >= PIECES:
                self.clear()
            self[piece] = found
        return found


def small(batches: Iterator[pa.Array], rows: int = 500) -> Iterator[pa.Array]:
    """The same rows in smaller batches, so that few long texts are held in several forms at once."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text as soon as it is complete: a character whose bytes are split between chunks waits for its last one.

    Bytes that are not UTF-8 come out as U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        yield machine.decode(chunk)
    yield machine.decode(b"", final=True)


#: Tokens decoded at a time.
CHUNK = 4096


def coder(vocabulary, encodes: bool, decodes: bool):
    """Arrow function from texts to token ids, from token ids to texts, or from texts to both.

    ``vocabulary`` is a broadcast dict holding the ranks.  A worker process keeps
    its copy from task to task, so the transducer stays in it with all it has learnt.
    """

    def encode(texts: pa.Array) -> pa.ListArray:
        shared, split = vocabulary.value, regex.compile(SPLIT).findall
        if "pieces" not in shared:
            shared["pieces"] = Pieces(Transducer(shared["ranks"]))
        pieces = shared["pieces"]
        rows = [b"".join(map(pieces.__getitem__, split(text.as_py() or ""))) for text in texts]
        ends = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    def decode(lists: pa.ListArray) -> pa.Array:
        shared = vocabulary.value
        if "tokens" not in shared:
            shared["tokens"] = {rank: token for token, rank in shared["ranks"].items()}
        tokens, ids, ends = shared["tokens"], lists.values.to_numpy(), lists.offsets.to_numpy()
        return pa.array([
            "".join(decode_stream(
                b"".join(map(tokens.__getitem__, ids[at : min(at + CHUNK, end)].tolist())) for at in range(start, end, CHUNK)
            ))
            for start, end in zip(ends[:-1].tolist(), ends[1:].tolist())
        ], pa.string())

    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in small(batches):
            ids = encode(batch) if encodes else batch
            if not decodes:
                yield ids
            elif not encodes:
                yield decode(ids)
            else:
                yield pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "text"])

    kind = "struct<ids: array<int>, text: string>" if encodes and decodes else "array<int>" if encodes else "string"
    return F.arrow_udf(code, kind)


def encode_documents(documents: DataFrame, vocabulary: str, name: str = "token_ids") -> DataFrame:
    """Adds the token ids of ``text`` as the column ``name``; a NULL or empty text has none.

    ``vocabulary`` is a rank file on the machine that plans the job; its tokens
    (under 1 MB) are broadcast.
    """
    ranks = documents.sparkSession.sparkContext.broadcast({"ranks": read_ranks(vocabulary)})
    return documents.withColumn(name, coder(ranks, True, False)(F.col("text")))


def decode_documents(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Adds the text that the token ids in ``ids`` stand for as the column ``name``."""
    ranks = encoded.sparkSession.sparkContext.broadcast({"ranks": read_ranks(vocabulary)})
    return encoded.withColumn(name, coder(ranks, False, True)(F.col(f"`{ids}`")))


def encode_and_decode(documents: DataFrame, vocabulary: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """Adds the token ids of ``text`` and the text decoded from them, in one pass."""
    ranks = documents.sparkSession.sparkContext.broadcast({"ranks": read_ranks(vocabulary)})
    both = documents.select(F.struct(*[F.col(f"`{x}`") for x in documents.columns]).alias("row"), coder(ranks, True, True)(F.col("text")).alias("coded"))
    return both.select("row.*", F.col("coded.ids").alias(ids), F.col("coded.text").alias(name))


def token_digests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number and digest of its token ids, and digest of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    documents = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    both = encode_and_decode(documents, vocabulary)
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
