"""Packing tokenised documents into training sequences of several lengths.

Whole windows of the longest size are cut from long documents at once.  What
remains of each document goes to the shortest tier that holds it.  Each tier
is packed from the longest down: a window opens with a remainder of its tier,
and its gap is filled by remainders from shorter tiers, the last one cut to fit.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeingest.llm.arrow_text import bounded_slices
from lakeingest.llm.bpe import byte_characters

TIERS = (256, 512, 1024, 2048)
POOL_BYTES = 4 << 20
# Splits text as byte-level vocabularies do: words with the space before them,
# numbers, other signs, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern looks back over white space and fails on runs of several 100,000 characters.
LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}+")


class ByteTokenizer:
    """Texts to little-endian 32-bit token ids by a byte-level tokenizer file.

    The file's special tokens written in a text keep their ids, or count as
    ordinary text where ``special`` is false.
    """

    def __init__(self, file: dict) -> None:
        bytes_of = {character: byte for byte, character in enumerate(byte_characters())}
        special = {token["content"]: token["id"] for token in file["added_tokens"]}
        ranks = {
            bytes(bytes_of[c] for c in token): number for token, number in file["model"]["vocab"].items() if token not in special
        }
        self.encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.special = tuple(special)

    def ids(self, text: str, special: bool = True) -> list[int]:
        plain = self.encoding.encode_ordinary if not special else partial(self.encoding.encode, allowed_special="all")
        if len(text) < 10_000 or not (runs := list(LONG_SPACE.finditer(text))):
            return plain(text)
        found, done = [], 0
        for run in runs:
            # A long run is merged as one piece; its last character belongs to what follows.
            last = run.end() == len(text) or (special and text.startswith(self.special, run.end()))
            end = run.end() if last else run.end() - 1
            found += plain(text[done : run.start()]) + self.encoding._encode_single_piece(text[run.start() : end])
            done = end
        return found + plain(text[done:])

    def encode(self, text: str) -> bytes:
        return np.array(self.ids(text), "<u4").tobytes()


class Packer:
    """Lays pieces of documents into windows; emits (document, start, length, sequence, offset, size)."""

    def __init__(self, tiers: tuple[int, ...], first_sequence: int) -> None:
        self.tiers, self.next = tiers, first_sequence
        self.rest: list[tuple[int, int, int]] = []  # (length, document, start), by length

    def _window(self, pieces: list[tuple[int, int, int]], size: int) -> Iterator[tuple[int, int, int, int, int, int]]:
        offset = 0
        for length, document, start in pieces:
            yield document, start, length, self.next, offset, size
            offset += length
        self.next += 1

    def add(self, document: int, length: int) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Take a document: emit its whole windows, keep the remainder."""
        longest = self.tiers[-1]
        for start in range(0, length - longest + 1, longest):
            yield from self._window([(longest, document, start)], longest)
        if length % longest:
            insort(self.rest, (length % longest, document, length - length % longest))

    def pack(self) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Emit full windows as long as the remainders fill them."""
        total = sum(piece[0] for piece in self.rest)
        while self.rest:
            size = next(tier for tier in self.tiers if tier >= self.rest[-1][0])
            if total < size:
                return
            pieces, gap = [self.rest.pop()], size
            gap -= pieces[0][0]
            while gap:
                fitting = bisect_right(self.rest, (gap, np.inf, 0))
                length, document, start = self.rest.pop(fitting - 1 if fitting else 0)
                if length > gap:
                    insort(self.rest, (length - gap, document, start + gap))
                    length = gap
                pieces.append((length, document, start))
                gap -= length
            total -= size
            yield from self._window(pieces, size)

    def finish(self) -> Iterator[tuple[int, int, int, int, int, int]]:
        """Emit what is left: windows of falling size, the last one padded."""
        left = sum(piece[0] for piece in self.rest)
        for size in reversed(self.tiers):
            while left >= size:
                pieces, gap = [], size
                while gap:
                    length, document, start = self.rest.pop()
                    if length > gap:
                        self.rest.append((length - gap, document, start + gap))
                        length = gap
                    pieces.append((length, document, start))
                    gap -= length
                left -= size
                yield from self._window(pieces, size)
        if self.rest:
            pieces, self.rest = self.rest[::-1], []
            yield from self._window(pieces, self.tiers[-1] if left & (left - 1) else left)


def pack_documents(
    docs: DataFrame,
    tokenizer: dict,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = 1 << 16,
) -> DataFrame:
    """Tokenise all texts, end each with ``end_id``, and pack them.

    Returns one row per piece of a document: (id, start, length, tokens,
    doc_tokens, sequence_id, offset, sequence_size, step_id).  ``tokens`` holds
    the piece's ids as little-endian 32-bit numbers, ``start`` and ``doc_tokens``
    count the document's ids, ``offset`` is the place in the sequence.  Null
    and empty texts have the end id alone.

    Each partition packs its own rows in one pass and leaves at most one padded
    sequence.  ``step_id`` groups sequences of one size so that every training
    step gets ``step_tokens`` tokens in rows of equal length; only a partition's
    last step of each size may hold fewer.  ``tiers`` are powers of two, rising.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, first = ByteTokenizer(shared.value), TaskContext.get().partitionId() << 33
        end = np.array([end_id], "<u4").tobytes()
        packer, next_step = Packer(tiers, first), first
        steps: dict[int, tuple[int, int]] = {}  # by size: the open step and its tokens
        held: dict[int, tuple[pa.Scalar, bytes]] = {}  # documents with pieces still to be packed
        count = 0

        def rows(placed: Iterator[tuple[int, int, int, int, int, int]]) -> pa.RecordBatch:
            nonlocal next_step
            columns: list[list] = [[] for _ in range(9)]
            last = None
            for document, start, length, sequence, offset, size in placed:
                if sequence != last:
                    step, filled = steps.get(size, (None, step_tokens))
                    if filled + size > step_tokens:
                        step, filled, next_step = next_step, 0, next_step + 1
                    steps[size], last = (step, filled + size), sequence
                key, ids = held[document]
                values = (key, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, offset, size, step)
                for column, value in zip(columns, values):
                    column.append(value)
            kinds = [key_type, *[pa.int64()] * 2, pa.binary(), *[pa.int64()] * 5]
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        key_type = None
        for part in bounded_slices(batches, "text", POOL_BYTES):
            key_type = part.schema.field(0).type
            placed = []
            for key, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                held[count] = key, encoder.encode(text or "") + end
                placed += packer.add(count, len(held[count][1]) // 4)
                count += 1
            placed += packer.pack()
            yield rows(iter(placed))
            waiting = {document for _, document, _ in packer.rest}
            held = {document: held[document] for document in waiting}
        if key_type is not None:
            yield rows(packer.finish())

    names = ["id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset", "sequence_size", "step_id"]
    schema = f"id {id_type}, start long, length long, tokens binary, " + ", ".join(f"{name} long" for name in names[4:])
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
