"""Aligning the tokens of two tokenizers on the same texts.

Both token sequences cut a text's bytes.  Joining them on where tokens end, in
which document, gives every stretch that one token of each side covers: these
are the links.  Ends that both have cut the text into groups.  How often two
tokens are linked in the whole corpus is counted in each task and added up by
Spark.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeingest.llm.arrow_text import bounded_slices
from lakeingest.llm.bpe import Memo
from lakeingest.llm.packing import ByteTokenizer
from lakeingest.session import ensure_checkpoint_dir, run_dir

# Neither tokenizer has a token that goes on over a single space between words.
BOUNDARY = re.compile(r"(?<=\S) (?=\S)")
BLOCK_CHARACTERS = 1 << 20
MEMO_WORDS = 300_000
HELD_PAIRS = 1 << 20
FREQUENT_PAIRS = 1 << 20
COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_FAILED = np.array([-1], "<i4").tobytes()


@dataclass
class Side:
    """One tokenizer: token ids of a word with the space before it, and the bytes of every token."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]
    words: Memo = field(init=False)
    sizes: pa.Array = field(init=False)

    def __post_init__(self) -> None:
        self.words = Memo(self._word, MEMO_WORDS)
        self.sizes = pa.array([len(token) for token in self.tokens], pa.int64())

    def _word(self, word: str) -> bytes:
        ids = self.encode(word)
        whole = b"".join(map(self.tokens.__getitem__, ids)) == b" " + word.encode()
        return np.array(ids, "<i4").tobytes() if whole else _FAILED

    def ids(self, text: str) -> np.ndarray:
        """The token ids of a text after a space; -1 among them where tokens do not give the text back."""
        return np.frombuffer(b"".join(map(self.words.__getitem__, BOUNDARY.split(text))), "<i4")


def byte_side(tokenizer: dict) -> Side:
    """A byte-level tokenizer file; its special tokens written in a text are ordinary text."""
    encoder = ByteTokenizer(tokenizer)
    tokens = [b""] * (encoder.encoding.max_token_value + 1)
    for token in encoder.encoding.token_byte_values():
        tokens[encoder.encoding.encode_single_token(token)] = token
    return Side(lambda word: encoder.ids(" " + word, special=False), tokens)


def piece_side(model: bytes) -> Side:
    """A sentencepiece model that puts a space before each text; ``<0xHH>`` pieces are single bytes."""
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)

    def token(number: int) -> bytes:
        piece = encoder.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if encoder.is_byte(number) else piece.replace("▁", " ").encode()

    return Side(encoder.encode, [token(i) for i in range(encoder.get_piece_size())])


def _blocks(texts: Iterable[str | None]) -> Iterator[list[tuple[int, str, bool]]]:
    """Lists of (text number, part, whether the text ends with it) of limited size; long texts are cut between words."""
    block, size = [], 0
    for number, text in enumerate(texts):
        start, text = 0, text or ""
        while start < len(text):
            cut = BOUNDARY.search(text, start + BLOCK_CHARACTERS) if len(text) - start > BLOCK_CHARACTERS else None
            end, following = (cut.start(), cut.end()) if cut else (len(text), len(text))
            block.append((number, text[start:end], cut is None))
            size, start = size + end - start, following
            if size >= BLOCK_CHARACTERS:
                yield block
                block, size = [], 0
    yield block


def token_ends(tokens: pa.ListArray, sizes: pa.Array, name: str) -> pa.Table:
    """A row per token: the number of its list, the byte at which it ends there, and its id under ``name``."""
    parents, ids = pc.list_parent_indices(tokens), tokens.flatten()
    running = np.concatenate([[0], np.cumsum(sizes.take(ids).to_numpy())])
    before = running[tokens.offsets.to_numpy()[:-1]]  # what the lists before have
    return pa.table({"part": parents, "end": running[1:] - before[parents.to_numpy()], name: ids})


def link_tokens(first: pa.Table, second: pa.Table) -> pa.Table:
    """Every pair of overlapping tokens, in order: (part, end, a, b, a_ends, b_ends).

    A link ends where one of its tokens does; the last two columns say which.
    """
    ends = first.join(second, ["part", "end"], join_type="full outer", use_threads=False)
    ends = ends.sort_by([("part", "ascending"), ("end", "ascending")]).combine_chunks()
    for name in ("a", "b"):
        column = ends.column(name)
        ends = ends.append_column(f"{name}_ends", pc.is_valid(column))
        ends = ends.set_column(ends.column_names.index(name), name, pc.fill_null_backward(column))
    return ends


class Written:
    """Groups of token ids as text: ``a1,a2|b1;a3|b2``."""

    def __init__(self, tokens: int) -> None:
        self.forms = pa.array([f"{i}{mark}".encode() for i in range(tokens) for mark in (",", "|", ";", "")], pa.binary())

    def write(self, links: pa.Table, documents: np.ndarray, last: np.ndarray) -> Iterator[tuple[int, memoryview]]:
        """(document, its groups in these links); ``last`` marks the links that end a document."""
        own = [links.column(name).to_numpy() for name in ("a_ends", "b_ends")]
        ids = [links.column(name).to_numpy()[ends] for name, ends in zip("ab", own)]
        both = own[0] & own[1]
        group = np.cumsum(both) - both
        groups = [group[ends] for ends in own]
        before = [np.concatenate([[0], np.cumsum(np.bincount(g, minlength=both.sum()))]) for g in groups]
        forms = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        closing = both[own[0]]
        forms[np.arange(len(ids[0])) + before[1][groups[0]]] = ids[0].astype(np.int64) * 4 + closing
        closing = both[own[1]] * 2 + last[own[1]]
        forms[np.arange(len(ids[1])) + before[0][groups[1] + 1]] = ids[1].astype(np.int64) * 4 + closing
        written = self.forms.take(pa.array(forms))
        starts, data = np.frombuffer(written.buffers()[1], np.int32), memoryview(written.buffers()[2])
        present, at = np.unique(documents, return_index=True)
        tokens = np.concatenate([[0], np.cumsum(own[0].astype(np.int64) + own[1])])[[*at, len(documents)]]
        for document, start, end in zip(present.tolist(), tokens[:-1], tokens[1:]):
            yield document, data[starts[start] : starts[end]]


def align(texts: list[str | None], first: Side, second: Side, written: Written) -> pa.Table:
    """A row per text: its counts, the digest of its groups, and how often it links which tokens."""
    totals = np.zeros((4, len(texts)), np.int64)
    digests = [hashlib.sha256() for _ in texts]
    whole, pairs = np.array([bool(text) for text in texts], bool), []
    for block in _blocks(texts):
        numbers = np.array([number for number, _, _ in block], np.int64)
        encoded = [[side.ids(part) for _, part, _ in block] for side in (first, second)]
        for ids in encoded:
            whole[numbers[[bool((part < 0).any()) for part in ids]]] = False
        usable = np.flatnonzero(whole[numbers])
        if not len(usable):
            continue
        sides = []
        for name, side, ids in zip("ab", (first, second), encoded):
            lists = [ids[i] for i in usable]
            tokens = pa.ListArray.from_arrays(np.cumsum([0, *map(len, lists)], dtype=np.int32), pa.array(np.concatenate(lists)))
            sides.append(token_ends(tokens, side.sizes, name))
        links = link_tokens(*sides)
        parts = links.column("part").to_numpy()
        documents = numbers[usable][parts]
        a_ends, b_ends = (links.column(f"{name}_ends").to_numpy() for name in "ab")
        for total, counted in zip(totals, (a_ends, b_ends, a_ends & b_ends, slice(None))):
            total += np.bincount(documents[counted], minlength=len(texts))
        ending = np.array([last for _, _, last in block])[usable][parts] & np.append(parts[1:] != parts[:-1], True)
        for document, groups in written.write(links, documents, ending):
            digests[document].update(groups)
        linked = pa.table({"document": documents, "a": links.column("a"), "b": links.column("b")})
        linked = linked.group_by(["document", "a", "b"], use_threads=False).aggregate([([], "count_all")])
        pairs.append(linked.sort_by("document"))
    result = {name: total * whole for name, total in zip(COUNTS, totals)}
    result["groups_sha256"] = [digest.hexdigest() if own else "" for digest, own in zip(digests, whole)]
    linked = pa.concat_tables(pairs) if pairs else pa.table({n: pa.array([], pa.int32()) for n in ("document", "a", "b", "count_all")})
    linked = linked.filter(pa.array(whole[linked.column("document").to_numpy()])).combine_chunks()
    ends = np.searchsorted(linked.column("document").to_numpy(), np.arange(len(texts) + 1)).astype(np.int32)
    for name, source in (("a", "a"), ("b", "b"), ("n", "count_all")):
        values = linked.column(source).combine_chunks().cast(pa.int32())
        result[name] = pa.ListArray.from_arrays(ends, values)
    return pa.table(result)


def _pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, count, best): how often two tokens are linked anywhere, and whether no other ``a`` is linked to ``b`` more often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int64())])
        held, waiting, size = schema.empty_table(), [], 0
        for batch in batches:
            waiting.append(pa.table([c.flatten() for c in batch.columns], ["a", "b", "n"]).cast(schema))
            size += len(waiting[-1])
            if size >= HELD_PAIRS:
                held = pa.concat_tables([held, *waiting]).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")])
                held, waiting, size = held.rename_columns(["a", "b", "n"]), [], 0
                if len(held) >= HELD_PAIRS:
                    yield from held.to_batches()
                    held = schema.empty_table()
        last = pa.concat_tables([held, *waiting]).group_by(["a", "b"], use_threads=False).aggregate([("n", "sum")])
        yield from last.rename_columns(["a", "b", "n"]).to_batches()

    counts = aligned.select("a", "b", "n").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = counts.checkpoint()
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))  # a row per token of the second vocabulary at most
    return counts.join(F.broadcast(highest), "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))


def _frequent(counts: DataFrame) -> int:
    """The smallest power of two such that at most ``FREQUENT_PAIRS`` pairs occur so often."""
    level = F.length(F.bin("count")) - 1
    sizes = {row["level"]: row["count"] for row in counts.groupBy(level.alias("level")).count().collect()}
    least, total = 63, 0
    while least and total + sizes.get(least - 1, 0) <= FREQUENT_PAIRS:
        least -= 1
        total += sizes.get(least, 0)
    return 1 << least


def align_tokenizers(
    docs: DataFrame, byte_tokenizer: dict, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Link the tokens that a byte-level tokenizer (a) and a sentencepiece model (b) find in the same texts.

    Both encode a space and the text.  Returns one row per row of ``docs``: (id,
    n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum).  A link is a
    pair of tokens whose bytes overlap; its count is how often its two ids are
    linked in all texts.  ``n_best`` counts the links whose count is the highest
    of their b id, ``count_sum`` adds the counts up.  The digest is that of the
    groups between common ends, written ``a1,a2|b1;a3|b2``.  Null and empty
    texts, and texts that either side's tokens do not give back, have zeros and
    an empty digest.

    Counts of frequent pairs, a bounded number, are sent to every task; links
    of other pairs look theirs up in a join.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    shared = spark.sparkContext.broadcast((byte_tokenizer, piece_model))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_side(shared.value[0]), piece_side(shared.value[1])
        written = Written(max(len(first.tokens), len(second.tokens)))
        for part in bounded_slices(batches, "text", BLOCK_CHARACTERS):
            aligned = align(part.column(1).to_pylist(), first, second, written)
            yield from aligned.add_column(0, "id", part.column(0)).to_batches()

    kind = docs.schema[id_col].dataType.simpleString()
    numbers = ", ".join(f"{name} long" for name in COUNTS)
    schema = f"id {kind}, {numbers}, groups_sha256 string, a array<int>, b array<int>, n array<int>"
    path = run_dir(spark, "aligned_tokens")
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    source.mapInArrow(link, schema).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)

    counts = _pair_counts(aligned).checkpoint()
    least = _frequent(counts)
    known = counts.where(F.col("count") >= least).select(
        (F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")).alias("pair"), "count", "best"
    )
    known = known.toArrow().sort_by("pair")
    table = spark.sparkContext.broadcast(tuple(known.column(name).to_numpy() for name in ("pair", "count", "best")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counted, best = table.value
        for batch in batches:
            lists = [batch.column(name) for name in ("a", "b", "n")]
            a, b, n = (column.flatten().to_numpy().astype(np.int64) for column in lists)
            parents, asked = pc.list_parent_indices(lists[0]).to_numpy(), a << 32 | b
            at = np.minimum(np.searchsorted(pairs, asked), max(len(pairs) - 1, 0))
            found = pairs[at] == asked if len(pairs) else np.zeros(len(asked), bool)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], parents[found], (n * best[at])[found] if len(pairs) else 0)
            np.add.at(sums[1], parents[found], (n * counted[at])[found] if len(pairs) else 0)
            ends = np.searchsorted(parents[~found], np.arange(batch.num_rows + 1)).astype(np.int32)
            rest = [pa.ListArray.from_arrays(ends, pa.array(values[~found].astype(np.int32))) for values in (a, b, n)]
            yield pa.record_batch([batch.column("row"), *map(pa.array, sums), *rest], ["row", "n_best", "count_sum", "a", "b", "n"])

    sums = "row long, n_best long, count_sum long, a array<int>, b array<int>, n array<int>"
    looked_up = aligned.select("row", "a", "b", "n").mapInArrow(look_up, sums).checkpoint()
    rare = looked_up.select("row", F.explode(F.arrays_zip("a", "b", "n")).alias("link")).select("row", "link.*")
    rare = rare.join(counts.where(F.col("count") < least), ["a", "b"])
    later = rare.select("row", F.when(F.col("best"), F.col("n")).otherwise(0).cast("long").alias("n_best"), (F.col("n") * F.col("count")).alias("count_sum"))
    totals = looked_up.select("row", "n_best", "count_sum").unionByName(later).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("a", "b", "n").join(totals, "row").drop("row").withColumnRenamed("id", id_col)
