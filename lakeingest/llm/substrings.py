"""Removal of word sequences that an earlier document already has.

Every window of ``window`` words is routed by its minimiser, the smallest
hash among its runs of ``SEED_WORDS`` words.  Consecutive windows mostly share
their minimiser, so they travel together as one packed string (a super-k-mer).
Equal windows have equal minimisers, so each bucket finds all copies of its
windows by sorting them.

Documents are handled in chunks of bounded size.  Chunks first exchange their
minimisers alone, and strings whose minimiser no other string has stay where
they are.  A chunk sends a string that it holds many times once, and is told
once which of its windows an earlier document has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeingest.llm.arrow_text import bounded_slices

SEED_WORDS = 8
CHUNK_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
SLICE_BYTES = 1 << 20
# Runs of words are counted in this many slots; a slot that holds many more
# than its share in one part of the corpus is common.
SLOT_BITS = 18
COMMON = 16

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = np.uint64(0xC2B2AE3D27D4EB4F)
_BACK = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_BACK = np.uint64(pow(int(_WORD_BASE), -1, 1 << 64))


@lru_cache(maxsize=4)
def _first_powers(base: int) -> np.ndarray:
    powers = np.full(SLICE_BYTES + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the power of 0, 1, ... ``count - 1``, modulo 2 to the 64th."""
    powers = _first_powers(int(base))
    while len(powers) < count:
        powers = np.concatenate([powers, powers * (powers[-1] * base)])
    return powers[:count]


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * _WORD_BASE
    return values ^ values >> np.uint64(29)


@dataclass
class Words:
    """Words of several texts in one buffer: the joined bytes, where each word starts, and each text's first word."""

    joined: bytes
    starts: np.ndarray
    firsts: np.ndarray

    @staticmethod
    def of(texts: list[bytes | None]) -> Words:
        split = [(text or b"").split() for text in texts]
        return Words.packed([b" ".join(words) for words in split], np.fromiter(map(len, split), np.int64, len(split)))

    @staticmethod
    def packed(texts: list[bytes], counts: np.ndarray) -> Words:
        """From texts whose words stand one space apart, with their numbers of words."""
        joined = b" ".join(text for text in texts if text) + b" "
        blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
        starts = np.concatenate([[0], blanks + 1]) if len(joined) > 1 else np.zeros(1, np.int64)
        return Words(joined, starts, np.concatenate([[0], np.cumsum(counts, dtype=np.int64)]))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, computed over a megabyte of text at a time."""
        count = len(self.starts) - 1
        result = np.zeros(count, np.uint64)
        i = 0
        while i < count:
            j = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + SLICE_BYTES, side="right")) - 1)
            begin, end = self.starts[i], self.starts[j]
            codes = np.frombuffer(self.joined, np.uint8, end - begin, begin).astype(np.uint64)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * _powers(_BASE, len(codes)), dtype=np.uint64)])
            places = self.starts[i : j + 1] - begin
            result[i:j] = _mix((sums[places[1:]] - sums[places[:-1]]) * _powers(_BACK, len(codes))[places[:-1]])
            i = j
        return result

    def inside(self, size: int) -> np.ndarray:
        """Whether ``size`` words from each word on still belong to its text."""
        count = len(self.starts) - 1
        return np.arange(count) + size <= np.repeat(self.firsts[1:], np.diff(self.firsts))

    def slice(self, first: int, last: int) -> bytes:
        return self.joined[self.starts[first] : self.starts[last] - 1]


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, one per word that begins a run."""
    total = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size if len(total) else 0):
        total = total * _WORD_BASE + hashes[i : i + len(total)]
    return _mix(total)


def _slots(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _common_runs(texts: DataFrame) -> np.ndarray:
    """How common each slot of word runs is: 0 for most, else a logarithm of its count.

    Common runs rank last as minimisers, so only windows made of common runs
    alone go to their buckets, and those are copies that chunks send once.
    The order does not touch results, only how evenly the work is dealt.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for part in bounded_slices(batches, "text", SLICE_BYTES):
            words = Words.of(part.column(0).to_pylist())
            runs = _runs(words.hashes(), SEED_WORDS)
            counts += np.bincount(_slots(runs[words.inside(SEED_WORDS)[: len(runs)]]), minlength=len(counts))
        often = np.flatnonzero(counts > COMMON * (1 + counts.mean()))
        yield pa.record_batch([pa.array(often), pa.array(counts[often])], ["slot", "count"])

    found = texts.select("text").mapInArrow(count, "slot long, count long").groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    common = np.zeros(1 << SLOT_BITS, np.uint64)
    common[found.column("slot").to_numpy()] = np.log2(found.column("count").to_numpy()).astype(np.uint64)
    return common


def _super_kmers(words: Words, window: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, last window) of each stretch of windows of one text that share their minimiser."""
    runs = _runs(words.hashes(), min(SEED_WORDS, window))
    lowest = common[_slots(runs)] << np.uint64(56) | runs >> np.uint64(8)
    need, width = window - min(SEED_WORDS, window) + 1, 1
    while width < need and len(lowest):
        step = min(width, need - width)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if step < len(lowest) else lowest[:0]
        width += step
    begins = np.flatnonzero(words.inside(window)[: len(lowest)])
    if not len(begins):
        return np.zeros(0, np.uint64), begins, begins
    text = np.searchsorted(words.firsts, begins, side="right")
    lowest = lowest[begins]
    fresh = np.concatenate([[True], (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1])])
    firsts = np.flatnonzero(fresh)
    return lowest[firsts], begins[firsts], begins[np.append(firsts[1:], len(begins)) - 1]


def _distinct(words: Words, window: int, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Number the stretches so that equal strings have equal numbers, in order of appearance."""
    numbers: dict[bytes, int] = {}
    which = [numbers.setdefault(words.slice(a, b + window), len(numbers)) for a, b in zip(begins.tolist(), ends.tolist())]
    return np.array(which, np.int64), list(numbers)


def _earliest(words: Words, window: int, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows begin, and for each the smallest of ``owners`` (one per text) among all that have it."""
    begins = np.flatnonzero(words.inside(window))
    if not len(begins):
        return begins, begins
    hashes = words.hashes()
    powers = _powers(_WORD_BASE, len(hashes))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers, dtype=np.uint64)])
    digests = (sums[begins + window] - sums[begins]) * _powers(_WORD_BACK, len(hashes))[begins]
    order = np.argsort(digests, kind="stable")
    same = digests[order][1:] == digests[order][:-1]
    for i in np.flatnonzero(same).tolist():  # equal hashes are checked word for word
        a, b = begins[order[i]], begins[order[i + 1]]
        same[i] = words.slice(a, a + window) == words.slice(b, b + window)
    groups = np.flatnonzero(np.concatenate([[True], ~same]))
    owner = owners[np.searchsorted(words.firsts, begins, side="right") - 1]
    smallest = np.minimum.reduceat(owner[order], groups)
    result = np.empty_like(owner)
    result[order] = np.repeat(smallest, np.diff(np.append(groups, len(order))))
    return begins, result


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Remove every word covered by a window that also stands in a document with a smaller id.

    Words are what stands between ASCII white space.  Returns one row per row
    of ``docs``: (id, ``carry`` columns, text, n_words long, n_removed long).
    ``text`` is unchanged where nothing was removed, else the words left,
    joined by one space.  ``n_words`` counts the words before removal.  Null
    texts have no words and stay null.  Rows without an id keep their text and
    remove nothing elsewhere; rows that share an id do not count as earlier
    than each other.  Ids are whole numbers.
    """
    columns = {"id": id_col, "text": text_col} | {f"c{i}": name for i, name in enumerate(carry)}
    source = docs.select(*[F.col(name).alias(alias) for alias, name in columns.items()])
    source = source.withColumn("id", F.col("id").cast("long")).withColumn("text", F.col("text").cast("binary"))
    total = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = -(-total // CHUNK_BYTES) or 1, -(-total // BUCKET_BYTES) or 1
    # Rows without an id are dealt by their text.
    dealt = F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text")))
    chunked = source.withColumn("chunk", F.pmod(dealt, F.lit(chunks)))
    common = _common_runs(source)

    def stretches(table: pa.Table) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        words = Words.of(table.column("text").to_pylist())
        lowest, begins, ends = _super_kmers(words, window, common)
        which, strings = _distinct(words, window, begins, ends)
        return words, lowest, begins, ends, which, strings

    def announce(table: pa.Table) -> pa.Table:
        """The minimisers of a chunk, each once."""
        words = Words.of(table.filter(table.column("id").is_valid()).column("text").to_pylist())
        lowest = np.unique(_super_kmers(words, window, common)[0])
        chunk = np.full(len(lowest), table.column("chunk")[0].as_py(), np.int64)
        bucket = (_mix(lowest) % np.uint64(buckets)).astype(np.int64)
        return pa.table({"bucket": bucket, "minimiser": lowest.view(np.int64), "chunk": chunk})

    def answer(table: pa.Table) -> pa.Table:
        """The minimisers that several chunks have, for each of them."""
        _, same, count = np.unique(table.column("minimiser").to_numpy(), return_inverse=True, return_counts=True)
        return table.select(["chunk", "minimiser"]).filter(pa.array(count[same] > 1))

    def send(table: pa.Table, shared: pa.Table) -> pa.Table:
        """A row per distinct stretch that may have copies: its bucket, words, and the smallest and largest id that has it here."""
        table = table.filter(table.column("id").is_valid()).sort_by("id")
        ids = table.column("id").to_numpy()
        words, lowest, begins, ends, which, strings = stretches(table)
        owner = ids[np.searchsorted(words.firsts, begins, side="right") - 1]
        _, first = np.unique(which, return_index=True)
        last = len(which) - 1 - np.unique(which[::-1], return_index=True)[1]
        _, same, count = np.unique(lowest[first], return_inverse=True, return_counts=True)
        elsewhere = np.isin(lowest[first].view(np.int64), shared.column("minimiser").to_numpy())
        sent = np.flatnonzero(elsewhere | (count[same] > 1) | (owner[first] < owner[last]))
        first, last = first[sent], last[sent]
        return pa.table(
            {
                "bucket": (_mix(lowest[first]) % np.uint64(buckets)).astype(np.int64),
                "chunk": np.full(len(sent), table.column("chunk")[0].as_py() if len(sent) else 0, np.int64),
                "string": sent,
                "size": ends[first] - begins[first] + window,
                "words": pa.array([strings[i] for i in sent.tolist()], pa.binary()),
                "low": owner[first],
                "high": owner[last],
            }
        )

    def compare(table: pa.Table) -> pa.Table:
        """For stretches with a later copy: spans of windows with the smallest id that has them."""
        low, high, size = (table.column(c).to_numpy() for c in ("low", "high", "size"))
        words = Words.packed(table.column("words").to_pylist(), size)
        begins, smallest = _earliest(words, window, low)
        string = np.searchsorted(words.firsts, begins, side="right") - 1
        late = smallest < high[string]
        begins, smallest, string = begins[late], smallest[late], string[late]
        fresh = np.ones(len(begins), bool)
        fresh[1:] = (np.diff(begins) != 1) | (np.diff(smallest) != 0) | (np.diff(string) != 0)
        firsts = np.flatnonzero(fresh)
        lasts = np.append(firsts[1:], len(begins))[: len(firsts)] - 1
        offset = words.firsts[string]
        return pa.table(
            {
                "chunk": table.column("chunk").to_numpy()[string[firsts]],
                "string": table.column("string").to_numpy()[string[firsts]],
                "first": (begins - offset)[firsts],
                "last": (begins - offset)[lasts],
                "earliest": smallest[firsts],
            }
        )

    def drop(table: pa.Table, found: pa.Table) -> pa.Table:
        """Apply the spans found to a chunk's documents."""
        ordered = pa.concat_tables([table.filter(table.column("id").is_valid()).sort_by("id"), table.filter(table.column("id").is_null())])
        known = len(ordered) - ordered.column("id").null_count
        words, _, begins, _, which, _ = stretches(ordered.slice(0, known))
        found = found.sort_by("string")
        string, first, last, earliest = (found.column(c).to_numpy() for c in ("string", "first", "last", "earliest"))
        low, high = np.searchsorted(string, which), np.searchsorted(string, which, side="right")
        count = high - low
        stretch = np.repeat(np.arange(len(which)), count)
        span = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        ids = ordered.column("id").slice(0, known).to_numpy()
        own = ids[np.searchsorted(words.firsts, begins[stretch], side="right") - 1]
        stretch, span = stretch[earliest[span] < own], span[earliest[span] < own]
        edges = np.zeros(len(words.starts), np.int64)
        np.add.at(edges, begins[stretch] + first[span], 1)
        np.add.at(edges, begins[stretch] + last[span] + window, -1)
        gone = np.concatenate([[0], np.cumsum(np.cumsum(edges)[:-1] > 0)])
        removed = np.zeros(len(ordered), np.int64)
        removed[:known] = gone[words.firsts[1:]] - gone[words.firsts[:-1]]
        counts = np.zeros(len(ordered), np.int64)
        counts[:known] = np.diff(words.firsts)
        texts = ordered.column("text").to_pylist()
        for i in range(known, len(texts)):
            counts[i] = len((texts[i] or b"").split())
        for i in np.flatnonzero(removed).tolist():
            a, b = words.firsts[i], words.firsts[i + 1]
            left = np.flatnonzero(gone[a + 1 : b + 1] == gone[a:b]) + a
            cuts = np.flatnonzero(np.diff(left) > 1) + 1
            texts[i] = b" ".join(words.slice(part[0], part[-1] + 1) for part in np.split(left, cuts) if len(part))
        kept = ordered.drop_columns(["chunk"]).set_column(1, "text", pa.array(texts, pa.binary()))
        return kept.append_column("n_words", pa.array(counts)).append_column("n_removed", pa.array(removed))

    # All three passes group the same rows in the same way, so Spark deals them out once.
    by_chunk = chunked.groupBy("chunk")
    minimisers = by_chunk.applyInArrow(announce, "bucket long, minimiser long, chunk long")
    shared = minimisers.groupBy("bucket").applyInArrow(answer, "chunk long, minimiser long")
    sent = by_chunk.cogroup(shared.groupBy("chunk")).applyInArrow(
        send, "bucket long, chunk long, string long, size long, words binary, low long, high long"
    )
    found = sent.groupBy("bucket").applyInArrow(compare, "chunk long, string long, first long, last long, earliest long")
    types = {field.name: field.dataType.simpleString() for field in source.schema}
    result = (
        by_chunk.cogroup(found.groupBy("chunk"))
        .applyInArrow(drop, ", ".join([*(f"{a} {types[a]}" for a in columns), "n_words long", "n_removed long"]))
    )
    id_type = docs.schema[id_col].dataType
    names = [F.col("id").cast(id_type).alias(id_col), *[F.col(a).alias(n) for a, n in columns.items() if a[0] == "c"]]
    return result.select(*names, F.col("text").cast("string").alias(text_col), "n_words", "n_removed")
