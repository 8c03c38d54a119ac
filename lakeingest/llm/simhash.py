"""Near duplicates by SimHash fingerprints, compared exactly in tiles.

Fingerprints that differ in at most ``radius`` bits also differ by at most
``radius`` in how many bits are set.  Distinct fingerprints are laid out in
tiles of one bit count each; only tiles whose bit counts are close enough meet,
and each meeting compares every pair by exclusive-or and a bit count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeingest.llm.group_facts import join_group_facts
from lakeingest.llm.linking import merge_links
from lakeingest.operators.graph import connected_components
from lakeingest.session import ensure_checkpoint_dir

HASH_SEED = 42
TILE_ROWS = 32768
BLOCK_PAIRS = 1 << 21
SHINGLE_BLOCK = 255 * 64


def simhash(text: str | None, width: int) -> int:
    """The 64-bit fingerprint of a text, as a signed number.

    Words are what stands between ASCII white space, with A-Z lower-cased.  A
    text of fewer than ``width`` words is one shingle; one without words has
    fingerprint 0.  A bit is set if more than half of the shingles' hashes, repeats
    included, have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(width, len(words))
    starts = [0, *ends[:-width].tolist()]
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(starts), SHINGLE_BLOCK):
        spans = zip(starts[i : i + SHINGLE_BLOCK], ends[width - 1 + i :].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, [joined[a : b - 1] for a, b in spans], repeat(HASH_SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255  # 255 bits still add up within a byte
        set_bits += bits[:whole].reshape(-1, 255, 64).sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
        set_bits += bits[whole:].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(set_bits * 2 > len(starts), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, fingerprint) of every row."""
    kind = docs.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [simhash(text.as_py(), width) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(hashed, f"id {kind}, fingerprint long")


def _close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = max(1, BLOCK_PAIRS // len(b))
    for i in range(0, len(a), rows):
        near = np.bitwise_count(a[i : i + rows, None] ^ b[None, :]) <= radius
        left, right = np.nonzero(near)
        yield left + i, right


def fingerprint_links(prints: DataFrame, radius: int, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(src, dst) fingerprints that join all groups of close fingerprints.

    ``prints`` has distinct values in ``fingerprint``.  A meeting of two tiles
    returns a link from each fingerprint to the smallest of its group there,
    never all pairs of a group.  What reaches the driver are the numbers of
    fingerprints by bit count, 65 at most.
    """
    by_count = prints.select("fingerprint", F.bit_count("fingerprint").alias("bits"))
    sizes = {row["bits"]: row["count"] for row in by_count.groupBy("bits").count().collect()}
    tiles_of = F.array(*[F.lit(-(-sizes.get(bits, 0) // tile_rows)) for bits in range(65)])
    tiles = (
        by_count.withColumn("part", F.pmod(F.xxhash64("fingerprint"), tiles_of[F.col("bits")]).cast("int"))
        .groupBy("bits", "part")
        .agg(F.collect_list("fingerprint").alias("prints"))
    )
    other = F.explode(F.sequence(F.greatest(F.col("bits") - radius, F.lit(0)), F.least(F.col("bits") + radius, F.lit(64))))
    parts = F.explode(F.filter(F.sequence(F.lit(0), tiles_of[F.col("other")]), lambda i: i < tiles_of[F.col("other")]))
    own, met = F.struct("bits", "part"), F.struct(F.col("other").alias("bits"), F.col("other_part").alias("part"))
    meetings = (
        tiles.withColumn("other", other)
        .withColumn("other_part", parts)
        .select(F.least(own, met).alias("low"), F.greatest(own, met).alias("high"), "prints")
    )

    def link(table: pa.Table) -> pa.Table:
        sides = [np.asarray(side, np.int64) for side in table.column("prints").to_pylist()]
        both = np.concatenate(sides)
        labels = np.arange(len(both))
        first, second = sides[0].view(np.uint64), sides[-1].view(np.uint64)
        for left, right in _close_pairs(first, second, radius):
            merge_links(labels, left, right + (len(first) if len(sides) > 1 else 0))
        linked = labels != np.arange(len(both))
        return pa.table({"src": both[linked], "dst": both[labels[linked]]})

    return meetings.groupBy("low", "high").applyInArrow(link, "src long, dst long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4, radius: int = 4
) -> DataFrame:
    """Group texts whose fingerprints are joined by steps of at most ``radius`` bits.

    Returns one row per row of ``docs``: (id, fingerprint long, component_id),
    the last being the smallest id of the group.  Null and empty texts have
    fingerprint 0 and group like any other.  Rows without an id are returned
    and grouped too, but never name a group unless all its ids are null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, width).checkpoint()
    links = fingerprint_links(marked.select("fingerprint").distinct(), radius).checkpoint()
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(nodes, links).select(F.col("node").alias("fingerprint"), F.col("component").alias("linked"))
    # Copies share a fingerprint, so groups are joined by their distinct fingerprints only.
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    grouped = distinct.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("linked", "fingerprint")).checkpoint()
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    facts = grouped.join(smallest, "group").select("fingerprint", "copies", "component_id").checkpoint()
    found = join_group_facts(marked, facts, "fingerprint", "copies")
    return found.select(F.col("id").alias(id_col), "fingerprint", "component_id")
