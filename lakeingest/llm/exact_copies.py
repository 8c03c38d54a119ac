"""Exact duplicates by progressive refinement.

Texts can only be equal if their lengths are, then the hashes of their
beginnings, then those of their whole content.  The first pass groups by length
and beginning.  Only texts that are still together then have their whole
content hashed in the second pass; all others are known to stand alone.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeingest.llm.group_facts import join_group_facts
from lakeingest.session import ensure_checkpoint_dir

WHITE_SPACE = b" \t\n\v\f\r"
START_BYTES = 256
SLOT_BITS = 26


def _content(text: pa.Scalar) -> bytes:
    """A text's bytes without white space; nothing for null."""
    return (text.as_py() or b"").translate(None, WHITE_SPACE)


def content_digest(text: str) -> Column:
    """The SHA-256 of a text column's content, white space left out, in hexadecimal."""

    @F.arrow_udf("string")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(_content(text)).hexdigest() for text in texts], pa.string())

    return digest(F.col(text).cast("binary"))


def _outlines(texts: pa.Array) -> pa.Array:
    contents = [_content(text) for text in texts]
    starts = np.fromiter((xxhash.xxh64_intdigest(c[:START_BYTES]) for c in contents), np.uint64, len(contents))
    lengths = pa.array(map(len, contents), pa.int64())
    return pa.StructArray.from_arrays([lengths, pa.array(starts.view(np.int64))], ["length", "start"])


def _shared_outlines(docs: DataFrame, text_col: str) -> np.ndarray:
    """A bit for each slot of (length, start) that several texts have.

    The bits have a fixed size.  Slots that different outlines share only cause
    a few texts to be hashed that turn out to stand alone.
    """
    outline = F.arrow_udf(_outlines, "struct<length: long, start: long>")
    outlines = docs.select(outline(F.col(text_col).cast("binary")).alias("outline")).select("outline.*")
    shared = outlines.groupBy("length", "start").count().where("count > 1")
    slot = F.pmod(F.col("length").bitwiseXOR(F.col("start")), F.lit(1 << SLOT_BITS))
    octets = shared.select(slot.alias("slot")).groupBy(F.shiftright("slot", 3).alias("octet"))
    found = octets.agg(F.bit_or(F.expr("shiftleft(1, cast(slot & 7 as int))")).cast("short").alias("bits")).toArrow()
    bits = np.zeros(1 << SLOT_BITS - 3, np.uint8)
    bits[found.column("octet").to_numpy()] = found.column("bits").to_numpy()
    return bits


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()) -> DataFrame:
    """Group the texts that are equal apart from ASCII white space, and choose one of each group.

    Returns one row per row of ``docs``: (id, keep_id, group_size long, kept
    boolean), and the columns named in ``carry``, whose names must differ from
    these.  The text with the most characters, white space included, stays; of
    several, that with the smallest id; of rows that also share the id, any one.
    Rows without an id stay only if no equally long row of their group has one.
    Null counts as empty text, and texts without content form a group like others.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    shared = spark.sparkContext.broadcast(_shared_outlines(docs, text_col))

    @F.arrow_udf("binary")
    def digest_if_shared(texts: pa.Array) -> pa.Array:
        digests, bits = [], shared.value
        for text in texts:
            content = _content(text)
            slot = (len(content) ^ xxhash.xxh64_intdigest(content[:START_BYTES])) % (1 << SLOT_BITS)
            digests.append(hashlib.sha256(content).digest() if bits[slot >> 3] >> (slot & 7) & 1 else None)
        return pa.array(digests, pa.binary())

    marked = docs.select(
        F.col(id_col).alias("id"),
        *carry,
        F.coalesce(F.length(text_col), F.lit(0)).alias("characters"),
        digest_if_shared(F.col(text_col).cast("binary")).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    place = F.struct((-F.col("characters")).alias("least"), F.col("id").isNull().alias("unnamed"), "id", "row")
    together = marked.where(F.col("digest").isNotNull())
    groups = together.groupBy("digest").agg(F.count("*").alias("group_size"), F.min(place).alias("first")).checkpoint()
    found = join_group_facts(together, groups, "digest", "group_size").select(
        "id", F.col("first.id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), *carry
    )
    alone = marked.where(F.col("digest").isNull()).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), *carry
    )
    return found.unionByName(alone).withColumnRenamed("id", id_col)
