"""Near-duplicate embeddings through learned binary codes.

Iterative quantisation learns a rotation after which the signs of a vector's
components are a balanced binary code.  Codes are cut into several substrings,
each the key of a hash table of its own; vectors that share an entry of any
table meet there and are compared by their original components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeingest.llm.linking import merge_links
from lakeingest.operators.graph import connected_components
from lakeingest.session import ensure_checkpoint_dir

BITS = 64
TABLES = 6
TILE_ROWS = 4096
CELL_ROWS = 8192
BLOCK_PAIRS = 1 << 20


def _unit_rows(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of length one; all lists have the same number of components."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    rows = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def learn_rotation(rows: np.ndarray, bits: int, rounds: int = 30) -> np.ndarray:
    """A projection to ``bits`` components at most whose signs keep the most of the vectors.

    Principal components are rotated so that they lie near the corners of a
    cube: in turn, the codes are taken from the rotation and the best rotation
    from the codes.
    """
    _, _, axes = np.linalg.svd(rows.T @ rows)
    axes = axes[:bits].T
    flat = rows @ axes
    rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ rotation >= 0, 1.0, -1.0).T @ flat)
        rotation = (left @ right).T
    return axes @ rotation


def _code(rows: np.ndarray, projection: np.ndarray) -> np.ndarray:
    signs = np.zeros((len(rows), BITS), np.uint8)
    signs[:, : projection.shape[1]] = rows @ projection >= 0
    return np.packbits(signs, axis=1, bitorder="little").view(np.int64).ravel()


def _substrings(bits: int, tables: int) -> list[tuple[int, int]]:
    """(first bit, mask) of each table's share of the code."""
    edges = [bits * i // tables for i in range(tables + 1)]
    return [(a, (1 << b - a) - 1) for a, b in zip(edges, edges[1:])]


def _compare(table: pa.Table, threshold: float, substrings: list[tuple[int, int]]) -> pa.Table:
    """Links within the buckets of a cell: per vector how many rows it is linked to and one vector of its group."""
    table = table.sort_by([("label", "ascending"), ("table", "ascending"), ("entry", "ascending"), ("part", "ascending")])
    keys = np.stack([table.column(c).to_numpy() for c in ("label", "table", "entry")], axis=1)
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    ids, copies, codes, parts = (table.column(c).to_numpy() for c in ("id", "copies", "code", "part"))
    tables, low, high = keys[:, 1], table.column("low").to_numpy(), table.column("high").to_numpy()
    rows = _unit_rows(table.column("vector"))
    links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
        if end - begin < 2:
            continue
        if low[begin] == high[begin]:
            first, second = (begin, end), (begin, end)
        else:
            middle = begin + int(np.searchsorted(parts[begin:end], high[begin]))
            first, second = (begin, middle), (middle, end)
        step = max(1, BLOCK_PAIRS // max(1, second[1] - second[0]))
        for i in range(*first, step):
            left, right = np.nonzero(rows[i : min(i + step, first[1])] @ rows[slice(*second)].T >= threshold)
            left, right = left + i, right + second[0]
            differ = codes[left] ^ codes[right]
            fresh = left < right
            for shift, mask in substrings[: tables[begin]]:  # pairs that met in an earlier table are counted there
                fresh &= (differ >> shift & mask) != 0
            left, right = left[fresh], right[fresh]
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            merge_links(labels, left, right)
    found = links > 0
    return pa.table({"id": ids[found], "links": links[found], "other": ids[labels[found]]})


def near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.98,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    max_sample: int = 20000,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per row of ``df``: (id, n_links long, component_id, kept
    boolean).  ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the row of that id.  Rows with a null id or label, and vectors that are
    null, zero, empty or hold null or non-finite components, link with nothing.
    Ids and labels are whole numbers.

    The rotation is learned from ``max_sample`` vectors at most, chosen by the
    hash of their id; every vector is then indexed.  A pair is missed only if
    its codes differ in every substring.  Equal vectors are compared once for
    all their rows, and entries that hold very many vectors are split into tiles.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    source = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    source = source.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x.cast("double"))))
    distinct = (
        source.where("vector is not null")
        .groupBy("label", "vector")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("size", F.size("vector"))
    )
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(max_sample).select("size", "vector").toArrow()
    sizes = np.unique(sample.column("size").to_numpy())
    projections = {
        int(size): learn_rotation(_unit_rows(sample.filter(pc.equal(sample.column("size"), size)).column("vector")), BITS)
        for size in sizes
    }
    substrings = _substrings(min([BITS, *sizes.tolist()]), TABLES)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(batch.schema.get_field_index("size")).to_numpy()
            for size in np.unique(own).tolist():
                part = batch.filter(pa.array(own == size))
                rows = _unit_rows(part.column(part.schema.get_field_index("vector")))
                # A length too rare for the sample has a plain code: its first signs.
                code = _code(rows, projections.get(size, np.eye(size)[:, :BITS]))
                yield pa.record_batch([*part.columns, pa.array(code)], [*part.schema.names, "code"])

    schema = "label long, vector array<double>, id long, copies long, size int, code long"
    coded = distinct.mapInArrow(encode, schema)
    entries = F.array(
        *[
            F.struct(F.lit(i).cast("long").alias("table"), F.shiftrightunsigned("code", a).bitwiseAND(mask).alias("entry"))
            for i, (a, mask) in enumerate(substrings)
        ]
    )
    placed = coded.withColumn("place", F.explode(entries)).select("*", "place.*").drop("place")
    key = ["label", "size", "table", "entry"]
    crowded = placed.groupBy(*key).count().where(F.col("count") > TILE_ROWS)
    cells = -(-distinct.count() * TABLES // CELL_ROWS) or 1
    tiles = F.ceil(F.coalesce("count", F.lit(1)) / TILE_ROWS).cast("int")
    tiled = (
        placed.join(crowded, key, "left")
        .withColumn("part", F.pmod(F.xxhash64("id"), tiles).cast("int"))
        .withColumn("met", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .withColumn("low", F.least("part", "met"))
        .withColumn("high", F.greatest("part", "met"))
        .withColumn("cell", F.when(F.col("count").isNull(), F.pmod(F.xxhash64(*key), F.lit(cells))).otherwise(F.xxhash64(*key)))
    )
    found = (
        tiled.drop("count", "met")
        .groupBy("cell", "size", "low", "high")
        .applyInArrow(lambda table: _compare(table, threshold, substrings), "id long, links long, other long")
        .checkpoint()
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    edges = found.select(F.col("id").alias("src"), F.col("other").alias("dst"))
    groups = connected_components(found.select(F.col("id").alias("node")), edges)
    classes = (
        distinct.join(links, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "vector",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    result = source.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    return result.withColumn("kept", F.col(id_col) == F.col("component_id"))
