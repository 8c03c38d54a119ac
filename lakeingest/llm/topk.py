"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors of whole numbers are treated as weighted terms, one per dimension and
sign.  Neighbouring vectors form blocks with the largest weight of each term.
A query adds up these maxima to bound every block's scores, visits blocks in
falling order of their bounds, and stops where a bound is below its k-th score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 32
SHARD_ROWS = 16384
QUERY_ROWS = 4096


def _matrix(rows: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, missing components zero, in a type that holds the scores exactly."""
    lists = rows.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width)[None, :] < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _one_per_id(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows that share an id, the one whose components come first in order."""
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*matrix.T[::-1], ids))
        ids, matrix = ids[order], matrix[order]
        first = np.append(True, ids[1:] != ids[:-1])
        ids, matrix = ids[first], matrix[first]
    return ids, matrix


def _similar_order(matrix: np.ndarray) -> np.ndarray:
    """An order in which near rows are alike: halves by the component that varies most, again and again."""
    parts, done = [np.arange(len(matrix))], []
    while parts:
        part = parts.pop()
        if len(part) <= BLOCK_ROWS:
            done.append(part)
            continue
        rows = matrix[part]
        axis = int(np.var(rows, axis=0).argmax())
        middle = -(-len(part) // (2 * BLOCK_ROWS)) * BLOCK_ROWS
        order = np.argsort(rows[:, axis], kind="stable")
        parts += [part[order[middle:]], part[order[:middle]]]
    return np.concatenate(done)


def search_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple]:
    """(query number, ids, scores) of each query's k best, its own id left out, ties to the smaller id."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    # Floating-point products are quicker, and exact as long as every sum fits.
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    order = _similar_order(vectors)
    blocks = -(-len(ids) // BLOCK_ROWS)
    forward = np.zeros((blocks * BLOCK_ROWS, vectors.shape[1]), kind)
    forward[: len(ids)] = vectors[order]
    forward[len(ids) :] = vectors[order[-1]]
    forward = forward.reshape(blocks, BLOCK_ROWS, -1)
    names = np.full(blocks * BLOCK_ROWS, -1, np.int64)
    names[: len(ids)] = ids[order]
    real = (np.arange(blocks * BLOCK_ROWS) < len(ids)).reshape(blocks, BLOCK_ROWS)
    names = names.reshape(blocks, BLOCK_ROWS)
    queries = queries.astype(kind)
    bounds = np.maximum(queries, 0) @ forward.max(axis=1).T + np.minimum(queries, 0) @ forward.min(axis=1).T
    found = []
    for number, query in enumerate(queries):
        visit = np.argsort(-bounds[number], kind="stable")
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, kind)
        at, wave = 0, 4
        while at < blocks:
            take = visit[at : at + wave]
            if len(best) == k:
                take = take[bounds[number][take] >= best[-1]]
                if not len(take):
                    break
            fits = real[take] & (names[take] != query_ids[number])
            best_ids = np.concatenate([best_ids, names[take][fits]])
            best = np.concatenate([best, (forward[take] @ query)[fits]])
            if len(best) > k:
                high = np.flatnonzero(best >= np.partition(best, -k)[-k])
                best_ids, best = best_ids[high], best[high]
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            at, wave = at + wave, wave * 8
        found.append((number, best_ids, best.astype(np.int64)))
    return found


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", terms_col: str = "terms") -> DataFrame:
    """The k vectors with the highest inner product for every query, ties to the smaller id.

    Both tables have whole-number ids and ``terms_col`` of type array<long>;
    a component that the shorter of two vectors lacks counts as zero.  Rows with
    a null id, null terms or a null component take no part, and a query never
    finds its own id.  Of several rows with one id, that whose components come
    first in order counts.  Returns (query_id, rank from 1, id, score), fewer than k
    rows for a query if there are fewer vectors.

    Vectors are dealt to shards and queries to groups; each pair of them is one
    task's work and returns k rows a query at most.
    """

    def numbered(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(terms_col).alias("terms"))
        return rows.where(F.col("id").isNotNull() & F.forall("terms", lambda x: x.isNotNull()))

    stored, asked = numbered(vectors), numbered(queries)
    shards = -(-stored.count() // SHARD_ROWS) or 1
    groups = -(-asked.count() // QUERY_ROWS) or 1

    def everywhere(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    dealt = stored.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")).withColumn("group", everywhere(groups))
    sent = asked.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("shard", everywhere(shards))

    def search(have: pa.Table, want: pa.Table) -> pa.Table:
        columns = {"query_id": [], "id": [], "score": []}
        if len(have) and len(want):
            width = max(max(t.column("terms").combine_chunks().value_lengths().to_numpy(), default=0) for t in (have, want))
            # All rows with one id are in the same shard, and all its queries in the same group.
            ids, vectors = _one_per_id(have.column("id").to_numpy(), _matrix(have.column("terms"), width))
            query_ids, wanted = _one_per_id(want.column("id").to_numpy(), _matrix(want.column("terms"), width))
            for number, best, scores in search_shard(wanted, query_ids, vectors, ids, k):
                columns["query_id"].append(np.full(len(best), query_ids[number]))
                columns["id"].append(best)
                columns["score"].append(scores)
        return pa.table({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in columns.items()})

    found = (
        dealt.groupBy("shard", "group").cogroup(sent.groupBy("shard", "group")).applyInArrow(search, "query_id long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
