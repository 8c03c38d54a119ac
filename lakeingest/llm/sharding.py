"""A reproducible global shuffle into shards, computed from row numbers alone.

Rows are numbered in a given order.  A keyed Feistel network permutes the
numbers; a number that leaves the range of rows walks on along its cycle until
it is back.  The permuted number gives shard and slot, so where a row goes can
be computed without looking at any other row.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeingest.operators.ids import assign_ids

ROUNDS = 6


def _network(value: Column, width: int, height: int, seed: int) -> Column:
    """Permute the numbers below ``width * height``: the two digits are shifted in turn by a hash of the other."""

    def shifted(pair: Column, turn: Column) -> Column:
        high, low = pair["high"], pair["low"]
        on_high = F.pmod(high + F.pmod(F.xxhash64(low, turn, F.lit(seed)), F.lit(width)), F.lit(width))
        on_low = F.pmod(low + F.pmod(F.xxhash64(high, turn, F.lit(seed)), F.lit(height)), F.lit(height))
        first = turn % 2 == 0
        return F.struct(F.when(first, on_high).otherwise(high).alias("high"), F.when(first, low).otherwise(on_low).alias("low"))

    digits = F.struct(F.floor(value / height).alias("high"), F.pmod(value, F.lit(height)).alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), digits, shifted, lambda pair: pair["high"] * height + pair["low"])


def _longest_walk(spark: SparkSession, rows: int, width: int, height: int, seed: int) -> int:
    """How many steps outside the range any walk can take.

    Follows the numbers outside, fewer than the square root of the rows, until
    none is left or the rest are cycles that no row can enter.
    """
    steps, before = 0, -1
    outside = spark.range(rows, width * height).select(F.col("id").alias("value"))
    while (left := outside.count()) not in (0, before):
        steps, before = steps + 1, left
        outside = outside.select(_network(F.col("value"), width, height, seed).alias("value")).where(F.col("value") >= rows)
    return steps


def shuffle_into_shards(df: DataFrame, order: Sequence[str], shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows to ``shards`` shards whose sizes differ by one at most.

    Returns the columns of ``df`` with ``shard`` and ``slot`` (from 0, without
    gaps in each shard) in place of any columns of those names.  The result
    depends on the rows in the order of the columns ``order``, the number of
    shards and the seed, not on how the table is partitioned; only rows equal
    in ``order`` may change places.  Nulls sort first.  An empty table gives
    an empty result.
    """
    spark = df.sparkSession
    packed = df.select(F.struct(*df.columns).alias("row"))
    numbered = assign_ids(packed, [F.col("row")[name] for name in order], id_col="number", start=0)
    rows = numbered.count()
    width = isqrt(max(rows - 1, 0)) + 1
    height = -(-max(rows, 1) // width)
    value = _network(F.col("number"), width, height, seed)
    steps = _longest_walk(spark, rows, width, height, seed) if rows else 0
    if steps:
        value = F.aggregate(
            F.sequence(F.lit(1), F.lit(steps)),
            value,
            lambda at, _: F.when(at < rows, at).otherwise(_network(at, width, height, seed)),
        )
    placed = numbered.select("row", value.alias("place"))
    kept = [F.col("row")[name].alias(name) for name in df.columns if name not in ("shard", "slot")]
    return placed.select(
        *kept, F.pmod("place", F.lit(shards)).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")
    )
