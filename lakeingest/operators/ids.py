"""Gapless row numbering, as an auto-increment key would assign it, without a one-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeingest.session import ensure_checkpoint_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition index above bit 33


def assign_ids(df: DataFrame, order: Sequence[Column], id_col: str = "row_id", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` with no gaps or repeats.

    The data is range-partitioned and sorted by ``order`` (a distributed sort),
    each row learns its position inside its partition, and a table of one row
    per partition turns partition sizes into running offsets.  Only that table,
    bounded by the partition count, is broadcast.  The sorted, tagged rows are
    checkpointed so the counting pass and the numbering pass see the same
    partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # The input position breaks ties, so even many identical rows can be
    # split across range partitions (identical rows may take ids in any order).
    tagged = (
        df.withColumn("_seq", F.monotonically_increasing_id())
        .orderBy(*order, F.col("_seq"))
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _PARTITION_SHIFT)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + local_index + F.lit(start)).cast("bigint")
    )
    return numbered.select(id_col, *df.columns)
