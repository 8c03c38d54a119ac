"""Joining the rows of groups with what was found out about each group, whatever the groups' sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LARGE_GROUPS = 4096


def join_group_facts(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """The inner join of ``rows`` with ``groups`` on ``key``.

    ``groups`` has one row per key with its number of rows in ``size``.  Groups
    that hold more than one row in ``LARGE_GROUPS`` are fewer than that number,
    so they are broadcast at any scale and their rows stay where they are; only
    the rows of smaller groups are shuffled.  Both tables are read twice and
    should be stored ones.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * LARGE_GROUPS > F.lit(total)
    hot, others = F.broadcast(groups.where(large)), groups.where(~large)
    scattered = rows.join(hot.select(key), key, "left_anti")
    return rows.join(hot, key).unionByName(scattered.join(others, key))
