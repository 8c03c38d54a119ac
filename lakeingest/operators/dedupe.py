"""Keeping one row per key by a priority order.

Both directions are plain ``groupBy(keys).agg(min|max(struct(order, row)))``:
an aggregate, not a window, so every map task reduces its share of a key to a
single row before the shuffle and a key holding a third of the data costs no
more than any other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nulls_last(c: Column, largest: bool = False) -> list[Column]:
    """Sort fields that place NULL after every value, for a min (or, with ``largest``, a max) pick."""
    flag = c.isNotNull() if largest else c.isNull()
    return [flag, c]


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    largest: bool = False,
) -> DataFrame:
    """One row per distinct ``keys``: the row whose ``order`` tuple is smallest (or largest).

    Remaining ties are broken by the rest of the row, so the pick is fully
    deterministic; exact repeats collapse.  Output columns keep ``df``'s order.
    """
    payload = [c for c in df.columns if c not in keys]
    candidate = F.struct(
        *[o.alias(f"o{i}") for i, o in enumerate(order)],
        F.struct(*[F.col(c) for c in payload]).alias("row"),
    )
    agg = F.max(candidate) if largest else F.min(candidate)
    picked = df.groupBy(*keys).agg(agg.alias("_pick"))
    return picked.select(*[F.col(k) for k in keys], *[F.col(f"_pick.row.{c}").alias(c) for c in payload]).select(
        *df.columns
    )
