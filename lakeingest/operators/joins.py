"""Lookup enrichment: attach at most one dimension row to every input row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeingest.operators.dedupe import nulls_last, pick_per_key


def lookup_enrich(
    df: DataFrame,
    dim: DataFrame,
    key: str,
    dim_key: str,
    take: Sequence[str],
    order_by: Sequence[Column] | None = None,
    largest: bool = False,
) -> DataFrame:
    """Append ``take`` columns of the matching ``dim`` row; NULL when nothing matches.

    The dimension is first reduced to one row per key (the one with the
    smallest ``order_by`` values, or the largest with ``largest``; by default
    the taken columns, NULL last), so
    the output has exactly one row per input row.  The reduction is an
    aggregate, and the left join lets Spark broadcast the reduced dimension
    only when its measured size allows.
    """
    if order_by is None:
        order_by = [c for name in take for c in nulls_last(F.col(name), largest)]
    reduced = pick_per_key(
        dim.select(F.col(dim_key).alias("_dim_key"), *take), ["_dim_key"], list(order_by), largest=largest
    )
    joined = df.join(reduced, df[key] == reduced["_dim_key"], "left")
    return joined.select(*[df[c] for c in df.columns], *[reduced[c] for c in take])
