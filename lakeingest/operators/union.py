"""Combining sources whose columns differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_sources(dfs: Sequence[DataFrame], merge: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Stack sources by column name (missing columns NULL, repeated rows kept).

    ``merge`` maps an output column to source columns folded into it with
    ``coalesce`` in the given order, e.g. ``{"cnpj_segmento": ["cnpj", "segmento"]}``;
    the folded columns are dropped.
    """
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    for target, sources in (merge or {}).items():
        present = [c for c in sources if c in out.columns]
        folded = out.withColumn(target, F.coalesce(*[F.col(c) for c in present]))
        out = folded.drop(*[c for c in present if c != target])
    return out
