"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_canon(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item"):
        return _canon(v.item())
    return v


def canonical_rows(frame: pd.DataFrame) -> Counter:
    rows = frame.astype(object).where(frame.notna(), None).itertuples(index=False, name=None)
    return Counter(tuple(_canon(v) for v in row) for row in rows)


def diff_frames(spark_rows: pd.DataFrame, expected: pd.DataFrame) -> str:
    """Empty string when both hold the same columns and the same multiset of rows."""
    if list(spark_rows.columns) != list(expected.columns):
        return f"columns differ: {list(spark_rows.columns)} vs {list(expected.columns)}"
    a, b = canonical_rows(spark_rows), canonical_rows(expected)
    if a == b:
        return ""
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_a}; only expected: {only_b}"
