"""Storing a job's result in the lake and handing back what was stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeingest.sources.layers import create_table_as, read_layer


def store(spark: SparkSession, df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Create ``layer.name`` under ``root`` from ``df`` (failing if it exists) and return the stored table."""
    create_table_as(df, root, layer, name)
    return read_layer(spark, root, layer, name)


def store_quarantine(df: DataFrame, root: str, name: str) -> str:
    """Write rejected rows beside the layers, in ``<root>/quarantine/<name>``."""
    path = f"{root.rstrip('/')}/quarantine/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path
