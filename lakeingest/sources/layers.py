"""The lake's layers on storage: raw, trusted and delivery Parquet tables, and versioned publishing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("raw", "trusted", "delivery")


def layer_path(root: str, layer: str, name: str) -> str:
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    return f"{root.rstrip('/')}/{layer}/{name}"


def create_table_as(df: DataFrame, root: str, layer: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new Parquet table; fails when the table already exists."""
    path = layer_path(root, layer, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_layer(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(layer_path(root, layer, name))


def stage_version(df: DataFrame, root: str, layer: str, name: str) -> str:
    """Write a new, not yet visible version of a table and return its path."""
    path = f"{layer_path(root, layer, name)}/_versions/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish_version(spark: SparkSession, root: str, layer: str, name: str, version_path: str) -> None:
    """Make a fully written version the current one.

    Publishing appends one row to the table's version log.  Readers resolve the
    latest logged version, so they see either the old or the new version,
    never a partly written one.
    """
    log = spark.createDataFrame([(version_path,)], "path string").withColumn("published_at", F.current_timestamp())
    log.write.mode("append").parquet(f"{layer_path(root, layer, name)}/_published")


def read_published(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """The latest published version of a table."""
    log = spark.read.parquet(f"{layer_path(root, layer, name)}/_published")
    latest = log.orderBy(F.col("published_at").desc(), F.col("path").desc()).limit(1).collect()
    if not latest:
        raise FileNotFoundError(f"{layer}.{name} has no published version")
    return spark.read.parquet(latest[0]["path"])


def register_layers(spark: SparkSession, root: str, tables: dict[str, list[str]]) -> None:
    """Expose written layer tables to SQL as ``<layer>.<name>`` (external Parquet tables).

    ``tables`` maps a layer to the names written under ``root``; each layer
    becomes a database, created if missing, and each table points at its folder.
    """
    for layer, names in tables.items():
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        for name in names:
            location = layer_path(root, layer, name).replace("'", "\\'")
            spark.sql(f"CREATE TABLE IF NOT EXISTS `{layer}`.`{name}` USING parquet LOCATION '{location}'")
