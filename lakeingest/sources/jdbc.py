"""Relational tables read in parallel over JDBC and copied into the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_by_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel queries over ranges of the integer ``column``.

    The bounds only shape the ranges: rows outside them fall into the first
    and last range, so every row is read exactly once whatever the count.
    Filters and column selections on the result are pushed into the queries.
    """
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=partitions,
        properties=properties or {},
    )


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return int(row["lo"] or 0), int(row["hi"] or 0)


def copy_lookup_table(
    spark: SparkSession, url: str, table: str, column: str, partitions: int, path: str,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Copy a lookup table into the lake with an id-range partitioned read; returns the written table."""
    lower, upper = key_bounds(spark, url, table, column, properties)
    read_by_ranges(spark, url, table, column, lower, upper + 1, partitions, properties).write.mode(
        "errorifexists"
    ).parquet(path)
    return spark.read.parquet(path)
