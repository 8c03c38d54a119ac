"""Session-level helpers: where jobs keep their working files, and how they read tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Setting that names a folder where tables, streams and run records last between runs.
LAKE_SETTING = "spark.lakeingest.lake"


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, sinks and staged tables.

    The cluster names it in ``spark.checkpoint.dir``.  Where that is unset, the
    checkpoint folder set on the Spark context is taken, else the warehouse.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def lake_dir(spark: SparkSession, job: str) -> str:
    """Where ``job`` keeps what must last: its folder in the lake, or a fresh one if no lake is set."""
    lake = spark.conf.get(LAKE_SETTING, None)
    return f"{lake.rstrip('/')}/{job}" if lake else run_dir(spark, job)


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/lakeingest/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/lakeingest/rdd-checkpoints")


def stored_evenly(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept, with rows for every core.

    A few thousand names are few bytes, which adaptive coalescing would leave to
    one task, however much work later steps have with each.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism).checkpoint()


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
