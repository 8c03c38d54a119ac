"""Loading files as they arrive in a storage folder, each one once, into raw tables that last between runs."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeingest.plans.landing import parse_rankings, parse_registry, parse_reviews, split_parsed
from lakeingest.sources.landing import (
    LANDED_TEXT,
    RANKING_FOLDER,
    REGISTRY_FOLDER,
    REVIEW_FOLDER,
    landed_text,
    numbered_lines,
)
from lakeingest.streaming.sinks import commit_batch, for_each_batch, lay_down, read_appended

# Raw table: the folder and ending of its files, and what parses them.
LOADERS = {
    "bancos": (REGISTRY_FOLDER, ".tsv", parse_registry),
    "reclamacoes": (RANKING_FOLDER, ".csv", parse_rankings),
    "empregados": (REVIEW_FOLDER, ".csv", parse_reviews),
}


def start_loading(spark: SparkSession, storage: str, lake: str, processing_time: str | None = None) -> StreamingQuery:
    """Load the files under ``storage`` that no earlier run has loaded.

    ``storage`` holds the ``landing/...`` folders.  Spark's file stream
    remembers in ``lake`` which files it has seen, however old they are, so
    files must arrive complete (written elsewhere, then moved in).  Every batch
    adds its rows to ``raw/<table>``, its rejected lines with their reason to
    ``quarantine``, and a row per file to ``load_log``; each of them takes a
    repeated batch once.  Empty files leave no trace.
    """
    stream = landed_text(spark.readStream.options(**LANDED_TEXT, maxFileAge="36500d").text(storage))

    def parse(lines: DataFrame) -> dict[str, DataFrame]:
        return {table: parser(lines) for table, (_, _, parser) in LOADERS.items()}

    def load(batch: DataFrame, batch_id: int) -> None:
        lines = numbered_lines(batch, storage).persist(StorageLevel.DISK_ONLY)
        parsed = {table: frame.persist(StorageLevel.DISK_ONLY) for table, frame in parse(lines).items()}
        try:
            for table, frame in parsed.items():
                commit_batch(split_parsed(frame)[0], f"{lake}/raw/{table}", batch_id)
            rejected = [split_parsed(frame)[1] for frame in parsed.values()]
            commit_batch(reduce(DataFrame.unionByName, rejected), f"{lake}/quarantine", batch_id)
            commit_batch(load_log(lines, parsed), f"{lake}/load_log", batch_id)
        finally:
            for frame in (*parsed.values(), lines):
                frame.unpersist()

    none = spark.createDataFrame([], "file_path string, line_no bigint, line binary")
    for table, frame in parse(none).items():
        rows, rejected = split_parsed(frame)
        lay_down(spark, f"{lake}/raw/{table}", rows.schema)
        lay_down(spark, f"{lake}/quarantine", rejected.schema)
    lay_down(spark, f"{lake}/load_log", load_log(none, {}).schema)
    return for_each_batch(stream, load, f"{lake}/checkpoint", processing_time)


def load_log(lines: DataFrame, parsed: dict[str, DataFrame]) -> DataFrame:
    """Per file of ``lines``: the table that takes it (null if none), rows loaded, and lines with a wrong field count."""
    path = F.col("file_path")
    table = F.coalesce(*[
        F.when(path.startswith(folder) & path.endswith(ending), F.lit(name)) for name, (folder, ending, _) in LOADERS.items()
    ])
    none = lines.sparkSession.createDataFrame([], "file_path string, reason string")
    outcomes = reduce(DataFrame.unionByName, [frame.select("file_path", "reason") for frame in parsed.values()], none)
    counts = outcomes.groupBy("file_path").agg(
        F.count_if(F.col("reason").isNull()).alias("loaded"), F.count_if(F.col("reason") == "field_count").alias("rejected")
    )
    return lines.select("file_path").distinct().join(counts, "file_path", "left").select(
        "file_path",
        table.alias("table_name"),
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("n_loaded"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("n_rejected"),
    )


def read_load_log(spark: SparkSession, lake: str) -> DataFrame:
    """One row per file loaded so far."""
    return read_appended(spark, f"{lake}/load_log")


def read_raw(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """All rows loaded so far into a raw table."""
    return read_appended(spark, f"{lake}/raw/{table}")


def read_quarantine(spark: SparkSession, lake: str) -> DataFrame:
    """All lines rejected so far, each with its file, number, text and reason."""
    return read_appended(spark, f"{lake}/quarantine")
