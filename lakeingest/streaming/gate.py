"""A quality gate on a stream: publications that break a rule stop it and are never published."""

from __future__ import annotations

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StructField, StructType

from lakeingest.operators.quality import REPORT_SCHEMA, QualityGateError, Rule, evaluate_rules_per_group, rules_from_table
from lakeingest.session import lake_dir, read_table
from lakeingest.sources.topic import stream_parquet
from lakeingest.streaming.sinks import commit_batch, for_each_batch, lay_down, read_batches, run_to_end


def start_gated_publishing(
    publications: DataFrame, rules: list[Rule], lake: str, name_col: str = "source_file", processing_time: str | None = None
) -> StreamingQuery:
    """Publish each publication, all rows with one ``name_col``, if its own rows meet every rule.

    Publications are taken in the order of their names and must arrive whole,
    in one micro-batch; those without a name are left out.  The first that fails
    stops the stream with an error naming it and the broken rules.  A restarted
    stream goes on behind it.  ``lake/trusted`` holds the rows published,
    ``lake/report`` a row per publication and rule.  Both are stored under the
    number of publications checked before, so a repeated batch counts once.
    Only names and report rows reach the driver.
    """
    spark = publications.sparkSession
    report_schema = StructType([publications.schema[name_col], *REPORT_SCHEMA, StructField("published", BooleanType())])

    def publish(batch: DataFrame, _: int) -> None:
        checked = {row[0] for row in read_batches(spark, f"{lake}/report").select(name_col).distinct().collect()}
        waiting = batch.where(F.col(name_col).isNotNull() & ~F.col(name_col).isin(list(checked)))
        rows: dict[str, list] = {}
        for row in evaluate_rules_per_group(waiting, rules, name_col).orderBy("rule_id").collect():
            rows.setdefault(row[name_col], []).append(row)
        passed, failed = [], None
        for name in sorted(rows):
            if not all(row["success"] for row in rows[name]):
                failed = name
                break
            passed.append(name)
        if passed:
            commit_batch(waiting.where(F.col(name_col).isin(passed)), f"{lake}/trusted", len(checked))
        done = [(*row, name != failed) for name in [*passed, *([failed] if failed else [])] for row in rows[name]]
        if done:
            commit_batch(spark.createDataFrame(done, report_schema).coalesce(1), f"{lake}/report", len(checked))
        if failed:
            raise QualityGateError([row for row in rows[failed] if not row["success"]], f"{lake}/report", failed)

    lay_down(spark, f"{lake}/trusted", publications.schema)
    lay_down(spark, f"{lake}/report", report_schema)
    return for_each_batch(publications, publish, f"{lake}/checkpoint", processing_time)


def read_gate_report(spark: SparkSession, lake: str) -> DataFrame:
    """A row per publication and rule checked so far."""
    return read_batches(spark, f"{lake}/report")


def read_published(spark: SparkSession, lake: str) -> DataFrame:
    """All rows of the publications that passed."""
    return read_batches(spark, f"{lake}/trusted")


def ranking_publications_gated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Send all ranking publications through the gate, starting the stream again behind each that fails."""
    lake, location = lake_dir(spark, "ranking_publications_gated"), f"{source_dir.rstrip('/')}/complaint_rankings.parquet"
    rules = [r for r in rules_from_table(read_table(spark, source_dir, "expectations")) if r.table_name == "complaint_rankings"]
    publications = stream_parquet(spark, location, read_table(spark, source_dir, "complaint_rankings").schema)
    while True:
        try:
            run_to_end(start_gated_publishing(publications, rules, lake))
            break
        except StreamingQueryException as error:
            if QualityGateError.__name__ not in str(error):
                raise
    columns = ("source_file", "rule_id", "column_name", "rule", "n_rows", "n_unexpected", "success", "published")
    return read_gate_report(spark, lake).select(*columns)
