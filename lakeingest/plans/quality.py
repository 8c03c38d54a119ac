"""Quality jobs: the expectation report, the dataset catalogue and the gated daily registry publish."""

from __future__ import annotations

import re
from time import sleep

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeingest.operators.metadata import append_metadata, column_metadata, dataset_urn
from lakeingest.operators.quality import QualityGateError, evaluate_rules, evaluate_suite, rules_from_table
from lakeingest.plans.registry import build_trusted_banks
from lakeingest.session import lake_dir, read_table
from lakeingest.sources.layers import publish_version, stage_version

# Raw tables of the lake described in its catalogue.
CATALOGUED_TABLES = (
    "bank_registry", "employer_reviews", "complaint_rankings", "complaint_messages",
    "complaint_info", "landing_lines", "expectations",
)

GATE_REPORT_COLUMNS = ("rule_id", "rule", "column_name", "n_rows", "n_unexpected", "success")


def _try_read(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """The named raw table, or None when it is missing (or the name is not a plain identifier)."""
    if not re.fullmatch(r"[A-Za-z0-9_]+", name or ""):
        return None
    try:
        return read_table(spark, source_dir, name)
    except AnalysisException:
        return None


def expectation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rule of the ``expectations`` suite evaluated on the table it names."""
    rules = rules_from_table(read_table(spark, source_dir, "expectations"))
    tables = {name: _try_read(spark, source_dir, name) for name in {r.table_name for r in rules}}
    return evaluate_suite(spark, tables, rules)


def catalogue_metadata(tables: dict[str, DataFrame]) -> DataFrame:
    """Column metadata of several datasets, one aggregate per dataset."""
    parts = [column_metadata(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the catalogue rows of the raw tables, stamped with the run time, and return this run's rows."""
    rows = catalogue_metadata({name: read_table(spark, source_dir, name) for name in CATALOGUED_TABLES})
    path = f"{lake_dir(spark, 'dataset_metadata')}/_catalogue/datasets"
    append_metadata(rows, path)
    catalogue = spark.read.parquet(path)
    this_run = catalogue.agg(F.max("run_time")).first()[0]
    return catalogue.where(F.col("run_time") == F.lit(this_run)).drop("inputs", "run_time")


def publish_trusted_registry(
    spark: SparkSession,
    registry: DataFrame,
    expectations: DataFrame,
    lake_root: str,
    rules_table: str = "bank_registry",
    dataset_name: str = "trusted.bancos",
) -> DataFrame:
    """Build, stage, validate and publish the trusted registry; return the written report.

    The new version is written to a staging path and the rules named for
    ``rules_table`` are evaluated on what was written.  The report is always
    stored.  Only when every rule passes is the version published and its
    column metadata appended to the catalogue; otherwise ``QualityGateError``
    is raised and the previously published version stays current.
    """
    staged = stage_version(build_trusted_banks(registry), lake_root, "trusted", "bancos")
    written = spark.read.parquet(staged)
    rules = [r for r in rules_from_table(expectations) if r.table_name == rules_table]
    report_path = f"{lake_root}/_reports/trusted.bancos/{staged.rsplit('/', 1)[-1]}"
    evaluate_rules(spark, written, rules).select(*GATE_REPORT_COLUMNS).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    failed = [r.asDict() for r in report.where("NOT success").collect()]
    if failed:
        raise QualityGateError(failed, report_path)
    publish_version(spark, lake_root, "trusted", "bancos", staged)
    append_metadata(column_metadata(written, dataset_name), f"{lake_root}/_catalogue/datasets",
                    inputs=[dataset_urn(rules_table)])
    return report


def run_with_retry(job, retries: int = 1, delay_seconds: float = 300.0):
    """Run ``job()``; after a failure wait ``delay_seconds`` and try again, up to ``retries`` times."""
    for attempt in range(retries + 1):
        try:
            return job()
        except Exception:
            if attempt == retries:
                raise
            sleep(delay_seconds)


def _publish_once(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish_trusted_registry(
        spark, read_table(spark, source_dir, "bank_registry"), read_table(spark, source_dir, "expectations"),
        lake_dir(spark, "gated_publish"),
    )


def gated_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """One run of the gated registry publish; returns its stored report, whether or not the rules pass."""
    try:
        return _publish_once(spark, source_dir)
    except QualityGateError as err:
        return spark.read.parquet(err.report_path)


def scheduled_publish(spark: SparkSession, source_dir: str, retry_after: float = 300.0) -> DataFrame:
    """The publish as a scheduler runs it: tried again once after ``retry_after`` seconds, then ending with the error."""
    return run_with_retry(lambda: _publish_once(spark, source_dir), delay_seconds=retry_after)
