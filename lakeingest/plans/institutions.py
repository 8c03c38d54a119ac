"""Lasting integer keys for institutions, continued by every load."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeingest.operators.ids import assign_ids
from lakeingest.operators.quality import expect_primary_key, quality_gate
from lakeingest.plans.rankings import load_years, padded_tax_id
from lakeingest.session import lake_dir, read_table
from lakeingest.streaming.sinks import commit_batch, complete_batches, lay_down, read_batches

KEY_SCHEMA = "institution_id bigint, cnpj string, first_run_year int"
KEY_RULES = [expect_primary_key("institution_keys", column, i) for i, column in enumerate(("institution_id", "cnpj"), 1)]


def load_with_keys(spark: SparkSession, rankings: DataFrame, lake: str, year: int) -> None:
    """Store the rankings loaded in one calendar year (UTC) under their institutions' lasting keys.

    Institutions that no earlier run had are numbered on from the highest key so
    far, in the order of their tax ids.  Keys and rows are stored as the run of
    that year, so a repeated run changes nothing, and one that broke off between
    the two goes on.  Rows without a tax id are stored without a key.
    """
    first, after = (F.lit(datetime(y, 1, 1, tzinfo=timezone.utc)) for y in (year, year + 1))
    loaded = rankings.where((F.col("loaded_at") >= first) & (F.col("loaded_at") < after))
    loaded = loaded.withColumn("cnpj", padded_tax_id(F.col("cnpj_if")))
    keys, rows = f"{lake}/keys", f"{lake}/rankings"
    lay_down(spark, keys, spark.createDataFrame([], KEY_SCHEMA).schema)
    if not complete_batches(spark, keys, year):
        known = read_batches(spark, keys)
        highest = known.agg(F.max("institution_id")).first()[0] or 0
        new = loaded.where(F.col("cnpj").isNotNull()).select("cnpj").distinct().join(known, "cnpj", "left_anti")
        numbered = assign_ids(new, [F.col("cnpj")], "institution_id", highest + 1).withColumn("first_run_year", F.lit(year))
        quality_gate(spark, known.unionByName(numbered), KEY_RULES)
        commit_batch(numbered, keys, year)
    commit_batch(loaded.join(read_batches(spark, keys).select("cnpj", "institution_id"), "cnpj", "left"), rows, year)


def read_institutions(spark: SparkSession, lake: str) -> DataFrame:
    """Every institution's key, tax id, first run, and the name written last."""
    named = read_batches(spark, f"{lake}/rankings").where(F.col("instituicao_financeira").isNotNull())
    last = F.max(F.struct("loaded_at", "instituicao_financeira"))
    names = named.groupBy("institution_id").agg(last["instituicao_financeira"].alias("instituicao_financeira"))
    return read_batches(spark, f"{lake}/keys").join(names, "institution_id", "left")


def institution_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the rankings year by year, each run continuing the keys that the last one left."""
    rankings, lake = read_table(spark, source_dir, "complaint_rankings"), lake_dir(spark, "institution_keys")
    for year in load_years(rankings):
        load_with_keys(spark, rankings, lake, year)
    return read_institutions(spark, lake)


INSTITUTION_KEYS_SQL = """
WITH rows AS (
  SELECT CASE WHEN regexp_full_match(cnpj_if, '[0-9]{1,7}') THEN lpad(cnpj_if, 8, '0') ELSE cnpj_if END AS cnpj,
         CAST(year(timezone('UTC', loaded_at)) AS INTEGER) AS run_year, loaded_at, instituicao_financeira AS name
  FROM complaint_rankings WHERE cnpj_if IS NOT NULL
)
SELECT row_number() OVER (ORDER BY min(run_year), cnpj) AS institution_id, cnpj, min(run_year) AS first_run_year,
       (max({'at': loaded_at, 'name': name}) FILTER (name IS NOT NULL)).name AS instituicao_financeira
FROM rows GROUP BY cnpj
"""
