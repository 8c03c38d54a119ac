"""The bank registry: trusted registry and duplicate report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeingest.functions.text import has_suffix, repair_mojibake, strip_suffix
from lakeingest.operators.dedupe import nulls_last, pick_per_key
from lakeingest.operators.quality import expect_not_null, expect_primary_key, quality_gate
from lakeingest.plans.output import store
from lakeingest.session import read_table, run_dir


def build_trusted_banks(registry: DataFrame) -> DataFrame:
    """One row per tax id with a repaired name, preferring the name without the prudential suffix.

    Per ``cnpj`` (as written) the chosen row is, in order: unsuffixed over
    suffixed, non-NULL name over NULL, the smaller name, the smaller segment
    with NULL last.  ``nome_sem_prudencial`` is the chosen name without the
    suffix and the white space around it.
    """
    repaired = registry.select("cnpj", "segmento", repair_mojibake(F.col("nome")).alias("nome"))
    nome, segmento = F.col("nome"), F.col("segmento")
    chosen = pick_per_key(
        repaired,
        ["cnpj"],
        [has_suffix(nome), nome.isNull(), nome, *nulls_last(segmento)],
    )
    return chosen.select("cnpj", "segmento", "nome", strip_suffix(nome).alias("nome_sem_prudencial"))


def build_registry_duplicate_report(registry: DataFrame) -> DataFrame:
    """Tax ids written on more than one registry row, with their counts of rows, names and segments."""
    return (
        registry.groupBy("cnpj")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("nome").alias("n_names"),
            F.count_distinct("segmento").alias("n_segments"),
        )
        .where(F.col("n_rows") > 1)
    )


def trusted_banks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the trusted registry, store it as trusted.bancos and check its tax id is present and unique."""
    stored = store(spark, build_trusted_banks(read_table(spark, source_dir, "bank_registry")),
                   run_dir(spark, "trusted_banks"), "trusted", "bancos")
    rules = [expect_not_null("bancos", "cnpj", 1), expect_primary_key("bancos", "cnpj", 2)]
    return quality_gate(spark, stored, rules)


def registry_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_registry_duplicate_report(read_table(spark, source_dir, "bank_registry"))


_REPAIRED_SQL = r"""coalesce(
  CASE WHEN regexp_matches(TEXT, '[\x{80}-\x{FF}]') AND NOT regexp_matches(TEXT, '[^\x{00}-\x{FF}]')
       THEN try(decode(from_hex(array_to_string(
              list_transform(string_split(TEXT, ''), lambda c: lpad(to_hex(unicode(c)), 2, '0')), '')))) END, TEXT)"""


def repaired_sql(column: str) -> str:
    """DuckDB expression of a column with mis-decoded text repaired."""
    return _REPAIRED_SQL.replace("TEXT", column)


# DuckDB statement of the trusted registry, used to check the Spark plan.
TRUSTED_BANKS_SQL = r"""
WITH repaired AS (
  SELECT cnpj, segmento, """ + repaired_sql("nome") + r""" AS nome FROM bank_registry
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY cnpj
           ORDER BY coalesce(regexp_matches(nome, '- PRUDENCIAL[ \t\n\x0B\f\r]*$'), false),
                    nome IS NULL, nome, segmento NULLS LAST) AS rn
  FROM repaired
)
SELECT cnpj, segmento, nome,
       regexp_replace(nome, '[ \t\n\x0B\f\r]*- PRUDENCIAL[ \t\n\x0B\f\r]*$', '') AS nome_sem_prudencial
FROM ranked WHERE rn = 1
"""

REGISTRY_DUPLICATE_REPORT_SQL = """
SELECT cnpj, count(*) AS n_rows, count(DISTINCT nome) AS n_names, count(DISTINCT segmento) AS n_segments
FROM bank_registry GROUP BY cnpj HAVING count(*) > 1
"""
