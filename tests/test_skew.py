"""A tax id holding a large share of rows: the delivery join is split across tasks, and results stay whole."""

import contextlib
import io

from pyspark.sql import functions as F
from lakeingest.plans.rankings import current_rankings

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextlib.contextmanager
def settings(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_ranking_key_keeps_one_current_row(spark):
    # Made-up publications: one key revised many times, others once.
    rows = spark.range(20000).select(
        F.lit("f.csv").alias("source_file"),
        F.lit(2020).alias("ano"),
        F.lit("1º").alias("trimestre"),
        F.lit("c").alias("categoria"),
        F.lit("t").alias("tipo"),
        F.when(F.col("id") < 15000, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("cnpj_if"),
        F.lit("x").alias("instituicao_financeira"),
        F.lit(None).cast("double").alias("indice"),
        *[F.col("id").alias(c) for c in (
            "quantidade_de_reclamacoes_reguladas_procedentes", "quantidade_de_reclamacoes_reguladas_outras",
            "quantidade_de_reclamacoes_nao_reguladas", "quantidade_total_de_reclamacoes",
            "quantidade_total_de_clientes_ccs_e_scr", "quantidade_de_clientes_ccs", "quantidade_de_clientes_scr")],
        F.timestamp_seconds(F.col("id")).alias("loaded_at"),
    )
    current = current_rankings(rows)
    assert current.count() == 5001
    hot = current.where(F.col("cnpj_if") == "HOT").first()
    assert hot.quantidade_total_de_reclamacoes == 14999
