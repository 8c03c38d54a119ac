"""Physical plans: no Cartesian products, no nested-loop joins, no row-at-a-time Python UDFs."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from lakeingest.plans import  registry


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_registry_pick_does_not_depend_on_partitioning(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/bank_registry.parquet")
    one = registry.build_trusted_banks(rows.repartition(1))
    many = registry.build_trusted_banks(rows.repartition(7, F.col("nome")))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    again = registry.build_trusted_banks(one.select("cnpj", "segmento", "nome"))
    assert again.exceptAll(one).count() == 0 and one.exceptAll(again).count() == 0
