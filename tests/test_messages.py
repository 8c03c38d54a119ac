"""Decoding the complaints topic: exact jobs against DuckDB, approximate jobs against exact counts."""

import math

import pytest
from compare import diff_frames
from conftest import duck
from pyspark.sql import functions as F

from lakeingest.functions.messages import decoded_fields, split_positional
from lakeingest.plans import messages

EXACT = [
    (messages.complaint_messages_decoded, messages.COMPLAINT_MESSAGES_DECODED_SQL),
    (messages.quarantine_bad_messages, messages.QUARANTINE_BAD_MESSAGES_SQL),
    (messages.message_key_inventory, messages.MESSAGE_KEY_INVENTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", EXACT, ids=[c[0].__name__ for c in EXACT])
def test_exact_jobs_match_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert diff_frames(job(spark, source).toPandas(), duck(source).execute(sql).df()) == ""


def test_decoding_rules(spark):
    # Made-up messages covering the decoding rules.
    rows = [
        (b"id=7,name=X,value=583,99",),
        (b"name=a,id=1,id=2,=z,junk,value=",),
        (b"id=1=2,xid=9",),
        (b"\xe7a=1",),
        (b"",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "value binary")
    got = [tuple(r) for r in df.select(*decoded_fields(F.col("value"), ("id", "name", "value"))).collect()]
    assert got == [
        ("7", "X", "583"),
        ("1", "a", None),
        ("1=2", None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_positional_split_keeps_prefixes(spark):
    # Made-up messages: full, short, long, empty and NULL.
    df = spark.createDataFrame([(b"id=1,name=a,value=",), (b"1,a",), (b"1,a,b,c",), (b"",), (None,)], "value binary")
    got = [tuple(r) for r in df.select(*split_positional(F.col("value"))).collect()]
    assert got == [("id=1", "name=a", "value="), ("1", "a", None), ("1", "a", "b"), ("", None, None), (None, None, None)]


EXACT_DISTINCT_SQL = f"""
SELECT cnpj_if, count(DISTINCT id) AS exact FROM ({messages.COMPLAINT_MESSAGES_DECODED_SQL})
WHERE cnpj_if IS NOT NULL GROUP BY cnpj_if
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_tolerance(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = messages.approx_distinct_complaints_per_institution(spark, source).toPandas()
    exact = duck(source).execute(EXACT_DISTINCT_SQL).df()
    merged = exact.merge(got, on="cnpj_if", how="outer")
    assert len(merged) == len(exact) == len(got)
    for row in merged.itertuples():
        allowed = 2 if row.exact < 40 else 0.05 * row.exact
        assert abs(row.approx_complaints - row.exact) <= allowed, row


def test_distinct_counts_of_many_institutions_hold_few_sketches(spark, capsys):
    """Made-up messages: institution i has i % 60 complaints, each delivered twice, and one record without an id."""
    texts = spark.range(3000).selectExpr("id AS i", "explode(sequence(0L, id % 60)) AS k", "explode(array(1, 2)) AS again")
    value = F.when(F.col("k") > 0, F.format_string("id=%d,cnpj_if=%08d", F.col("k"), F.col("i"))).otherwise(F.format_string("cnpj_if=%08d", F.col("i")))
    counts = messages.approx_distinct_complaints(texts.select(F.encode(value, "UTF-8").alias("value")))
    got = {int(row.cnpj_if): row.approx_complaints for row in counts.collect()}
    assert got.keys() == set(range(3000)) and all(abs(n - i % 60) <= 2 for i, n in got.items())
    counts.explain()
    # This aggregate falls back to sorting when a task meets many institutions; a plain hash aggregate keeps them all.
    plan = capsys.readouterr().out
    assert "ObjectHashAggregate" in plan and " HashAggregate" not in plan


AMOUNTS_SQL = f"""
SELECT categoria, amount FROM (
  SELECT categoria, CAST(value AS DOUBLE) AS amount,
         row_number() OVER (PARTITION BY categoria, id ORDER BY "partition", "offset") AS rn
  FROM ({messages.COMPLAINT_MESSAGES_DECODED_SQL})
  WHERE regexp_full_match(id, '[0-9]+') AND categoria IS NOT NULL AND regexp_full_match(value, '[0-9]+(\\.[0-9]+)?')
) WHERE rn = 1
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = messages.complaint_amount_quantiles(spark, source).toPandas().set_index("categoria")
    amounts = duck(source).execute(AMOUNTS_SQL).df()
    assert set(got.index) == set(amounts.categoria)
    for cat, group in amounts.groupby("categoria"):
        values = sorted(group.amount)
        n = len(values)
        assert got.loc[cat, "n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got.loc[cat, col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (cat, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delivery_latency(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = messages.delivery_latency_by_institution(spark, source).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    exact = duck(source).execute(messages.DELIVERY_LATENCY_EXACT_SQL).df()
    groups = exact.groupby(["cnpj_if", "month"])
    assert len(got) == groups.ngroups
    got = got.set_index(["cnpj_if", "month"])
    for key, group in groups:
        values = sorted(group.latency_s)
        n = len(values)
        row = got.loc[key]
        assert row.n_complaints == n and abs(row.max_latency_s - values[-1]) < 1e-6
        for q, col in ((0.5, "p50_latency_s"), (0.9, "p90_latency_s")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - row[col]) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (key, col)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_channel_mix_matches_sql(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    got = messages.complaint_channel_mix(spark, source).toPandas()
    assert diff_frames(got, duck(source).execute(messages.COMPLAINT_CHANNEL_MIX_SQL).df()) == ""
    assert abs(got.groupby(["cnpj_if", "ano", "trimestre"]).share.sum() - 1).max() < 1e-9
