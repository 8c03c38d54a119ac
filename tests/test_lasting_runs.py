"""Jobs whose runs build on each other: replaced years, lasting keys, replays and the gate on a stream."""

from datetime import datetime, timezone

import pandas as pd
import pytest
from compare import diff_frames
from conftest import duck
from pyspark.sql import functions as F
from lakeingest.plans import institutions, rankings
from lakeingest.streaming import gate, replay

WITH_SQL = [
    (rankings.ranking_years_replaced, rankings.RANKING_YEARS_REPLACED_SQL),
    (institutions.institution_keys, institutions.INSTITUTION_KEYS_SQL),
    (replay.complaint_topic_replay, replay.COMPLAINT_TOPIC_REPLAY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", WITH_SQL, ids=[job.__name__ for job, _ in WITH_SQL])
def test_results_match_sql(spark, data_root, folder, job, sql):
    source = f"{data_root}/{folder}"
    assert diff_frames(job(spark, source).toPandas(), duck(source).execute(sql).df()) == ""


def test_replaced_years_end_in_the_current_rankings(spark, data_root, tmp_path):
    source, lake = f"{data_root}/sf0.01", str(tmp_path)
    table = spark.read.parquet(f"{source}/complaint_rankings.parquet")
    since = datetime(2022, 6, 1, tzinfo=timezone.utc)
    rankings.upsert_into_lake(spark, table.where(F.col("loaded_at") < F.lit(since)), lake)
    files = set(rankings.read_current_rankings(spark, lake).inputFiles())
    report = rankings.replace_years(spark, table, lake, since).collect()
    assert {row.replaced for row in report} == {True, False}
    untouched = [row.ano for row in report if not row.replaced]
    kept = set(rankings.read_current_rankings(spark, lake).where(F.col("ano").isin(untouched)).inputFiles())
    assert {path for path in files if any(f"ano={year}/" in path for year in untouched)} <= kept
    expected = duck(source).execute(rankings.COMPLAINT_RANKINGS_UPSERT_SQL).df()
    assert diff_frames(rankings.read_current_rankings(spark, lake).toPandas(), expected) == ""
    again = rankings.replace_years(spark, table, lake, since).collect()
    assert all(row.n_new == row.n_changed == 0 and row.n_before == row.n_after for row in again)


def test_keys_go_on_and_repeated_runs_change_nothing(spark, tmp_path):
    # Made-up rankings of two years: a short tax id, a missing one, and institutions known before.
    rows = [(f"{year}-05-01 00:00:00", cnpj, name) for year, cnpj, name in [
        (2020, "00000009", "Nine"), (2020, "5", "Five"), (2020, None, "None"), (2021, "00000005", "Five again"), (2021, "00000001", None), (2021, "x", "X"),
    ]]
    table = spark.createDataFrame(rows, "loaded_at string, cnpj_if string, instituicao_financeira string").withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))
    lake = str(tmp_path)
    expected = [(1, "00000005", 2020, "Five again"), (2, "00000009", 2020, "Nine"), (3, "00000001", 2021, None), (4, "x", 2021, "X")]
    for year in (2020, 2021, 2021, 2020):
        institutions.load_with_keys(spark, table, lake, year)
    columns = ("institution_id", "cnpj", "first_run_year", "instituicao_financeira")
    assert sorted(tuple(row) for row in institutions.read_institutions(spark, lake).select(*columns).collect()) == expected
    stored = institutions.read_batches(spark, f"{lake}/rankings")
    assert stored.count() == len(rows) and stored.where("institution_id is null").count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_publication_is_judged_by_its_own_rows(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    table = pd.read_parquet(f"{source}/complaint_rankings.parquet")
    report = gate.ranking_publications_gated(spark, source).toPandas()
    assert len(report) == table.source_file.nunique() * report.rule_id.nunique()
    missing = table[table.cnpj_if.isna()].groupby("source_file").size()
    own = report[(report.rule == "not_null") & (report.column_name == "cnpj_if")].set_index("source_file").n_unexpected
    assert (own == missing.reindex(own.index, fill_value=0)).all()
    assert (report.groupby("source_file").success.transform("all") == report.published).all()
