"""Runs that build on what earlier runs left in the lake."""

import pytest
from compare import diff_frames

from lakeingest.__main__ import main
from lakeingest.operators.quality import QualityGateError
from lakeingest.plans import quality, rankings
from lakeingest.session import LAKE_SETTING
from lakeingest.sources.layers import read_published


@pytest.fixture
def lake(spark, tmp_path):
    yield str(tmp_path / "lake")
    spark.conf.unset(LAKE_SETTING)


@pytest.mark.parametrize("job", ["complaint_rankings_upsert"])
def test_second_run_meets_the_first_ones_rows(spark, data_root, tmp_path, lake, job):
    results = []
    for run in ("first", "second"):
        out = str(tmp_path / run)
        main([job, f"{data_root}/sf0.001", "--output", out, "--lake", lake])
        results.append(spark.read.parquet(out).toPandas())
    assert len(results[0]) > 0 and diff_frames(*results) == ""


def test_catalogue_keeps_every_run(spark, data_root, lake):
    for _ in range(2):
        main(["dataset_metadata", f"{data_root}/sf0.001", "--lake", lake])
    catalogue = spark.read.parquet(f"{lake}/dataset_metadata/_catalogue/datasets")
    assert catalogue.select("run_time").distinct().count() == 2


def test_failed_gate_ends_the_command_after_one_retry(spark, tmp_path, lake, monkeypatch):
    # Made-up tables: a bank without a name breaks the rule.
    source, waits = tmp_path / "source", []
    spark.createDataFrame([("1", "S1", None)], "cnpj string, segmento string, nome string").write.parquet(
        str(source / "bank_registry.parquet"))
    spark.createDataFrame([(1, "bank_registry", "nome", "not_null", None)],
                          "rule_id bigint, table_name string, column_name string, rule string, arg string",
                          ).write.parquet(str(source / "expectations.parquet"))
    monkeypatch.setattr(quality, "sleep", waits.append)
    with pytest.raises(QualityGateError):
        main(["gated_publish", str(source), "--lake", lake])
    assert waits == [300.0]
    with pytest.raises(Exception):
        read_published(spark, f"{lake}/gated_publish", "trusted", "bancos")


def test_yearly_merges_end_in_the_current_table(spark, data_root, lake):
    source = f"{data_root}/odd"
    spark.conf.set(LAKE_SETTING, lake)
    runs = rankings.ranking_merge_runs(spark, source).orderBy("run_year").toPandas()
    n_before = 0
    for run in runs.itertuples():
        assert run.n_current == n_before + run.n_inserted
        n_before = run.n_current
    assert runs.n_read.sum() == spark.read.parquet(f"{source}/complaint_rankings.parquet").count()
    table = rankings.read_current_rankings(spark, f"{lake}/ranking_merge_runs").toPandas()
    expected = rankings.current_rankings(spark.read.parquet(f"{source}/complaint_rankings.parquet")).toPandas()
    assert diff_frames(table, expected) == ""
    again = rankings.ranking_merge_runs(spark, source).toPandas()
    assert diff_frames(again, runs) == ""


def test_a_merge_that_breaks_off_leaves_no_trace(spark, data_root, lake, monkeypatch):
    source = f"{data_root}/sf0.01"
    table = spark.read.parquet(f"{source}/complaint_rankings.parquet")
    years = rankings.load_years(table)
    rankings.merge_year(spark, table, lake, years[0], "complaint_rankings")
    publish = rankings._publish_years

    def break_off(*arguments):
        raise RuntimeError("stopped before publishing")

    monkeypatch.setattr(rankings, "_publish_years", break_off)
    with pytest.raises(RuntimeError):
        rankings.merge_year(spark, table, lake, years[1], "complaint_rankings")
    monkeypatch.setattr(rankings, "_publish_years", publish)
    for year in years:
        rankings.merge_year(spark, table, lake, year, "complaint_rankings")
    expected = rankings.ranking_merge_runs(spark, source).toPandas()
    assert diff_frames(rankings.merge_runs(spark, lake).drop("inputs", "outputs").toPandas(), expected) == ""
