"""The job table and the command-line entry."""

from lakeingest.__main__ import main
from lakeingest.jobs import JOBS


def test_every_job_is_a_function_of_spark_and_folder():
    import inspect

    for name, job in JOBS.items():
        assert list(inspect.signature(job).parameters) == ["spark", "source_dir"], name


def test_cli_writes_a_result(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    main(["registry_duplicate_report", f"{data_root}/sf0.001", "--output", out])
    assert spark.read.parquet(out).columns == ["cnpj", "n_rows", "n_names", "n_segments"]
