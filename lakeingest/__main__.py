"""Run one job: ``python -m lakeingest JOB SOURCE_DIR [--output PATH] [--lake FOLDER]`` (or through spark-submit).

The job reads the lake's raw tables from SOURCE_DIR; its result is written as
Parquet to --output, or its row count is printed.  Working files go under the
session's ``spark.checkpoint.dir``.  With --lake, streams resume, merges and
catalogues build on what earlier runs left in that folder.  A failed job ends
with a non-zero exit code.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from lakeingest.jobs import JOBS, SCHEDULED
from lakeingest.session import LAKE_SETTING


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lakeingest", description="Run one lake job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="write the result here as Parquet (fails if it exists)")
    parser.add_argument("--lake", help="folder where tables and stream checkpoints last between runs")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"lakeingest-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.lake:
        spark.conf.set(LAKE_SETTING, args.lake)
    result = (JOBS | SCHEDULED)[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
