"""Table access and output folders shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from medtrail.session import new_run_dir, read_table


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """The named Parquet tables of a data folder, in order."""
    return [read_table(spark, data_dir, n) for n in names]


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """``out_dir`` when given, else a new folder under the shared working folder."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)
