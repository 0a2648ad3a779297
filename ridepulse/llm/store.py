"""Intermediate tables of a job, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridepulse.operators.writes import read_table, write_table
from ridepulse.sources.locations import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Later steps then start from the files, so an executor lost meanwhile costs
    neither the result nor a second run of the steps before.
    """
    path = run_folder(df.sparkSession, name)
    write_table(df, path)
    return read_table(df.sparkSession, path, like=df)


def documents_path(base_dir: str) -> str:
    return f"{base_dir}/documents.parquet"
