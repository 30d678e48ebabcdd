"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightload.session import work_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result once and read it back: later steps don't compute it again,
    and the loss of an executor costs nothing that was written."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
