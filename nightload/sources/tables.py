"""Tables stored as Parquet folders under one base directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from nightload.schema import TableSpec


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_or_empty(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The table at ``path``, or an empty table of the declared schema if absent."""
    try:
        return spec.conform(spark.read.parquet(path))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spec.empty(spark)
        raise
