"""Current versions of the tables in a lasting warehouse folder.

Every run writes its tables to a folder of its own.  A one-row file added to
``<warehouse>/current/<table>`` then makes a table current: it appears whole or not
at all, so a reader sees the old version or the new one.  Runs of one warehouse
must not overlap.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.schema import TableSpec
from nightload.sources.tables import read_or_empty

ENTRY = TableSpec("current", (("version", "bigint"), ("path", "string")), key="version", audit=())


def new_run(warehouse: str, run_time: dt.datetime) -> str:
    """A folder for one run's tables; a repeated run gets another one, as it may read the first."""
    return f"{warehouse}/runs/{run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _latest(spark: SparkSession, warehouse: str, name: str):
    entries = read_or_empty(spark, f"{warehouse}/current/{name}", ENTRY)
    return entries.agg(F.max("version").alias("version"), F.max_by("path", "version").alias("path")).first()


def current_or_none(spark: SparkSession, warehouse: str, spec: TableSpec) -> DataFrame | None:
    """The current version of a table, or None before its first load."""
    path = _latest(spark, warehouse, spec.name).path
    return spec.conform(spark.read.parquet(path)) if path else None


def current(spark: SparkSession, warehouse: str, spec: TableSpec) -> DataFrame:
    """The current version of a table, or an empty table before its first load."""
    table = current_or_none(spark, warehouse, spec)
    return spec.empty(spark) if table is None else table


def make_current(spark: SparkSession, warehouse: str, name: str, path: str) -> None:
    version = (_latest(spark, warehouse, name).version or 0) + 1
    entry = spark.createDataFrame([(version, path)], ENTRY.struct())
    entry.coalesce(1).write.mode("append").parquet(f"{warehouse}/current/{name}")
