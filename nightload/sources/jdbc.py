"""Relational sources and sinks over JDBC.

Reads are split into parallel ranges of a numeric or time column, with
the bounds asked from the database itself (a pushed-down MIN/MAX query), so
every executor reads one slice.  Choose a column whose values spread the
rows evenly: ranges of a skewed key put the hot key's rows in one task.

Writes are all-or-nothing upserts: executors write the batch in parallel
into a staging table, then the database applies one set-based ``MERGE`` of
the staging table into the target, a single statement that commits or
fails as a whole.  The statement is run by the database on a JDBC session
that Spark opens for a one-row read (``sessionInitStatement``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Set when a row is inserted, and kept by updates.
FIRST_LOAD = "date_chargement"


def column_bounds(
    spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None
) -> tuple:
    """(min, max) of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).first()
    return row[0], row[1]


def read_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    num_partitions: int,
    properties: dict | None = None,
    bounds: tuple | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` (a name or a parenthesised subquery) in ``num_partitions`` ranges."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    lo, hi = bounds or column_bounds(spark, url, table, column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.format("jdbc").options(**props, **range_options(url, table, column, lo, hi, num_partitions)).load()


def range_options(url: str, table: str, column: str, lo, hi, num_partitions: int) -> dict[str, str]:
    """Reader options that split a read; bounds are text, so dates and timestamps work too."""
    return {
        "url": url,
        "dbtable": table,
        "partitionColumn": column,
        "lowerBound": str(lo),
        "upperBound": str(hi),
        "numPartitions": str(num_partitions),
    }


def merge_statement(target: str, staging: str, key: str, columns: list[str]) -> str:
    """Standard SQL MERGE of ``staging`` into ``target`` on ``key``; the first load's time stays."""
    others = [c for c in columns if c not in (key, FIRST_LOAD)]
    sets = ", ".join(f"{c} = s.{c}" for c in others)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def insert_on_conflict_statement(target: str, staging: str, key: str, columns: list[str]) -> str:
    """PostgreSQL form of the same upsert: INSERT ... ON CONFLICT DO UPDATE."""
    others = [c for c in columns if c not in (key, FIRST_LOAD)]
    cols = ", ".join(columns)
    sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in others)
    return (
        f"INSERT INTO {target} ({cols}) SELECT {cols} FROM {staging} "
        f"ON CONFLICT ({key}) DO UPDATE SET {sets}"
    )


def jdbc_upsert(
    batch: DataFrame,
    url: str,
    target: str,
    key: str,
    properties: dict | None = None,
    staging: str | None = None,
    statement: str = "merge",
) -> int:
    """Upsert ``batch`` into ``target`` all or nothing; returns the rows submitted.

    The staging table is replaced by the batch (parallel partition writes),
    then one statement applies it to the target.
    """
    props = properties or {}
    staging = staging or f"{target}_staging"
    batch.write.jdbc(url, staging, mode="overwrite", properties=props)
    build = merge_statement if statement == "merge" else insert_on_conflict_statement
    sql = build(target, staging, key, batch.columns)
    spark = batch.sparkSession
    submitted = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT COUNT(*) AS n FROM {staging}")
        .option("sessionInitStatement", sql)
        .options(**props)
        .load()
        .first()[0]
    )
    return int(submitted)
