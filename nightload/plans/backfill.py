"""The sales fact table rebuilt from the archive of daily files, and files withdrawn from it.

Each file counts as loaded on a night of its own, in the order of the file
names: its lines are cleaned without those of other files, and what survives
replaces earlier values of the same sales.  Nothing runs once per file.  The
first lines of all files are judged together, which gives the *stored versions*
(sale, run time, values); the table is then the last version of each sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.operators import constraints
from nightload.operators import sales_cleaning as sc
from nightload.operators.running import ranged, with_running
from nightload.operators.upsert import run_timestamp
from nightload.plans import sql_rules as q
from nightload.plans.loads import SALES_RUN_TIME, LoadResult
from nightload.schema import FACT_VENTES
from nightload.session import work_dir
from nightload.sources.tables import read_table

RECALLED_FILES = "ventes_20251115"
VALUES = [c for c in FACT_VENTES.business_columns if c != FACT_VENTES.key]
FIRST_LOAD, LAST_LOAD = FACT_VENTES.audit


def file_run_times(lines: DataFrame, first_run: dt.datetime) -> DataFrame:
    """``file_name, run_time``: the first file's run is ``first_run``, each later one a day after the one before."""
    names = ranged(lines.select("file_name").distinct(), ["file_name"], "file-names")
    night = with_running(names, [], ["file_name"], "night", F.lit(1))
    time = run_timestamp(first_run) + F.make_dt_interval(F.col("night") - 1)
    return night.select("file_name", time.alias("run_time"))


def stored_versions(spark: SparkSession, raw_lines: DataFrame, first_run: dt.datetime, out_dir: str) -> DataFrame:
    """What each file stores: one row per file and surviving sale, written under ``out_dir``.

    Rejected lines go to a quarantine table first; a broken constraint in any file fails the job.
    """
    lines = sc.sales_extract(raw_lines)
    judged_path, versions_path = f"{out_dir}/_staging/judged_sales", f"{out_dir}/_staging/versions"
    sc.judged_lines(lines, per_file=True).write.mode("overwrite").parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    sc.sales_rejects(lines, judged).write.mode("overwrite").parquet(f"{out_dir}/rejects/{FACT_VENTES.name}")
    wide = sc.kept_wide(judged)
    constraints.require_no_violations(constraints.violations(FACT_VENTES, wide))
    kept = wide.select("file_name", *[F.col(c).try_cast(FACT_VENTES.type_of(c)).alias(c) for c in FACT_VENTES.business_columns])
    kept.join(file_run_times(lines, first_run), "file_name").write.mode("overwrite").parquet(versions_path)
    return spark.read.parquet(versions_path)


def last_versions(versions: DataFrame) -> DataFrame:
    """The fact table that the versions leave: each sale's last values, with its first and last run time."""
    return (
        versions.groupBy(FACT_VENTES.key)
        .agg(F.min("run_time").alias(FIRST_LOAD), F.max(F.struct("run_time", *VALUES)).alias("last"))
        .select(FACT_VENTES.key, *[f"last.{c}" for c in VALUES], FIRST_LOAD, F.col("last.run_time").alias(LAST_LOAD))
    )


def run_sales_backfill(spark: SparkSession, raw_lines: DataFrame, first_run: dt.datetime, out_dir: str) -> LoadResult:
    """The fact table of all files at ``out_dir``; ``submitted`` counts the versions of all nights."""
    versions = stored_versions(spark, raw_lines, first_run, out_dir)
    table = f"{out_dir}/{FACT_VENTES.name}"
    last_versions(versions).write.mode("overwrite").parquet(table)
    return LoadResult(table=table, submitted=versions.count(), rejects=f"{out_dir}/rejects/{FACT_VENTES.name}")


def run_file_recall(spark: SparkSession, versions: DataFrame, recalled: str, out_dir: str) -> tuple[str, DataFrame]:
    """Withdraw the files whose names begin with ``recalled``.

    Writes the fact table that the other files give, at their own run times,
    and returns its path and what became of each sale that a recalled file stored:
    ``removed``, ``restored`` to the last other file's values, or ``kept``.
    """
    gone = F.col("file_name").startswith(recalled)
    table = f"{out_dir}/{FACT_VENTES.name}"
    last_versions(versions.where(~gone)).write.mode("overwrite").parquet(table)
    touched = (
        versions.groupBy(FACT_VENTES.key)
        .agg(F.max(F.when(gone, F.col("run_time"))).alias("gone"), F.max(F.when(~gone, F.col("run_time"))).alias("left"))
        .where(F.col("gone").isNotNull())
    )
    outcome = F.when(F.col("left").isNull(), "removed").when(F.col("left") < F.col("gone"), "restored").otherwise("kept")
    rows = touched.select(FACT_VENTES.key, outcome.alias("outcome"))
    return table, rows.join(spark.read.parquet(table), FACT_VENTES.key, "left")


def sales_backfill(spark: SparkSession, base_dir: str, first_run: dt.datetime = SALES_RUN_TIME) -> DataFrame:
    """The fact table as if each daily file had been loaded on its own night."""
    lines = read_table(spark, base_dir, "ventes_csv")
    return spark.read.parquet(run_sales_backfill(spark, lines, first_run, work_dir(spark, "sales-backfill")).table)


def sales_file_recall(
    spark: SparkSession, base_dir: str, recalled: str = RECALLED_FILES, first_run: dt.datetime = SALES_RUN_TIME
) -> DataFrame:
    """What becomes of each sale of a withdrawn day's files."""
    out = work_dir(spark, "sales-recall")
    versions = stored_versions(spark, read_table(spark, base_dir, "ventes_csv"), first_run, out)
    return run_file_recall(spark, versions, recalled, out)[1]


VERSIONS_SQL = f"""
SELECT w.*, n.run_time
FROM ({q.CLEAN_SALES.replace('FROM (', ', file_name FROM (', 1).replace('PARTITION BY vente_key', 'PARTITION BY file_name, vente_key')}) w
JOIN (SELECT file_name, TIMESTAMP '{SALES_RUN_TIME}' + to_days(CAST(row_number() OVER (ORDER BY file_name) - 1 AS INTEGER)) AS run_time
      FROM (SELECT DISTINCT file_name FROM ventes_csv)) n USING (file_name)
"""


def _last_sql(where: str = "true") -> str:
    last = ", ".join(f"arg_max(struct_pack(x := {c}), run_time).x AS {c}" for c in VALUES)
    return f"SELECT vente_id, {last}, min(run_time) AS {FIRST_LOAD}, max(run_time) AS {LAST_LOAD} FROM v WHERE {where} GROUP BY vente_id"


SALES_BACKFILL_SQL = f"WITH v AS ({VERSIONS_SQL}) {_last_sql()}"

SALES_FILE_RECALL_SQL = f"""
WITH v AS ({VERSIONS_SQL}), t AS ({_last_sql(f"NOT starts_with(file_name, '{RECALLED_FILES}')")}),
g AS (SELECT vente_id, max(run_time) AS gone FROM v WHERE starts_with(file_name, '{RECALLED_FILES}') GROUP BY vente_id)
SELECT g.vente_id, CASE WHEN {LAST_LOAD} IS NULL THEN 'removed' WHEN {LAST_LOAD} < gone THEN 'restored' ELSE 'kept' END AS outcome,
       t.* EXCLUDE (vente_id)
FROM g LEFT JOIN t ON t.vente_id = g.vente_id
"""
