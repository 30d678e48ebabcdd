"""Warehouse quality checks: non-empty tables, required columns without NULLs,
sound audit times.

Every check of a table is one aggregate over one scan, then the results
are unpivoted into report rows.  The gate collects only the (few) report
rows and raises one error naming every failed check, after all checks
have been computed; it never undoes loaded data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightload.operators.upsert import run_timestamp

# Required columns checked for NULLs after every load, per table.
NO_NULL_COLUMNS = {
    "fact_ventes": ["date_vente", "quantite", "prix_unitaire", "canal"],
    "dim_clients": ["nom"],
    "dim_produits": ["nom"],
}
AUDIT_CHECKS = ["no_first_load", "no_modification", "modified_before_load", "in_future"]


class QualityCheckError(ValueError):
    """One or more quality checks failed; ``report`` holds every check row."""

    def __init__(self, failures: list[str], report: list):
        super().__init__("quality checks failed: " + "; ".join(failures))
        self.failures = failures
        self.report = report


def _table_report(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in columns]

    def check(column: str | None, kind: str, observed: str, passed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).cast("string").alias("column_name"),
            F.lit(kind).alias("check_name"),
            F.col(observed).alias("observed"),
            passed.alias("passed"),
        )

    checks = [check(None, "non_empty", "_rows", F.col("_rows") > 0)]
    checks += [check(c, "no_nulls", f"_null_{c}", F.col(f"_null_{c}") == 0) for c in columns]
    return df.agg(*aggs).select(F.inline(F.array(*checks)))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-empty and no-NULL checks of the warehouse tables, one row per check."""
    out = None
    for name, columns in NO_NULL_COLUMNS.items():
        part = _table_report(name, tables[name], columns)
        out = part if out is None else out.unionByName(part)
    return out


def enforce(report: DataFrame) -> list:
    """Collect the report and raise one :class:`QualityCheckError` if any check failed."""
    rows = report.collect()
    failed = [
        f"{r['table_name']}{'.' + r['column_name'] if r['column_name'] else ''} "
        f"{r['check_name']} (observed {r['observed']})"
        for r in rows
        if not r["passed"]
    ]
    if failed:
        raise QualityCheckError(failed, rows)
    return rows


def audit_time_report(tables: dict[str, DataFrame], run_time: dt.datetime) -> DataFrame:
    """Four audit-time checks per table: both times present, ordered, not in the future."""
    t = run_timestamp(run_time)
    out = None
    for name, df in tables.items():
        first, last = F.col("date_chargement"), F.col("date_modification")
        wide = df.agg(
            F.count_if(first.isNull()).alias("no_first_load"),
            F.count_if(last.isNull()).alias("no_modification"),
            F.count_if(last < first).alias("modified_before_load"),
            F.count_if(F.coalesce(first > t, F.lit(False)) | F.coalesce(last > t, F.lit(False))).alias(
                "in_future"
            ),
        )
        stacked = wide.select(
            F.lit(name).alias("table_name"),
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violations"))
                        for c in AUDIT_CHECKS
                    ]
                )
            ).alias("c"),
        ).select(
            "table_name",
            "c.check_name",
            F.col("c.violations").cast("bigint").alias("violations"),
            (F.col("c.violations") == 0).alias("passed"),
        )
        out = stacked if out is None else out.unionByName(stacked)
    return out
