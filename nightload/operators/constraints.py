"""Declared constraints of a table, checked on a batch before it is loaded.

Three kinds of rule come from a :class:`~nightload.schema.TableSpec`:
``not_null`` (a NULL in a required column), ``max_length`` (text longer
than its declared length, in characters) and ``range`` (a number that does
not fit the narrower declared type).  All rules of a table are counted in
one aggregate over the batch, and every rule gets a row, zeros included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightload.schema import TableSpec


class ConstraintViolationError(ValueError):
    """A batch breaks declared constraints; nothing was written to the target."""

    def __init__(self, failures: list[str]):
        super().__init__("constraint violations: " + "; ".join(failures))
        self.failures = failures


def rules(spec: TableSpec) -> list[tuple[str, str, object]]:
    """(column, rule, violation condition) for every declared rule of ``spec``."""
    out = []
    for c in spec.not_null:
        out.append((c, "not_null", F.col(c).isNull()))
    for c, n in spec.max_length:
        out.append((c, "max_length", F.char_length(F.col(c)) > n))
    for c, t in spec.ranges:
        out.append((c, "range", F.col(c).isNotNull() & F.col(c).try_cast(t).isNull()))
    return out


def violations(spec: TableSpec, batch: DataFrame) -> DataFrame:
    """One row per rule of ``spec``: (table_name, column_name, rule, violations, passed)."""
    checks = rules(spec)
    present = set(batch.columns)
    aggs = []
    for i, (c, _, cond) in enumerate(checks):
        counted = F.count_if(F.coalesce(cond, F.lit(False))) if c in present else F.lit(0)
        aggs.append(counted.cast("bigint").alias(f"_v{i}"))
    wide = batch.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(rule).alias("rule"),
                        F.col(f"_v{i}").alias("violations"),
                    )
                    for i, (c, rule, _) in enumerate(checks)
                ]
            )
        ).alias("r")
    )
    return stacked.select(
        F.lit(spec.name).alias("table_name"),
        "r.column_name",
        "r.rule",
        "r.violations",
        (F.col("r.violations") == 0).alias("passed"),
    )


def require_no_violations(report: DataFrame) -> None:
    """Raise :class:`ConstraintViolationError` naming every broken rule."""
    bad = report.where(~F.col("passed")).collect()
    if bad:
        raise ConstraintViolationError(
            [f"{r['table_name']}.{r['column_name']} {r['rule']}: {r['violations']} rows" for r in bad]
        )
