"""Type-1 upsert of a batch into a keyed table, with audit times.

A batch key takes every batch value, NULLs included, and its modification
time becomes the run time; its first-load time stays as in the target, or
is the run time for a new key.  Target keys absent from the batch keep all
their values.  The result is a new table: callers write it to a new
location and switch to it only once the write succeeded, so a failed or
repeated run never damages the current table (Parquet has no MERGE, and
overwriting a path the plan reads would destroy it).

Plan: untouched rows come from an anti join of the target against the
batch's keys, and the first-load times of updated keys from a semi join.
Where Spark measures the keys to be small it broadcasts them, and the target
is not shuffled.  A batch that was shuffled by key before can bring the first-load
times along.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightload.schema import TableSpec


class DuplicateKeyError(ValueError):
    """A batch holds a key more than once."""


def latest_per_key(batch: DataFrame, key: str, order: str) -> DataFrame:
    """The last row of each key in ``order`` (a batch applied row by row keeps the last).

    Planned as a partial ``WindowGroupLimit``, so a repeated key is reduced
    before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return batch.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def run_timestamp(run_time: dt.datetime | str):
    """A wall-clock timestamp literal, independent of the session and Python time zones."""
    text = run_time if isinstance(run_time, str) else run_time.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def require_unique_keys(batch: DataFrame, key: str) -> None:
    dup = batch.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
    if dup:
        raise DuplicateKeyError(f"batch keys repeated: {[r[key] for r in dup]}")


def upsert(
    target: DataFrame,
    batch: DataFrame,
    spec: TableSpec,
    run_time: dt.datetime | None,
    looked_up: bool = False,
) -> DataFrame:
    """The new table: ``target`` with ``batch`` applied on ``spec.key`` at ``run_time``.

    Without a run time, each batch row brings its own modification time.  A
    ``looked_up`` batch has the first-load times of the target's keys already, so
    its rows stay where they are.
    """
    key = spec.key
    first_load, modified = spec.audit
    if run_time is not None:
        batch = batch.withColumn(modified, run_timestamp(run_time))
    business = spec.business_columns
    rows = spec.conform(batch)
    keys = rows.select(key)
    current = spec.conform(target)
    untouched = current.join(keys, key, "left_anti")
    if not looked_up:
        loaded = current.select(key, first_load).join(keys, key, "left_semi")
        rows = rows.drop(first_load).join(loaded, key, "left")
    applied = rows.select(
        *business,
        F.coalesce(first_load, modified).alias(first_load),
        modified,
    )
    return spec.conform(untouched.unionByName(applied))


def matched_target(
    target: DataFrame, rows: DataFrame, spec: TableSpec, columns: list[str]
) -> DataFrame:
    """Target rows whose key is in the batch, columns renamed ``_t_<name>``.

    Spark broadcasts the batch's keys where their measured size allows it, and
    the target is then not shuffled.
    """
    key = spec.key
    keys = rows.select(key)
    current = spec.conform(target).select(key, *[F.col(c).alias(f"_t_{c}") for c in columns])
    return current.join(keys, key, "left_semi")


def upsert_summary(
    target: DataFrame, batch: DataFrame, spec: TableSpec
) -> DataFrame:
    """Rows submitted; keys inserted, updated, actually changed; target rows untouched.

    Keys are unique on both sides, so the untouched target rows are the
    target's rows minus the updated keys.  Pass a materialized batch (the
    size check counts it).
    """
    key = spec.key
    business = [c for c in spec.business_columns if c != key]
    rows = spec.conform(batch).select(key, *business)
    current = matched_target(target, rows, spec, business).withColumn(
        "_in_target", F.lit(True)
    )
    joined = rows.join(current, key, "left")
    differs = F.lit(False)
    for c in business:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_t_{c}"))
    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    batch_rows = joined.select(
        one.alias("submitted"),
        F.when(~in_target, one).otherwise(zero).alias("inserted"),
        F.when(in_target, one).otherwise(zero).alias("updated"),
        F.when(in_target & differs, one).otherwise(zero).alias("changed"),
        F.when(in_target, -one).otherwise(zero).alias("untouched"),
    )
    target_rows = target.select(
        zero.alias("submitted"), zero.alias("inserted"), zero.alias("updated"),
        zero.alias("changed"), one.alias("untouched"),
    )
    cols = ["submitted", "inserted", "updated", "changed", "untouched"]
    return batch_rows.unionByName(target_rows).agg(
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in cols]
    )


def changed_columns(
    target: DataFrame,
    batch: DataFrame,
    spec: TableSpec,
    columns: list[str],
) -> DataFrame:
    """Per key in both, the columns the overwrite changes and how many it erases."""
    key = spec.key
    rows = spec.conform(batch).select(key, *columns)
    current = matched_target(target, rows, spec, columns)
    joined = rows.join(current, key, "inner")
    names = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_t_{c}")), F.lit(c)) for c in columns])
    )
    erased = sum(
        (F.when(~F.col(c).eqNullSafe(F.col(f"_t_{c}")) & F.col(c).isNull(), 1).otherwise(0) for c in columns),
        F.lit(0),
    )
    return (
        joined.select(key, names.alias("changed_columns"), erased.cast("int").alias("erased"))
        .where(F.size("changed_columns") > 0)
    )
