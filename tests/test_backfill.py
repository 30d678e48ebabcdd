"""The rebuilt fact table against SQL, and against the files loaded one after another."""

import datetime as dt

import pytest

from nightload.operators.constraints import ConstraintViolationError
from nightload.plans import backfill, loads
from nightload.schema import FACT_VENTES
from tests.conftest import assert_same_rows

FIRST = dt.datetime(2026, 1, 1, 2)
LINES = "file_name string, line_no long, vente_id string, date_vente string, produit_id string, client_id string, quantite string, prix_unitaire string, canal string"


@pytest.mark.parametrize("name", ["sales_backfill", "sales_file_recall"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    assert assert_same_rows(getattr(backfill, name)(spark, base), getattr(backfill, f"{name.upper()}_SQL"), base)


def line(file, n, sale, quantity="1", price="2.50", date="2025-11-14"):
    # a made-up sale
    return (file, n, sale, date, "5", None, quantity, price, "store")


NIGHTS = [
    line("a", 1, "1"), line("a", 2, "2"), line("a", 3, "2", "9"), line("a", 4, "3"),
    line("b", 1, "1", "4"), line("b", 2, "2", "-1"), line("b", 3, "2", "7"), line("b", 4, "x"),
    line("c", 1, "4", date="never"),
    line("d", 1, "1", "4"), line("d", 2, "5"),
]


def test_equals_the_files_loaded_one_after_another(spark, scratch_dir):
    lines = spark.createDataFrame(NIGHTS, LINES)
    result = backfill.run_sales_backfill(spark, lines, FIRST, f"{scratch_dir}/all")
    table = FACT_VENTES.empty(spark)
    for night, file in enumerate("abcd"):
        one = loads.run_sales_load(spark, lines.where(f"file_name = '{file}'"), table, FIRST + dt.timedelta(night), f"{scratch_dir}/{file}")
        table = spark.read.parquet(one.table)
    found = {tuple(r) for r in spark.read.parquet(result.table).collect()}
    assert found == {tuple(r) for r in table.collect()} and result.submitted == 6
    by_id = {r[0]: (r[4], r[8].day, r[9].day) for r in found}
    assert by_id == {1: (4, 1, 4), 2: (1, 1, 1), 3: (1, 1, 1), 5: (1, 4, 4)}
    rejects = {(r.file_name, r.line_no, r.reason) for r in spark.read.parquet(result.rejects).collect()}
    assert rejects == {("a", 3, "duplicate"), ("b", 2, "bad_quantity"), ("b", 3, "duplicate"), ("b", 4, "bad_key"), ("c", 1, "bad_date")}


def test_recall_removes_restores_and_keeps(spark, scratch_dir):
    versions = backfill.stored_versions(spark, spark.createDataFrame(NIGHTS, LINES), FIRST, scratch_dir)
    _, rows = backfill.run_file_recall(spark, versions, "a", f"{scratch_dir}/a")
    assert {(r.vente_id, r.outcome, r.quantite) for r in rows.collect()} == {(1, "kept", 4), (2, "removed", None), (3, "removed", None)}
    _, rows = backfill.run_file_recall(spark, versions, "d", f"{scratch_dir}/d")
    assert {(r.vente_id, r.outcome, r.date_modification and r.date_modification.day) for r in rows.collect()} == {(1, "restored", 2), (5, "removed", None)}


def test_a_broken_constraint_in_any_file_fails_the_job(spark, scratch_dir):
    lines = spark.createDataFrame([*NIGHTS, line("b", 9, "6", "1", "99999999999")], LINES)
    with pytest.raises(ConstraintViolationError, match="prix_unitaire range"):
        backfill.run_sales_backfill(spark, lines, FIRST, scratch_dir)


def test_rejected_lines_never_stop_a_load(spark, scratch_dir):
    huge = "9" * 20
    lines = spark.createDataFrame([line("a", 1, huge, date="never"), line("a", 2, "7", f"-{huge}"), line("a", 3, "8")], LINES)
    result = loads.run_sales_load(spark, lines, FACT_VENTES.empty(spark), FIRST, scratch_dir)
    assert [r.vente_id for r in spark.read.parquet(result.table).collect()] == [8]
    assert {r.reason for r in spark.read.parquet(result.rejects).collect()} == {"bad_date", "bad_quantity"}
