import datetime as dt
import os
from dataclasses import replace

import pytest

from nightload.operators import constraints, upsert
from nightload.operators import sales_cleaning as sc
from nightload.plans import loads
from nightload.schema import DIM_CLIENTS, FACT_VENTES
from nightload.sources import api_pages as api
from nightload.sources import versions
from nightload.sources.tables import read_or_empty
from tests.conftest import assert_same_rows

T1 = dt.datetime(2026, 1, 1, 2, 0)
T2 = dt.datetime(2026, 1, 2, 2, 0)

NAMES = [
    "sales_load", "customers_load", "products_load", "sales_initial_load",
    "sales_reload_same_batch", "nightly_refresh", "constraint_violations",
    "fact_upsert_summary", "dim_clients_changes", "dim_produits_changes",
    "revenue_restatements", "nightly_load_log",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    if which == "odd_dir" and name in ("customers_load", "nightly_refresh", "nightly_load_log"):
        # the odd log holds a successful response without a body: the read is unusable
        with pytest.raises(api.IncompleteReadError):
            getattr(loads, name)(spark, base)
        return
    df = getattr(loads, name)(spark, base)
    assert_same_rows(df, getattr(loads, name.upper() + "_SQL"), base)


def _clients(spark, rows, audit=None):
    # made-up customer rows for the test
    cols = DIM_CLIENTS.business_columns
    data = []
    for r in rows:
        base = dict.fromkeys(cols)
        base.update(r)
        data.append(tuple(base[c] for c in cols) + ((audit, audit) if audit else ()))
    schema = ", ".join(f"{c} {DIM_CLIENTS.type_of(c)}" for c in cols)
    if audit:
        schema += ", date_chargement timestamp_ntz, date_modification timestamp_ntz"
    return spark.createDataFrame(data, schema)


def test_two_batches_insert_update_untouched(spark):
    t0 = dt.datetime(2025, 6, 1)
    target = _clients(spark, [{"client_id": k, "nom": f"n{k}", "email": f"e{k}"} for k in (1, 2, 3)], t0)
    batch = _clients(spark, [{"client_id": 2, "nom": "new", "email": None}, {"client_id": 4, "nom": "n4"}])
    out = {r["client_id"]: r for r in upsert.upsert(target, batch, DIM_CLIENTS, T1).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1]["date_modification"] == t0 and out[1]["email"] == "e1"
    assert out[2]["email"] is None and out[2]["nom"] == "new"
    assert out[2]["date_chargement"] == t0 and out[2]["date_modification"] == T1
    assert out[4]["date_chargement"] == T1 == out[4]["date_modification"]
    again = {r["client_id"]: r for r in upsert.upsert(
        spark.createDataFrame(list(out.values()), out[1].__fields__ and
                              upsert.upsert(target, batch, DIM_CLIENTS, T1).schema),
        batch, DIM_CLIENTS, T2).collect()}
    for k in out:
        changed = {c for c in out[k].asDict() if out[k][c] != again[k][c]}
        assert changed == ({"date_modification"} if k in (2, 4) else set())


def test_upsert_does_not_depend_on_broadcast(spark):
    target = _clients(spark, [{"client_id": k, "nom": f"n{k}"} for k in range(50)], dt.datetime(2025, 1, 1))
    batch = _clients(spark, [{"client_id": k, "nom": f"m{k}"} for k in range(25, 75)])
    a = sorted(upsert.upsert(target, batch, DIM_CLIENTS, T1).collect())
    b = sorted(upsert.upsert(target, batch, DIM_CLIENTS, T1).collect())
    assert a == b and len(a) == 75


def test_constraint_violation_fails_and_writes_nothing(spark, scratch_dir):
    target = _clients(spark, [{"client_id": 1, "nom": "a"}], dt.datetime(2025, 1, 1))
    # made-up phone number of 21 characters, over the declared 20
    batch = _clients(spark, [{"client_id": 1, "nom": "b", "telephone": "0" * 21},
                             {"client_id": 2, "nom": None}, {"client_id": 2 ** 40, "nom": "c"}])
    with pytest.raises(constraints.ConstraintViolationError) as err:
        loads.load_table(spark, target, batch, DIM_CLIENTS, T1, scratch_dir)
    assert len(err.value.failures) == 3
    assert not os.path.exists(f"{scratch_dir}/dim_clients")


def test_duplicate_batch_keys_rejected(spark):
    batch = _clients(spark, [{"client_id": 1, "nom": "a"}, {"client_id": 1, "nom": "b"}])
    with pytest.raises(upsert.DuplicateKeyError):
        upsert.require_unique_keys(batch, "client_id")


def test_initial_load_creates_declared_schema_even_when_empty(spark, scratch_dir):
    target = read_or_empty(spark, f"{scratch_dir}/absent", FACT_VENTES)
    lines = spark.createDataFrame([], "file_name string, line_no bigint, vente_id string")
    r = loads.run_sales_load(spark, lines, target, T1, scratch_dir)
    table = spark.read.parquet(r.table)
    assert r.submitted == 0 and table.count() == 0
    assert [(f.name, f.dataType.simpleString()) for f in table.schema] == [
        (c, t.replace("timestamp_ntz", "timestamp_ntz")) for c, t in FACT_VENTES.columns]


def test_sales_load_twice_is_restart_safe(spark, small_dir, scratch_dir):
    lines = spark.read.parquet(f"{small_dir}/ventes_csv.parquet")
    target = spark.read.parquet(f"{small_dir}/fact_ventes.parquet")
    first = loads.run_sales_load(spark, lines, target, T1, f"{scratch_dir}/a")
    again = loads.run_sales_load(spark, lines, target, T1, f"{scratch_dir}/a")
    assert first.submitted == again.submitted
    assert sorted(spark.read.parquet(first.table).collect()) == sorted(
        loads.upsert.upsert(target, sc.clean_sales(sc.sales_extract(lines)), FACT_VENTES, T1).collect())
    rejects = spark.read.parquet(first.rejects)
    assert rejects.count() + first.submitted == lines.count()


def test_sales_load_from_csv_files(spark, scratch_dir, small_dir):
    import csv

    table = spark.read.parquet(f"{small_dir}/ventes_csv.parquet")
    src = os.path.join(scratch_dir, "drop")
    os.makedirs(src)
    by_file = {}
    for r in table.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r["file_name"], []).append(["" if r[c] is None else r[c] for c in sc.CELL_COLUMNS])
    for name, rows in by_file.items():
        with open(f"{src}/{name}", "w", newline="", encoding="utf-8") as f:
            w = csv.writer(f)
            w.writerow(sc.CELL_COLUMNS)
            w.writerows(rows)
    target = spark.read.parquet(f"{small_dir}/fact_ventes.parquet")
    from_csv = loads.run_sales_load_from_csv(spark, src, target, T1, f"{scratch_dir}/csv")
    from_table = loads.run_sales_load(spark, table, target, T1, f"{scratch_dir}/table")
    assert from_csv.submitted == from_table.submitted
    assert sorted(spark.read.parquet(from_csv.table).collect()) == sorted(
        spark.read.parquet(from_table.table).collect())


def test_customers_load_from_the_live_api(spark, scratch_dir):
    target = _clients(spark, [{"client_id": 10, "nom": "old"}, {"client_id": 99, "nom": "kept"}],
                      dt.datetime(2025, 1, 1))
    r = loads.run_customers_load_live(
        spark, ["fake://shard-a"], target, T1, scratch_dir,
        transport="tests.fake_api:transport", pauseSeconds=0, defaultRetryAfter=0)
    out = {x["client_id"]: x for x in spark.read.parquet(r.table).collect()}
    assert r.submitted == 4 and sorted(out) == [10, 11, 20, 21, 99]
    assert out[10]["nom"] == "Client 1-0" and out[99]["nom"] == "kept"
    assert spark.read.parquet(f"{scratch_dir}/raw_pages").count() == 4


def test_reapplying_a_batch_at_the_same_time_changes_nothing(spark, small_dir):
    target = spark.read.parquet(f"{small_dir}/fact_ventes.parquet")
    lines = spark.read.parquet(f"{small_dir}/ventes_csv.parquet")
    from nightload.operators import sales_cleaning as sc

    batch = sc.clean_sales_wide(sc.sales_extract(lines)).checkpoint()
    once = upsert.upsert(target, batch, FACT_VENTES, T1).checkpoint()
    twice = upsert.upsert(once, batch, FACT_VENTES, T1)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == target.select("vente_id").union(batch.select("vente_id")).distinct().count()


def test_latest_row_per_key_wins_when_an_order_is_given(spark):
    batch = spark.createDataFrame([(1, "a", 1), (1, "b", 3), (1, "c", 2), (2, "d", 1)],
                                  "client_id bigint, nom string, seq int")
    out = {r["client_id"]: r["nom"] for r in upsert.latest_per_key(batch, "client_id", "seq").collect()}
    assert out == {1: "b", 2: "d"}


def test_strict_sales_load_raises_on_malformed_values(spark, scratch_dir):
    # made-up sales lines: the second has a fractional quantity
    lines = spark.createDataFrame(
        [("ventes_20250101_00.csv", 1, "1", "2025-01-01", "1", "1", "2", "1.00", "store"),
         ("ventes_20250101_00.csv", 2, "2", "2025-01-01", "1", "1", "2.5", "1.00", "store")],
        "file_name string, line_no bigint, vente_id string, date_vente string, produit_id string, "
        "client_id string, quantite string, prix_unitaire string, canal string")
    target = read_or_empty(spark, f"{scratch_dir}/absent", FACT_VENTES)
    with pytest.raises(loads.MalformedInputError, match="line 2: bad_quantity"):
        loads.run_sales_load(spark, lines, target, T1, f"{scratch_dir}/strict", strict=True)
    assert loads.run_sales_load(spark, lines, target, T1, f"{scratch_dir}/lenient").submitted == 1


def test_run_time_is_kept_as_wall_clock_in_any_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = spark.range(1).select(upsert.run_timestamp(T1).alias("t")).first()["t"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == T1


def test_upsert_matches_plain_python_on_random_tables(spark):
    import random

    rnd = random.Random(11)
    t0 = dt.datetime(2025, 3, 1)
    target_rows, batch_rows = {}, {}
    for k in rnd.sample(range(200), 120):
        target_rows[k] = {"client_id": k, "nom": f"t{k}", "email": rnd.choice([None, f"e{k}"]),
                          "date_chargement": t0, "date_modification": t0}
    for k in rnd.sample(range(200), 90):
        batch_rows[k] = {"client_id": k, "nom": rnd.choice(["", f"b{k}"]), "email": rnd.choice([None, "x"])}
    target = _clients(spark, [{c: r[c] for c in ("client_id", "nom", "email")} for r in target_rows.values()], t0)
    batch = _clients(spark, list(batch_rows.values()))
    got = {r["client_id"]: r for r in upsert.upsert(target, batch, DIM_CLIENTS, T1).collect()}
    want = {}
    for k in set(target_rows) | set(batch_rows):
        if k in batch_rows:
            first = target_rows[k]["date_chargement"] if k in target_rows else T1
            want[k] = (batch_rows[k]["nom"], batch_rows[k]["email"], first, T1)
        else:
            r = target_rows[k]
            want[k] = (r["nom"], r["email"], r["date_chargement"], r["date_modification"])
    assert {k: (r["nom"], r["email"], r["date_chargement"], r["date_modification"]) for k, r in got.items()} == want


def test_numbers_too_large_stop_the_load(spark, scratch_dir):
    # made-up lines: a 20-digit sale id, a 20-digit product id, and a 14-digit price
    columns = "file_name string, line_no bigint, vente_id string, date_vente string, produit_id string, quantite string, prix_unitaire string, canal string"
    long = "12345678901234567890"
    for sale, produit, price, column in ((long, "7", "1.5", "vente_id"), ("1", long, "1.5", "produit_id"), ("1", "7", "12345678901234", "prix_unitaire")):
        lines = spark.createDataFrame([("f", 1, sale, "2024-03-05", produit, "1", price, "kiosk")], columns)
        with pytest.raises(constraints.ConstraintViolationError, match=f"{column} range"):
            loads.run_sales_load(spark, lines, FACT_VENTES.empty(spark), T1, scratch_dir)
        assert not os.path.exists(f"{scratch_dir}/rejects")


def test_second_night_starts_from_the_first_and_a_failed_load_changes_nothing(spark, small_dir, scratch_dir):
    rows = {(r.night, r.table_name): r for r in loads.warehouse_two_nights(spark, small_dir).collect()}
    assert len(rows) == 6
    for name in ("fact_ventes", "dim_clients", "dim_produits"):
        first, second = rows[1, name], rows[2, name]
        assert first.updated == 0 and first.total_rows == first.inserted == first.submitted
        assert second.total_rows == first.total_rows + second.inserted
    assert rows[2, "dim_clients"].inserted == 0 and rows[1, "fact_ventes"].inserted > 0

    warehouse = f"{scratch_dir}/warehouse"
    sources = loads.recorded_sources(spark, small_dir)
    loads.run_warehouse_night(spark, warehouse, sources, T1)
    before = versions.current(spark, warehouse, FACT_VENTES).count()
    # a made-up line whose price is out of range
    bad = sources.sales_lines.limit(1).selectExpr("* except (vente_id, date_vente, quantite, prix_unitaire, canal)", "'1' as vente_id", "'2024-03-05' as date_vente", "'1' as quantite", "'12345678901234' as prix_unitaire", "'kiosk' as canal")
    with pytest.raises(constraints.ConstraintViolationError):
        loads.run_warehouse_night(spark, warehouse, replace(sources, sales_lines=bad), T2)
    assert versions.current(spark, warehouse, FACT_VENTES).count() == before > 0
