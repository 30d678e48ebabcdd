"""Every report on one small set of tables, against results worked out by hand.

All rows are made up for the test.
"""

import datetime as dt
import json
from collections import Counter
from decimal import Decimal as D

import pytest

from nightload.plans import loads, products, sales
from nightload.schema import SPECS

A, B = "ventes_20250110_00.csv", "ventes_20250111_00.csv"
BIG_ID = "99999999999999999999"
LOADED = dt.datetime(2025, 1, 1)
LINES = [
    (A, 1, "1", "2025-01-10", "1", "7", "2", "10.00", "web", "nan"),
    (A, 2, "2", "2025-01-01", "1", None, "1", "13.00", "web", None),
    (A, 3, "3", "someday", "2", "7", "1", "20.00", "web", None),
    (A, 4, None, "2025-01-10", "1", "7", None, "1.00", None, None),
    (B, 1, "1", "2025-01-11", "1", "7", "3", "10.00", "web", None),
    (B, 2, "4", "2025-01-12", "2", "7", "-1", "20.00", "web", None),
    (B, 3, "5", "2025-01-11", "2", "8", "2.5", "20.00", "web", None),
    (B, 4, "6", "2025-01-12", "2", "8", "1", "20.00", "Boutique", None),
]
LINE_SCHEMA = ("file_name string, line_no bigint, vente_id string, date_vente string, produit_id string, client_id string, "
               "quantite string, prix_unitaire string, canal string, commentaire string")
BODY = {"page": 1, "total_pages": 1, "items": [
    {"id": 7, "nom": "Ana", "email": None, "vip": True}, {"id": None, "nom": "X"}, {"id": "7.0", "nom": "Ana bis"}]}


def jan(day):
    return dt.date(2025, 1, day)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    t0 = dt.datetime(2025, 1, 11, 2)

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")

    write("ventes_csv", LINES, LINE_SCHEMA)
    write("produits", [(1, "Lampe", "salon", D("10.00"), "Ohm", True), (2, "Chaise", "salon", D("20.00"), None, True),
                       (3, "Seau", None, None, "Ohm", False)],
          "produit_id bigint, nom string, categorie string, prix_catalogue decimal(10,2), fournisseur string, actif boolean")
    write("stocks", [(1, "Nord", 5, t0), (1, "Nord", 5, t0), (1, "Sud", -12, t0), (2, "Nord", None, t0), (9, "Sud", 4, t0),
                     (None, None, 3, t0)],
          "produit_id bigint, entrepot string, quantite_dispo int, maj_le timestamp_ntz")
    write("clients_api_log", [("/a", 1, 1, t0, 429, "3", None),
                              ("/a", 1, 2, t0 + dt.timedelta(seconds=5), 200, None, json.dumps(BODY))],
          "endpoint string, page int, attempt int, received_at timestamp_ntz, status int, retry_after string, body string")
    stored = {
        "fact_ventes": [(1, jan(10), 1, 7, 2, D("10.00"), "web", D("20.00")), (2, jan(2), 1, -1, 1, D("13.00"), "web", D("13.00")),
                        (50, jan(5), 3, 9, 4, D("5.00"), "Web", None),
                        (51, dt.date(2025, 2, 5), None, None, 1, D("5.00"), "web", D("5.00"))],
        "dim_clients": [(7, "Ana", "ana@x.example", "+33 1", None, None, None, "France", jan(5), "actif"),
                        (8, "Bo", " ANA@X.example ", "  ", None, None, None, None, None, None)],
        "dim_produits": [(1, "Lampe", "salon", D("9.00"), "Ohm", True, -2, D("-20.00"), "Nord"),
                         (3, "Seau", None, None, "Ohm", False, 0, D("0.00"), "")],
    }
    for name, rows in stored.items():
        write(name, [(*r, LOADED, LOADED) for r in rows], SPECS[name].struct())
    return base


def money(*texts):
    return tuple(D(t) for t in texts)


def rows_of(df):
    def plain(v):
        return tuple(v) if isinstance(v, list) else round(v, 9) if isinstance(v, float) else v

    return Counter(tuple(plain(v) for v in row) for row in df.collect())


def test_column_profile(spark, tables):
    found = {r[0]: tuple(r)[1:] for r in sales.raw_sales_column_profile(spark, tables).collect()}
    assert found["canal"] == (1, 0, 2, 8)
    assert found["quantite"] == (1, 0, 5, 3)
    assert found["commentaire"] == (8, 1, 0, None)


def test_products_load_keeps_first_load_times(spark, tables):
    run = dt.datetime(2025, 1, 12, 3)
    found = loads.products_load(spark, tables, run).select(
        "produit_id", "prix_catalogue", "quantite_total_stock", "date_chargement", "date_modification")
    assert rows_of(found) == Counter([(1, D(10), -2, LOADED, run), (2, D(20), 0, run, run), (3, None, 0, LOADED, run)])


def test_depots_without_a_recent_update(spark, tables):
    t0 = dt.datetime(2025, 1, 11, 2)
    fresh = products.stock_freshness_by_depot(spark, tables, "2025-01-12 02:00:00", 1)
    assert rows_of(fresh) == Counter([("Nord", 3, t0, t0, 0), ("Sud", 2, t0, t0, 0), (None, 1, t0, t0, 0)])
    stale = products.stock_freshness_by_depot(spark, tables, "2025-01-12 02:00:01", 1)
    assert rows_of(stale) == Counter([("Nord", 3, t0, t0, 3), ("Sud", 2, t0, t0, 2), (None, 1, t0, t0, 1)])


def test_a_sale_id_beyond_64_bits_is_no_duplicate(spark, tmp_path):
    lines = [(A, n, sale, *LINES[0][3:]) for n, sale in enumerate((BIG_ID, "1" + BIG_ID, f"+0{BIG_ID}.0", "0"), 1)]
    spark.createDataFrame(lines, LINE_SCHEMA).write.parquet(f"{tmp_path}/ventes_csv.parquet")
    counts = dict(sales.sales_cleaning_counts(spark, str(tmp_path)).collect())
    assert (counts["kept"], counts["duplicate"]) == (3, 1)
    assert [(r["line_no"], r["reason"]) for r in sales.sales_rejects(spark, str(tmp_path)).collect()] == [(3, "duplicate")]
