from decimal import Decimal

import pytest
from pyspark.sql import types as T
from nightload.plans import products
from tests.conftest import assert_same_rows

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("produit_id", T.LongType()),
        T.StructField("nom", T.StringType()),
        T.StructField("categorie", T.StringType()),
        T.StructField("prix_catalogue", T.DecimalType(10, 2)),
        T.StructField("fournisseur", T.StringType()),
        T.StructField("actif", T.BooleanType()),
    ]
)
STOCK_SCHEMA = T.StructType(
    [
        T.StructField("produit_id", T.LongType()),
        T.StructField("entrepot", T.StringType()),
        T.StructField("quantite_dispo", T.IntegerType()),
    ]
)


def _product(pid, price="3.45"):
    # a made-up product for the test
    return (pid, f"Vis inox M{pid}", "quincaillerie", None if price is None else Decimal(price), "Boulonnerie Nord", True)


@pytest.mark.parametrize(
    "name",
    [
        "product_stock_extract",
        "stock_line_values",
        "product_first_attributes",
        "product_stock_totals",
        "product_stock_values",
        "product_depot_lists",
        "product_stock_rollup",
        "stock_orphan_rows",
        "depot_name_variants",
        "stock_by_depot",
        "negative_net_stock",
        "stock_value_by_category",
        "stock_freshness_by_depot",
        "stock_cover",
    ],
)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    df = getattr(products, name)(spark, base)
    assert_same_rows(df, getattr(products, name.upper() + "_SQL"), base)


def test_depot_name_variants(spark, odd_dir):
    import unicodedata

    rows = products.depot_name_variants(spark, odd_dir).collect()
    stocks = spark.read.parquet(f"{odd_dir}/stocks.parquet").collect()
    expected = {}
    for r in stocks:
        if r["entrepot"] is None:
            continue
        c = unicodedata.normalize("NFC", r["entrepot"]).strip().lower()
        expected.setdefault(c, [set(), 0])
        expected[c][0].add(r["entrepot"])
        expected[c][1] += 1
    want = {c: (sorted(v), n) for c, (v, n) in expected.items() if len(v) >= 2}
    got = {r["canonical"]: (list(r["variants"]), r["rows"]) for r in rows}
    assert got == want
    assert want
