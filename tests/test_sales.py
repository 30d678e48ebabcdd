from decimal import Decimal

import pytest

from nightload.operators import sales_cleaning as sc
from nightload.operators.upsert import upsert
from nightload.plans import sales
from nightload.schema import FACT_VENTES
from tests.conftest import assert_same_rows

LINE_SCHEMA = (
    "file_name string, line_no bigint, vente_id string, date_vente string, produit_id string, "
    "client_id string, quantite string, prix_unitaire string, canal string"
)


def _lines(spark, rows):
    # made-up sales lines for the test; each row overrides some cells of a valid line
    full = []
    for i, r in enumerate(rows):
        base = {"file_name": "ventes_20250101_00.csv", "line_no": i + 1, "vente_id": str(i + 1),
                "date_vente": "2025-11-08", "produit_id": "7041", "client_id": "312",
                "quantite": "6", "prix_unitaire": "24.50", "canal": "marketplace"}
        base.update(r)
        full.append(tuple(base[c] for c in
                          ["file_name", "line_no", "vente_id", "date_vente", "produit_id",
                           "client_id", "quantite", "prix_unitaire", "canal"]))
    return sc.sales_extract(spark.createDataFrame(full, LINE_SCHEMA))


def _clean(spark, rows):
    return {r["vente_id"]: r for r in sc.clean_sales(_lines(spark, rows)).collect()}


def test_first_line_of_a_sale_wins_over_its_correction(spark):
    out = _clean(spark, [{"vente_id": "8801", "quantite": "4"}, {"vente_id": "8801.0", "quantite": "40"}, {"vente_id": "8802"}])
    assert {k: r["quantite"] for k, r in out.items()} == {8801: 4, 8802: 6}


def test_refunded_units_go_and_empty_baskets_stay(spark):
    out = _clean(spark, [{"quantite": q} for q in ("0", "-1", "12", "-250", "2.5", "3.0")])
    assert {k: r["quantite"] for k, r in out.items()} == {1: 0, 3: 12, 6: 3}


def test_amount_uses_the_unrounded_price(spark):
    prices = ("1.005", "  7.125\t", "-0.50", "19")
    out = _clean(spark, [{"prix_unitaire": p, "quantite": "8"} for p in prices])
    assert [out[i]["montant_total"] for i in (1, 2, 3, 4)] == [Decimal(x) for x in ("8.04", "57.00", "-4.00", "152.00")]
    assert [out[i]["prix_unitaire"] for i in (1, 2, 3)] == [Decimal(x) for x in ("1.00", "7.12", "-0.50")]


def test_sales_without_product_or_customer_keep_their_revenue(spark):
    out = _clean(spark, [{"produit_id": "", "client_id": "nan"}, {"client_id": "88.0"}])
    assert (out[1]["produit_id"], out[1]["client_id"]) == (-1, -1)
    assert (out[2]["produit_id"], out[2]["client_id"]) == (7041, 88)


def test_days_come_first_unless_only_the_month_fits(spark):
    forms = {"2025-12-01": (12, 1), "01/12/2025": (12, 1), "12/01/2025": (1, 12), "12/24/2025": (12, 24),
             "30/02/2025": None, "2025-13-01": None, "soon": None}
    out = _clean(spark, [{"date_vente": text} for text in forms])
    found = [(out[i]["date_vente"].month, out[i]["date_vente"].day) if i in out else None for i in range(1, 8)]
    assert found == [*forms.values()]


def test_required_fields_and_bad_values_dropped(spark):
    out = _clean(spark, [{"canal": None}, {"prix_unitaire": "abc"}, {"quantite": "2.5"},
                         {"quantite": "NaN"}, {"vente_id": "x"}, {"produit_id": "P-12"}, {}])
    assert list(out) == [7]


def test_invalid_first_copy_removes_the_sale(spark):
    out = _clean(spark, [{"vente_id": "1", "canal": None}, {"vente_id": "1"}])
    assert out == {}


def test_long_channel_is_cut_to_fifty_characters(spark):
    out = _clean(spark, [{"canal": "é" * 60}])
    assert out[1]["canal"] == "é" * 50


def test_counts_add_up_and_rejects_match(spark):
    rows = [{"vente_id": None}, {"vente_id": "1.5"}, {"vente_id": "1"}, {"vente_id": "1"},
            {"vente_id": "2", "date_vente": "x"}, {"vente_id": "3", "quantite": "-1"},
            {"vente_id": "4", "prix_unitaire": "9,99"}, {"vente_id": "5", "canal": "NULL"},
            {"vente_id": "6", "client_id": "C5"}, {"vente_id": "7"}]
    lines = _lines(spark, rows)
    counts = dict(sc.cleaning_counts(lines).collect())
    assert counts == {"missing_key": 1, "bad_key": 1, "duplicate": 1, "bad_date": 1,
                      "bad_quantity": 1, "bad_price": 1, "missing_channel": 1,
                      "bad_reference": 1, "kept": 2}
    rejects = sc.sales_rejects(lines).collect()
    assert len(rejects) == 8
    assert {r["line_no"] for r in rejects if r["reason"] == "duplicate"} == {4}


def test_survivor_does_not_depend_on_partitioning(spark, small_dir):
    lines = sales.extract(spark, small_dir)
    a = sorted(sc.first_lines(lines).select("vente_key", "file_name", "line_no").collect())
    b = sorted(sc.first_lines(lines.repartition(7, "line_no")).select(
        "vente_key", "file_name", "line_no").collect())
    assert a == b


NAMES = [
    "sales_csv_extract", "clean_sales", "sales_cleaning_counts", "sales_rejects",
    "sales_dedup_first", "id_text_cast", "price_text_parse", "sale_date_parse",
    "channel_values", "raw_sales_column_profile", "sales_required_fields",
    "invalid_date_lines", "negative_quantity_lines", "late_sales_by_file",
    "sale_corrections", "unknown_key_fill", "sales_line_amounts", "price_vs_catalog_drift",
    "reject_rate_by_file",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    df = getattr(sales, name)(spark, base)
    assert_same_rows(df, getattr(sales, name.upper() + "_SQL"), base)


def test_rules_of_absent_columns_are_skipped(spark):
    lines = sc.sales_extract(spark.createDataFrame(
        [("ventes_20250101_00.csv", 1, "1", "2"), ("ventes_20250101_00.csv", 2, "1", "5")],
        "file_name string, line_no bigint, vente_id string, quantite string"))
    rows = sc.clean_sales(lines).collect()
    assert [(r["vente_id"], r["quantite"], r["date_vente"], r["produit_id"]) for r in rows] == [(1, 2, None, None)]
    assert dict(sc.cleaning_counts(lines).collect())["kept"] == 1
    assert [r["reason"] for r in sc.sales_rejects(lines).collect()] == ["duplicate"]


def test_missing_channel_column_is_not_a_missing_channel(spark):
    full = _lines(spark, [{"canal": "store"}])
    no_channel = sc.sales_extract(full.drop("canal").drop("commentaire"))
    rows = sc.clean_sales(no_channel).collect()
    assert len(rows) == 1 and rows[0]["canal"] is None and rows[0]["montant_total"] is not None


def test_first_lines_carry_a_sale_id_once(spark):
    lines = spark.createDataFrame([("ventes_20250101_00.csv", 1, "7.0", "store")], "file_name string, line_no long, vente_id string, canal string")
    assert sc.first_lines(lines).columns == ["vente_key", "vente_digits", "file_name", "line_no", "canal"]


def test_column_profile_counts_narrow_rows(spark, tmp_path):
    # made-up lines; counting all columns' distinct values at once would repeat whole lines for each column
    rows = [("f", 1, "7", "NA"), ("f", 2, "7", None), ("f", 3, "8", "store")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, vente_id string, canal string")
    for folder, table in (("some", lines), ("none", lines.where("false"))):
        table.write.parquet(f"{tmp_path}/{folder}/ventes_csv.parquet")
    profile = sales.raw_sales_column_profile(spark, f"{tmp_path}/some")
    assert "Expand" not in profile._jdf.queryExecution().toString()
    found = {r[0]: tuple(r)[1:] for r in profile.collect()}
    assert found["vente_id"] == (0, 0, 2, 1) and found["canal"] == (2, 1, 1, 5) and found["quantite"] == (3, 0, 0, None)
    assert {tuple(r)[1:] for r in sales.raw_sales_column_profile(spark, f"{tmp_path}/none").collect()} == {(0, 0, 0, None)}


def test_rejects_take_one_shuffle_of_the_lines(spark, small_dir):
    plan = sales.sales_rejects(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    shuffles = [x for x in plan.splitlines() if "Exchange hashpartitioning(" in x and "vente_key" in x]
    # the second one holds only the first lines of very frequent sale ids
    assert len(shuffles) == 2 and "SortMergeJoin" not in plan


def test_lines_are_judged_and_looked_up_in_one_shuffle(spark):
    # made-up lines
    rows = [("f", 1, "7", "store"), ("f", 2, "07.0", "web"), ("f", 3, "08", None), ("f", 4, "9", "web")]
    lines = sc.sales_extract(spark.createDataFrame(rows, "file_name string, line_no long, vente_id string, canal string"))
    stored = spark.sql("SELECT id AS vente_id, timestamp_ntz'2025-01-01' AS date_chargement FROM range(7, 9)")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        judged = sc.judged_lines(lines, stored=stored)
        plan = judged._jdf.queryExecution().executedPlan().toString()
        found = {r["line_no"]: (r["reason"], r["vente_id"], str(r["date_chargement"])[:10]) for r in judged.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert found == {
        1: ("kept", None, "2025-01-01"), 2: ("duplicate", "07.0", "None"), 3: ("missing_channel", "08", "2025-01-01"), 4: ("kept", None, "None"),
    }
    # the second one holds only the first lines of very frequent sale ids
    assert sum("Exchange hashpartitioning(" in x and "vente_key" in x for x in plan.splitlines()) == 2


def test_a_looked_up_batch_is_joined_only_to_find_untouched_rows(spark):
    table = FACT_VENTES.empty(spark)
    joins = [upsert(table, table, FACT_VENTES, None, known)._jdf.queryExecution().analyzed().toString().count("Join") for known in (False, True)]
    assert joins == [3, 1]
