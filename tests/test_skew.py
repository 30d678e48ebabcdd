"""Hot keys: one product or sale id holding a third of the rows."""

from pyspark.sql import functions as F

from nightload.operators import sales_cleaning as sc


def test_hot_sale_id_keeps_its_first_line(spark):
    n = 9_000
    lines = spark.range(n).select(
        F.concat(F.lit("ventes_2025010"), (F.col("id") % 5).cast("string"), F.lit("_00.csv")).alias("file_name"),
        (F.col("id") + 1).alias("line_no"),
        F.when(F.col("id") % 3 == 0, F.lit("7")).otherwise(F.col("id").cast("string")).alias("vente_id"),
        F.lit("2025-01-01").alias("date_vente"), F.lit("1").alias("produit_id"), F.lit("1").alias("client_id"),
        F.col("id").cast("string").alias("quantite"), F.lit("1.00").alias("prix_unitaire"),
        F.lit("store").alias("canal"),
    ).repartition(16)
    firsts = {r["vente_key"]: r for r in sc.first_lines(sc.sales_extract(lines), copies=True).collect()}
    hot = firsts[7]
    assert hot["copies"] == n // 3 + 1
    assert (hot["file_name"], hot["line_no"]) == ("ventes_20250100_00.csv", 1)
    clean = {r["vente_id"]: r for r in sc.clean_sales(sc.sales_extract(lines)).collect()}
    assert clean[7]["quantite"] == 0
