"""Product and stock reports and the product dimension's batch.

Each function takes a SparkSession and the folder holding the source
tables and returns a lazy DataFrame.  The ``*_SQL`` constants state the
same results in plain SQL over tables registered under their own names;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.functions.text import canonical_name
from nightload.operators import stock_rollup as rollup
from nightload.operators.upsert import run_timestamp
from nightload.sources.tables import read_table


def _sources(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "produits"), read_table(spark, base_dir, "stocks")


def product_stock_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products left-joined to their stock rows (a bag, one row per pair)."""
    return rollup.product_stock_extract(*_sources(spark, base_dir))


PRODUCT_STOCK_EXTRACT_SQL = """
SELECT p.produit_id, p.nom, p.categorie, p.prix_catalogue, p.fournisseur, p.actif,
       s.entrepot, s.quantite_dispo
FROM produits p LEFT JOIN stocks s ON s.produit_id = p.produit_id
"""


def stock_line_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product-stock row valued at list price."""
    return rollup.stock_line_values(rollup.product_stock_extract(*_sources(spark, base_dir)))


STOCK_LINE_VALUES_SQL = """
SELECT p.produit_id, s.entrepot, s.quantite_dispo,
       CAST(coalesce(s.quantite_dispo, 0) AS INTEGER) AS units, p.prix_catalogue,
       CAST(coalesce(s.quantite_dispo, 0) * coalesce(p.prix_catalogue, 0) AS DECIMAL(21,2)) AS line_value
FROM produits p LEFT JOIN stocks s ON s.produit_id = p.produit_id
"""


def product_first_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, a non-NULL value of each descriptive attribute over its joined rows."""
    extract = rollup.product_stock_extract(*_sources(spark, base_dir))
    return rollup.group_first_non_null(
        extract, "produit_id", ["nom", "categorie", "prix_catalogue", "fournisseur", "actif"]
    )


PRODUCT_FIRST_ATTRIBUTES_SQL = """
SELECT produit_id, nom, categorie, prix_catalogue, fournisseur, actif FROM produits
"""


def product_stock_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units in stock per product (NULL as 0, negatives included) and its stock rows."""
    wide = rollup.product_stock_rollup_wide(*_sources(spark, base_dir))
    return wide.select(
        "produit_id",
        F.col("quantite_total_stock").try_cast("int").alias("quantite_total_stock"),
        F.col("stock_rows").cast("bigint").alias("stock_rows"),
    )


PRODUCT_STOCK_TOTALS_SQL = """
SELECT p.produit_id,
       CAST(coalesce(sum(coalesce(s.quantite_dispo, 0)), 0) AS INTEGER) AS quantite_total_stock,
       count(s.produit_id) AS stock_rows
FROM produits p LEFT JOIN stocks s ON s.produit_id = p.produit_id
GROUP BY p.produit_id
"""


def product_stock_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock value per product, rounded once after the sum."""
    wide = rollup.product_stock_rollup_wide(*_sources(spark, base_dir))
    return wide.select(
        "produit_id",
        "prix_catalogue",
        F.col("valeur_stock").try_cast("decimal(15,2)").alias("valeur_stock"),
    )


PRODUCT_STOCK_VALUES_SQL = """
SELECT p.produit_id, any_value(p.prix_catalogue) AS prix_catalogue,
       CAST(round_even(sum(coalesce(s.quantite_dispo, 0) * coalesce(p.prix_catalogue, 0)), 2)
            AS DECIMAL(15,2)) AS valeur_stock
FROM produits p LEFT JOIN stocks s ON s.produit_id = p.produit_id
GROUP BY p.produit_id
"""


def product_depot_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, the sorted depots holding a positive quantity on some stock row."""
    wide = rollup.product_stock_rollup_wide(*_sources(spark, base_dir))
    return wide.select("produit_id", "depots", "entrepots_concernes")


PRODUCT_DEPOT_LISTS_SQL = """
SELECT p.produit_id,
       coalesce(list_sort(list_distinct(list(s.entrepot) FILTER (WHERE s.quantite_dispo > 0))),
                []::VARCHAR[]) AS depots,
       coalesce(array_to_string(list_sort(list_distinct(
                list(s.entrepot) FILTER (WHERE s.quantite_dispo > 0))), ', '), '') AS entrepots_concernes
FROM produits p LEFT JOIN stocks s ON s.produit_id = p.produit_id
GROUP BY p.produit_id
"""


def product_stock_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, value and depot list of every product: the product dimension's batch."""
    return rollup.product_stock_rollup(*_sources(spark, base_dir))


PRODUCT_STOCK_ROLLUP_SQL = """
SELECT p.produit_id, any_value(p.nom) AS nom, any_value(p.categorie) AS categorie,
       any_value(p.prix_catalogue) AS prix_catalogue, any_value(p.fournisseur) AS fournisseur,
       any_value(p.actif) AS actif,
       CAST(sum(coalesce(s.quantite_dispo, 0)) AS INTEGER) AS quantite_total_stock,
       CAST(round_even(sum(coalesce(s.quantite_dispo, 0) * coalesce(p.prix_catalogue, 0)), 2)
            AS DECIMAL(15,2)) AS valeur_stock,
       coalesce(array_to_string(list_sort(list_distinct(
                list(s.entrepot) FILTER (WHERE s.quantite_dispo > 0))), ', '), '') AS entrepots_concernes
FROM produits p LEFT JOIN stocks s ON s.produit_id = p.produit_id
GROUP BY p.produit_id
"""


def stock_orphan_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock rows whose product id is NULL or unknown, per product id."""
    produits, stocks = _sources(spark, base_dir)
    per_id = stocks.groupBy("produit_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(F.col("quantite_dispo"), F.lit(0))).cast("bigint").alias("units"),
    )
    return per_id.join(produits.select("produit_id"), "produit_id", "left_anti")


STOCK_ORPHAN_ROWS_SQL = """
SELECT s.produit_id, count(*) AS rows, CAST(sum(coalesce(s.quantite_dispo, 0)) AS BIGINT) AS units
FROM stocks s
WHERE s.produit_id IS NULL OR s.produit_id NOT IN (SELECT produit_id FROM produits)
GROUP BY s.produit_id
"""


def depot_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Depot names equal up to case, surrounding spaces or Unicode composition."""
    stocks = read_table(spark, base_dir, "stocks")
    names = stocks.where(F.col("entrepot").isNotNull()).groupBy("entrepot").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return (
        names.withColumn("canonical", canonical_name(F.col("entrepot")))
        .groupBy("canonical")
        .agg(
            F.array_sort(F.collect_list("entrepot")).alias("variants"),
            F.sum("rows").cast("bigint").alias("rows"),
        )
        .where(F.size("variants") >= 2)
    )


DEPOT_NAME_VARIANTS_SQL = """
WITH names AS (SELECT entrepot, count(*) AS rows FROM stocks WHERE entrepot IS NOT NULL GROUP BY entrepot),
canon AS (SELECT lower(regexp_replace(nfc_normalize(entrepot), '^\\s+|\\s+$', '', 'g')) AS canonical,
                 entrepot, rows FROM names)
SELECT canonical, list_sort(list(entrepot)) AS variants, CAST(sum(rows) AS BIGINT) AS rows
FROM canon GROUP BY canonical HAVING count(*) >= 2
"""


def stock_by_depot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units, rows, stocked products and negative rows per exact depot name."""
    stocks = read_table(spark, base_dir, "stocks")
    q = F.col("quantite_dispo")
    return stocks.groupBy("entrepot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.coalesce(q, F.lit(0))).cast("bigint").alias("units"),
        F.countDistinct(F.when(q > 0, F.col("produit_id"))).alias("products"),
        F.count_if(q < 0).alias("negative_rows"),
    )


STOCK_BY_DEPOT_SQL = """
SELECT entrepot, count(*) AS rows, CAST(sum(coalesce(quantite_dispo, 0)) AS BIGINT) AS units,
       count(DISTINCT CASE WHEN quantite_dispo > 0 THEN produit_id END) AS products,
       count(*) FILTER (WHERE quantite_dispo < 0) AS negative_rows
FROM stocks GROUP BY entrepot
"""


def negative_net_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """(product, depot) pairs whose stock rows add up to a negative quantity."""
    produits, stocks = _sources(spark, base_dir)
    nets = (
        stocks.where(F.col("produit_id").isNotNull() & F.col("entrepot").isNotNull())
        .groupBy("produit_id", "entrepot")
        .agg(
            F.sum(F.coalesce(F.col("quantite_dispo"), F.lit(0))).cast("bigint").alias("net"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("net") < 0)
    )
    known = produits.select("produit_id", F.lit(True).alias("known_product"))
    return nets.join(known, "produit_id", "left").select(
        "produit_id",
        "entrepot",
        "net",
        "rows",
        F.coalesce(F.col("known_product"), F.lit(False)).alias("known_product"),
    )


NEGATIVE_NET_STOCK_SQL = """
SELECT s.produit_id, s.entrepot, CAST(sum(coalesce(s.quantite_dispo, 0)) AS BIGINT) AS net,
       count(*) AS rows,
       s.produit_id IN (SELECT produit_id FROM produits) AS known_product
FROM stocks s
WHERE s.produit_id IS NOT NULL AND s.entrepot IS NOT NULL
GROUP BY s.produit_id, s.entrepot
HAVING sum(coalesce(s.quantite_dispo, 0)) < 0
"""


def stock_value_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock units and value per category and supplier, with subtotals and a grand total."""
    rolled = rollup.product_stock_rollup(*_sources(spark, base_dir))
    level = (
        F.when(F.grouping_id() == 0, "detail").when(F.grouping_id() == 1, "category").otherwise(
            "total"
        )
    )
    return rolled.rollup("categorie", "fournisseur").agg(
        level.alias("level"),
        F.count(F.lit(1)).alias("products"),
        F.sum("quantite_total_stock").cast("bigint").alias("units"),
        F.sum("valeur_stock").cast("decimal(25,2)").alias("value"),
    ).select("level", "categorie", "fournisseur", "products", "units", "value")


STOCK_VALUE_BY_CATEGORY_SQL = """
WITH r AS (""" + PRODUCT_STOCK_ROLLUP_SQL + """)
SELECT CASE grouping(categorie, fournisseur) WHEN 0 THEN 'detail' WHEN 1 THEN 'category'
            ELSE 'total' END AS level,
       categorie, fournisseur, count(*) AS products,
       CAST(sum(quantite_total_stock) AS BIGINT) AS units,
       CAST(sum(valeur_stock) AS DECIMAL(25,2)) AS value
FROM r GROUP BY ROLLUP (categorie, fournisseur)
"""


STALE_AFTER_DAYS = 30
FRESHNESS_RUN_TIME = "2026-01-01 03:00:00"


def stock_freshness_by_depot(
    spark: SparkSession,
    base_dir: str,
    run_time: str = FRESHNESS_RUN_TIME,
    stale_after_days: int = STALE_AFTER_DAYS,
) -> DataFrame:
    """Per exact depot name: stock rows, oldest and newest update, rows not updated lately.

    A row is stale when its last update is more than ``stale_after_days``
    before the run time; rows without an update time count as stale.
    """
    stocks = read_table(spark, base_dir, "stocks")
    t = run_timestamp(run_time)
    limit = t - F.make_interval(days=F.lit(stale_after_days))
    updated = F.col("maj_le").cast("timestamp_ntz")
    return stocks.groupBy("entrepot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(updated).alias("oldest_update"),
        F.max(updated).alias("newest_update"),
        F.count_if(updated.isNull() | (updated < limit)).alias("stale_rows"),
    )


STOCK_FRESHNESS_BY_DEPOT_SQL = f"""
SELECT entrepot, count(*) AS rows, min(maj_le) AS oldest_update, max(maj_le) AS newest_update,
       count(*) FILTER (WHERE maj_le IS NULL
                        OR maj_le < TIMESTAMP '{FRESHNESS_RUN_TIME}' - INTERVAL {STALE_AFTER_DAYS} DAY) AS stale_rows
FROM stocks GROUP BY entrepot
"""


COVER_UNTIL, COVER_DAYS = "2025-10-31", 90


def stock_cover(spark: SparkSession, base_dir: str, until: str = COVER_UNTIL, days: int = COVER_DAYS) -> DataFrame:
    """How many days each product's stock lasts at its rate of sale in the ``days`` up to ``until``.

    Stock and sales are summed per product before they are joined, so neither multiplies the other.
    """
    produits, stocks = _sources(spark, base_dir)
    last = F.lit(until).cast("date")
    recent = F.col("date_vente").between(F.date_sub(last, days - 1), last)
    units = stocks.groupBy("produit_id").agg(F.sum("quantite_dispo").alias("units"))
    sold = read_table(spark, base_dir, "fact_ventes").where(recent).groupBy("produit_id").agg(F.sum("quantite").alias("sold"))
    stock, sales = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("units", "sold"))
    return produits.select("produit_id").join(units, "produit_id", "left").join(sold, "produit_id", "left").select(
        "produit_id", stock.alias("stock_units"), sales.alias("sold_units"), F.when(sales > 0, stock.cast("double") * days / sales).alias("cover_days")
    )


STOCK_COVER_SQL = f"""
WITH u AS (SELECT produit_id, sum(quantite_dispo) AS units FROM stocks GROUP BY 1),
s AS (SELECT produit_id, sum(quantite) AS sold FROM fact_ventes
      WHERE date_vente BETWEEN DATE '{COVER_UNTIL}' - {COVER_DAYS - 1} AND DATE '{COVER_UNTIL}' GROUP BY 1)
SELECT p.produit_id, CAST(coalesce(units, 0) AS BIGINT) AS stock_units, CAST(coalesce(sold, 0) AS BIGINT) AS sold_units,
       CASE WHEN sold > 0 THEN CAST(coalesce(units, 0) AS DOUBLE) * {COVER_DAYS} / sold END AS cover_days
FROM produits p LEFT JOIN u ON u.produit_id = p.produit_id LEFT JOIN s ON s.produit_id = p.produit_id
"""
