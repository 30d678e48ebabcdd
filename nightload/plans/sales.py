"""Sales-line reports and the sales fact's batch.

Input is the table of raw CSV lines (one row per data line with its
file name and line number, every cell as text), as produced by
``nightload.sources.csv_lines`` or delivered already split into lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightload.functions.dates import iso_text, parse_mixed_date
from nightload.functions.numbers import integer_part, is_numeric, is_whole, parse_decimal
from nightload.functions.text import first_chars
from nightload.functions.tokens import is_token
from nightload.operators import sales_cleaning as sc
from nightload.plans import sql_rules as q
from nightload.sources.tables import read_table

LATE_AFTER_DAYS = 7


def extract(spark: SparkSession, base_dir: str) -> DataFrame:
    return sc.sales_extract(read_table(spark, base_dir, "ventes_csv"))


def sales_csv_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw sales lines in source order, missing-value tokens turned into NULL."""
    return extract(spark, base_dir)


SALES_CSV_EXTRACT_SQL = q.SALES_EXTRACT


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fact rows: first line per sale, validated, keys filled, amounts computed."""
    return sc.clean_sales(extract(spark, base_dir))


CLEAN_SALES_SQL = q.CLEAN_SALES


def sales_cleaning_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines kept and removed per reason; the counts add up to the input."""
    return sc.cleaning_counts(extract(spark, base_dir))


SALES_CLEANING_COUNTS_SQL = f"""
WITH e AS ({q.SALES_EXTRACT}),
keyless AS (
  SELECT CASE WHEN vente_id IS NULL THEN 'missing_key' ELSE 'bad_key' END AS reason
  FROM e WHERE vente_id IS NULL OR NOT {q.whole('vente_id')}),
j AS ({q.SALES_JUDGED}),
all_reasons AS (
  SELECT reason FROM keyless
  UNION ALL SELECT reason FROM j
  UNION ALL SELECT 'duplicate' FROM j, range(CAST(j.copies - 1 AS BIGINT))),
names(reason, i) AS (VALUES ('missing_key', 0), ('bad_key', 1), ('duplicate', 2), ('bad_date', 3),
  ('bad_quantity', 4), ('bad_price', 5), ('missing_channel', 6), ('bad_reference', 7), ('kept', 8))
SELECT n.reason, count(a.reason) AS lines
FROM names n LEFT JOIN all_reasons a ON a.reason = n.reason
GROUP BY n.reason, n.i ORDER BY n.i
"""


def sales_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of rejected lines with the reason, traceable to file and line."""
    return sc.sales_rejects(extract(spark, base_dir))


SALES_REJECTS_SQL = f"""
WITH e AS ({q.SALES_EXTRACT}),
j AS ({q.SALES_JUDGED})
SELECT e.file_name, e.line_no,
       CASE WHEN e.vente_id IS NULL THEN 'missing_key'
            WHEN NOT {q.whole('e.vente_id')} THEN 'bad_key'
            WHEN j.reason IS NULL THEN 'duplicate'
            ELSE j.reason END AS reason,
       e.vente_id, e.date_vente, e.produit_id, e.client_id, e.quantite, e.prix_unitaire, e.canal
FROM e LEFT JOIN j ON j.file_name = e.file_name AND j.line_no = e.line_no
WHERE coalesce(j.reason, '') <> 'kept'
"""


def sales_dedup_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first line of each sale id in file and line order, whatever its content."""
    firsts = sc.with_cells(sc.first_lines(extract(spark, base_dir), copies=True), sc.RULE_COLUMNS)
    return firsts.select(
        sc.sale_id().alias("vente_id"),
        "file_name",
        "line_no",
        "copies",
        *sc.RULE_COLUMNS,
    )


SALES_DEDUP_FIRST_SQL = f"""
SELECT vente_key AS vente_id, file_name, line_no, copies,
       date_vente, produit_id, client_id, quantite, prix_unitaire, canal
FROM ({q.SALES_JUDGED}) j
"""


def id_text_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw product and customer id with its lenient integer value."""
    lines = extract(spark, base_dir)
    parts = []
    for column in ("produit_id", "client_id"):
        c = F.col(column)
        parts.append(
            lines.where(c.isNotNull())
            .groupBy(c.alias("raw_text"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .select(F.lit(column).alias("column_name"), "raw_text", "lines")
        )
    texts = parts[0].unionByName(parts[1])
    raw = F.col("raw_text")
    return texts.select(
        "column_name",
        "raw_text",
        "lines",
        is_numeric(raw).alias("numeric"),
        is_whole(raw).alias("whole"),
        integer_part(raw).alias("value"),
    )


ID_TEXT_CAST_SQL = f"""
WITH e AS ({q.SALES_EXTRACT}),
t AS (SELECT 'produit_id' AS column_name, produit_id AS raw_text FROM e WHERE produit_id IS NOT NULL
      UNION ALL
      SELECT 'client_id', client_id FROM e WHERE client_id IS NOT NULL)
SELECT column_name, raw_text, count(*) AS lines, {q.numeric('raw_text')} AS numeric,
       {q.whole('raw_text')} AS whole, {q.intpart('raw_text')} AS value
FROM t GROUP BY column_name, raw_text
"""


def price_text_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw price text with its exact value and value in cents."""
    texts = (
        extract(spark, base_dir)
        .where(F.col("prix_unitaire").isNotNull())
        .groupBy(F.col("prix_unitaire").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    value = parse_decimal(F.col("raw_text"))
    return texts.select(
        "raw_text",
        "lines",
        value.alias("value"),
        F.bround(value, 2).try_cast("decimal(10,2)").alias("rounded"),
    )


PRICE_TEXT_PARSE_SQL = f"""
SELECT prix_unitaire AS raw_text, count(*) AS lines, {q.decimal('prix_unitaire')} AS value,
       TRY_CAST(round_even({q.decimal('prix_unitaire')}, 2) AS DECIMAL(10,2)) AS rounded
FROM ({q.SALES_EXTRACT}) e WHERE prix_unitaire IS NOT NULL GROUP BY prix_unitaire
"""


def sale_date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct raw sale-date text with the date it denotes."""
    texts = (
        extract(spark, base_dir)
        .where(F.col("date_vente").isNotNull())
        .groupBy(F.col("date_vente").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    parsed = parse_mixed_date(F.col("raw_text"))
    return texts.select("raw_text", "lines", parsed.alias("parsed"), iso_text(parsed).alias("iso_text"))


SALE_DATE_PARSE_SQL = f"""
SELECT date_vente AS raw_text, count(*) AS lines, {q.mixed_date('date_vente')} AS parsed,
       strftime({q.mixed_date('date_vente')}, '%Y-%m-%d') AS iso_text
FROM ({q.SALES_EXTRACT}) e WHERE date_vente IS NOT NULL GROUP BY date_vente
"""


def channel_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw channel text (NULL included) and what it becomes once stored."""
    texts = (
        extract(spark, base_dir)
        .groupBy(F.col("canal").alias("raw_text"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    raw = F.col("raw_text")
    return texts.select(
        "raw_text",
        "lines",
        first_chars(raw, sc.CHANNEL_LENGTH).alias("stored"),
        (F.char_length(raw) > sc.CHANNEL_LENGTH).alias("truncated"),
    )


CHANNEL_VALUES_SQL = f"""
SELECT canal AS raw_text, count(*) AS lines, substring(canal, 1, 50) AS stored,
       length(canal) > 50 AS truncated
FROM ({q.SALES_EXTRACT}) e GROUP BY canal
"""


def raw_sales_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells, null tokens, distinct values and longest value per CSV column."""
    raw = read_table(spark, base_dir, "ventes_csv")
    present = set(raw.columns)
    # each distinct cell is counted once in a narrow row: name, text, count
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), (F.col(c) if c in present else F.lit(None).cast("string")).alias("cell"))
            for c in sc.CELL_COLUMNS
        ]
    )
    texts = raw.select(F.inline(cells)).groupBy("column_name", "cell").agg(F.count(F.lit(1)).alias("lines"))
    cell, lines, none = F.col("cell"), F.col("lines"), F.lit(0)
    mapped = F.when(~is_token(cell), cell)
    profile = texts.groupBy("column_name").agg(
        F.sum(F.when(mapped.isNull(), lines).otherwise(none)).cast("bigint").alias("missing"),
        F.sum(F.when(is_token(cell), lines).otherwise(none)).cast("bigint").alias("tokens"),
        F.count(mapped).cast("bigint").alias("distinct_values"),
        F.max(F.char_length(mapped)).cast("int").alias("max_length"),
    )
    names = spark.createDataFrame([(c,) for c in sc.CELL_COLUMNS], "column_name string")  # an empty table has a row for each, too
    return names.join(profile, "column_name", "left").fillna(0, ["missing", "tokens", "distinct_values"])


RAW_SALES_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       count(*) FILTER (WHERE {q.untoken(c)} IS NULL) AS missing,
       count(*) FILTER (WHERE {c} IN ({q.TOKENS_SQL})) AS tokens,
       count(DISTINCT {q.untoken(c)}) AS distinct_values,
       CAST(max(length({q.untoken(c)})) AS INTEGER) AS max_length
FROM ventes_csv"""
    for c in q.SALES_CELLS
)


def sales_required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines missing each required field, per daily file, before any other rule."""
    lines = extract(spark, base_dir)
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("vente_id").isNull()).alias("no_id"),
        F.count_if(F.col("date_vente").isNull()).alias("no_date"),
        F.count_if(F.col("quantite").isNull()).alias("no_quantity"),
        F.count_if(F.col("prix_unitaire").isNull()).alias("no_price"),
        F.count_if(F.col("canal").isNull()).alias("no_channel"),
    )


SALES_REQUIRED_FIELDS_SQL = f"""
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE vente_id IS NULL) AS no_id,
       count(*) FILTER (WHERE date_vente IS NULL) AS no_date,
       count(*) FILTER (WHERE quantite IS NULL) AS no_quantity,
       count(*) FILTER (WHERE prix_unitaire IS NULL) AS no_price,
       count(*) FILTER (WHERE canal IS NULL) AS no_channel
FROM ({q.SALES_EXTRACT}) e GROUP BY file_name
"""


def invalid_date_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per daily file, its lines and the first-copy lines dropped for an unreadable date."""
    lines = extract(spark, base_dir)
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    bad = (
        sc.judged_first_lines(lines)
        .where(F.col("reason") == "bad_date")
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("bad_date"))
    )
    out = per_file.join(bad, "file_name", "left").select(
        "file_name", "lines", F.coalesce(F.col("bad_date"), F.lit(0)).cast("bigint").alias("bad_date")
    )
    return out.withColumn("share", F.col("bad_date") / F.col("lines"))


INVALID_DATE_LINES_SQL = f"""
WITH e AS ({q.SALES_EXTRACT}), j AS ({q.SALES_JUDGED})
SELECT e.file_name, count(*) AS lines,
       count(*) FILTER (WHERE j.reason = 'bad_date') AS bad_date,
       CAST(count(*) FILTER (WHERE j.reason = 'bad_date') AS DOUBLE) / count(*) AS share
FROM e LEFT JOIN j ON j.file_name = e.file_name AND j.line_no = e.line_no
GROUP BY e.file_name
"""


def negative_quantity_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """First-copy lines with a valid date removed by the quantity rule, with the kind."""
    judged = sc.judged_first_lines(extract(spark, base_dir)).where(
        F.col("reason") == "bad_quantity"
    )
    qty = F.col("quantite")
    kind = (
        F.when(qty.isNull(), "null")
        .when(~is_numeric(qty), "non_numeric")
        .when(~is_whole(qty), "fractional")
        .otherwise("negative")
    )
    return judged.select("file_name", "line_no", "quantite", kind.alias("kind"))


NEGATIVE_QUANTITY_LINES_SQL = f"""
SELECT file_name, line_no, quantite,
       CASE WHEN quantite IS NULL THEN 'null'
            WHEN NOT {q.numeric('quantite')} THEN 'non_numeric'
            WHEN NOT {q.whole('quantite')} THEN 'fractional'
            ELSE 'negative' END AS kind
FROM ({q.SALES_JUDGED}) j WHERE reason = 'bad_quantity'
"""


def late_sales_by_file(
    spark: SparkSession, base_dir: str, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Per daily file, cleaned sales dated more than ``late_after_days`` before the file."""
    clean = sc.clean_sales_wide(extract(spark, base_dir))
    file_date = F.try_to_date(F.regexp_extract("file_name", r"ventes_([0-9]{8})_", 1), "yyyyMMdd")
    lag = F.datediff(F.col("file_date"), F.col("date_vente"))
    return (
        clean.withColumn("file_date", file_date)
        .groupBy("file_name", "file_date")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count_if(lag > late_after_days).alias("late"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


LATE_SALES_BY_FILE_SQL = f"""
WITH c AS ({q.CLEAN_SALES_WIDE}),
d AS (SELECT *, CAST(try_strptime(regexp_extract(file_name, 'ventes_([0-9]{{8}})_', 1), '%Y%m%d') AS DATE)
                AS file_date FROM c)
SELECT file_name, file_date, count(*) AS sales,
       count(*) FILTER (WHERE file_date - date_vente > {LATE_AFTER_DAYS}) AS late,
       CAST(max(file_date - date_vente) AS INTEGER) AS max_lag_days
FROM d GROUP BY file_name, file_date
"""


def sale_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales re-sent in several lines: copies, distinct versions, and whether kept."""
    lines = extract(spark, base_dir)
    keyed = sc.keyed_lines(lines)
    version = F.struct(*[F.col(c) for c in sc.RULE_COLUMNS])
    groups = (
        keyed.groupBy(*sc.SALE_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(version).alias("versions"),
            F.min(F.struct("file_name", "line_no")).alias("_first"),
            F.max(F.struct("file_name", "line_no")).alias("_last"),
        )
        .where(F.col("copies") > 1)
    )
    kept = sc.judged_first_lines(lines).where(F.col("reason") == "kept").select(
        *sc.SALE_KEY, F.lit(True).alias("_kept")
    )
    return groups.join(kept, sc.SALE_KEY, "left").select(
        sc.sale_id().alias("vente_id"),
        "copies",
        "versions",
        F.col("_first.file_name").alias("first_file"),
        F.col("_last.file_name").alias("last_file"),
        F.coalesce(F.col("_kept"), F.lit(False)).alias("kept"),
    )


SALE_CORRECTIONS_SQL = f"""
WITH e AS ({q.SALES_EXTRACT}),
k AS (SELECT *, {q.intpart('vente_id')} AS vente_key FROM e WHERE {q.whole('vente_id')}),
g AS (SELECT vente_key, count(*) AS copies,
             count(DISTINCT (date_vente, produit_id, client_id, quantite, prix_unitaire, canal)) AS versions,
             arg_min(file_name, (file_name, line_no)) AS first_file,
             arg_max(file_name, (file_name, line_no)) AS last_file
      FROM k GROUP BY vente_key HAVING count(*) > 1),
j AS ({q.SALES_JUDGED})
SELECT g.vente_key AS vente_id, g.copies, g.versions, g.first_file, g.last_file,
       coalesce(j.reason = 'kept', false) AS kept
FROM g LEFT JOIN j ON j.vente_key = g.vente_key
"""


def unknown_key_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned sales per date, and those whose product or customer was filled with -1."""
    clean = sc.clean_sales(extract(spark, base_dir))
    return clean.groupBy("date_vente").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("produit_id") == -1).alias("unknown_product"),
        F.count_if(F.col("client_id") == -1).alias("unknown_customer"),
    )


UNKNOWN_KEY_FILL_SQL = f"""
SELECT date_vente, count(*) AS sales, count(*) FILTER (WHERE produit_id = -1) AS unknown_product,
       count(*) FILTER (WHERE client_id = -1) AS unknown_customer
FROM ({q.CLEAN_SALES}) c GROUP BY date_vente
"""


def sales_line_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cleaned sale's exact price, rounded price and line amount."""
    wide = sc.clean_sales_wide(extract(spark, base_dir))
    return wide.select(
        "vente_id",
        F.col("quantite").try_cast("int").alias("quantite"),
        F.col("raw_price").try_cast("decimal(20,8)").alias("raw_price"),
        F.col("prix_unitaire").try_cast("decimal(10,2)").alias("prix_unitaire"),
        F.col("montant_total").try_cast("decimal(12,2)").alias("montant_total"),
    )


SALES_LINE_AMOUNTS_SQL = f"""
SELECT vente_id, CAST(quantite AS INTEGER) AS quantite, raw_price,
       CAST(prix_unitaire AS DECIMAL(10,2)) AS prix_unitaire,
       CAST(montant_total AS DECIMAL(12,2)) AS montant_total
FROM ({q.CLEAN_SALES_WIDE}) w
"""


def price_vs_catalog_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prices charged in cleaned sales against each product's list price.

    Sales are first counted per (product, charged price), a partial
    aggregation that collapses a hot product to its distinct prices; only
    those counts meet the list prices.
    """
    clean = sc.clean_sales(extract(spark, base_dir))
    per_price = clean.groupBy("produit_id", "prix_unitaire").agg(F.count(F.lit(1)).alias("_n"))
    listed = read_table(spark, base_dir, "produits").where(
        F.col("prix_catalogue").isNotNull() & (F.col("prix_catalogue") != 0)
    ).select("produit_id", "prix_catalogue")
    joined = per_price.join(listed, "produit_id", "inner")
    price, listed_price, n = F.col("prix_unitaire"), F.col("prix_catalogue"), F.col("_n")
    ratio = price.cast("double") / listed_price.cast("double")
    off = F.abs(price - listed_price) > listed_price * F.lit(0.2).cast("decimal(2,1)")
    return joined.groupBy("produit_id", "prix_catalogue").agg(
        F.sum(n).cast("bigint").alias("lines"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        (F.sum(ratio * n) / F.sum(n)).alias("avg_ratio"),
        F.coalesce(F.sum(F.when(off, n)), F.lit(0)).cast("bigint").alias("off_list"),
    )


PRICE_VS_CATALOG_DRIFT_SQL = f"""
SELECT c.produit_id, p.prix_catalogue, count(*) AS lines, min(c.prix_unitaire) AS min_price,
       max(c.prix_unitaire) AS max_price,
       avg(CAST(c.prix_unitaire AS DOUBLE) / CAST(p.prix_catalogue AS DOUBLE)) AS avg_ratio,
       count(*) FILTER (WHERE abs(c.prix_unitaire - p.prix_catalogue) > p.prix_catalogue * 0.2) AS off_list
FROM ({q.CLEAN_SALES}) c JOIN produits p ON p.produit_id = c.produit_id
WHERE p.prix_catalogue IS NOT NULL AND p.prix_catalogue <> 0
GROUP BY c.produit_id, p.prix_catalogue
"""


def reject_rate_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per daily file and reason, its lines and their share of the file."""
    counts = sc.reason_counts(extract(spark, base_dir), ["file_name"])
    total = F.sum("lines").over(Window.partitionBy("file_name"))
    return counts.withColumn("share", (F.col("lines") / total).cast("double"))


REJECT_RATE_BY_FILE_SQL = f"""
WITH e AS ({q.SALES_EXTRACT}),
j AS ({q.SALES_JUDGED}),
r AS (SELECT e.file_name,
             CASE WHEN e.vente_id IS NULL THEN 'missing_key'
                  WHEN NOT {q.whole('e.vente_id')} THEN 'bad_key'
                  WHEN j.reason IS NULL THEN 'duplicate'
                  ELSE j.reason END AS reason
      FROM e LEFT JOIN j ON j.file_name = e.file_name AND j.line_no = e.line_no)
SELECT file_name, reason, count(*) AS lines,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM r GROUP BY file_name, reason
"""
