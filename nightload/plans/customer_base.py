"""The customer base over time and across double registrations, and its segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.functions.text import canonical_email
from nightload.operators import customer_cleaning as cc
from nightload.operators.components import smallest_linked
from nightload.operators.constraints import require_no_violations, violations
from nightload.operators.history import merge_versions
from nightload.operators.ranking import with_score
from nightload.plans import customers
from nightload.plans.loads import CLIENT_CHANGE_COLUMNS as ATTRIBUTES
from nightload.plans.loads import CUSTOMERS_RUN_TIME
from nightload.schema import DIM_CLIENTS, TableSpec
from nightload.session import work_dir
from nightload.sources import versions
from nightload.sources.tables import read_table

#: Telephones are compared by so many of their last digits, which leaves out the country code.
PHONE_DIGITS = 9
HISTORY = TableSpec(
    "dim_clients_history",
    (*[(c, DIM_CLIENTS.type_of(c)) for c in DIM_CLIENTS.business_columns], ("valid_from", "timestamp_ntz"), ("valid_to", "timestamp_ntz")),
    key="client_id",
    audit=(),
)


# --- versions of each customer ------------------------------------------------


def run_clients_history(spark: SparkSession, warehouse: str, dimension: DataFrame, batch: DataFrame, run_time: dt.datetime) -> str:
    """Bring the customer history of a lasting warehouse up to date with a cleaned batch; returns the new table's path.

    The first night starts from ``dimension``, each row of which is valid from its first load.
    """
    require_no_violations(violations(DIM_CLIENTS, batch))
    history = versions.current_or_none(spark, warehouse, HISTORY)
    if history is None:
        history = HISTORY.conform(dimension.withColumnRenamed("date_chargement", "valid_from"))
    path = f"{versions.new_run(warehouse, run_time)}/{HISTORY.name}"
    batch = batch.withColumn("client_id", F.col("client_id").cast("bigint"))
    merge_versions(history, batch, DIM_CLIENTS.key, ATTRIBUTES, run_time).write.parquet(path)
    versions.make_current(spark, warehouse, HISTORY.name, path)
    return path


def dim_clients_history(spark: SparkSession, base_dir: str, run_time: dt.datetime = CUSTOMERS_RUN_TIME) -> DataFrame:
    """The versions of every customer after tonight's batch, the first history being the current dimension."""
    batch = cc.clean_customers_wide(customers.api_records(spark, base_dir))
    dimension = read_table(spark, base_dir, "dim_clients")
    return spark.read.parquet(run_clients_history(spark, work_dir(spark, "clients-history"), dimension, batch, run_time))


DIM_CLIENTS_HISTORY_SQL = f"""
WITH b AS ({customers.CLEAN_CUSTOMERS_SQL}),
c AS (SELECT b.* FROM b LEFT JOIN dim_clients t ON t.client_id = b.client_id
      WHERE t.client_id IS NULL OR {' OR '.join(f'b.{a} IS DISTINCT FROM t.{a}' for a in ATTRIBUTES)})
SELECT t.client_id, {', '.join(f't.{a}' for a in ATTRIBUTES)}, t.date_chargement AS valid_from,
       CASE WHEN c.client_id IS NOT NULL THEN TIMESTAMP '{CUSTOMERS_RUN_TIME}' END AS valid_to
FROM dim_clients t LEFT JOIN c ON c.client_id = t.client_id
UNION ALL
SELECT client_id, {', '.join(ATTRIBUTES)}, TIMESTAMP '{CUSTOMERS_RUN_TIME}', NULL FROM c
"""


# --- customers registered several times ---------------------------------------


def canonical_phone(phone: Column) -> Column:
    """The last digits of a telephone, whatever its punctuation; NULL if it has too few."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))


def merge_map(clients: DataFrame) -> DataFrame:
    """``client_id, master_id, group_size``: customers who share an e-mail or telephone, directly or through others.

    Every contact links its customers to the smallest id among them, so an
    address shared by very many customers makes one link each and no pairs.
    """
    contacts = F.array(F.struct(F.lit("email"), F.nullif(canonical_email(F.col("email")), F.lit(""))), F.struct(F.lit("phone"), canonical_phone(F.col("telephone"))))
    held = clients.select("client_id", F.inline(contacts).alias("kind", "contact")).where("contact is not null")
    first = held.groupBy("kind", "contact").agg(F.min("client_id").alias("first_id"))
    roots = smallest_linked(held.join(first, ["kind", "contact"]).select("client_id", "first_id"))
    mapped = clients.select("client_id").join(roots.withColumnRenamed("id", "client_id"), "client_id", "left")
    mapped = mapped.select("client_id", F.coalesce("root", "client_id").alias("master_id"))
    return mapped.join(mapped.groupBy("master_id").agg(F.count("*").alias("group_size")), "master_id").select("client_id", "master_id", "group_size")


def customer_merge_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer with the id that stands for all registrations of the same person."""
    return merge_map(read_table(spark, base_dir, "dim_clients"))


CUSTOMER_MERGE_MAP_SQL = f"""
WITH RECURSIVE k AS (
  SELECT client_id, 'e' || lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS contact FROM dim_clients
  WHERE regexp_replace(email, '^\\s+|\\s+$', '', 'g') <> ''
  UNION ALL
  SELECT client_id, 'p' || right(regexp_replace(telephone, '[^0-9]', '', 'g'), {PHONE_DIGITS}) FROM dim_clients
  WHERE length(regexp_replace(telephone, '[^0-9]', '', 'g')) >= {PHONE_DIGITS}),
r AS (SELECT client_id, client_id AS other FROM dim_clients
      UNION
      SELECT r.client_id, b.client_id FROM r JOIN k a ON a.client_id = r.other JOIN k b ON b.contact = a.contact)
SELECT client_id, min(other) AS master_id, count(*) AS group_size FROM r GROUP BY client_id
"""


def run_consolidation(clients: DataFrame, fact: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the customer dimension with one row per person, and the fact table with the surviving ids; returns both paths.

    Each attribute is that of the most recently modified registration that has one.
    """
    spark = clients.sparkSession
    merge_map(clients).write.mode("overwrite").parquet(f"{out_dir}/merge_map")
    mapped = spark.read.parquet(f"{out_dir}/merge_map")
    recent = F.struct("date_modification", -F.col("client_id"))
    merged = clients.join(mapped, "client_id").groupBy("master_id").agg(
        *[F.max_by(a, F.when(F.col(a).isNotNull(), recent)).alias(a) for a in ATTRIBUTES],
        F.min("date_chargement").alias("date_chargement"), F.max("date_modification").alias("date_modification"), F.count("*").alias("customers"),
    )
    merged.withColumnRenamed("master_id", "client_id").write.mode("overwrite").parquet(f"{out_dir}/dim_clients")
    moved = mapped.where("client_id <> master_id").select("client_id", "master_id")
    sales = fact.join(moved, "client_id", "left").withColumn("client_id", F.coalesce("master_id", "client_id"))
    sales.select(fact.columns).write.mode("overwrite").parquet(f"{out_dir}/fact_ventes")
    return f"{out_dir}/dim_clients", f"{out_dir}/fact_ventes"


def customer_consolidation(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per person, with the sales of all their registrations."""
    tables = [read_table(spark, base_dir, t) for t in ("dim_clients", "fact_ventes")]
    people, fact = map(spark.read.parquet, run_consolidation(*tables, work_dir(spark, "consolidation")))
    sales = fact.groupBy("client_id").agg(F.count("*").alias("sales"), F.sum("montant_total").alias("revenue"))
    amount = F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue")
    return people.join(sales, "client_id", "left").select("client_id", *ATTRIBUTES, "customers", F.coalesce("sales", F.lit(0)).cast("bigint").alias("sales"), amount)


CUSTOMER_CONSOLIDATION_SQL = f"""
WITH m AS ({CUSTOMER_MERGE_MAP_SQL}),
d AS (SELECT t.*, m.master_id FROM dim_clients t JOIN m ON m.client_id = t.client_id),
p AS (SELECT master_id, count(*) AS customers,
      {', '.join(f'first({a} ORDER BY date_modification DESC NULLS LAST, client_id) FILTER (WHERE {a} IS NOT NULL) AS {a}' for a in ATTRIBUTES)}
      FROM d GROUP BY master_id),
s AS (SELECT m.master_id, count(*) AS sales, sum(montant_total) AS revenue FROM fact_ventes f JOIN m ON m.client_id = f.client_id GROUP BY 1)
SELECT p.master_id AS client_id, {', '.join(ATTRIBUTES)}, customers, coalesce(sales, 0) AS sales, CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue
FROM p LEFT JOIN s ON s.master_id = p.master_id
"""


# --- segments -------------------------------------------------------------------


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every known buying customer, scored from 1 to 5 by how recently, how often and for how much they bought."""
    buyers = (
        read_table(spark, base_dir, "fact_ventes")
        .where("client_id <> -1")
        .groupBy("client_id")
        .agg(F.max("date_vente").alias("last_sale"), F.count("*").alias("sales"), F.coalesce(F.sum("montant_total"), F.lit(0)).cast("decimal(22,2)").alias("revenue"))
    )
    path = work_dir(spark, "buyers")
    buyers.write.parquet(path)
    scored = spark.read.parquet(path)
    n = max(1, scored.count())
    for value, score in (("last_sale", "recency_score"), ("sales", "frequency_score"), ("revenue", "revenue_score")):
        scored = with_score(scored, value, score, n)
    return scored


CUSTOMER_RFM_SQL = """
WITH b AS (SELECT client_id, max(date_vente) AS last_sale, count(*) AS sales, CAST(coalesce(sum(montant_total), 0) AS DECIMAL(22,2)) AS revenue
           FROM fact_ventes WHERE client_id <> -1 GROUP BY client_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_sale NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM b
"""
