"""The nightly load jobs: sales fact, customer and product dimensions, full refresh.

Every load follows the same steps:

1. build the cleaned batch and write it once to a staging folder, so the
   checks and the upsert read it without recomputing the cleaning;
2. check the batch against the table's declared constraints (and key
   uniqueness) — any violation raises before the target is touched;
3. write the rejected input rows, with their reasons, as a quarantine table;
4. compute the upserted table and write it to a new location named by the
   caller; the current table is replaced only when this succeeded.

Writes use overwrite mode on locations owned by the run, so a rerun after a
stop rebuilds exactly the same tables.  The registered report functions
take ``(spark, base_dir)`` and run a job into a fresh folder of the
session's shared work area.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from nightload.operators import constraints, quality, upsert
from nightload.operators import customer_cleaning as cc
from nightload.operators import sales_cleaning as sc
from nightload.operators import stock_rollup as rollup
from nightload.plans import customers
from nightload.plans import sql_rules as q
from nightload.plans.products import PRODUCT_STOCK_EXTRACT_SQL
from nightload.plans.sales import SALES_CLEANING_COUNTS_SQL
from nightload.schema import DIM_CLIENTS, DIM_PRODUITS, FACT_VENTES, SPECS, TableSpec
from nightload.session import checkpoint_dir, work_dir
from nightload.sources import api_pages as api
from nightload.sources import versions
from nightload.sources.api_http import fetch_and_store
from nightload.sources.csv_lines import read_csv_lines
from nightload.sources.jdbc import read_partitioned
from nightload.sources.tables import read_or_empty, read_table, table_path

SALES_RUN_TIME = dt.datetime(2026, 1, 1, 2, 0, 0)
SALES_RERUN_TIME = dt.datetime(2026, 1, 1, 2, 10, 0)
CUSTOMERS_RUN_TIME = dt.datetime(2026, 1, 1, 2, 30, 0)
PRODUCTS_RUN_TIME = dt.datetime(2026, 1, 1, 3, 0, 0)
REFRESH_RUN_TIME = dt.datetime(2026, 1, 1, 1, 45, 0)
PRODUCT_CHANGE_COLUMNS = [
    "nom",
    "categorie",
    "prix_catalogue",
    "fournisseur",
    "actif",
    "quantite_total_stock",
    "valeur_stock",
    "entrepots_concernes",
]
CLIENT_CHANGE_COLUMNS = [
    "nom",
    "email",
    "telephone",
    "adresse",
    "ville",
    "code_postal",
    "pays",
    "date_inscription",
    "statut",
]


@dataclass(frozen=True)
class LoadResult:
    """What a load wrote, and its counts, taken while it wrote.

    ``removed`` counts the rejected rows by reason; ``read`` is the number of
    source rows; a batch key is ``inserted`` if the table lacked it.
    """

    table: str
    submitted: int
    rejects: str | None
    removed: dict[str, int] = field(default_factory=dict)
    read: int = 0
    inserted: int = 0
    total: int = 0


def load_table(
    spark: SparkSession,
    target: DataFrame,
    batch: DataFrame,
    spec: TableSpec,
    run_time: dt.datetime,
    out_dir: str,
    rejects: DataFrame | None = None,
    reasons: list[str] | None = None,
    staged: bool = False,
    unique: bool = False,
    looked_up: bool = False,
) -> LoadResult:
    """Stage, check and upsert ``batch`` into ``target``; write the result to ``out_dir``.

    A batch that only selects from a written table is ``staged`` already, and
    one that was deduplicated or grouped by key is ``unique`` already.  One with
    the target's first-load times is ``looked_up``.  ``reasons`` are those that ``rejects`` may hold.
    """
    if not staged:
        staged_path = f"{out_dir}/_staging/{spec.name}"
        batch.write.mode("overwrite").parquet(staged_path)
        batch = spark.read.parquet(staged_path)
    constraints.require_no_violations(constraints.violations(spec, batch))
    if not unique:
        upsert.require_unique_keys(batch, spec.key)
    rejects_path, removed = None, {}
    if rejects is not None:
        rejects_path, seen = f"{out_dir}/rejects/{spec.name}", Observation()
        counts = [F.count_if(F.col("reason") == r).alias(r) for r in reasons or []]
        rejects.observe(seen, F.count(F.lit(1)).alias("rows"), *counts).write.mode("overwrite").parquet(rejects_path)
        removed = {r: seen.get[r] for r in reasons or []}
    table_path, written = f"{out_dir}/{spec.name}", Observation()
    table = upsert.upsert(target, batch, spec, run_time, looked_up)
    table.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd").parquet(table_path)
    submitted, total = batch.count(), written.get["rows"]
    return LoadResult(
        table_path, submitted, rejects_path, removed,
        read=submitted + sum(removed.values()), inserted=total - target.count(), total=total,
    )


# --- the three jobs, on DataFrames ------------------------------------------


class MalformedInputError(ValueError):
    """Strict mode: the input holds values the cleaning would only quarantine."""


STRICT_REASONS = ("bad_key", "bad_quantity", "bad_reference")


def run_sales_load(
    spark: SparkSession,
    raw_lines: DataFrame,
    target: DataFrame,
    run_time: dt.datetime,
    out_dir: str,
    strict: bool = False,
) -> LoadResult:
    """Raw sales lines -> cleaned batch -> upserted fact table at ``out_dir``.

    The lines and their verdicts are staged once; the batch and the
    quarantine of rejected lines both read that staged copy.  With
    ``strict`` a malformed sale id, quantity or product/customer id fails
    the load instead of being quarantined.
    """
    lines = sc.sales_extract(raw_lines)
    judged_path = f"{out_dir}/_staging/judged_sales"
    sc.judged_lines(lines, stored=target).write.mode("overwrite").option("compression", "zstd").parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    if oversized := sc.oversized_keys(judged):
        raise constraints.ConstraintViolationError([f"fact_ventes.vente_id range: {oversized} rows"])
    if strict:
        bad = (
            sc.sales_rejects(lines, judged)
            .where(F.col("reason").isin(list(STRICT_REASONS)))
            .select("file_name", "line_no", "reason")
            .limit(20)
            .collect()
        )
        if bad:
            raise MalformedInputError(
                "; ".join(f"{r['file_name']} line {r['line_no']}: {r['reason']}" for r in bad)
            )
    return load_table(
        spark,
        target,
        sc.kept_wide(judged),
        FACT_VENTES,
        run_time,
        out_dir,
        rejects=sc.sales_rejects(lines, judged),
        reasons=sc.REASONS[:-1],
        staged=True,
        unique=True,
        looked_up=True,
    )


def run_sales_load_from_csv(
    spark: SparkSession,
    csv_paths: str | list[str],
    target: DataFrame,
    run_time: dt.datetime,
    out_dir: str,
    multiline: bool = True,
) -> LoadResult:
    """The sales load starting from the day's CSV files (header row, cells as text)."""
    lines = read_csv_lines(spark, csv_paths, sc.CELL_COLUMNS, f"{out_dir}/_staging/raw_csv", multiline)
    return run_sales_load(spark, lines, target, run_time, out_dir)


def run_customers_load_live(
    spark: SparkSession,
    endpoints: list[str],
    target: DataFrame,
    run_time: dt.datetime,
    out_dir: str,
    **api_options,
) -> LoadResult:
    """The customer load starting from the live API.

    Every page is fetched once and stored under ``out_dir/raw_pages``; the
    page check, cleaning and upsert read the stored responses.
    """
    log = fetch_and_store(spark, endpoints, f"{out_dir}/raw_pages", **api_options)
    return run_customers_load(spark, log, target, run_time, out_dir)


def run_customers_load(
    spark: SparkSession, log: DataFrame, target: DataFrame, run_time: dt.datetime, out_dir: str
) -> LoadResult:
    """Recorded API responses -> validated pages -> cleaned customers -> upserted dimension."""
    check = api.page_check(log, api.parsed_pages(log))
    api.require_valid_pages(check)
    records = api.records(check)
    return load_table(
        spark,
        target,
        cc.clean_customers_wide(records),
        DIM_CLIENTS,
        run_time,
        out_dir,
        rejects=cc.customer_rejects(records),
        reasons=cc.REASONS[:-1],
        unique=True,
    )


def run_products_load(
    spark: SparkSession,
    produits: DataFrame,
    stocks: DataFrame,
    target: DataFrame,
    run_time: dt.datetime,
    out_dir: str,
) -> LoadResult:
    """Products and stock rows -> per-product rollup -> upserted dimension."""
    batch = rollup.product_stock_rollup_wide(produits, stocks)
    result = load_table(spark, target, batch, DIM_PRODUITS, run_time, out_dir, unique=True)
    # a product without stock is one row of the extract
    rows = spark.read.parquet(f"{out_dir}/_staging/{DIM_PRODUITS.name}").agg(F.sum(F.greatest("stock_rows", F.lit(1))))
    return replace(result, read=rows.first()[0] or 0)


def read_product_sources_jdbc(
    spark: SparkSession, url: str, properties: dict, partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Products and stock rows from the source database, each read in parallel ranges.

    Products split on their key; stock rows on their update time, since a
    hot product would put all its stock rows in one key range.
    """
    produits = read_partitioned(spark, url, "produits", "produit_id", partitions, properties)
    stocks = read_partitioned(spark, url, "stocks", "maj_le", partitions, properties)
    return produits, stocks


@dataclass(frozen=True)
class Sources:
    """One night's inputs, whatever they were read from.

    Sales lines come from CSV files (``read_csv_lines``) or a table of lines,
    API responses from ``fetch_and_store`` or a recorded log, products and
    stock rows from ``read_product_sources_jdbc`` or a table folder.
    """

    sales_lines: DataFrame
    api_log: DataFrame
    produits: DataFrame
    stocks: DataFrame


def recorded_sources(spark: SparkSession, base_dir: str) -> Sources:
    return Sources(*[read_table(spark, base_dir, t) for t in ("ventes_csv", "clients_api_log", "produits", "stocks")])


def run_loads(
    sources: Sources,
    targets: dict[str, DataFrame],
    run_time: dt.datetime,
    out_dir: str,
    loaded: Callable[[LoadResult, str], None] = lambda result, name: None,
) -> dict[str, LoadResult]:
    """Sales, then customers and products together; ``loaded`` is called after each load that succeeds.

    The customer and product loads are independent and run as concurrent
    Spark jobs from two threads.
    """
    spark = sources.sales_lines.sparkSession
    results = {}

    def load(name: str, job: Callable[..., LoadResult], *inputs: DataFrame) -> None:
        results[name] = job(spark, *inputs, targets[name], run_time, out_dir)
        loaded(results[name], name)

    load("fact_ventes", run_sales_load, sources.sales_lines)
    with ThreadPoolExecutor(max_workers=2) as pool:
        pending = [
            pool.submit(load, "dim_clients", run_customers_load, sources.api_log),
            pool.submit(load, "dim_produits", run_products_load, sources.produits, sources.stocks),
        ]
    for future in pending:
        future.result()
    return {name: results[name] for name in SPECS}


def run_nightly_refresh(
    spark: SparkSession, base_dir: str, run_time: dt.datetime, out_dir: str
) -> tuple[dict[str, LoadResult], DataFrame]:
    """All loads on the tables of one folder, then the quality report.

    A failing load raises before the report; a failing check raises
    :class:`~nightload.operators.quality.QualityCheckError` after all
    three tables were written, which stay in place.
    """
    targets = {name: read_or_empty(spark, table_path(base_dir, name), spec) for name, spec in SPECS.items()}
    results = run_loads(recorded_sources(spark, base_dir), targets, run_time, out_dir)
    report = quality.quality_report({name: spark.read.parquet(r.table) for name, r in results.items()})
    quality.enforce(report)
    return results, report


def run_warehouse_night(
    spark: SparkSession, warehouse: str, sources: Sources, run_time: dt.datetime
) -> tuple[dict[str, LoadResult], DataFrame]:
    """All loads into a lasting warehouse folder, then the quality report, which is not enforced.

    Each table starts from its current version, or empty before its first
    load, and its new version becomes current once its load succeeded.  After
    a failed load the old version stays current.
    """
    targets = {name: versions.current(spark, warehouse, spec) for name, spec in SPECS.items()}
    results = run_loads(
        sources, targets, run_time, versions.new_run(warehouse, run_time),
        loaded=lambda result, name: versions.make_current(spark, warehouse, name, result.table),
    )
    return results, quality.quality_report({name: spark.read.parquet(r.table) for name, r in results.items()})


# --- registered jobs and reports on a table folder --------------------------


def sales_load(spark: SparkSession, base_dir: str, run_time: dt.datetime = SALES_RUN_TIME) -> DataFrame:
    """Tonight's sales upserted into the fact table; returns the new table."""
    out = work_dir(spark, "sales-load")
    r = run_sales_load(
        spark, read_table(spark, base_dir, "ventes_csv"), read_table(spark, base_dir, "fact_ventes"),
        run_time, out,
    )
    return spark.read.parquet(r.table)


def customers_load(
    spark: SparkSession, base_dir: str, run_time: dt.datetime = CUSTOMERS_RUN_TIME
) -> DataFrame:
    """Tonight's API customers upserted into the customer dimension; returns the new table."""
    out = work_dir(spark, "customers-load")
    r = run_customers_load(
        spark, read_table(spark, base_dir, "clients_api_log"),
        read_table(spark, base_dir, "dim_clients"), run_time, out,
    )
    return spark.read.parquet(r.table)


def products_load(
    spark: SparkSession, base_dir: str, run_time: dt.datetime = PRODUCTS_RUN_TIME
) -> DataFrame:
    """Tonight's product rollup upserted into the product dimension; returns the new table."""
    out = work_dir(spark, "products-load")
    r = run_products_load(
        spark, read_table(spark, base_dir, "produits"), read_table(spark, base_dir, "stocks"),
        read_table(spark, base_dir, "dim_produits"), run_time, out,
    )
    return spark.read.parquet(r.table)


def sales_initial_load(
    spark: SparkSession, base_dir: str, run_time: dt.datetime = SALES_RUN_TIME
) -> DataFrame:
    """First load into an empty warehouse: the fact table created with its declared schema."""
    out = work_dir(spark, "sales-initial-load")
    target = read_or_empty(spark, f"{out}/existing/{FACT_VENTES.name}", FACT_VENTES)
    r = run_sales_load(spark, read_table(spark, base_dir, "ventes_csv"), target, run_time, out)
    return spark.read.parquet(r.table)


def sales_reload_same_batch(
    spark: SparkSession,
    base_dir: str,
    first_run: dt.datetime = SALES_RUN_TIME,
    second_run: dt.datetime = SALES_RERUN_TIME,
) -> DataFrame:
    """The same sales batch loaded twice: only the batch keys' modification time moves."""
    lines = read_table(spark, base_dir, "ventes_csv")
    first = run_sales_load(
        spark, lines, read_table(spark, base_dir, "fact_ventes"), first_run,
        work_dir(spark, "sales-reload-1"),
    )
    second = run_sales_load(
        spark, lines, spark.read.parquet(first.table), second_run, work_dir(spark, "sales-reload-2")
    )
    return spark.read.parquet(second.table)


def nightly_refresh(
    spark: SparkSession, base_dir: str, run_time: dt.datetime = REFRESH_RUN_TIME
) -> DataFrame:
    """All three loads at one run time, then the quality report of the new tables."""
    _, report = run_nightly_refresh(spark, base_dir, run_time, work_dir(spark, "nightly-refresh"))
    return report


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every declared rule of the three tonight's batches, with its violation count."""
    lines = sc.sales_extract(read_table(spark, base_dir, "ventes_csv"))
    batches = [
        (FACT_VENTES, sc.clean_sales_wide(lines)),
        (DIM_CLIENTS, cc.clean_customers_wide(customers.api_records(spark, base_dir))),
        (
            DIM_PRODUITS,
            rollup.product_stock_rollup_wide(
                read_table(spark, base_dir, "produits"), read_table(spark, base_dir, "stocks")
            ),
        ),
    ]
    out = None
    for spec, batch in batches:
        part = constraints.violations(spec, batch)
        out = part if out is None else out.unionByName(part)
    return out


def fact_upsert_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """What tonight's sales upsert does: submitted, inserted, updated, changed, untouched."""
    checkpoint_dir(spark)
    batch = sc.clean_sales(sc.sales_extract(read_table(spark, base_dir, "ventes_csv"))).checkpoint()
    return upsert.upsert_summary(read_table(spark, base_dir, "fact_ventes"), batch, FACT_VENTES)


def dim_clients_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per existing customer re-sent by the API, the columns the overwrite changes."""
    checkpoint_dir(spark)
    batch = cc.clean_customers(customers.api_records(spark, base_dir)).checkpoint()
    return upsert.changed_columns(
        read_table(spark, base_dir, "dim_clients"), batch, DIM_CLIENTS, CLIENT_CHANGE_COLUMNS
    )


def dim_produits_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product already in the dimension, the columns tonight's rollup overwrites."""
    checkpoint_dir(spark)
    batch = rollup.product_stock_rollup(
        read_table(spark, base_dir, "produits"), read_table(spark, base_dir, "stocks")
    ).checkpoint()
    return upsert.changed_columns(
        read_table(spark, base_dir, "dim_produits"), batch, DIM_PRODUITS, PRODUCT_CHANGE_COLUMNS
    )


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sale date, how tonight's updates of stored sales move the stored revenue.

    For every sale already in the fact table and re-sent tonight, its new
    amount counts on its new date and its stored amount is taken off its
    stored date (a correction may move a sale to another day).  New sales
    are not restatements and are left out.
    """
    checkpoint_dir(spark)
    batch = sc.clean_sales(sc.sales_extract(read_table(spark, base_dir, "ventes_csv"))).checkpoint()
    cols = ["date_vente", "montant_total"]
    matched = upsert.matched_target(
        read_table(spark, base_dir, "fact_ventes"), batch, FACT_VENTES, cols
    )
    pairs = batch.select("vente_id", *cols).join(matched, "vente_id", "inner")
    zero = F.lit(0).cast("decimal(12,2)")
    moves = pairs.select(
        F.col("date_vente"), F.coalesce(F.col("montant_total"), zero).alias("delta"),
        F.lit(1).alias("in_new"), F.lit(0).alias("in_old"),
    ).unionByName(
        pairs.select(
            F.col("_t_date_vente").alias("date_vente"),
            (-F.coalesce(F.col("_t_montant_total"), zero)).alias("delta"),
            F.lit(0).alias("in_new"), F.lit(1).alias("in_old"),
        )
    )
    return moves.groupBy("date_vente").agg(
        F.sum("in_new").cast("bigint").alias("updated_sales"),
        F.sum("in_old").cast("bigint").alias("previous_sales"),
        F.sum("delta").cast("decimal(22,2)").alias("revenue_change"),
    )


# --- The same results in SQL -------------------------------------------------


def _ts(t: dt.datetime) -> str:
    return f"TIMESTAMP '{t:%Y-%m-%d %H:%M:%S}'"


PRODUCT_ROLLUP_WIDE = """
SELECT p.produit_id, any_value(p.nom) AS nom, any_value(p.categorie) AS categorie,
       any_value(p.prix_catalogue) AS prix_catalogue, any_value(p.fournisseur) AS fournisseur,
       any_value(p.actif) AS actif,
       sum(coalesce(s.quantite_dispo, 0)) AS quantite_total_stock,
       round_even(sum(coalesce(s.quantite_dispo, 0) * coalesce(p.prix_catalogue, 0)), 2) AS valeur_stock,
       coalesce(array_to_string(list_sort(list_distinct(
                list(s.entrepot) FILTER (WHERE s.quantite_dispo > 0))), ', '), '') AS entrepots_concernes
FROM produits p LEFT JOIN stocks s ON s.produit_id = p.produit_id
GROUP BY p.produit_id
"""


def upsert_sql(spec: TableSpec, batch_sql: str, run_time: dt.datetime, target: str | None = None) -> str:
    """SQL of the upserted table: target rows not in the batch, plus the batch rows."""
    key = spec.key
    cols = spec.business_columns
    casts = ", ".join(f"CAST(b.{c} AS {spec.type_of(c).upper()}) AS {c}" for c in cols)
    tcols = ", ".join(cols + list(spec.audit))
    target = target or spec.name
    return f"""
WITH b AS ({batch_sql}), t AS (SELECT {tcols} FROM {target})
SELECT {tcols} FROM t WHERE {key} NOT IN (SELECT {key} FROM b)
UNION ALL
SELECT {casts}, coalesce(t.date_chargement, {_ts(run_time)}) AS date_chargement,
       {_ts(run_time)} AS date_modification
FROM b LEFT JOIN t ON t.{key} = b.{key}
"""


def violations_sql(spec: TableSpec, batch_sql: str) -> str:
    """SQL of the constraint report of one batch."""
    parts = []
    for c, rule, cond in (
        [(c, "not_null", f"{c} IS NULL") for c in spec.not_null]
        + [(c, "max_length", f"length({c}) > {n}") for c, n in spec.max_length]
        + [(c, "range", f"{c} IS NOT NULL AND TRY_CAST({c} AS {t.upper()}) IS NULL") for c, t in spec.ranges]
    ):
        parts.append(
            f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, '{rule}' AS rule, "
            f"count(*) FILTER (WHERE {cond}) AS violations, "
            f"count(*) FILTER (WHERE {cond}) = 0 AS passed FROM b"
        )
    return f"SELECT * FROM (WITH b AS ({batch_sql}) " + " UNION ALL ".join(parts) + ")"


SALES_LOAD_SQL = upsert_sql(FACT_VENTES, q.CLEAN_SALES, SALES_RUN_TIME)

SALES_INITIAL_LOAD_SQL = f"""
SELECT vente_id, date_vente, produit_id, client_id, quantite, prix_unitaire, canal, montant_total,
       {_ts(SALES_RUN_TIME)} AS date_chargement, {_ts(SALES_RUN_TIME)} AS date_modification
FROM ({q.CLEAN_SALES}) c
"""

SALES_RELOAD_SAME_BATCH_SQL = upsert_sql(
    FACT_VENTES, q.CLEAN_SALES, SALES_RERUN_TIME, target=f"({SALES_LOAD_SQL})"
)

CUSTOMERS_LOAD_SQL = upsert_sql(
    DIM_CLIENTS, customers.CLEAN_CUSTOMERS_SQL, CUSTOMERS_RUN_TIME
)

PRODUCTS_LOAD_SQL = upsert_sql(DIM_PRODUITS, PRODUCT_ROLLUP_WIDE, PRODUCTS_RUN_TIME)

CONSTRAINT_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        violations_sql(FACT_VENTES, q.CLEAN_SALES_WIDE),
        violations_sql(DIM_CLIENTS, customers.CLEAN_CUSTOMERS_SQL),
        violations_sql(DIM_PRODUITS, PRODUCT_ROLLUP_WIDE),
    ]
)

FACT_UPSERT_SUMMARY_SQL = f"""
WITH b AS ({q.CLEAN_SALES}),
j AS (SELECT b.*, t.vente_id IS NOT NULL AS in_target,
             t.vente_id IS NOT NULL AND (
               b.date_vente IS DISTINCT FROM t.date_vente OR b.produit_id IS DISTINCT FROM t.produit_id
               OR b.client_id IS DISTINCT FROM t.client_id OR b.quantite IS DISTINCT FROM t.quantite
               OR b.prix_unitaire IS DISTINCT FROM t.prix_unitaire OR b.canal IS DISTINCT FROM t.canal
               OR b.montant_total IS DISTINCT FROM t.montant_total) AS changed
      FROM b LEFT JOIN fact_ventes t ON t.vente_id = b.vente_id)
SELECT count(*) AS submitted, count(*) FILTER (WHERE NOT in_target) AS inserted,
       count(*) FILTER (WHERE in_target) AS updated, count(*) FILTER (WHERE changed) AS changed,
       (SELECT count(*) FROM fact_ventes WHERE vente_id NOT IN (SELECT vente_id FROM b)) AS untouched
FROM j
"""

DIM_CLIENTS_CHANGES_SQL = (
    "WITH b AS ("
    + customers.CLEAN_CUSTOMERS_SQL
    + "), j AS (SELECT b.client_id, list_filter(["
    + ", ".join(
        f"CASE WHEN b.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in CLIENT_CHANGE_COLUMNS
    )
    + "], lambda x: x IS NOT NULL) AS changed_columns, CAST("
    + " + ".join(
        f"(CASE WHEN b.{c} IS DISTINCT FROM t.{c} AND b.{c} IS NULL THEN 1 ELSE 0 END)"
        for c in CLIENT_CHANGE_COLUMNS
    )
    + " AS INTEGER) AS erased FROM b JOIN dim_clients t ON t.client_id = b.client_id) "
    + "SELECT * FROM j WHERE len(changed_columns) > 0"
)


def _report_sql(tables: dict[str, str]) -> str:
    parts = [
        f"SELECT '{t}' AS table_name, CAST(NULL AS VARCHAR) AS column_name, 'non_empty' AS check_name, "
        f"count(*) AS observed, count(*) > 0 AS passed FROM ({tables[t]})"
        for t in quality.NO_NULL_COLUMNS
    ]
    parts += [
        f"SELECT '{t}', '{c}', 'no_nulls', count(*) FILTER (WHERE {c} IS NULL), "
        f"count(*) FILTER (WHERE {c} IS NULL) = 0 FROM ({tables[t]})"
        for t, cols in quality.NO_NULL_COLUMNS.items()
        for c in cols
    ]
    return " UNION ALL ".join(parts)


NIGHTLY_REFRESH_SQL = _report_sql(
    {
        "fact_ventes": upsert_sql(FACT_VENTES, q.CLEAN_SALES, REFRESH_RUN_TIME),
        "dim_clients": upsert_sql(DIM_CLIENTS, customers.CLEAN_CUSTOMERS_SQL, REFRESH_RUN_TIME),
        "dim_produits": upsert_sql(DIM_PRODUITS, PRODUCT_ROLLUP_WIDE, REFRESH_RUN_TIME),
    }
)


def _changes_sql(batch_sql: str, table: str, key: str, columns: list[str]) -> str:
    return (
        "WITH b AS ("
        + batch_sql
        + f"), j AS (SELECT b.{key}, list_filter(["
        + ", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in columns)
        + "], lambda x: x IS NOT NULL) AS changed_columns, CAST("
        + " + ".join(
            f"(CASE WHEN b.{c} IS DISTINCT FROM t.{c} AND b.{c} IS NULL THEN 1 ELSE 0 END)" for c in columns
        )
        + f" AS INTEGER) AS erased FROM b JOIN {table} t ON t.{key} = b.{key}) "
        + "SELECT * FROM j WHERE len(changed_columns) > 0"
    )


DIM_PRODUITS_CHANGES_SQL = _changes_sql(
    PRODUCT_ROLLUP_WIDE.replace(
        "sum(coalesce(s.quantite_dispo, 0)) AS quantite_total_stock",
        "CAST(sum(coalesce(s.quantite_dispo, 0)) AS INTEGER) AS quantite_total_stock",
    ).replace(
        "round_even(sum(coalesce(s.quantite_dispo, 0) * coalesce(p.prix_catalogue, 0)), 2) AS valeur_stock",
        "CAST(round_even(sum(coalesce(s.quantite_dispo, 0) * coalesce(p.prix_catalogue, 0)), 2) "
        "AS DECIMAL(15,2)) AS valeur_stock",
    ),
    "dim_produits",
    "produit_id",
    PRODUCT_CHANGE_COLUMNS,
)


REVENUE_RESTATEMENTS_SQL = f"""
WITH b AS ({q.CLEAN_SALES}),
p AS (SELECT b.date_vente AS new_date, coalesce(b.montant_total, 0) AS new_amount,
             t.date_vente AS old_date, coalesce(t.montant_total, 0) AS old_amount
      FROM b JOIN fact_ventes t ON t.vente_id = b.vente_id),
m AS (SELECT new_date AS date_vente, new_amount AS delta, 1 AS in_new, 0 AS in_old FROM p
      UNION ALL
      SELECT old_date, -old_amount, 0, 1 FROM p)
SELECT date_vente, CAST(sum(in_new) AS BIGINT) AS updated_sales, CAST(sum(in_old) AS BIGINT) AS previous_sales,
       CAST(sum(delta) AS DECIMAL(22,2)) AS revenue_change
FROM m GROUP BY date_vente
"""


def warehouse_two_nights(
    spark: SparkSession, base_dir: str, second_night_from: str = "ventes_20251231"
) -> DataFrame:
    """Two nights from an empty warehouse: what each load submitted, inserted and updated.

    The first night gets the sales files named before ``second_night_from``,
    the second one the others; customers and products are the same.
    """
    warehouse = work_dir(spark, "warehouse")
    sources = recorded_sources(spark, base_dir)
    second = F.col("file_name") >= second_night_from
    rows, before = [], dict.fromkeys(SPECS, 0)
    for night, lines in enumerate((sources.sales_lines.where(~second), sources.sales_lines.where(second)), 1):
        run_time = REFRESH_RUN_TIME + dt.timedelta(days=night - 1)
        results, report = run_warehouse_night(spark, warehouse, replace(sources, sales_lines=lines), run_time)
        report.write.parquet(f"{warehouse}/quality/night={night}")
        for name, result in results.items():
            total = spark.read.parquet(result.table).count()
            inserted = total - before[name]
            rows.append((night, name, result.submitted, inserted, result.submitted - inserted, total))
            before[name] = total
    return spark.createDataFrame(
        rows, "night int, table_name string, submitted bigint, inserted bigint, updated bigint, total_rows bigint"
    )


def log_loads(spark: SparkSession, path: str, results: dict[str, LoadResult], run_time: dt.datetime) -> DataFrame:
    """Add the counts of a night's loads to the log table at ``path``, and return them.

    A run that is repeated replaces its own counts.
    """
    rows = [
        (name, measure, n)
        for name, r in results.items()
        for measure, n in {
            "read": r.read, **r.removed, "submitted": r.submitted, "inserted": r.inserted,
            "updated": r.submitted - r.inserted, "total": r.total,
        }.items()
    ]
    counts = spark.createDataFrame(rows, "table_name string, measure string, row_count bigint")
    counts.coalesce(1).write.mode("overwrite").parquet(f"{path}/run_time={run_time:%Y-%m-%dT%H.%M.%S}")
    return counts


def nightly_load_log(spark: SparkSession, base_dir: str, run_time: dt.datetime = REFRESH_RUN_TIME) -> DataFrame:
    """Rows read, removed by reason, submitted, inserted and updated by each of tonight's loads."""
    out = work_dir(spark, "nightly-load-log")
    targets = {name: read_table(spark, base_dir, name) for name in SPECS}
    return log_loads(spark, f"{out}/load_log", run_loads(recorded_sources(spark, base_dir), targets, run_time, out), run_time)


def _log_sql(table: str, read: str, removed: str, batch: str) -> str:
    key = SPECS[table].key
    known = f"(SELECT count(*) FROM ({batch}) b WHERE {key} IN (SELECT {key} FROM {table}))"
    submitted = f"(SELECT count(*) FROM ({batch}) b)"
    measures = {
        "read": f"(SELECT count(*) FROM ({read}) r)", "submitted": submitted, "inserted": f"{submitted} - {known}", "updated": known,
        "total": f"(SELECT count(*) FROM {table}) + {submitted} - {known}",
    }
    parts = [f"SELECT '{table}' AS table_name, '{m}' AS measure, CAST({n} AS BIGINT) AS row_count" for m, n in measures.items()]
    return " UNION ALL ".join([*parts, *([f"SELECT '{table}', * FROM ({removed}) c WHERE reason <> 'kept'"] if removed else [])])


NIGHTLY_LOAD_LOG_SQL = " UNION ALL ".join(
    [
        _log_sql("fact_ventes", "SELECT * FROM ventes_csv", SALES_CLEANING_COUNTS_SQL, q.CLEAN_SALES),
        _log_sql("dim_clients", customers.CUSTOMER_API_RECORDS_SQL, customers.CUSTOMERS_CLEANING_COUNTS_SQL, customers.CLEAN_CUSTOMERS_SQL),
        _log_sql("dim_produits", PRODUCT_STOCK_EXTRACT_SQL, "", PRODUCT_ROLLUP_WIDE),
    ]
)
