"""The parsing rules written as SQL text, to state expected results in SQL.

These fragments build the ``*_SQL`` statements that sit beside each
report.  They express the same rules as ``nightload.functions`` in the SQL
dialect of DuckDB, so that an independent engine can check the Spark jobs.
"""

from __future__ import annotations

from nightload.functions.tokens import NULL_TOKENS

TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def untoken(c: str) -> str:
    return f"CASE WHEN {c} IN ({TOKENS_SQL}) THEN NULL ELSE {c} END"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def numeric(x: str) -> str:
    return f"regexp_full_match({strip(x)}, '[+-]?[0-9]+(\\.[0-9]+)?')"


def whole(x: str) -> str:
    return f"regexp_full_match({strip(x)}, '[+-]?[0-9]+(\\.0+)?')"


def intpart(x: str) -> str:
    return (
        f"CASE WHEN {numeric(x)} THEN "
        f"TRY_CAST(regexp_extract({strip(x)}, '^[+-]?[0-9]+') AS BIGINT) END"
    )


def decimal(x: str) -> str:
    return f"CASE WHEN {numeric(x)} THEN TRY_CAST({strip(x)} AS DECIMAL(20,8)) END"


def mixed_date(x: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END, "
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(coalesce(try_strptime({x}, '%d/%m/%Y'), try_strptime({x}, '%m/%d/%Y')) AS DATE) END)"
    )


SALES_CELLS = [
    "vente_id",
    "date_vente",
    "produit_id",
    "client_id",
    "quantite",
    "prix_unitaire",
    "canal",
    "commentaire",
]

SALES_EXTRACT = (
    "SELECT file_name, line_no, "
    + ", ".join(f"{untoken(c)} AS {c}" for c in SALES_CELLS)
    + " FROM ventes_csv"
)

# First line per whole-number sale id, with copies and the verdict of the rules.
SALES_JUDGED = f"""
WITH e AS ({SALES_EXTRACT}),
k AS (SELECT *, {intpart('vente_id')} AS vente_key FROM e WHERE {whole('vente_id')}),
r AS (SELECT *, row_number() OVER (PARTITION BY vente_key ORDER BY file_name, line_no) AS rn,
             count(*) OVER (PARTITION BY vente_key) AS copies FROM k)
SELECT *, CASE
    WHEN {mixed_date('date_vente')} IS NULL THEN 'bad_date'
    WHEN NOT coalesce({whole('quantite')}, false) OR {intpart('quantite')} < 0 THEN 'bad_quantity'
    WHEN {decimal('prix_unitaire')} IS NULL THEN 'bad_price'
    WHEN canal IS NULL THEN 'missing_channel'
    WHEN (produit_id IS NOT NULL AND NOT {numeric('produit_id')})
      OR (client_id IS NOT NULL AND NOT {numeric('client_id')}) THEN 'bad_reference'
    ELSE 'kept' END AS reason
FROM r WHERE rn = 1
"""

CLEAN_SALES_WIDE = f"""
SELECT vente_key AS vente_id, {mixed_date('date_vente')} AS date_vente,
       coalesce({intpart('produit_id')}, -1) AS produit_id,
       coalesce({intpart('client_id')}, -1) AS client_id,
       {intpart('quantite')} AS quantite,
       {decimal('prix_unitaire')} AS raw_price,
       round_even({decimal('prix_unitaire')}, 2) AS prix_unitaire,
       substring(canal, 1, 50) AS canal,
       round_even(CAST({intpart('quantite')} AS INTEGER) * {decimal('prix_unitaire')}, 2) AS montant_total,
       file_name, line_no
FROM ({SALES_JUDGED}) j WHERE reason = 'kept'
"""

CLEAN_SALES = f"""
SELECT vente_id, date_vente, produit_id, client_id, CAST(quantite AS INTEGER) AS quantite,
       CAST(prix_unitaire AS DECIMAL(10,2)) AS prix_unitaire, canal,
       CAST(montant_total AS DECIMAL(12,2)) AS montant_total
FROM ({CLEAN_SALES_WIDE}) w
"""
