import datetime as dt

from nightload.schema import FACT_VENTES
from nightload.sources.jdbc import insert_on_conflict_statement, merge_statement, range_options


def test_merge_overwrites_every_column_of_a_matched_key():
    cols = FACT_VENTES.column_names
    sql = merge_statement("fact_ventes", "fact_ventes_staging", "vente_id", cols)
    assert sql.startswith("MERGE INTO fact_ventes t USING fact_ventes_staging s ON t.vente_id = s.vente_id")
    assert "vente_id = s.vente_id," not in sql.split("UPDATE SET")[1]
    assert "montant_total = s.montant_total" in sql and "date_modification = s.date_modification" in sql
    assert sql.endswith("VALUES (" + ", ".join(f"s.{c}" for c in cols) + ")")


def test_insert_on_conflict_form():
    sql = insert_on_conflict_statement("dim_clients", "stg", "client_id", ["client_id", "nom", "email"])
    assert sql == ("INSERT INTO dim_clients (client_id, nom, email) SELECT client_id, nom, email FROM stg "
                   "ON CONFLICT (client_id) DO UPDATE SET nom = EXCLUDED.nom, email = EXCLUDED.email")


def test_updates_keep_the_time_of_the_first_load():
    for build in (merge_statement, insert_on_conflict_statement):
        sql = build("fact_ventes", "stg", "vente_id", FACT_VENTES.column_names)
        assert "date_chargement" not in sql.split("UPDATE SET")[1].split("WHEN NOT")[0]


def test_ranges_over_timestamps_are_text():
    options = range_options("jdbc:none", "stocks", "maj_le", dt.datetime(2025, 12, 1, 6), dt.datetime(2025, 12, 31), 8)
    assert (options["lowerBound"], options["upperBound"]) == ("2025-12-01 06:00:00", "2025-12-31 00:00:00")
