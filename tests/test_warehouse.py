import datetime as dt

import pytest

from nightload.operators import quality


def test_quality_gate_reports_every_failure(spark):
    fact = spark.createDataFrame([], "date_vente date, quantite int, prix_unitaire decimal(10,2), canal string")
    clients = spark.createDataFrame([("a",), (None,)], "nom string")
    produits = spark.createDataFrame([("",)], "nom string")
    report = quality.quality_report({"fact_ventes": fact, "dim_clients": clients, "dim_produits": produits})
    assert report.count() == 9
    with pytest.raises(quality.QualityCheckError) as err:
        quality.enforce(report)
    assert len(err.value.failures) == 2
    assert "fact_ventes non_empty" in str(err.value) and "dim_clients.nom no_nulls" in str(err.value)


def test_audit_checks(spark):
    t0, t1 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    df = spark.createDataFrame([(t0, t1), (t1, t0), (None, t1), (t0, dt.datetime(2030, 1, 1))],
                               "date_chargement timestamp_ntz, date_modification timestamp_ntz")
    rows = {r["check_name"]: r["violations"] for r in
            quality.audit_time_report({"t": df}, dt.datetime(2026, 1, 1)).collect()}
    assert rows == {"no_first_load": 1, "no_modification": 0, "modified_before_load": 1, "in_future": 1}
