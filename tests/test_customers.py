import json

import pytest
from pyspark.sql import types as T
from nightload.sources import api_pages as api

LOG_SCHEMA = (
    "endpoint string, page int, attempt int, received_at timestamp_ntz, status int, "
    "retry_after string, body string"
)


def _log(spark, responses):
    import datetime as dt

    rows = []
    for i, (page, attempt, status, retry, body) in enumerate(responses):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        rows.append(("ep", page, attempt, dt.datetime(2026, 1, 1, 2, 30, i), status, retry, text))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _records(spark, responses):
    log = _log(spark, responses)
    check = api.page_check(log, api.parsed_pages(log, checkpoint=False))
    return check, api.records(check)


def _item(i, **kw):
    # a made-up customer record for the test
    base = {"id": i, "nom": f"Atelier {i} SARL", "email": f"achats@atelier{i}.example", "telephone": "+32 2 555 01 99",
            "adresse": "Quai aux Briques 48", "ville": "Bruxelles", "code_postal": "1000", "pays": "Belgique",
            "date_inscription": "2025-02-28", "statut": "en attente", "segment": "pro"}
    base.update(kw)
    return base


def test_one_page_two_items(spark):
    check, recs = _records(spark, [(1, 1, 200, None, {"items": [_item(1), _item(2)], "page": 1,
                                                       "total_pages": 1})])
    assert [r["id"] for r in recs.orderBy("pos").collect()] == ["1", "2"]


def test_two_pages_in_order_and_missing_envelope_keys(spark):
    check, recs = _records(spark, [(2, 1, 200, None, {"items": [_item(2)], "page": 2}),
                                   (1, 1, 200, None, {"items": [_item(1)], "page": 1, "total_pages": 2})])
    rows = recs.orderBy("page", "pos").collect()
    assert [(r["page"], r["id"]) for r in rows] == [(1, "1"), (2, "2")]
    _, none = _records(spark, [(1, 1, 200, None, {"page": 1})])
    assert none.count() == 0


def test_retry_then_success_uses_the_successful_body(spark):
    check, recs = _records(spark, [(1, 1, 429, "3", None), (1, 2, 200, None,
                                                            {"items": [_item(7)], "page": 1})])
    assert [r["id"] for r in recs.collect()] == ["7"]
    assert check.collect()[0]["ok_attempt"] == 2


def test_page_never_succeeding_fails(spark):
    check, _ = _records(spark, [(1, a, 429, None, None) for a in range(1, 6)])
    with pytest.raises(api.IncompleteReadError):
        api.require_successful_pages(check)
    late, _ = _records(spark, [(1, a, 429, None, None) for a in range(1, 6)] +
                       [(1, 6, 200, None, {"items": [], "page": 1})])
    with pytest.raises(api.IncompleteReadError):
        api.require_successful_pages(late)


def test_body_disagreeing_with_its_page_is_invalid(spark):
    check, _ = _records(spark, [(1, 1, 200, None, {"items": [], "page": 1, "total_pages": 2}),
                                (2, 1, 200, None, {"items": [], "page": 3}),
                                ])
    valid = {r["page"]: r["valid"] for r in check.collect()}
    assert valid == {1: True, 2: False}
    bad, _ = _records(spark, [(1, 1, 200, None, "not json")])
    assert [r["valid"] for r in bad.collect()] == [False]


def test_number_literals_kept_as_text(spark):
    _, recs = _records(spark, [(1, 1, 200, None, '{"items": [{"id": 42.0, "nom": "A", "code_postal": 75001,'
                                                 ' "statut": true}], "page": 1}')])
    r = recs.collect()[0]
    assert (r["id"], r["code_postal"], r["statut"]) == ("42.0", "75001", "true")


def test_zero_total_pages_expects_no_page(spark):
    check, recs = _records(spark, [(1, 1, 200, None, {"items": [_item(1)], "page": 1, "total_pages": 0})])
    assert check.count() == 0 and recs.count() == 0


def test_page_without_items_counts_zero_items_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        check, _ = _records(spark, [(1, 1, 200, None, {"page": 1})])
        assert [(r["valid"], r["items"]) for r in check.collect()] == [(True, 0)]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


@pytest.mark.parametrize("tail", [" trailing", "}", "]", ', {"page": 1}', " {}"])
def test_text_behind_the_object_makes_a_body_invalid(spark, tail):
    body = json.dumps({"items": [_item(1)], "page": 1})
    check, _ = _records(spark, [(1, 1, 200, None, body + tail)])
    assert [r["valid"] for r in check.collect()] == [False]
    check, _ = _records(spark, [(1, 1, 200, None, f" {body}\n")])
    assert [r["valid"] for r in check.collect()] == [True]
