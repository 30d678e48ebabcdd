"""Customer history, merged registrations and segments, against SQL and worked examples."""

import datetime as dt
import random

import pytest

from nightload.operators.components import smallest_linked
from nightload.operators.ranking import with_score
from nightload.plans import customer_base as base
from nightload.schema import DIM_CLIENTS
from tests.conftest import assert_same_rows

CLIENTS = "client_id long, nom string, email string, telephone string, date_chargement timestamp_ntz"
T = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("name", ["customer_merge_map", "customer_consolidation", "customer_rfm", "dim_clients_history"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    if (name, which) == ("dim_clients_history", "odd_dir"):
        pytest.skip("the odd log holds an unusable read")
    folder = request.getfixturevalue(which)
    assert assert_same_rows(getattr(base, name)(spark, folder), getattr(base, f"{name.upper()}_SQL"), folder)


def clients(spark, rows):
    # made-up customers
    return DIM_CLIENTS.conform(spark.createDataFrame([(*r, T) for r in rows], CLIENTS))


def test_history_over_three_nights(spark, scratch_dir):
    nights = [
        [(1, "Ann", "a@x", None), (2, "Bo", None, None), (4, "new", None, None)],
        [(1, "Ann", "a@x", None), (2, "Bo", None, None), (4, "new", None, None)],
        [(1, "Ann", None, None), (3, "Cy", "c@x", "1")],
    ]
    dimension = clients(spark, [(1, "ann", "a@x", None), (2, "Bo", None, None), (3, "Cy", "c@x", "1")])
    for night, rows in enumerate(nights, 1):
        path = base.run_clients_history(spark, scratch_dir, dimension, clients(spark, rows), T + dt.timedelta(night))
        day = {None: None} | {T + dt.timedelta(d): d for d in range(4)}
        found = {(r.client_id, r.nom, r.email, day[r.valid_from], day[r.valid_to]) for r in spark.read.parquet(path).collect()}
        want = {(1, "ann", "a@x", 0, 1), (1, "Ann", "a@x", 1, None), (2, "Bo", None, 0, None), (3, "Cy", "c@x", 0, None), (4, "new", None, 1, None)}
        if night == 3:
            want = want - {(1, "Ann", "a@x", 1, None)} | {(1, "Ann", "a@x", 1, 3), (1, "Ann", None, 3, None)}
        assert found == want


def test_long_chains_and_shared_addresses(spark):
    chain = [*range(1, 301)]
    random.Random(1).shuffle(chain)  # neighbours share a telephone or an e-mail in turn
    rows = [(c, "n", f" Mail{(i + 1) // 2}@X ", f"+33 (0)6 {i // 2:08d}") for i, c in enumerate(chain)]
    rows += [(1000 + i, "n", "info@shop", None) for i in range(400)] + [(2000, "n", " ", "12345678"), (2001, "n", "", "12345678")]
    found = {r.client_id: (r.master_id, r.group_size) for r in base.merge_map(clients(spark, rows)).collect()}
    assert found == {i: (1, 300) for i in chain} | {1000 + i: (1000, 400) for i in range(400)} | {2000: (2000, 1), 2001: (2001, 1)}


def test_links_of_nothing(spark):
    assert smallest_linked(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def test_equal_values_score_alike(spark):
    rows = spark.createDataFrame([(None,), (1,), (1,), (1,), (1,), (1,), (2,), (3,), (3,), (9,)], "v int")
    assert sorted((r.v or 0, r.score) for r in with_score(rows, "v", "score", 10).collect()) == [(0, 1), *[(1, 1)] * 5, (2, 4), (3, 4), (3, 4), (9, 5)]
