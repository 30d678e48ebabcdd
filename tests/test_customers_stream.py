"""The API's pages as a stream: micro-batches and stops must not change the dimension."""

import datetime as dt
import json

import pytest

from nightload.operators.upsert import run_timestamp
from nightload.plans.loads import run_customers_load
from nightload.schema import DIM_CLIENTS
from nightload.sources.api_http import PagedApiStreamReader, read_api_pages
from nightload.streaming.customers_stream import pages_read, run_customers_stream

OPTS = {"transport": "tests.fake_api:transport", "pauseSeconds": 0, "defaultRetryAfter": 0}
SHARDS = ["fake://repeats-a", "fake://repeats-b"]
BUSINESS = DIM_CLIENTS.business_columns


def customers(df):
    return sorted(map(tuple, df.select(*BUSINESS).collect()))


@pytest.fixture(scope="module")
def target(spark):
    # made-up customers: one that the API sends again, one that it doesn't know
    rows = spark.createDataFrame([(2, "Old Name"), (900, "Only Here")], "client_id bigint, nom string")
    return DIM_CLIENTS.conform(rows.withColumns({c: run_timestamp("2020-01-01 00:00:00") for c in DIM_CLIENTS.audit}))


@pytest.fixture(scope="module")
def loaded_at_once(spark, target, tmp_path_factory):
    log = read_api_pages(spark, SHARDS, **OPTS)
    out = str(tmp_path_factory.mktemp("load"))
    return customers(spark.read.parquet(run_customers_load(spark, log, target, dt.datetime(2026, 1, 1), out).table))


@pytest.mark.parametrize("pages", [3, 1000])
def test_any_size_of_micro_batches_gives_the_load_of_all_pages(spark, target, loaded_at_once, scratch_dir, pages):
    result = run_customers_stream(spark, SHARDS, target, scratch_dir, pages_per_batch=pages, **OPTS)
    assert customers(result) == loaded_at_once
    first_load = {r.client_id: r.date_chargement.year for r in result.collect()}
    assert first_load[2] == first_load[900] == 2020 and first_load[1] > 2020
    names = {r.client_id: r.nom for r in result.collect()}
    assert names[1] == "repeats-a page 1" and names[900] == "Only Here"


def test_a_stopped_read_goes_on_at_the_first_missing_page(spark, target, loaded_at_once, scratch_dir, tmp_path):
    log = tmp_path / "requests"
    opts = OPTS | {"transport": "tests.fake_api:breaking_transport"}
    shards = [f"{s}?log={log}" for s in SHARDS]
    with pytest.raises(Exception, match="HTTP 500"):
        run_customers_stream(spark, shards, target, scratch_dir, pages_per_batch=2, readers=1, **opts)
    assert pages_read(spark, scratch_dir) == {shards[0]: 4}
    before = log.read_text().split()
    (tmp_path / "requests.mended").touch()
    result = run_customers_stream(spark, shards, target, scratch_dir, pages_per_batch=2, readers=1, **opts)
    assert customers(result) == loaded_at_once
    again = log.read_text().split()[len(before):]
    # page 1 tells the number of pages; none of the others is asked for again
    assert {p for p in again if p.startswith("repeats-a")} == {"repeats-a:1", "repeats-a:5"}
    assert customers(run_customers_stream(spark, shards, target, scratch_dir, **opts)) == loaded_at_once


def test_offsets_take_endpoints_one_after_another():
    options = {"endpoints": ",".join(SHARDS), "pagesPerBatch": "4", **OPTS}
    reader = PagedApiStreamReader(options)
    start, seen = reader.initialOffset(), []
    while (end := reader.latestOffset()) != start:
        seen += [(p.endpoint[-1], n) for p in reader.partitions(start, end) for n in range(p.first, p.last + 1)]
        start = end
    assert sorted(seen) == [(s, n) for s in "ab" for n in range(1, 6)]
    assert start == dict.fromkeys(SHARDS, 5)
    assert PagedApiStreamReader(options | {"after": json.dumps(start)}).latestOffset() == start


def test_growing_micro_batches_are_few():
    reader = PagedApiStreamReader({"endpoints": ",".join(SHARDS), "pagesPerBatch": "1", "growing": "True", **OPTS})
    start, read = reader.initialOffset(), []
    while (end := reader.latestOffset()) != start:
        read.append(sum(p.last - p.first + 1 for p in reader.partitions(start, end)))
        start = end
    assert read == [1, 1, 2, 4, 2]


def test_options_reach_the_reader_whatever_their_case(spark):
    opts = OPTS | {"maxAttempts": 1}
    with pytest.raises(Exception, match="no success in 1 attempts"):
        read_api_pages(spark, ["fake://always-busy"], **opts).collect()
