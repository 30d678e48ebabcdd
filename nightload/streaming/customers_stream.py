"""Resumable customer ingestion: API pages cleaned and upserted as they are read.

The pages of a paginated API arrive as a stream (``sources.api_http``), and
each micro-batch writes the next version of the customer dimension:

1. its responses are stored in ``pages/batch=<id>``, which tells a later run the first
   missing page;
2. every page must have succeeded within the attempts allowed and name itself;
3. the records are cleaned like those of a nightly load.  Pages come in (endpoint,
   page) order, so the first usable record of a customer over the whole stream
   is the one whose id no earlier micro-batch has in ``customers/batch=<id>``;
4. the new customers are checked against the table's declared constraints and
   upserted, at the time of processing, into the version before:
   ``versions/batch=<id>/dim_clients``;
5. ``commits/batch=<id>`` records the version as whole.

A micro-batch reads only what earlier ones wrote and overwrites only its own folders, so
one that Spark repeats after a failure gives the same result.  The size of the
micro-batches and stops between them change audit times only.  Each version is a
whole table, so a micro-batch takes as many pages as all before it: the number of
versions grows with the logarithm of the pages.  Take many pages for the first one
where the dimension is large, and delete old versions when no one reads them any more.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightload.operators import customer_cleaning as cc
from nightload.plans.loads import load_table
from nightload.schema import DIM_CLIENTS
from nightload.sources import api_pages as api
from nightload.sources.api_http import stream_api_pages
from nightload.streaming.sales_stream import last_applied, read_or_none


def apply_pages(
    spark: SparkSession, responses: DataFrame, batch_id: int, out_dir: str, initial_target: DataFrame, run_time: dt.datetime
) -> None:
    """Write the dimension's version after one micro-batch of API responses."""
    stored = f"{out_dir}/pages/batch={batch_id}"
    responses.write.mode("overwrite").parquet(stored)
    log = spark.read.parquet(stored)
    check = api.judged_pages(log.select("endpoint", "page").distinct(), api.parsed_pages(log))
    api.require_valid_pages(check)

    customers = cc.clean_customers_wide(api.records(check))
    target = initial_target
    if batch_id > 0:
        earlier = spark.read.parquet(f"{out_dir}/customers").where(F.col("batch") < batch_id)
        customers = customers.join(earlier.select("client_id"), "client_id", "left_anti")
        target = spark.read.parquet(f"{out_dir}/versions/batch={batch_id - 1}/{DIM_CLIENTS.name}")
    new = f"{out_dir}/customers/batch={batch_id}"
    customers.write.mode("overwrite").parquet(new)
    load_table(
        spark, target, spark.read.parquet(new), DIM_CLIENTS, run_time, f"{out_dir}/versions/batch={batch_id}",
        staged=True, unique=True,
    )
    commit = spark.createDataFrame([(batch_id, run_time)], "applied_batch bigint, run_time timestamp_ntz")
    commit.write.mode("overwrite").parquet(f"{out_dir}/commits/batch={batch_id}")


def pages_read(spark: SparkSession, out_dir: str) -> dict[str, int]:
    """The last page stored of each endpoint."""
    pages = read_or_none(spark, f"{out_dir}/pages")
    return {} if pages is None else dict(pages.groupBy("endpoint").agg(F.max("page")).collect())


def run_customers_stream(
    spark: SparkSession, endpoints: list[str], initial_target: DataFrame, out_dir: str, pages_per_batch: int = 1000, **api_options
) -> DataFrame:
    """Read every page that is still missing, then stop; the dimension after the last one.

    The first micro-batch takes ``pages_per_batch`` pages, later ones as many as were read before.

    Calling it again with the same ``out_dir`` goes on at the first missing
    page, after a failure as well as for pages added since.  Give the same
    ``initial_target`` again: the first micro-batch is upserted into it.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        apply_pages(spark, batch, batch_id, out_dir, initial_target, dt.datetime.now())

    after = json.dumps(pages_read(spark, out_dir))
    pages = stream_api_pages(spark, sorted(endpoints), pagesPerBatch=pages_per_batch, growing=True, after=after, **api_options)
    query = pages.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_dir}/_checkpoint").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return current_customers(spark, out_dir, initial_target)


def current_customers(spark: SparkSession, out_dir: str, initial_target: DataFrame) -> DataFrame:
    """The last version of the dimension that was written whole."""
    last = last_applied(spark, out_dir)
    if last is None:
        return DIM_CLIENTS.conform(initial_target)
    return spark.read.parquet(f"{out_dir}/versions/batch={last}/{DIM_CLIENTS.name}")
