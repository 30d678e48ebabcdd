"""Live read of a paginated JSON API as a Spark data source.

``spark.read.format("paged_api")`` fetches every page of one or more
endpoints and returns one row per HTTP response — ``(endpoint, page,
attempt, received_at, status, retry_after, body)``, the same shape as a
recorded response log — so the page check, record flattening and cleaning
of ``sources.api_pages`` apply unchanged.  Write the rows to a table once:
later steps then read the stored pages and never call the API again.

Planning fetches page 1 of each endpoint on the driver to learn
``total_pages`` (absent: 1); the remaining pages are split into ranges that
executors fetch in parallel.  The API's rate limit is global, so each of
the N partitions pauses N x ``pauseSeconds`` between its requests.  A 429
response is retried after its ``Retry-After`` seconds (``defaultRetryAfter``
when absent or unreadable), at most ``maxAttempts`` times per page; a page
that never succeeds, or any other HTTP error, fails the read.  While a page
waits, its reader goes on with the next ones at the same pace, until
``waitingPages`` of them wait; so the waits don't add up.

``spark.readStream.format("paged_api")`` gives the same rows as a stream.  Its
offset is the last page read of each endpoint, so a query that goes on from its
checkpoint asks for the first missing page next.  Endpoints are read one after
another, in the order given.  A page counts as final once it was read.

Options: ``endpoints`` (comma-separated base URLs), ``perPage`` (50),
``pauseSeconds`` (0.25), ``timeoutSeconds`` (10), ``maxAttempts`` (5),
``defaultRetryAfter`` (2), ``readers`` (4), ``waitingPages`` (20), for streams ``pagesPerBatch``, ``growing``
and ``after`` (see :class:`PagedApiStreamReader`), and ``transport``
(``module:function`` called as ``transport(url, params, timeout, attempt)``
and returning ``(status, headers, body)``; the default uses urllib).
"""

from __future__ import annotations

import datetime as dt
import heapq
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import CaseInsensitiveDict, DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

RESPONSE_SCHEMA = (
    "endpoint string, page int, attempt int, received_at timestamp_ntz, "
    "status int, retry_after string, body string"
)


class ApiReadError(RuntimeError):
    """An HTTP error other than 429, or a page without success within the budget."""


def http_get(url: str, params: dict, timeout: float, attempt: int) -> tuple[int, dict, str]:
    """GET ``url?params`` and return (status, headers, body); HTTP errors are returned."""
    full = f"{url}?{urllib.parse.urlencode(params)}"
    try:
        with urllib.request.urlopen(full, timeout=timeout) as resp:
            return resp.status, dict(resp.headers), resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, dict(err.headers or {}), body


def _load(spec: str):
    module, _, func = spec.partition(":")
    return getattr(importlib.import_module(module), func)


def _retry_seconds(value: str | None, default: float) -> float:
    try:
        return float(int(str(value).strip()))
    except (TypeError, ValueError):
        return default


class PageRange(InputPartition):
    def __init__(self, endpoint: str, first: int, last: int, fetched: list | None = None):
        super().__init__((endpoint, first, last))
        self.endpoint = endpoint
        self.first = first
        self.last = last
        self.fetched = fetched or []
        self.pause = 0.0


class _Fetcher:
    def __init__(self, options: dict):
        self.page_size = int(options.get("pageSize", 50))
        self.size_parameter = options.get("sizeParameter", "size")
        self.pause = float(options.get("pauseSeconds", 0.25))
        self.timeout = float(options.get("timeoutSeconds", 10))
        self.max_attempts = int(options.get("maxAttempts", 5))
        self.default_retry = float(options.get("defaultRetryAfter", 2))
        self.most_waiting = int(options.get("waitingPages", 20))
        self.transport = options.get("transport", f"{__name__}:http_get")

    def fetch_page(self, endpoint: str, page: int, pause: float) -> list[tuple]:
        """Every response of one page, retrying 429s; raises when the page fails."""
        (rows,) = self.fetch_pages(endpoint, [page], pause)
        return rows

    def fetch_pages(self, endpoint: str, pages: Iterable[int], pause: float) -> Iterator[list[tuple]]:
        """The responses of each page once it succeeded; other pages are asked for while one waits after a 429.

        A pause follows every request, so the pace is the same with and without 429s.
        """
        get = _load(self.transport)
        fresh, waiting = iter(pages), []  # waiting: when to ask again, page, its responses so far
        while True:
            page, rows = None, []
            if not waiting or (waiting[0][0] > time.monotonic() and len(waiting) < self.most_waiting):
                page = next(fresh, None)
            if page is None:
                if not waiting:
                    return
                due, page, rows = heapq.heappop(waiting)
                time.sleep(max(0.0, due - time.monotonic()))
            attempt = len(rows) + 1
            status, headers, body = get(
                endpoint, {"page": page, self.size_parameter: self.page_size}, self.timeout, attempt
            )
            retry_after = {k.lower(): v for k, v in (headers or {}).items()}.get("retry-after")
            rows.append((endpoint, page, attempt, dt.datetime.now(), status, retry_after, body))
            if status == 429:
                if attempt >= self.max_attempts:
                    raise ApiReadError(f"{endpoint} page {page}: no success in {self.max_attempts} attempts")
                due = time.monotonic() + max(0.0, _retry_seconds(retry_after, self.default_retry))
                heapq.heappush(waiting, (due, page, rows))
            elif status != 200:
                raise ApiReadError(f"{endpoint} page {page}: HTTP {status}")
            if pause > 0:
                time.sleep(pause)
            if status == 200:
                yield rows


def total_pages(first: list[tuple]) -> int:
    """The number of pages that the responses to page 1 tell, 1 if they don't."""
    try:
        return int(json.loads(first[-1][6]).get("total_pages", 1))
    except (TypeError, ValueError, AttributeError):
        return 1


def page_ranges(spans: list[tuple[str, int, int]], readers: int, pause: float) -> list[PageRange]:
    """About ``readers`` ranges of the pages in ``(endpoint, first, last)`` spans.

    Each request is followed by a pause in proportion to the ranges, which
    can all run at once; so it depends on the readers, not on the pages.
    """
    size = max(1, -(-sum(last - first + 1 for _, first, last in spans) // readers))
    ranges = [
        PageRange(endpoint, start, min(last, start + size - 1))
        for endpoint, first, last in spans
        for start in range(first, last + 1, size)
    ]
    for r in ranges:
        r.pause = pause * len(ranges)
    return ranges


class PagedApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = CaseInsensitiveDict(options)  # Spark hands option names over in lower case
        self.endpoints = [e for e in self.options.get("endpoints", "").split(",") if e]
        self.readers = int(self.options.get("readers", 4))
        self.fetcher = _Fetcher(self.options)

    def partitions(self):
        """First pages, already fetched, and about ``readers`` ranges of the others."""
        first_pages = [PageRange(e, 1, 1, self.fetcher.fetch_page(e, 1, 0.0)) for e in self.endpoints]
        spans = [(p.endpoint, 2, total_pages(p.fetched)) for p in first_pages]
        others = [span for span in spans if span[2] > 1]
        return [*first_pages, *page_ranges(others, self.readers, self.fetcher.pause)]

    def read(self, partition: PageRange):
        if partition.fetched:
            yield from partition.fetched
            return
        for rows in self.fetcher.fetch_pages(partition.endpoint, range(partition.first, partition.last + 1), partition.pause):
            yield from rows


class PagedApiStreamReader(DataSourceStreamReader):
    """Pages as a stream whose offset is ``{endpoint: last page read}``.

    A micro-batch takes all pages that are there, or the next ``pagesPerBatch``.
    With ``growing``, it takes as many pages as were read before, if those are more:
    where each micro-batch costs as much as all before it, the sum stays in
    proportion to the pages.
    Spark doesn't tell a restarted source how far it was, so a query with such
    a bound passes the pages that it has stored as ``after`` (JSON, like an offset).
    """

    def __init__(self, options: dict):
        self.batch = PagedApiReader(options)
        self.fetcher = self.batch.fetcher
        bound = self.batch.options.get("pagesPerBatch")
        self.bound = None if bound is None else int(bound)
        self.growing = str(self.batch.options.get("growing", "false")).lower() == "true"
        self.reached = self.initialOffset() | json.loads(self.batch.options.get("after", "{}"))
        self.first: dict[str, list[tuple]] = {}

    def initialOffset(self) -> dict:
        return dict.fromkeys(self.batch.endpoints, 0)

    def latestOffset(self) -> dict:
        """The offset after the next micro-batch; page 1 is asked once a run for the number of pages."""
        left, offset = self.bound, dict(self.reached)
        if self.growing and left is not None:
            left = max(left, sum(offset.values()))
        for endpoint in self.batch.endpoints:
            if left == 0:
                break
            if endpoint not in self.first:
                self.first[endpoint] = self.fetcher.fetch_page(endpoint, 1, self.fetcher.pause)
            there = max(total_pages(self.first[endpoint]) - offset[endpoint], 0)
            taken = there if left is None else min(there, left)
            offset[endpoint] += taken
            left = None if left is None else left - taken
        return offset

    def partitions(self, start: dict, end: dict) -> list[PageRange]:
        self.reached = self.reached | end
        spans, known = [], []
        for endpoint, last in end.items():
            first = start.get(endpoint, 0) + 1
            if first == 1 <= last and endpoint in self.first:
                known.append(PageRange(endpoint, 1, 1, self.first[endpoint]))
                first = 2
            if first <= last:
                spans.append((endpoint, first, last))
        return [*known, *page_ranges(spans, self.batch.readers, self.fetcher.pause)]

    def read(self, partition: PageRange):
        return self.batch.read(partition)


class PagedApiDataSource(DataSource):
    """``format("paged_api")``: every response of a paginated read of the endpoints."""

    @classmethod
    def name(cls) -> str:
        return "paged_api"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return PagedApiStreamReader(self.options)


def read_api_pages(spark: SparkSession, endpoints: list[str], **options) -> DataFrame:
    """Register the source and read every page of ``endpoints`` (one row per response)."""
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format("paged_api").option("endpoints", ",".join(endpoints))
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()


def stream_api_pages(spark: SparkSession, endpoints: list[str], **options) -> DataFrame:
    """The responses of ``endpoints`` as a stream."""
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.readStream.format("paged_api").option("endpoints", ",".join(endpoints))
    return reader.options(**{k: str(v) for k, v in options.items()}).load()


def fetch_and_store(spark: SparkSession, endpoints: list[str], path: str, **options) -> DataFrame:
    """Fetch every page once, write the responses to ``path`` and read them back.

    Later steps read the stored responses, so a retried task or a second
    action never calls the API again.
    """
    read_api_pages(spark, endpoints, **options).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
