import pytest
from nightload.sources import api_http
from nightload.sources.api_http import read_api_pages

OPTS = {"transport": "tests.fake_api:transport", "pauseSeconds": 0, "defaultRetryAfter": 0}


def test_rate_limited_forever_fails(spark):
    with pytest.raises(Exception, match="no success"):
        read_api_pages(spark, ["fake://always-busy"], **OPTS).collect()


def test_other_http_error_fails(spark):
    with pytest.raises(Exception, match="HTTP 500"):
        read_api_pages(spark, ["fake://broken"], **OPTS).collect()


def test_pause_does_not_grow_with_the_number_of_pages(monkeypatch):
    # made-up endpoints: the name tells how many pages they have
    monkeypatch.setattr(api_http._Fetcher, "fetch_page", lambda self, endpoint, page, pause: [
        (endpoint, page, 1, None, 200, None, '{"total_pages": %s}' % endpoint.rpartition("-")[2])])
    pauses = [max(p.pause for p in api_http.PagedApiReader({"endpoints": f"fake://pages-{n}"}).partitions())
              for n in (50, 20_000)]
    assert pauses[0] == pauses[1] <= 1.25


def test_page_size_is_sent_under_the_name_that_the_api_takes(monkeypatch):
    sent = []
    monkeypatch.setattr(api_http, "_load", lambda spec: lambda url, params, timeout, attempt: (sent.append(params), (200, {}, "{}"))[1])
    api_http._Fetcher({}).fetch_page("fake://any", 1, 0)
    api_http._Fetcher({"sizeParameter": "limit", "pageSize": "20"}).fetch_page("fake://any", 2, 0)
    assert sent == [{"page": 1, "size": 50}, {"page": 2, "limit": 20}]


def test_other_pages_are_read_while_one_waits(monkeypatch):
    # made-up responses: each page is refused once, with a wait of 10 seconds
    now, asked = [0.0], []

    def transport(url, params, timeout, attempt):
        asked.append((params["page"], attempt, now[0]))
        return (429, {"Retry-After": "10"}, None) if attempt == 1 else (200, {}, "{}")

    monkeypatch.setattr(api_http, "_load", lambda spec: transport)
    monkeypatch.setattr(api_http.time, "monotonic", lambda: now[0])
    monkeypatch.setattr(api_http.time, "sleep", lambda s: now.__setitem__(0, now[0] + s))
    pages = [*api_http._Fetcher({"waitingPages": 4}).fetch_pages("fake://any", range(8), 1)]
    assert [[(r[1], r[2], r[4]) for r in rows] for rows in pages] == [[(p, 1, 429), (p, 2, 200)] for p in range(8)]
    refused = {p: t for p, attempt, t in asked if attempt == 1}
    assert all(t >= refused[p] + 10 for p, attempt, t in asked if attempt == 2)
    assert all(b[2] - a[2] >= 1 for a, b in zip(asked, asked[1:], strict=False))
    assert now[0] < 40  # one after another, the waits alone take 80
