"""A scripted paginated API for tests: made-up customers, no network.

``transport(url, params, timeout, attempt)`` answers like the live API:
``fake://shard-a`` has three pages and rate-limits the first try of page 2;
``fake://repeats-<x>`` has five pages that all send the same customer once more;
``fake://always-busy`` answers 429 forever; ``fake://broken`` fails with 500.
"""

import json
import os


def _items(page):
    return [{"id": page * 10 + i, "nom": f"Client {page}-{i}", "code_postal": 75000 + i} for i in range(2)]


def transport(url, params, timeout, attempt):
    page = int(params["page"])
    if url == "fake://always-busy":
        return 429, {"Retry-After": "0"}, json.dumps({"detail": "Too Many Requests"})
    if url == "fake://broken":
        return 500, {}, "oops"
    if url.startswith("fake://repeats-"):
        name = url.removeprefix("fake://")
        items = [{"id": i, "nom": f"{name} page {page}"} for i in (1, page, 100 + page)]
        return 200, {}, json.dumps({"items": items, "page": page, "total_pages": 5})
    if page == 2 and attempt == 1:
        return 429, {"Retry-After": "0"}, None
    body = {"items": _items(page), "page": page, "total_pages": 3}
    if page == 3:
        body = {"page": 3, "total_pages": 3}
    return 200, {}, json.dumps(body)


def breaking_transport(url, params, timeout, attempt):
    """Notes each request in the file that the URL names; page 5 fails until ``<file>.mended`` exists."""
    url, _, log = url.partition("?log=")
    with open(log, "a") as f:
        f.write(f"{url.removeprefix('fake://')}:{params['page']}\n")
    if int(params["page"]) == 5 and not os.path.exists(f"{log}.mended"):
        return 500, {}, "oops"
    return transport(url, params, timeout, attempt)
