"""Paginated customer API responses: page choice, validation and flattening.

A paginated read of one endpoint is a set of responses ``(endpoint, page,
attempt, status, retry_after, received_at, body)``, whether recorded in a
log table or fetched live (``sources.api_http``).  For each endpoint the
number of pages N is ``total_pages`` in page 1's successful body (1 when
absent).  Each page 1..N uses its status-200 response with the lowest
attempt; the read is usable only if every such page succeeded within the
attempt budget and its body is a JSON object naming that page.

Each chosen body is parsed exactly once and the parsed pages are
checkpointed, so the page check, the records and the schema-drift report
all read the same parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightload.operators.dedup import keep_first
from nightload.session import checkpoint_dir

ATTEMPT_BUDGET = 5
DEFAULT_RETRY_AFTER = 2
CUSTOMER_FIELDS = [
    "id",
    "nom",
    "email",
    "telephone",
    "adresse",
    "ville",
    "code_postal",
    "pays",
    "date_inscription",
    "statut",
]

# Leaves are read as text: a JSON number keeps its literal ('42.0'), true and
# false become 'true' and 'false', and a nested value its JSON text.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("page", T.StringType()),
        T.StructField("total_pages", T.StringType()),
    ]
)


class IncompleteReadError(RuntimeError):
    """A page of a paginated read never succeeded or disagrees with its request."""


def chosen_responses(log: DataFrame) -> DataFrame:
    """Per (endpoint, page), the status-200 response with the lowest attempt."""
    ok = log.where(F.col("status") == 200)
    first = keep_first(ok, ["endpoint", "page"], ["attempt"], ["body"], copies=None)
    return first.select("endpoint", "page", F.col("attempt").alias("ok_attempt"), "body")


def parsed_pages(log: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Chosen responses with their body parsed once: items, body page, total pages."""
    # The parser stops after the first value, so text behind the object would go
    # unseen.  Read as a list that a marker ends, such a body breaks the list.
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit(',{"page":"end"}]')), T.ArrayType(PAGE_SCHEMA))
    alone = (F.size("listed") == 2) & (F.get("listed", F.lit(1))["page"] == "end")
    parsed = chosen_responses(log).select("endpoint", "page", "ok_attempt", listed.alias("listed")).select(
        "endpoint", "page", "ok_attempt", F.when(alone, F.get("listed", F.lit(0))).alias("p")
    ).select(
        "endpoint",
        "page",
        "ok_attempt",
        F.col("p.page").try_cast("int").alias("body_page"),
        F.col("p.total_pages").try_cast("int").alias("total_pages"),
        # each item is parsed alone, so a malformed one doesn't take its page with it
        F.transform("p.items", lambda item: F.from_json(item, "map<string,string>")).alias("items"),
    )
    if checkpoint:
        checkpoint_dir(log.sparkSession)
        parsed = parsed.checkpoint(eager=True)
    return parsed


def page_check(log: DataFrame, pages: DataFrame, budget: int = ATTEMPT_BUDGET) -> DataFrame:
    """One row per endpoint and page 1..N: the attempt used, validity, item count."""
    n_pages = pages.where(F.col("page") == 1).select(
        "endpoint", F.coalesce(F.col("total_pages"), F.lit(1)).alias("n_pages")
    )
    endpoints = log.select("endpoint").distinct()
    expected = (
        endpoints.join(n_pages, "endpoint", "left")
        .select("endpoint", F.coalesce(F.col("n_pages"), F.lit(1)).alias("n_pages"))
        .select(
            "endpoint",
            F.explode(
                F.when(F.col("n_pages") >= 1, F.sequence(F.lit(1), F.col("n_pages"))).otherwise(
                    F.array().cast("array<int>")
                )
            ).alias("page"),
        )
    )
    return judged_pages(expected, pages, budget)


def judged_pages(expected: DataFrame, pages: DataFrame, budget: int = ATTEMPT_BUDGET) -> DataFrame:
    """The page check of the ``(endpoint, page)`` rows in ``expected``."""
    joined = expected.join(pages, ["endpoint", "page"], "left")
    valid = (
        F.col("ok_attempt").isNotNull()
        & (F.col("ok_attempt") <= budget)
        & F.coalesce(F.col("body_page") == F.col("page"), F.lit(False))
    )
    return joined.select(
        "endpoint",
        F.col("page").cast("int").alias("page"),
        "ok_attempt",
        valid.alias("valid"),
        F.when(valid, F.when(F.col("items").isNull(), 0).otherwise(F.size("items")))
        .cast("int")
        .alias("items"),
        F.col("items").alias("item_list"),
    )


def page_report(check: DataFrame) -> DataFrame:
    """The page check without the parsed items."""
    return check.select("endpoint", "page", "ok_attempt", "valid", "items")


def require(check: DataFrame, condition, what: str) -> None:
    """Raise :class:`IncompleteReadError` listing the pages failing ``condition``."""
    bad = check.where(~condition).select("endpoint", "page", "ok_attempt").limit(20).collect()
    if bad:
        pages = ", ".join(f"{r['endpoint']} page {r['page']} (attempt {r['ok_attempt']})" for r in bad)
        raise IncompleteReadError(f"{what}: {pages}")


def require_successful_pages(check: DataFrame, budget: int = ATTEMPT_BUDGET) -> None:
    """Fail when a page 1..N has no status-200 response within the attempt budget."""
    ok = F.col("ok_attempt").isNotNull() & (F.col("ok_attempt") <= budget)
    require(check, ok, f"pages without a successful response within {budget} attempts")


def require_valid_pages(check: DataFrame) -> None:
    """Fail when any page of the read is not valid."""
    require(check, F.col("valid"), "invalid pages in the paginated read")


def records(check: DataFrame) -> DataFrame:
    """One row per item of the used pages, in (endpoint, page, pos) order, fields as text."""
    used = check.where(F.col("ok_attempt").isNotNull())
    items = used.select("endpoint", "page", F.posexplode("item_list").alias("pos0", "item"))
    return items.select(
        "endpoint",
        "page",
        (F.col("pos0") + 1).cast("int").alias("pos"),
        *[F.col("item").getItem(f).alias(f) for f in CUSTOMER_FIELDS],
    )


def item_maps(check: DataFrame) -> DataFrame:
    """The raw key/value map of every item of the used pages."""
    used = check.where(F.col("ok_attempt").isNotNull())
    return used.select(F.explode("item_list").alias("item"))
