"""Raw sales lines to typed fact rows, with a reason for every rejected line.

Order of the rules (deduplicate first, then validate):

1. ``missing_key``  the sale id is NULL;
2. ``bad_key``      the sale id is not a whole number ('12.0' is 12);
3. ``duplicate``    not the first line of its sale id in (file_name, line_no)
                    order, even when the first line fails a later rule;
4. ``bad_date``     the date does not parse (see ``functions.dates``);
5. ``bad_quantity`` NULL, non-numeric, fractional or negative (0 is kept);
6. ``bad_price``    NULL or non-numeric (negative prices are kept);
7. ``missing_channel``;
8. ``bad_reference`` a product or customer id present but non-numeric;
9. ``kept``.

Kept lines get ``-1`` for a missing product or customer id, the price
rounded half-to-even to cents, the line amount computed from the unrounded
price, and the channel cut to 50 characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightload.functions.dates import parse_mixed_date
from nightload.functions.numbers import integer_key, integer_part, is_numeric, is_whole, or_largest, parse_decimal, strip_ws
from nightload.functions.text import first_chars
from nightload.functions.tokens import NULL_TOKENS, null_if_token
from nightload.operators.dedup import keep_first, with_later_copies
from nightload.schema import FACT_VENTES

CELL_COLUMNS = [
    "vente_id",
    "date_vente",
    "produit_id",
    "client_id",
    "quantite",
    "prix_unitaire",
    "canal",
    "commentaire",
]
RULE_COLUMNS = ["date_vente", "produit_id", "client_id", "quantite", "prix_unitaire", "canal"]
# What the kept lines' columns are made from.
PARSED_COLUMNS = ["_date", "_qty", "_price", "_pid", "_cid"]
FIRST_LOAD = FACT_VENTES.audit[0]
ORDER = ["file_name", "line_no"]
# A sale id, and the digits of one beyond 64 bits ('' for all others).
SALE_KEY = ["vente_key", "vente_digits"]
REASONS = [
    "missing_key",
    "bad_key",
    "duplicate",
    "bad_date",
    "bad_quantity",
    "bad_price",
    "missing_channel",
    "bad_reference",
    "kept",
]
CHANNEL_LENGTH = 50


def sales_extract(raw: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Raw CSV lines with missing-value ``tokens`` turned into NULL.

    Only the CSV columns present in the input are kept: a rule whose column
    is absent is skipped (the plan is built from ``df.columns``), and the
    column's output is NULL.
    """
    present = [c for c in CELL_COLUMNS if c in raw.columns]
    return raw.select(*ORDER, *[null_if_token(F.col(c), tokens).alias(c) for c in present])


def cell(df: DataFrame, name: str) -> Column:
    """A raw cell, or a NULL text column when the input lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def with_cells(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` with every column of ``names`` present (NULL where absent)."""
    missing = [c for c in names if c not in df.columns]
    return df.select("*", *[F.lit(None).cast("string").alias(c) for c in missing])


def key_reason(vente_id: Column) -> Column:
    """'missing_key', 'bad_key' or NULL (the line has a usable sale id)."""
    return F.when(vente_id.isNull(), "missing_key").when(
        ~F.coalesce(is_whole(vente_id), F.lit(False)), "bad_key"
    )


def oversized_keys(judged: DataFrame) -> int:
    """Kept sales whose id is a whole number beyond 64 bits, which no key column can hold."""
    return judged.where((F.col("vente_digits") != "") & (F.col("reason") == "kept")).count()


def keyed_lines(extract: DataFrame) -> DataFrame:
    """Lines with a whole-number sale id, with that id as ``SALE_KEY``."""
    vid = F.col("_vid")
    number, digits = integer_key(vid, True)
    return (
        extract.withColumn("_vid", strip_ws(cell(extract, "vente_id")))
        .where(is_whole(vid, True))
        .withColumns({"vente_key": number, "vente_digits": digits})
        .drop("_vid")
    )


def sale_id() -> Column:
    """The sale id of keyed lines; NULL beyond 64 bits, which the constraint checks report."""
    return F.when(F.col("vente_digits") == "", F.col("vente_key"))


def first_lines(extract: DataFrame, copies: bool = False) -> DataFrame:
    """The first line of every sale id, with its ``copies`` count when asked.

    The id's raw text is left out: the key says the same in less room, and every
    line is shuffled and sorted here.
    """
    keyed = keyed_lines(extract)
    return keep_first(
        keyed,
        key=SALE_KEY,
        order=ORDER,
        columns=[c for c in RULE_COLUMNS if c in keyed.columns],
        copies="copies" if copies else None,
    )


def parsed_cells(df: DataFrame) -> DataFrame:
    """Each rule cell parsed once into helper columns shared by the rules and outputs."""
    stripped = df.select(
        "*",
        strip_ws(cell(df, "quantite")).alias("_q"),
        strip_ws(cell(df, "prix_unitaire")).alias("_p"),
        strip_ws(cell(df, "produit_id")).alias("_pi"),
        strip_ws(cell(df, "client_id")).alias("_ci"),
    )
    return stripped.select(
        *df.columns,
        parse_mixed_date(cell(df, "date_vente")).alias("_date"),
        is_whole(F.col("_q"), True).alias("_qty_whole"),
        # a negative number stays negative beyond 64 bits
        F.coalesce(integer_part(F.col("_q"), True), F.when(F.col("_q").startswith("-"), -1)).alias("_qty"),
        or_largest(parse_decimal(F.col("_p"), 27, stripped=True), F.col("_p"), 27, 8).alias("_price"),
        *[
            or_largest(F.substring_index(c, ".", 1).try_cast("decimal(20,0)"), F.col(c), 20).alias(parsed)
            for c, parsed in (("_pi", "_pid"), ("_ci", "_cid"))
        ],
        (F.col("_pi").isNotNull() & ~is_numeric(F.col("_pi"), True)).alias("_pid_bad"),
        (F.col("_ci").isNotNull() & ~is_numeric(F.col("_ci"), True)).alias("_cid_bad"),
    )


def validation_reason(present: set[str] | None = None) -> Column:
    """The first rule after deduplication that a line fails, else 'kept'.

    A rule is skipped when its column is not in ``present`` (all are by default).
    """
    present = set(RULE_COLUMNS) if present is None else present
    quantity_ok = F.coalesce(F.col("_qty_whole"), F.lit(False)) & ~F.coalesce(
        F.col("_qty") < 0, F.lit(False)
    )
    rules = [
        ("date_vente", F.col("_date").isNull(), "bad_date"),
        ("quantite", ~quantity_ok, "bad_quantity"),
        ("prix_unitaire", F.col("_price").isNull(), "bad_price"),
        ("canal", F.col("canal").isNull() if "canal" in present else F.lit(False), "missing_channel"),
    ]
    reason = None
    for column, failed, name in rules:
        if column in present:
            reason = F.when(failed, name) if reason is None else reason.when(failed, name)
    refs = [F.col(f"_{k}_bad") for k, c in (("pid", "produit_id"), ("cid", "client_id")) if c in present]
    if refs:
        bad_ref = refs[0] if len(refs) == 1 else refs[0] | refs[1]
        reason = F.when(bad_ref, "bad_reference") if reason is None else reason.when(bad_ref, "bad_reference")
    return F.lit("kept") if reason is None else reason.otherwise("kept")


def judge(firsts: DataFrame) -> DataFrame:
    """First lines with the reason each one is kept or rejected (and parsed cells)."""
    present = {c for c in RULE_COLUMNS if c in firsts.columns}
    return parsed_cells(firsts).withColumn("reason", validation_reason(present))


def judged_first_lines(extract: DataFrame, copies: bool = False) -> DataFrame:
    """First lines of the extract with their verdicts."""
    return judge(first_lines(extract, copies))


def without_parsed_cells(judged: DataFrame) -> DataFrame:
    """Judged first lines with just what :func:`kept_wide` needs, to store them in little room."""
    cells = [c for c in ("produit_id", "client_id", "canal") if c in judged.columns]
    return judged.select(*SALE_KEY, *ORDER, "reason", *cells, *PARSED_COLUMNS)


def clean_sales_wide(extract: DataFrame) -> DataFrame:
    """Kept sales before narrowing to the declared types.

    Values keep wide types (bigint quantity, wide decimals) so that a
    constraint check can see an out-of-range value; ``file_name`` and
    ``line_no`` of the kept line are carried for tracing.
    """
    return kept_wide(judged_first_lines(extract))


def kept_wide(judged: DataFrame) -> DataFrame:
    """The kept first lines typed as fact rows, in wide types."""
    kept = judged.where(F.col("reason") == "kept")
    price = F.col("_price")
    quantity = F.col("_qty")
    def unknown_as_minus_one(parsed: str, raw: str) -> Column:
        if raw not in judged.columns:
            return F.lit(None).cast("bigint")
        return F.coalesce(F.col(parsed), F.lit(-1))

    return kept.select(
        sale_id().alias("vente_id"),
        F.col("_date").alias("date_vente"),
        unknown_as_minus_one("_pid", "produit_id").alias("produit_id"),
        unknown_as_minus_one("_cid", "client_id").alias("client_id"),
        quantity.alias("quantite"),
        price.alias("raw_price"),
        F.bround(price, 2).alias("prix_unitaire"),
        first_chars(cell(judged, "canal"), CHANNEL_LENGTH).alias("canal"),
        F.bround(quantity.try_cast("int") * price, 2).alias("montant_total"),
        "file_name",
        "line_no",
        *[c for c in (FIRST_LOAD,) if c in judged.columns],
    )


def narrow(wide: DataFrame) -> DataFrame:
    """Wide fact rows narrowed to the declared business columns and types."""
    spec_cols = [(c, t) for c, t in FACT_VENTES.columns if c in FACT_VENTES.business_columns]
    return wide.select(*[F.col(c).try_cast(t).alias(c) for c, t in spec_cols])


def clean_sales(extract: DataFrame) -> DataFrame:
    """Kept sales with the fact table's declared business columns and types."""
    return narrow(clean_sales_wide(extract))


def _reason_frame(spark: SparkSession, reasons: list[str]) -> DataFrame:
    return spark.createDataFrame([(r, i) for i, r in enumerate(reasons)], "reason string, _i int")


def reason_counts(extract: DataFrame, by: list[str]) -> DataFrame:
    """Lines per reason and columns ``by``, for the reasons that occur.

    Computed from aggregates only, in two scans: every line with a usable sale
    id first counts as a duplicate, then each first line is taken off the
    duplicates and added to its own verdict.
    """
    n = F.count(F.lit(1)).alias("lines")
    by_key = extract.groupBy(
        *by, F.coalesce(key_reason(cell(extract, "vente_id")), F.lit("duplicate")).alias("reason")
    ).agg(n)
    moved = F.array(
        F.struct("reason", "lines"), F.struct(F.lit("duplicate").alias("reason"), (-F.col("lines")).alias("lines"))
    )
    by_verdict = judged_first_lines(extract).groupBy(*by, "reason").agg(n).select(*by, F.inline(moved))
    return (
        by_key.unionByName(by_verdict)
        .groupBy(*by, "reason")
        .agg(F.sum("lines").cast("bigint").alias("lines"))
        .where(F.col("lines") > 0)
    )


def cleaning_counts(extract: DataFrame) -> DataFrame:
    """Lines per reason, all nine reasons present."""
    return (
        _reason_frame(extract.sparkSession, REASONS)
        .join(reason_counts(extract, []), "reason", "left")
        .groupBy("reason", "_i")
        .agg(F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"))
        .orderBy("_i")
        .select("reason", "lines")
    )


def judged_lines(extract: DataFrame, per_file: bool = False, stored: DataFrame | None = None) -> DataFrame:
    """Every line with a usable sale id and its reason, found in one shuffle.

    Lines are ranked within their sale id.  Known later copies of a very frequent
    id are dealt out over all tasks, as their rank doesn't matter.  To save room, kept lines lose
    the raw cells that were parsed.  ``per_file`` looks at each file on its own.
    With the ``stored`` sales, kept lines get the first-load time of their sale, for which
    the lines aren't shuffled again.
    """
    key, order = (["file_name", *SALE_KEY], ORDER[1:]) if per_file else (SALE_KEY, ORDER)
    keyed = keyed_lines(extract)
    key_text, later = F.col("vente_key").cast("string"), F.col("_later")
    # the key says the same as most ids' text, which would take more room in the shuffle
    slim = keyed.withColumn("vente_id", F.when(cell(keyed, "vente_id") != key_text, cell(keyed, "vente_id")))
    lines = with_later_copies(slim.select(*key, *order, *[c for c in ("vente_id", *RULE_COLUMNS) if c in slim.columns]), key, order)
    dealt = lines.drop("_rows").withColumns(
        {"_key": F.when(later, F.col("vente_key")), "vente_key": F.when(later, F.xxhash64(*ORDER)).otherwise(F.col("vente_key"))}
    )
    if stored is not None:
        dealt = dealt.repartition("vente_key")
    rank = F.row_number().over(Window.partitionBy("vente_key", *[k for k in key if k != "vente_key"], "_later").orderBy(*order))
    ranked = dealt.withColumn("_copy", later | (rank > 1))
    if stored is not None:
        loaded = FACT_VENTES.conform(stored).select(F.col("vente_id").alias("_stored"), FIRST_LOAD)
        ranked = ranked.join(loaded, (F.col("vente_key") == F.col("_stored")) & ~F.col("_copy"), "left")
    ranked = ranked.withColumn("vente_key", F.coalesce("_key", "vente_key"))
    verdict = validation_reason({c for c in RULE_COLUMNS if c in extract.columns})
    judged = parsed_cells(ranked).withColumn("reason", F.when(F.col("_copy"), "duplicate").otherwise(verdict))
    rejected = F.col("reason") != "kept"
    return judged.select(
        *SALE_KEY,
        *ORDER,
        "reason",
        F.when(rejected, F.coalesce("vente_id", key_text)).alias("vente_id"),
        *[F.col(c) if c == "canal" else F.when(rejected, F.col(c)).alias(c) for c in RULE_COLUMNS if c in extract.columns],
        *PARSED_COLUMNS,
        *([] if stored is None else [FIRST_LOAD]),
    )


def sales_rejects(extract: DataFrame, judged: DataFrame | None = None) -> DataFrame:
    """Rejected lines with their reason and raw cells, for a quarantine table.

    ``judged`` lines may be given, e.g. staged.
    """
    columns = [*ORDER, "reason", "vente_id", *RULE_COLUMNS]
    keyless = extract.withColumn("reason", key_reason(cell(extract, "vente_id"))).where(F.col("reason").isNotNull())
    judged = judged_lines(extract) if judged is None else judged
    rejected = judged.where(F.col("reason") != "kept")
    return (
        with_cells(keyless, columns).select(columns).unionByName(with_cells(rejected, columns).select(columns))
    )
