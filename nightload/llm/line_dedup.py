"""Lines repeated across documents, exactly or within a few edits.

Two lines within ``edits`` edits agree in one of ``edits + 1`` segments of the
shorter one, at a place that the edits before it can have moved by at most
that many characters.  Every distinct line is indexed by its own segments and
looks up the substrings that may be a segment of a line of its length or up to
``edits`` characters less.  Most lines meet no other and are done.

Copies of one line with another word in different places still meet under the
segment they share, however many they are.  So lines that met are cut finer:
near-equal ones agree everywhere outside ``edits`` short pieces.  Where one edit is
allowed, lines that agree so are told apart by what is left of the piece without one
of its characters.  Each line then meets the first of those one edit away, not all of
them, so lines that differ in a number cost work in proportion to their count.
A banded edit distance that gives up beyond ``edits`` has the last word.

The first line in (document, line) order stays; a line goes if an equal or
near-equal one stands before it.  Lines under ``min_chars`` characters go for
equal ones only: one edit makes another word of them.

Defined results: null texts have no lines and stay null; lines are cut at
``\\n`` only; lines of nothing but white space always stay; so do all lines of
a document without an id, and no other line goes because of them; a document
that loses all its lines keeps an empty text.  Other columns pass through.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightload.llm.staging import staged
from nightload.sources.tables import read_table


def segment(line: Column, length: Column, number: int, count: int, shift: int) -> Column:
    """The substring of ``line`` where a line of ``length`` has its segment ``number`` of ``count``, moved by ``shift``."""
    base, longer = F.floor(length / count), length % count
    start = (number - 1) * base + F.greatest(F.lit(0), number - 1 - count + longer) + 1 + shift
    size = base + F.when(F.lit(number) > count - longer, 1).otherwise(0)
    return F.xxhash64(length, F.lit(number), line.substr(start.cast("int"), size.cast("int")))


def segment_keys(line: Column, edits: int) -> Column:
    """Keys of a line's own ``edits + 1`` segments, then of its substrings that can be a segment of another line."""
    count = edits + 1
    own = [segment(line, F.length(line), i, count, 0) for i in range(1, count + 1)]
    others = []
    for less in range(edits + 1):
        for i in range(1, count + 1):
            left, right = i - 1, count - i  # edits that can lie before the segment, and after it
            for shift in range(max(-left, less - right), min(left, less + right) + 1):
                if less or shift:
                    others.append(segment(line, F.length(line) - less, i, count, shift))
    return F.array(*own, *others)


def outside(line: Column, length: Column, gaps: tuple[int, ...], moves: tuple[int, ...], pieces: int) -> Column:
    """Key of what a line of ``length``, cut into ``pieces``, has outside the ``gaps``; each gap moves what follows it."""
    runs = []
    for first, stop, shift in zip((0, *(g + 1 for g in gaps)), (*gaps, pieces), accumulate(moves, initial=0)):
        start, end = F.floor(length * first / pieces), F.floor(length * stop / pieces)
        runs.append(line.substr((start + shift + 1).cast("int"), (end - start).cast("int")))
    return F.xxhash64(length, *[F.lit(g) for g in gaps], *runs)


def outside_keys(line: Column, edits: int, probing: bool) -> Column:
    """Keys of a line without any ``edits`` of its pieces; when probing, also as a line of up to ``edits`` characters less has them."""
    pieces = max(edits + 3, 16 // edits**2)
    moves = [m for m in product(range(-edits, edits + 1), repeat=edits) if sum(map(abs, m)) <= edits and sum(m) >= 0]
    if not probing:
        moves = [(0,) * edits]
    return F.array(*[outside(line, F.length(line) - sum(m), gaps, m, pieces) for gaps in combinations(range(pieces), edits) for m in moves])


def without_letter(text: Column, at: Column) -> Column:
    return F.concat(text.substr(F.lit(1), at - 1), text.substr(at + 1, F.length(text)))


def one_edit_pairs(texts: DataFrame, pieces: int = 16) -> DataFrame:
    """``before, after``: each line of ``place, line`` with the first of the lines one edit away under each key.

    Two lines of one length are an edit apart if they are equal without the character
    at one place; a longer one if it equals the other without some character.
    """
    line, gap, longer = F.col("line"), F.col("gap"), F.col("longer").cast("int")
    length = F.length("line") - longer
    start, end = (F.floor(length * g / pieces).cast("int") for g in (gap, gap + 1))
    after = end + longer + 1
    laid = texts.select("place", "line", F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("gap"))
    keyed = laid.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("longer")).select(
        "place",
        "longer",
        F.xxhash64(length, gap, line.substr(F.lit(1), start), line.substr(after, F.length("line"))).alias("key"),
        line.substr(start + 1, after - start - 1).alias("piece"),
    )
    shared = keyed.groupBy("key").count().where("count > 1").select("key")

    def entry(shorter: bool, longer: bool, *of: Column) -> Column:
        return F.struct(F.xxhash64("key", *of).alias("rest"), F.lit(shorter).alias("as_shorter"), F.lit(longer).alias("as_longer"))

    piece, places = F.col("piece"), F.when(F.length("piece") > 0, F.sequence(F.lit(1), F.length("piece"))).otherwise(F.array().cast("array<int>"))
    same_length = F.transform(places, lambda at: entry(True, True, at, without_letter(piece, at)))
    one_less = F.transform(places, lambda at: entry(False, True, without_letter(piece, at)))
    rests = F.when(F.col("longer"), one_less).otherwise(F.concat(F.array(entry(True, False, piece)), same_length))
    # few lines can share a rest: they differ in one character at most
    group = Window.partitionBy("rest")
    firsts = keyed.join(shared.hint("merge"), "key", "left_semi").select("place", F.inline(rests)).select(
        "place",
        F.when(F.col("as_longer"), F.min(F.when(F.col("as_shorter"), F.col("place"))).over(group)).alias("shorter"),
        F.when(F.col("as_shorter"), F.min(F.when(F.col("as_longer"), F.col("place"))).over(group)).alias("longer"),
    )
    return firsts.select(F.explode(F.array("shorter", "longer")).alias("before"), F.col("place").alias("after")).where("before < after").distinct()


def all_pairs(texts: DataFrame, edits: int) -> DataFrame:
    """``before, after``: the lines of ``place, line`` that agree outside ``edits`` pieces."""
    indexed = texts.select("place", F.explode(outside_keys(F.col("line"), edits, probing=False)).alias("key"))
    probing = texts.select(F.col("place").alias("other"), F.explode(outside_keys(F.col("line"), edits, probing=True)).alias("key"))
    met = indexed.join(probing.hint("merge"), "key").where("place != other")
    return met.select(F.least("place", "other").alias("before"), F.greatest("place", "other").alias("after")).distinct()


def distinct_lines(documents: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """``line_id, copies, id, n, keys``: each line's first place and, if it is long enough for near-equal ones, its segment keys."""
    keys = F.when(F.length("line") >= min_chars, segment_keys(F.col("line"), edits))
    first = F.min(F.struct("id", "n", keys.alias("keys"))).alias("first")
    return lines_of(documents).groupBy("line_id").agg(F.count("*").alias("copies"), first).select("line_id", "copies", "first.*")


def line_id(line: str) -> Column:
    """A 128-bit hash that names a line."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b")).alias("line_id")


def lines_of(documents: DataFrame) -> DataFrame:
    """``id, n, line, line_id`` of every line that is not blank, in documents with an id."""
    lines = documents.where("id is not null").select("id", F.posexplode(F.split("text", "\n")).alias("n", "line")).where(F.col("line").rlike(r"\S"))
    return lines.select("*", line_id("line"))


def near_lines(documents: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """``line_id`` of the distinct lines that have a near-equal one before them."""
    keys = lines.select("id", "n", F.posexplode("keys").alias("number", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("lines"), F.min("number").alias("number")).where((F.col("lines") > 1) & (F.col("number") <= edits))
    met = keys.join(shared.select("key").hint("merge"), "key", "left_semi").select("id", "n").distinct()
    met = met.groupBy("id").agg(F.collect_list("n").alias("numbers"))
    # the lines that met have no bound on their number, so these are shuffles at any size
    found = documents.join(met.hint("merge"), "id").select("id", F.split("text", "\n").alias("lines"), F.explode("numbers").alias("n"))
    texts = staged(found.select(F.struct("id", "n").alias("place"), F.get("lines", F.col("n")).alias("line")), "lines")
    pairs = one_edit_pairs(texts) if edits == 1 else all_pairs(texts, edits)
    both = pairs.join(texts.toDF("before", "a").hint("merge"), "before").join(texts.toDF("after", "b").hint("merge"), "after")
    return both.where(F.levenshtein("a", "b", edits) >= 0).select(line_id("b")).distinct()


def drop_repeated_lines(documents: DataFrame, edits: int = 1, min_chars: int = 40, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without repeated lines; ``n_lines`` and ``n_dropped`` are added.

    Equal lines are repeated at any length, near-equal ones from ``min_chars`` characters on.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    lines = staged(distinct_lines(texts, edits, min_chars), "distinct-lines")
    near = near_lines(texts, lines, edits).withColumn("near", F.lit(True))
    repeated = lines.select("line_id", "copies", F.struct("id", "n").alias("first")).join(near.hint("merge"), "line_id", "left").where("copies > 1 or near")
    places = lines_of(texts).select("line_id", "id", "n").join(repeated.hint("merge"), "line_id").where("near or first != struct(id, n)")
    dropped = places.groupBy("id").agg(F.collect_set("n").alias("_dropped")).withColumnRenamed("id", "_id")

    split = F.split(F.col(text), "\n")
    numbers = F.sequence(F.lit(0), F.size(split) - 1)
    kept = F.transform(F.array_except(numbers, "_dropped"), lambda i: F.get(split, i))
    return (
        documents.join(dropped.hint("merge"), F.col(id) == F.col("_id"), "left")
        .withColumn("n_lines", F.when(F.col(text).isNull(), 0).otherwise(F.size(split)))
        .withColumn("n_dropped", F.coalesce(F.size("_dropped"), F.lit(0)))
        .withColumn(text, F.when(F.col("n_dropped") > 0, F.concat_ws("\n", kept)).otherwise(F.col(text)))
        .drop("_id", "_dropped")
    )


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without the lines that stand in an earlier place."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
