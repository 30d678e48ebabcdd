"""The parsing rules against plain-Python versions, on generated texts."""

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from nightload.functions.dates import parse_mixed_date
from nightload.functions.numbers import integer_part, is_numeric, is_whole, parse_decimal

WS = " \t\n\r\f\v"


def _texts(seed=7, n=3000):
    rnd = random.Random(seed)
    alphabet = "0123456789" * 3 + ".+-, \t\neE/aN"
    out = ["", " ", "0", "-0", "+0.0", "00012", "1.", ".5", "12.50", "\t42.0\n", "9" * 19, "9" * 25]
    for _ in range(n):
        out.append("".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 8))))
    for _ in range(n):
        y, m, d = rnd.randint(0, 2100), rnd.randint(0, 14), rnd.randint(0, 33)
        form = rnd.randint(0, 5)
        if form == 0:
            out.append(f"{y:04d}-{m}-{d:02d}")
        elif form == 1:
            out.append(f"{d}/{m:02d}/{y:04d}")
        elif form == 2:
            out.append(f"{d:02d}/{m}/{y % 100:02d}")
        elif form == 3:
            out.append(f" {y:04d}-{m:02d}-{d:02d}")
        elif form == 4:
            out.append(f"{y:04d}-{m:02d}-{d:02d}T00:00")
        else:
            out.append(f"{m}/{d}/{y:04d}")
    return sorted(set(out))


def _numeric(s):
    return re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s.strip(WS)) is not None


def _whole(s):
    return re.fullmatch(r"[+-]?[0-9]+(\.0+)?", s.strip(WS)) is not None


def _int(s):
    if not _numeric(s):
        return None
    v = int(s.strip(WS).split(".")[0])
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def _dec(s):
    if not _numeric(s):
        return None
    with localcontext() as ctx:
        ctx.prec = 100
        v = Decimal(s.strip(WS)).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
        return v if abs(v) < Decimal(10) ** 12 else None


def _date(s):
    def make(y, m, d):
        try:
            return dt.date(y, m, d)
        except ValueError:
            return None

    if re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", s):
        y, m, d = (int(p) for p in s.split("-"))
        return make(y, m, d)
    if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", s):
        a, b, y = (int(p) for p in s.split("/"))
        return make(y, b, a) or make(y, a, b)
    return None


def test_rules_match_plain_python(spark):
    texts = _texts()
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    c = F.col("s")
    rows = df.select(
        "s", is_numeric(c).alias("n"), is_whole(c).alias("w"), integer_part(c).alias("i"),
        parse_decimal(c).alias("d"), parse_mixed_date(c).alias("t"),
    ).collect()
    assert len(rows) == len(texts)
    bad = []
    for r in rows:
        s = r["s"]
        want = (_numeric(s), _whole(s), _int(s), _dec(s), _date(s))
        got = (r["n"], r["w"], r["i"], r["d"], r["t"])
        if want != got:
            bad.append((s, want, got))
    assert not bad, bad[:10]
