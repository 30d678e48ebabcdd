"""Dates written in mixed forms.

The text, untrimmed, is read as year-month-day with a four-digit year and
one- or two-digit month and day; failing that as day/month/year; and only
if that fails too as month/day/year.  The result must be a real calendar
date.  Any other form gives NULL.  Each form is guarded by a regular
expression so that a bare year or a trailing time is never accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORM = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
SLASH_FORM = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mixed_date(c: Column) -> Column:
    iso = F.when(F.regexp_like(c, F.lit(ISO_FORM)), F.try_to_date(c, "yyyy-M-d"))
    slash = F.regexp_like(c, F.lit(SLASH_FORM))
    day_first = F.when(slash, F.try_to_date(c, "d/M/yyyy"))
    month_first = F.when(slash, F.try_to_date(c, "M/d/yyyy"))
    return F.coalesce(iso, day_first, month_first)


def iso_text(d: Column) -> Column:
    """A date as 'YYYY-MM-DD', NULL for NULL."""
    return F.date_format(d, "yyyy-MM-dd")


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")
