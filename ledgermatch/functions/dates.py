"""Lenient date parsing: an unreadable text gives null, never an error."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of worksheet serial dates.
SERIAL_EPOCH = "1899-12-30"


def strict_date(c: Column, seps: str = "/") -> Column:
    """Whole text as year, month, day separated by one of ``seps``.

    The year has four digits, month and day one or two; the same separator is
    used twice and the result must be a real calendar day, otherwise null.
    """
    parsed = None
    for sep in seps:
        pattern = rf"^[0-9]{{4}}{re.escape(sep)}[0-9]{{1,2}}{re.escape(sep)}[0-9]{{1,2}}$"
        one = F.when(c.rlike(pattern), F.try_to_date(c, f"yyyy{sep}M{sep}d"))
        parsed = one if parsed is None else F.coalesce(parsed, one)
    return parsed


def month_day_date(c: Column, year: Column) -> Column:
    """Year-less text that begins with ``M月d`` (anything after is ignored).

    Month and day have one or two digits; with ``year`` they must form a real
    day. A null year or text of another shape gives null.
    """
    pattern = r"^([0-9]{1,2})月([0-9]{1,2})"
    month = F.regexp_extract(c, pattern, 1)
    day = F.regexp_extract(c, pattern, 2)
    text = F.concat_ws("-", year.cast("string"), month, day)
    return F.when(c.rlike(pattern) & year.isNotNull(), F.try_to_date(text, "yyyy-M-d"))


def serial_day_date(value: Column) -> Column:
    """Worksheet serial date: 1899-12-30 plus the whole part of ``value`` days."""
    days = value.try_cast("double").try_cast("int")
    return F.date_add(F.lit(SERIAL_EPOCH).cast("date"), days)
