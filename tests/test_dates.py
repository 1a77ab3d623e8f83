"""Date rules of the layouts on texts built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgermatch.functions.dates import month_day_date, serial_day_date, strict_date


@pytest.mark.parametrize("text,year,expected", [
    ("5月8日", 2026, dt.date(2026, 5, 8)), ("05月08日", 2026, dt.date(2026, 5, 8)),
    ("12月31日后补", 2026, dt.date(2026, 12, 31)), ("签入5月8日", 2026, None), ("2月30日", 2026, None),
    ("5月8日", None, None), (None, 2026, None), ("5-8", 2026, None),
])
def test_month_day(spark, text, year, expected):
    df = spark.createDataFrame([(text, year)], "t string, y int")
    assert df.select(month_day_date(F.col("t"), F.col("y"))).first()[0] == expected


@pytest.mark.parametrize("text,expected", [
    ("2026-4-10", dt.date(2026, 4, 10)), ("2026/4/10", dt.date(2026, 4, 10)), ("2026-04-10", dt.date(2026, 4, 10)),
    ("2026-4/10", None), ("当日", None), ("2026/2/29", None), ("2028/2/29", dt.date(2028, 2, 29)),
])
def test_ledger_dates(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strict_date(F.col("t"), "-/")).first()[0] == expected


def test_serial_days(spark):
    df = spark.createDataFrame([("46062",), ("46062.9",), ("x",)], "v string")
    assert [r[0] for r in df.select(serial_day_date(F.col("v"))).collect()] == \
        [dt.date(2026, 2, 9), dt.date(2026, 2, 9), None]
