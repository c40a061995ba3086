"""Date and number expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epimarket.functions.dates import day_columns, header_date, parse_quote_date, sunday_week
from epimarket.functions.numbers import parse_decimal


def test_quote_dates(spark):
    df = spark.createDataFrame([("6/2/2020",), ("06/02/2020",), ("x",), ("2020-06-02",),
                                ("Date",), (None,), ("6/2/20",)], "d string")
    got = [r[0] for r in df.select(parse_quote_date("d")).collect()]
    assert got == [dt.date(2020, 6, 2), dt.date(2020, 6, 2), None, None, None, None, None]


def test_decimals(spark):
    df = spark.createDataFrame([("12.5",), ("N/A",), ("",), (None,), ("-3",), ("1e3",), ("NaN",),
                                ("abc",)], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [12.5, None, None, None, -3.0, 1000.0, None, None]


def test_sunday_weeks(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 7),), (dt.date(2020, 3, 8),), (dt.date(2020, 3, 9),)],
                               "d date")
    got = [r[0] for r in df.select(sunday_week(F.col("d"))).collect()]
    assert got == [dt.date(2020, 3, 1), dt.date(2020, 3, 8), dt.date(2020, 3, 8)]


def test_day_columns_and_headers():
    cols = ["uid", "d_2020_01_23", "d_2020_01_22", "d_2020_13_01", "lat"]
    assert day_columns(cols) == [(dt.date(2020, 1, 22), "d_2020_01_22"), (dt.date(2020, 1, 23), "d_2020_01_23")]
    assert header_date("1/22/20") == dt.date(2020, 1, 22)
    assert header_date("province") is None
