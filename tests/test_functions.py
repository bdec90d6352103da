"""Typing of exported text: lenient integers, clock times, flight dates."""

import datetime

import pytest
from pyspark.sql import functions as F

from skylag.functions import clock_minutes, flight_date, is_missing_text, lenient_int, na_to_null


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


@pytest.mark.parametrize("text,expected", [
    ("12", 12), (" 12 ", 12), ("12.0", 12), ("12.7", 12), ("12.", 12),
    ("-7", -7), ("+5", 5), ("-12.7", -12), ("0123", 123),
    ("1e2", None), ("abc", None), ("", None), ("2147483648", None), ("NaN", None), ("NA", None),
    ("?", None), ("n/a", None), ("-", None), (None, None), ("12\n", None), ("12\r", None),
])
def test_lenient_int(spark, text, expected):
    assert _one_col(spark, [text], lenient_int) == [expected]


@pytest.mark.parametrize("text,expected", [
    ("5", 5), ("0005", 5), ("45", 45), ("100", 60), ("930", 570), ("2359", 1439),
    ("2400", 1440), ("2530", 1530), ("75", 75), ("1275", 795),
    ("-130", None), (None, None), ("", None), ("9:30", None), ("930.0", None), (" 930", None), ("12345", None), ("930\n", None),
])
def test_clock_minutes(spark, text, expected):
    assert _one_col(spark, [text], clock_minutes) == [expected]


def test_missing_and_na(spark):
    df = spark.createDataFrame([("NA",), ("",), (None,), (" NA",), ("x",)], "s string")
    got = df.select(is_missing_text("s").alias("m"), na_to_null("s").alias("v")).collect()
    assert [r.m for r in got] == [True, True, True, False, False]
    assert [r.v for r in got] == [None, "", None, " NA", "x"]


def test_flight_date(spark):
    df = spark.createDataFrame([(2024, 2, 29), (2023, 2, 29), (2025, 13, 1), (None, 1, 1)], "y int, m int, d int")
    got = [r[0] for r in df.select(flight_date("y", "m", "d")).collect()]
    assert got == [datetime.date(2024, 2, 29), None, None, None]
