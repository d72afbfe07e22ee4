"""Text-to-number and text-to-date rules on hand-made values."""

import math

import pytest
from pyspark.sql import functions as F

from saleslake.functions import parse

QUANTITIES = [
    ("9", 9), ("10", 10), ("10.0", 10), ("2.7", 2), (" 5 ", 5), ("\t7\n", 7), ("-1", -1), ("-2.7", -2),
    ("0", 0), ("-0.5", 0), (".5", 0), ("+3", 3), ("1e2", None), ("abc", None), ("", None), ("12,5", None),
    ("3000000000", None), ("2147483647", 2147483647), ("-2147483648", -2147483648), ("2147483648", None),
    ("000000000000000000000000000005", 5), (" 5", None), (None, None),
]

PRICES = [
    ("10", 10.0), (" 99.99", 99.99), ("1e3", 1000.0), ("-5.0", -5.0), ("1.", 1.0), (".25", 0.25), ("2E-2", 0.02),
    ("12,50", None), ("$12.00", None), ("abc", None), ("", None), (None, None), ("inf", math.inf),
    ("-Infinity", -math.inf), ("NaN", math.nan), ("nan", math.nan),
]


@pytest.mark.parametrize("text,expected", QUANTITIES)
def test_quantity(spark, text, expected):
    got = spark.createDataFrame([(text,)], "q string").select(parse.parse_quantity(F.col("q"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("text,expected", PRICES)
def test_price(spark, text, expected):
    got = spark.createDataFrame([(text,)], "p string").select(parse.parse_price(F.col("p"))).first()[0]
    if expected is not None and math.isnan(expected):
        assert math.isnan(got)
    else:
        assert got == expected


def test_number_without_special_values(spark):
    row = spark.createDataFrame([("NaN", "Infinity", "1e3")], "a string, b string, c string").select(
        parse.parse_number(F.col("a"), False), parse.parse_number(F.col("b"), False),
        parse.parse_number(F.col("c"), False)).first()
    assert tuple(row) == (None, None, 1000.0)


@pytest.mark.parametrize("text,ok", [("2026-02-28", True), ("2024-02-29", True), ("2026-02-30", False),
                                     ("03/04/2026", False), ("2026/13/45", False), ("", False),
                                     ("2026-2-3", False), (" 2026-01-01", False), (None, False)])
def test_strict_day(spark, text, ok):
    got = spark.createDataFrame([(text,)], "d string").select(parse.parse_day(F.col("d"))).first()[0]
    assert (got is not None) == ok
    if ok:
        assert got.isoformat() == text
