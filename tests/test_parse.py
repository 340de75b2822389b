import datetime as dt
from decimal import Decimal

import pytest

from harmonia.functions.parse import parse_bigint, parse_date, parse_decimal, parse_double, parse_flag


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr).first()[0]


@pytest.mark.parametrize("value,expected", [
    ("2024-02-29", dt.date(2024, 2, 29)), ("29/02/2024", dt.date(2024, 2, 29)),
    ("20240229", dt.date(2024, 2, 29)), ("29.02.2024", dt.date(2024, 2, 29)),
    (" 2024-01-05 ", dt.date(2024, 1, 5)), ("2023-02-29", None), ("2024-1-5", None),
    ("N/A", None), ("", None), (None, None),
])
def test_parse_date(spark, value, expected):
    expr = parse_date("v", ["yyyy-MM-dd", "dd/MM/yyyy", "yyyyMMdd", "dd.MM.yyyy"])
    assert one(spark, expr, value) == expected


@pytest.mark.parametrize("value,expected", [
    ("1.25", 1.25), ("1,25", 1.25), ("1e-3", 0.001), (" 2.5E2 ", 250.0), ("N/A", None),
    ("#N/A", None), ("", None), ("1.2.3", None), ("Infinity", None), ("NaN", None),
])
def test_parse_double(spark, value, expected):
    assert one(spark, parse_double("v"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("12.5", Decimal("12.50")), ("12,50", Decimal("12.50")), ("-3", Decimal("-3.00")),
    ("1.234", None), ("1,234.50", None), ("abc", None),
])
def test_parse_decimal(spark, value, expected):
    assert one(spark, parse_decimal("v", 18, 2), value) == expected


@pytest.mark.parametrize("value,expected", [("42", 42), (" -7 ", -7), ("4.0", None), ("", None),
                                            ("99999999999999999999", None)])
def test_parse_bigint(spark, value, expected):
    assert one(spark, parse_bigint("v"), value) == expected


@pytest.mark.parametrize("value,expected", [("Y", True), ("yes", True), (" n ", False),
                                            ("No", False), ("", None), ("X", None)])
def test_parse_flag(spark, value, expected):
    assert one(spark, parse_flag("v"), value) is expected
