import datetime as dt
from decimal import Decimal

from harmonia.operators import sales


def test_reporting_currency_uses_latest_rate_on_or_before(spark):
    rates = spark.createDataFrame([
        ("1000", "EUR", "USD", "DE", dt.date(2024, 1, 1), 1.10, "f1"),
        ("1000", "EUR", "USD", "AT", dt.date(2024, 1, 1), 1.20, "f1"),
        ("1000", "EUR", "USD", "DE", dt.date(2024, 1, 10), 1.30, "f2"),
        ("1000", "GBP", "USD", "GB", dt.date(2024, 1, 5), 1.25, "f3"),
        ("2000", "EUR", "USD", "DE", dt.date(2023, 12, 1), 9.99, "f4"),
    ], "rate_type string, from_currency string, to_currency string, country_cd string, "
       "exchange_date date, exchange_rate double, file_name string")
    tx = spark.createDataFrame([
        ("a", "S1", dt.datetime(2024, 1, 5, 10), "EUR", Decimal("10.00")),
        ("b", "S1", dt.datetime(2024, 1, 10, 0), "eur ", Decimal("10.00")),
        ("c", "S1", dt.datetime(2024, 3, 1), "EUR", Decimal("1.00")),
        ("d", "S1", dt.datetime(2023, 12, 31), "EUR", Decimal("1.00")),
        ("e", "S1", dt.datetime(2024, 1, 4), "GBP", Decimal("1.00")),
        ("f", "S1", dt.datetime(2024, 1, 4), "USD", Decimal("2.50")),
        ("g", "S1", None, "EUR", Decimal("1.00")),
    ], "ARN string, SITE_ID string, transaction_ts timestamp_ntz, CURRENCY string, amount decimal(18,2)")
    got = {r.ARN: (r.rate_date, r.rate) for r in
           sales.to_reporting_currency(tx, rates, "1000", "USD").collect()}
    assert got == {"a": (dt.date(2024, 1, 1), 1.20), "b": (dt.date(2024, 1, 10), 1.30),
                   "c": (dt.date(2024, 1, 10), 1.30), "d": (None, None), "e": (None, None),
                   "f": (dt.date(2024, 1, 4), 1.0), "g": (None, None)}


def test_route_is_case_sensitive(spark):
    df = spark.createDataFrame([("RTSP_TXN_1.csv",), ("NONRTSP_TXN_1.csv",), ("rtsp_x.csv",)],
                               "source_file string")
    assert [r.route for r in sales.route_transactions(df).collect()] == ["rtsp", "nonrtsp", "unrouted"]


def test_rates_without_country_or_sale_date(spark):
    day = dt.date(2024, 1, 1)
    rates = spark.createDataFrame([("1000", None, "EUR", "USD", day, 9.0), ("1000", "DE", "EUR", "USD", day, 1.2),
                                   ("1000", None, "GBP", "USD", day, 1.5)],
                                  "rate_type string, country_cd string, from_currency string, to_currency string, "
                                  "exchange_date date, exchange_rate double")
    when = dt.datetime(2024, 1, 3)
    tx = spark.createDataFrame([("a", "S", when, "EUR", Decimal("1.00")), ("b", "S", when, "GBP", Decimal("1.00")),
                                ("c", "S", None, "USD", Decimal("1.00"))],
                               "ARN string, SITE_ID string, transaction_ts timestamp_ntz, CURRENCY string, amount decimal(18,2)")
    got = {r.ARN: r.rate for r in sales.to_reporting_currency(tx, rates, "1000", "USD").collect()}
    assert got == {"a": 1.2, "b": 1.5, "c": 1.0}
