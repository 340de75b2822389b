"""Times without a zone stay as written in every session, also in hours that a zone skips."""

from datetime import datetime

import pytest
from harmonia.operators.sales import transaction_conversions

SKIPPED = datetime(2024, 3, 31, 2, 30)


@pytest.fixture
def berlin(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_transaction_times_do_not_shift(berlin):
    texts = ["2024-03-31 02:30:00", "2024-02-30 02:30:00", "2024-03-31", None]
    rows = berlin.createDataFrame([(t, None, None, None, None) for t in texts],
                                  "TRANSACTION_DATE string, SETTLEMENT_DATE string, TRANSACTION_AMOUNT string, "
                                  "QUANTITY string, SEQUENCE string")
    assert [r[0] for r in rows.select(transaction_conversions()["transaction_ts"]).collect()] == [SKIPPED, None, None, None]
