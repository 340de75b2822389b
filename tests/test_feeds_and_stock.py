"""Gaps in feeds, stock against demand, validated transactions."""

import datetime as dt
from harmonia.operators.schedule import missing_feed_periods
from harmonia.operators.stock import stockout_forecast
from harmonia.operators.validation import ACCEPTED, store_validated, transaction_problems
from harmonia.schema import MATERIAL_COLUMNS, TRANSACTION_COLUMNS
from tests.compare import bag

D = dt.date


def test_gaps_between_delivered_periods(spark):
    config = spark.createDataFrame([(1, " de", "WEEKLY"), (2, "DE", "monthly"), (3, None, "daily"), (4, "DE", "yearly")],
                                   "config_id bigint, country_CODE string, frequency string")
    # Weeks of Monday 29 December 2025 to Monday 26 January 2026; the third has its file on a Sunday.
    names = ["fx_DE_weekly_1000_31122025_010000.csv", "fx_DE_weekly_1000_18012026_010000.csv",
             "fx_DE_weekly_1000_18012026_010000.csv", "fx_FR_daily_1000_27012026_010000.csv",
             "fx_DE_weekly_1000_99992026_010000.csv", "other.csv"]
    feed = spark.createDataFrame([(n,) for n in names], "file_name string")
    assert bag(missing_feed_periods(config, feed).collect()) == bag([
        (1, "DE", "weekly", D(2026, 1, 5), D(2026, 1, 5), 1), (1, "DE", "weekly", D(2026, 1, 19), D(2026, 1, 26), 2),
        (2, "DE", "monthly", D(2025, 12, 1), D(2026, 1, 1), 2)])
    assert missing_feed_periods(config, feed.limit(0)).collect() == []


def material(part, tag, stock):
    values = dict.fromkeys(MATERIAL_COLUMNS) | {"O8_PART_NO": part, "PLANT_CODE": "P", "O8_ON_HAND_QTY_IN_RUOM": stock}
    return (*values.values(), tag, dt.datetime(2026, 1, 1))


def test_demand_counts_from_the_month_after_each_snapshot(spark):
    rows = [material("0007", "20260113", " 10 "), material("0007", "20260213", "10"), material("0008", "20260113", "1.5")]
    tagged = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in MATERIAL_COLUMNS)
                                   + ", snapshot_tag string, file_modified timestamp")
    demand = spark.createDataFrame(
        [(7, "P", 2026, 1, 99), (7, "P", 2026, 2, 8), (7, "P", 2026, 2, 8), (7, "P", 2026, 3, 3), (7, "P", 2026, 4, 9),
         (7, "P", 2026, 13, 99), (7, None, 2026, 2, 99), (8, "P", 2026, 2, 99)],
        "MATERIAL_NO int, PLANT string, YEAR_NO int, MONTH_NO int, FORECAST_VOLUME bigint")
    assert bag(stockout_forecast(tagged, demand).collect()) == bag([
        ("20260113", "0007", "P", 10, D(2026, 3, 1), 11, 1), ("20260213", "0007", "P", 10, D(2026, 4, 1), 12, 2)])


def test_sound_rows_are_accepted_and_others_kept_apart(spark, scratch):
    sound = dict.fromkeys(["source_file", *TRANSACTION_COLUMNS]) | {
        "SITE_ID": "S", "CURRENCY": "eur ", "TRANSACTION_DATE": "2026-01-05 10:00:00", "TRANSACTION_AMOUNT": "1,50", "LOCAL_PRODUCT_GROUP": "G"}
    rows = [sound, sound, sound | {"SITE_ID": "T", "CURRENCY": "XXX"}, sound | {"CURRENCY": "GBP"},
            dict.fromkeys(sound), sound | {"TRANSACTION_DATE": "2026-02-30 10:00:00", "LOCAL_PRODUCT_GROUP": "g"}]
    transactions = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} string" for c in sound))
    sites = spark.createDataFrame([("S", "EUR")], "SITE_ID string, CURRENCY string")
    hierarchy = spark.createDataFrame([("G", "DE"), ("G", "GB"), (None, "GB")], "Sub_Category_Code string, Country_Code string")
    stored = store_validated(transaction_problems(transactions, sites, hierarchy), f"{scratch}/validated")
    assert bag((tuple(r.problems),) for r in stored.collect()) == bag([
        ((),), ((),), (("site",),), (("currency",),), (("date", "amount", "site", "currency", "product"),), (("date", "product"),)])
    assert spark.read.parquet(f"{scratch}/validated/status={ACCEPTED}").count() == 2
