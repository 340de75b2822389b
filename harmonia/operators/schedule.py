"""Scheduled feeds against the files that arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.operators.lineage import name_date

# 1970-01-05, the first Monday counted from.
_MONDAY = 4


def _period(frequency: Column, day: Column) -> Column:
    """The number of the day, week (from Monday) or month that ``day`` lies in."""
    days = F.unix_date(day)
    return (F.when(frequency == "daily", days)
            .when(frequency == "weekly", F.floor((days - _MONDAY) / 7))
            .when(frequency == "monthly", F.year(day) * 12 + F.month(day) - 1)).cast("int")


def _first_day(frequency: Column, period: Column) -> Column:
    return (F.when(frequency == "daily", F.date_from_unix_date(period))
            .when(frequency == "weekly", F.date_from_unix_date(period * 7 + _MONDAY))
            .when(frequency == "monthly",
                  F.make_date(F.floor(period / 12).cast("int"), F.pmod(period, F.lit(12)) + 1, F.lit(1))))


def missing_feed_periods(config: DataFrame, feed: DataFrame) -> DataFrame:
    """Runs of periods in which a scheduled exchange-rate feed delivered no file.

    Due are the days, weeks or months that overlap the time from the earliest to the latest date in
    any file name. A feed's files are those named after its country and frequency. Only periods with
    a file are looked at: a gap is where the next of them is not the next period, so the calendar is
    never written out. One row per feed and gap: its first and last period and their number.
    """
    names = feed.select("file_name").distinct().withColumn("day", name_date("file_name")).where("day IS NOT NULL")
    files = names.groupBy(F.regexp_extract("file_name", r"^fx_([^_]+)_", 1).alias("country_code"),
                          F.regexp_extract("file_name", r"^fx_[^_]+_([^_]+)_", 1).alias("frequency"), "day").agg(
        F.count(F.lit(1)).alias("files"))
    span = names.agg(F.min("day").alias("start"), F.max("day").alias("end")).where("start IS NOT NULL")
    feeds = config.select("config_id", F.upper(F.trim("country_CODE")).alias("country_code"),
                          F.lower(F.trim("frequency")).alias("frequency")).where(
        F.col("country_code").isNotNull() & F.col("frequency").isin("daily", "weekly", "monthly"))
    frequency = F.col("frequency")
    delivered = feeds.join(files, ["country_code", "frequency"]).select(
        *feeds.columns, _period(frequency, F.col("day")).alias("period"))
    # The periods just outside the time covered close the first and the last gap. The span is one row.
    edges = feeds.join(F.broadcast(span)).select(*feeds.columns, F.explode(F.array(
        _period(frequency, F.col("start")) - 1, _period(frequency, F.col("end")) + 1)).alias("period"))
    after = Window.partitionBy("config_id").orderBy("period")
    gaps = (delivered.unionByName(edges).distinct()
            .withColumn("next", F.lead("period").over(after)).where("next > period + 1"))
    return gaps.select("config_id", "country_code", "frequency",
                       _first_day(frequency, F.col("period") + 1).alias("first_missing"),
                       _first_day(frequency, F.col("next") - 1).alias("last_missing"),
                       (F.col("next") - F.col("period") - 1).cast("bigint").alias("missing_periods"))
