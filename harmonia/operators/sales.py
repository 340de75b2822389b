"""Forecourt transactions: routing by file, typed rows, daily sales and currency conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from harmonia.functions.parse import parse_date, parse_decimal
from harmonia.operators.fx import daily_rate_calendar, rates_on_days
from harmonia.schema import TRANSACTION_COLUMNS
from harmonia.sinks.sizing import broadcast_if_small


def route_column(file_column: str = "source_file") -> Column:
    """'rtsp', 'nonrtsp' or 'unrouted' from the file-name prefix (case-sensitive)."""
    f = F.col(file_column)
    return (F.when(f.startswith("RTSP_"), F.lit("rtsp"))
            .when(f.startswith("NONRTSP_"), F.lit("nonrtsp"))
            .otherwise(F.lit("unrouted")))


def route_transactions(df: DataFrame) -> DataFrame:
    """Every transaction row with its route in front."""
    return df.select(route_column().alias("route"), *df.columns)


def transaction_conversions() -> dict[str, Column]:
    """How each typed transaction column is read from its text."""
    ts = F.col("TRANSACTION_DATE")
    ts_ok = ts.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return {
        "transaction_ts": F.when(ts_ok, ts.try_cast("timestamp_ntz")),
        "settlement_date": parse_date(F.col("SETTLEMENT_DATE"), ["yyyy-MM-dd"]),
        "amount": parse_decimal("TRANSACTION_AMOUNT", 18, 2),
        "quantity": parse_decimal("QUANTITY", 18, 3),
        "sequence": F.when(F.col("SEQUENCE").rlike(r"^[0-9]+$"), F.col("SEQUENCE").try_cast("int")),
    }


_SOURCES = {"transaction_ts": "TRANSACTION_DATE", "settlement_date": "SETTLEMENT_DATE",
            "amount": "TRANSACTION_AMOUNT", "quantity": "QUANTITY", "sequence": "SEQUENCE"}


def conform_transactions(df: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Typed transactions; unreadable values become NULL and no row is dropped.

    With an ``observation`` it receives ``unparseable_<column>`` counts.
    """
    conv = transaction_conversions()
    out = df
    if observation is not None:
        out = out.observe(observation, *[
            F.count_if(F.col(src).isNotNull() & conv[name].isNull()).alias(f"unparseable_{name}")
            for name, src in _SOURCES.items()])
    return out.select(
        "source_file", "ARN", "SITE_ID", "SALES_ORG", "CURRENCY",
        *[conv[n].alias(n) for n in ["transaction_ts", "settlement_date", "amount", "quantity",
                                     "sequence"]],
        "LOCAL_PRODUCT_GROUP", "CONNEXXUS_PRODUCT_CODE")


def daily_site_sales(typed: DataFrame) -> DataFrame:
    """Transactions, amount and quantity per site, day and currency over distinct rows."""
    return (typed.dropDuplicates().where(F.col("transaction_ts").isNotNull())
            .groupBy("SITE_ID", F.to_date("transaction_ts").alias("sale_date"), "CURRENCY")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"),
                 F.sum("quantity").alias("quantity")))


def to_reporting_currency(typed: DataFrame, rates: DataFrame, rate_type: str, target: str,
                          max_broadcast_rows: int = 5_000_000) -> DataFrame:
    """Each transaction's amount in ``target`` at the latest rate on or before the sale date.

    The as-of lookup becomes two equality joins: (currency, day) against a
    calendar of daily rates, and currency against each currency's latest rate
    for days past its last one. The calendar is broadcast only after its row
    count is checked; otherwise it is joined by shuffle, AQE splitting hot keys.
    """
    days, last = daily_rate_calendar(rates, rate_type, target)
    days = broadcast_if_small(days, max_broadcast_rows)
    last = broadcast_if_small(last, max_broadcast_rows)
    tx = typed.select("ARN", "SITE_ID", "transaction_ts", "CURRENCY", "amount",
                      F.to_date("transaction_ts").alias("__day"),
                      F.upper(F.trim("CURRENCY")).alias("__ccy"))
    d = days.select(F.col("from_currency").alias("__ccy"), F.col("day").alias("__day"),
                    F.col("rate").alias("__drate"), F.col("rate_date").alias("__ddate"))
    lst = last.select(F.col("from_currency").alias("__ccy"), F.col("rate").alias("__lrate"),
                      F.col("rate_date").alias("__ldate"))
    joined = tx.join(d, ["__ccy", "__day"], "left").join(lst, "__ccy", "left")
    same = F.col("__ccy") == F.lit(target)
    use_last = F.col("__drate").isNull() & (F.col("__ldate") <= F.col("__day"))
    rate = (F.when(same, F.lit(1.0))
            .when(F.col("__day").isNull(), F.lit(None).cast("double"))
            .when(F.col("__drate").isNotNull(), F.col("__drate"))
            .when(use_last, F.col("__lrate")))
    rate_date = (F.when(F.col("__day").isNull(), F.lit(None).cast("date"))
                 .when(same, F.col("__day"))
                 .when(F.col("__drate").isNotNull(), F.col("__ddate"))
                 .when(use_last, F.col("__ldate")))
    return joined.select("ARN", "SITE_ID", "transaction_ts", "CURRENCY", "amount",
                         rate_date.alias("rate_date"), rate.alias("rate"),
                         (F.col("amount").cast("double") * rate).alias("amount_target"))


def monthly_product_sales(typed: DataFrame, sites: DataFrame, products: DataFrame, rates: DataFrame,
                          target: str) -> DataFrame:
    """Monthly sales by country, product class and category in one currency.

    ``typed``: distinct sound transactions with types; ``products``: class and category per
    sub-category and country; ``rates``:
    (currency, day, rate) to ``target``. Transactions are first added up per site, product group,
    currency and day, so the lookups and conversions run on daily totals, not on transactions. A site
    or product without a match has NULL in its columns; transactions without a rate are counted.
    """
    day = F.to_date("transaction_ts")
    totals = typed.groupBy("SITE_ID", "LOCAL_PRODUCT_GROUP", F.upper(F.trim("CURRENCY")).alias("currency"),
                           day.alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    known = rates_on_days(totals, rates)
    countries = sites.select("SITE_ID", F.upper(F.trim("COUNTRY_CODE")).alias("country_code"))
    categories = products.withColumnsRenamed({"Sub_Category_Code": "LOCAL_PRODUCT_GROUP", "Country_Code": "country_code"})
    joined = (totals.join(known, ["currency", "day"], "left").join(countries, "SITE_ID", "left")
              .join(categories, ["LOCAL_PRODUCT_GROUP", "country_code"], "left"))
    rate = F.when(F.col("currency") == target, F.lit(1.0)).otherwise(F.col("rate"))
    return (joined.withColumn("rate", rate)
            .groupBy("country_code", "product_class_code", "category_code",
                     F.year("day").alias("year"), F.month("day").alias("month"))
            .agg(F.sum("transactions").alias("transactions"),
                 F.sum("quantity").cast("decimal(28,3)").alias("quantity"),
                 F.sum(F.col("amount").cast("double") * F.col("rate")).alias("sales"),
                 F.sum(F.when(F.col("rate").isNull(), F.col("transactions")).otherwise(0)).alias("unconverted")))


def sales_restatements(transactions: DataFrame) -> DataFrame:
    """How each month's sales per site and currency changed as later files were loaded.

    Rows that are equal but for their file are one transaction, loaded on the earliest date that a file name
    ends with. One row per sales month and month of loading: the transactions loaded then, the amount
    reported up to then, and how much of that was loaded after the sales month. Rows without a readable time or
    file date are left out; unreadable amounts add nothing.
    """
    loaded = F.try_to_date(F.nullif(F.regexp_extract("source_file", r"(\d{8})\.csv$", 1), F.lit("")), "yyyyMMdd")
    once = transactions.groupBy(*TRANSACTION_COLUMNS).agg(F.min(loaded).alias("loaded"))
    read = transaction_conversions()
    typed = once.select("SITE_ID", "CURRENCY", F.trunc(read["transaction_ts"].cast("date"), "month").alias("sales_month"),
                        F.trunc("loaded", "month").alias("load_month"), read["amount"].alias("amount"))
    months = (typed.where("sales_month IS NOT NULL AND load_month IS NOT NULL")
              .groupBy("SITE_ID", "CURRENCY", "sales_month", "load_month")
              .agg(F.count(F.lit(1)).alias("transactions"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("amount")))
    so_far = Window.partitionBy("SITE_ID", "CURRENCY", "sales_month").orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
    late = F.when(F.col("load_month") > F.col("sales_month"), F.col("amount")).otherwise(0)
    return months.select("*", F.sum("amount").over(so_far).cast("decimal(28,2)").alias("reported_amount"),
                         F.sum(late).over(so_far).cast("decimal(28,2)").alias("restated"))
