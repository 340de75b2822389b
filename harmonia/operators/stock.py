"""Stock against forecast demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.functions.parse import parse_bigint
from harmonia.operators.demand import digits_value_key
from harmonia.operators.history import latest_per_key, together_by_key
from harmonia.schema import MATERIAL_COLUMNS


def monthly_forecast(demand: DataFrame) -> DataFrame:
    """Forecast volume per material, plant and month, repeated rows kept once.

    Returns (part_key, PLANT_CODE, demand), where ``demand`` lists (month, volume) in order of time, one
    entry for each month with demand; months count from year 0. Rows without a plant, a year or a
    month from 1 to 12 are left out.
    """
    dated = (demand.dropDuplicates()
             .where("PLANT IS NOT NULL AND YEAR_NO IS NOT NULL AND MONTH_NO BETWEEN 1 AND 12"))
    months = dated.groupBy(F.col("MATERIAL_NO").cast("string").alias("part_key"), F.col("PLANT").alias("PLANT_CODE"),
                           (F.col("YEAR_NO") * 12 + F.col("MONTH_NO") - 1).alias("month")).agg(
        F.coalesce(F.sum("FORECAST_VOLUME"), F.lit(0)).alias("volume"))
    return months.groupBy("part_key", "PLANT_CODE").agg(
        F.array_sort(F.collect_list(F.struct("month", "volume"))).alias("demand"))


def _first_shortage(demand: Column, after: Column, on_hand: Column) -> Column:
    """The first month after ``after`` in which the demand since then exceeds ``on_hand``."""
    start = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(None).cast("int").alias("month"))

    def step(state: Column, entry: Column) -> Column:
        total = state["total"] + entry["volume"]
        return (F.when(state["month"].isNotNull() | (entry["month"] <= after), state)
                .otherwise(F.struct(total.alias("total"), F.when(total > on_hand, entry["month"]).alias("month"))))

    return F.aggregate(demand, start, step)


def _latest_stock(tagged: DataFrame) -> DataFrame:
    """Per snapshot, part and plant, the row that landed last, with its stock on hand if that is a whole number."""
    key = ["snapshot_tag", "O8_PART_NO", "PLANT_CODE"]
    order = [F.col("file_modified").desc()] + [F.col(c).asc_nulls_first() for c in MATERIAL_COLUMNS]
    latest = latest_per_key(together_by_key(tagged.where("O8_PART_NO IS NOT NULL AND snapshot_tag IS NOT NULL"), key), key, order)
    month = F.substring("snapshot_tag", 1, 4).cast("int") * 12 + F.substring("snapshot_tag", 5, 2).cast("int") - 1
    return latest.withColumns({
        "part_key": digits_value_key("O8_PART_NO"), "on_hand": parse_bigint("O8_ON_HAND_QTY_IN_RUOM", signed=False),
        "snapshot_month": month}).where("on_hand IS NOT NULL")


def _first_of(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), F.pmod(month, F.lit(12)) + 1, F.lit(1))


def stockout_forecast(tagged: DataFrame, demand: DataFrame) -> DataFrame:
    """Per snapshot, part and plant, the month in which forecast demand uses up the stock on hand.

    ``tagged``: raw material rows with their snapshot tag. Each snapshot sums the demand of the months
    after its own, so the sum starts elsewhere for every snapshot; the months of a part and plant are
    gathered once and walked for each of its snapshots. Parts that do not run out give no row, nor do
    rows whose stock is no whole number.
    """
    key = ["snapshot_tag", "O8_PART_NO", "PLANT_CODE"]
    joined = _latest_stock(tagged).select(*key, "part_key", "on_hand", "snapshot_month").join(
        monthly_forecast(demand), ["part_key", "PLANT_CODE"])
    out = joined.select(*key, "on_hand", _first_shortage(
        F.col("demand"), F.col("snapshot_month"), F.col("on_hand")).alias("first")).where("first.month IS NOT NULL")
    return out.select(*key, "on_hand", _first_of(F.col("first.month")).alias("stockout_month"),
                      F.col("first.total").alias("demand"), (F.col("first.total") - F.col("on_hand")).alias("shortage"))


def _up_to_multiple(quantity: Column, unit: Column) -> Column:
    """The smallest multiple of ``unit`` that is no less than ``quantity``; any quantity will do if the unit is 0."""
    return F.when(unit > 0, quantity + F.pmod(-quantity, F.greatest(unit, F.lit(1)))).otherwise(quantity)


def replenishment_plan(tagged: DataFrame, demand: DataFrame) -> DataFrame:
    """The monthly orders that keep each part at its buffer, planned anew from every snapshot.

    Stock starts as that on hand and on order. Each month up to the last with a forecast, demand leaves it; if it
    is then below the buffer, one order arrives: the smallest that fills the buffer, by minimum lot and rounding
    value. Orders are split into lots of at most the maximum lot, and placed the lead time earlier. Quantities
    that can't be read count as 0. The months of a part and plant are gathered once and walked for each snapshot.
    """
    number = lambda name: F.coalesce(parse_bigint(name, signed=False), F.lit(0))
    stock = _latest_stock(tagged).select(
        "snapshot_tag", "O8_PART_NO", "PLANT_CODE", "O8_SUPPLIER_CODE", "part_key", "snapshot_month",
        (F.col("on_hand") + number("O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM") + number("O8_OPEN_SHOP_ORDER_QTY_IN_RUOM")).alias("stock"),
        number("O8_TOTAL_BUFFER_QTY_IN_RUOM").alias("buffer"), number("O8_MIN_LOT_SIZE").alias("least"), number("MAX_LOT_SIZE").alias("most"),
        number("O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE").alias("unit"), number("O8_REPLENISHMENT_LEAD_TIME").alias("lead"))
    # Months after the last forecast would be walked for nothing; they have no volume.
    forecast = monthly_forecast(demand.where("FORECAST_VOLUME IS NOT NULL"))
    last = F.element_at("demand", -1)["month"]
    months = F.when(last > F.col("snapshot_month"), F.sequence(F.col("snapshot_month") + 1, last)).otherwise(F.array().cast("array<int>"))
    order = "struct<month:int,quantity:bigint,stock_after:bigint>"
    start = F.struct(F.col("stock").alias("stock"), F.array().cast(f"array<{order}>").alias("orders"))

    def step(state: Column, month: Column) -> Column:
        left = state["stock"] - F.coalesce(F.try_element_at(F.col("volumes"), month), F.lit(0))
        quantity = F.when(left < F.col("buffer"), _up_to_multiple(F.greatest(F.col("buffer") - left, F.col("least")), F.col("unit"))).otherwise(0)
        after = left + quantity
        new = F.struct(month.alias("month"), quantity.alias("quantity"), after.alias("stock_after"))
        return F.struct(after.alias("stock"), F.when(quantity > 0, F.array_append(state["orders"], new)).otherwise(state["orders"]).alias("orders"))

    joined = stock.join(forecast, ["part_key", "PLANT_CODE"]).withColumn("volumes", F.map_from_entries("demand"))
    orders = joined.withColumn("o", F.explode(F.aggregate(months, start, step)["orders"]))
    quantity, first_day = F.col("o.quantity"), _first_of(F.col("o.month"))
    lots = F.when(F.col("most") > 0, F.expr("(o.quantity + most - 1) div greatest(most, 1)")).otherwise(1)
    return orders.select("snapshot_tag", "O8_PART_NO", "PLANT_CODE", "O8_SUPPLIER_CODE", first_day.alias("month"),
                         F.date_sub(first_day, F.col("lead").cast("int")).alias("order_by"), quantity.alias("quantity"),
                         lots.cast("bigint").alias("lots"), F.col("o.stock_after").alias("stock_after"))
