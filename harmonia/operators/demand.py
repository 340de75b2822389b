"""Demand and forecast: accuracy per plant and month, and the link to the material master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.functions.parse import parse_date
from harmonia.operators.joins import left_join
from harmonia.schema import DEMAND_COLUMNS
from harmonia.session import materialize

MATERIAL_ATTRIBUTES = ["O8_PART_NO", "PLANT_CODE", "STANDARD_PRICE", "O8_SUPPLIER_CODE",
                       "O8_PART_STATUS"]


def forecast_accuracy(demand: DataFrame) -> DataFrame:
    """Rows, totals, absolute error and WAPE per plant and month over distinct complete rows."""
    rows = (demand.dropDuplicates()
            .where(F.col("ACTUAL_DEMAND").isNotNull() & F.col("FORECAST_VOLUME").isNotNull()))
    agg = rows.groupBy("PLANT", "YEAR_NO", "MONTH_NO").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("ACTUAL_DEMAND").alias("actual_total"),
        F.sum("FORECAST_VOLUME").alias("forecast_total"),
        F.sum(F.abs(F.col("ACTUAL_DEMAND") - F.col("FORECAST_VOLUME"))).alias("abs_error"))
    return agg.withColumn(
        "wape", F.try_divide(F.col("abs_error").cast("double"), F.col("actual_total")) * 100)


def digits_value_key(col: str) -> F.Column:
    """For digit-only text, its integer value as text without leading zeros; else NULL."""
    c = F.col(col)
    return F.when(c.rlike(r"^[0-9]+$"), F.regexp_replace(c, r"^0+(?=[0-9])", ""))


def demand_with_materials(demand: DataFrame, current_materials: DataFrame,
                          hot_keys: list[tuple[str, float]] | None = None) -> DataFrame:
    """Demand rows with the attributes of every current material whose number matches.

    Integer material numbers match digit-only part numbers by value, so 1000311
    finds 0001000311. A demand row without a match appears once with NULLs.
    """
    left = demand.select(*DEMAND_COLUMNS, F.col("MATERIAL_NO").cast("string").alias("__mkey"))
    right = current_materials.select(digits_value_key("O8_PART_NO").alias("__pkey"),
                                     *MATERIAL_ATTRIBUTES).where(F.col("__pkey").isNotNull())
    joined = left_join(left, right, "__mkey", "__pkey", hot_keys=hot_keys)
    return joined.select(*DEMAND_COLUMNS, *MATERIAL_ATTRIBUTES)


def supplier_exposure(demand: DataFrame, current_materials: DataFrame, customers: DataFrame) -> DataFrame:
    """Forecast demand per customer region that depends on each supplier, and its share of the region.

    A demand row depends on every supplier of the current materials with its number at its plant, and
    counts once for each. Repeated demand rows count once, rows without a forecast not at all. The
    share is of all the region's demand, with or without a supplier; NULL where that is 0. Demand is
    first added up per material, plant and customer, so suppliers are joined to totals.
    """
    totals = (demand.dropDuplicates().where("FORECAST_VOLUME IS NOT NULL")
              .groupBy("MATERIAL_NO", "PLANT", "CUSTOMER_CODE").agg(F.sum("FORECAST_VOLUME").alias("volume")))
    regions = customers.select(F.col("customer_code").alias("__customer"), "Region_Code")
    placed = totals.join(regions, F.col("CUSTOMER_CODE") == F.col("__customer"), "left")
    suppliers = (current_materials.where("O8_SUPPLIER_CODE IS NOT NULL")
                 .select(digits_value_key("O8_PART_NO").alias("__part"), F.col("PLANT_CODE").alias("__plant"),
                         "O8_SUPPLIER_CODE").distinct())
    exposed = (placed.join(suppliers, (F.col("MATERIAL_NO").cast("string") == F.col("__part"))
                           & (F.col("PLANT") == F.col("__plant")))
               .groupBy("O8_SUPPLIER_CODE", "Region_Code")
               .agg(F.count_distinct("MATERIAL_NO").alias("materials"),
                    F.count_distinct("CUSTOMER_CODE").alias("customers"),
                    F.sum("volume").alias("forecast_volume")))
    region_totals = placed.groupBy(F.col("Region_Code").alias("__region")).agg(F.sum("volume").alias("__total"))
    return (exposed.join(region_totals, F.col("Region_Code").eqNullSafe(F.col("__region")))
            .select("O8_SUPPLIER_CODE", "Region_Code", "materials", "customers", "forecast_volume",
                    (F.try_divide(F.col("forecast_volume").cast("double"), F.col("__total")) * 100)
                    .alias("region_share")))


def reassign_phased_out(demand: DataFrame, current_materials: DataFrame, successors: DataFrame) -> DataFrame:
    """Demand with the part that is to serve it, passed on from parts that are phased out by then.

    A part is phased out in a month if all its current rows end before the month. Its demand goes to the first
    part along its successors (node, succ) that is not. ``status``: unknown (no part has the number), kept, moved, or
    stranded, where the chain ends, turns in a circle or leaves the known parts; such demand stays with its part.

    Only the distinct parts and months that have to move are walked, one successor a round; each remembers the
    parts it has passed, which ends circles.
    """
    ends = parse_date("O8_PHASE_OUT_DATE", ["yyyy-MM-dd", "dd/MM/yyyy"])
    parts = materialize(current_materials.groupBy("O8_PART_NO").agg(
        F.when(F.count(F.lit(1)) == F.count(ends), F.max(ends)).alias("ends")))
    numbers = parts.select(digits_value_key("O8_PART_NO").alias("number"), "O8_PART_NO", "ends").where("number IS NOT NULL")
    matched = numbers.groupBy("number").agg(F.min(F.struct("O8_PART_NO", "ends")).alias("part"))
    dated = F.col("YEAR_NO").isNotNull() & F.coalesce(F.col("MONTH_NO").between(1, 12), F.lit(False))
    rows = (demand.select(*DEMAND_COLUMNS, F.when(dated, F.make_date("YEAR_NO", F.when(dated, F.col("MONTH_NO")), F.lit(1))).alias("month"))
            .join(matched, F.col("MATERIAL_NO").cast("string") == F.col("number"), "left"))
    out = rows.where("part.ends < month").select(F.col("part.O8_PART_NO").alias("origin"), "month").distinct()
    walking = materialize(out.select("origin", "month", F.col("origin").alias("at"), F.array("origin").alias("passed")))
    found = []
    while not walking.isEmpty():
        step = (walking.join(successors.select(F.col("node").alias("at"), "succ"), "at")
                .where(~F.array_contains("passed", F.col("succ")))
                .join(parts.select(F.col("O8_PART_NO").alias("succ"), "ends"), "succ"))
        step = materialize(step.select("origin", "month", F.col("succ").alias("at"), F.array_append("passed", F.col("succ")).alias("passed"),
                                       F.coalesce(F.col("ends") < F.col("month"), F.lit(False)).alias("over")))
        found.append(step.where("NOT over").select("origin", "month", F.col("at").alias("reached")))
        walking = step.where("over").drop("over")
    reached = found[0] if found else out.withColumn("reached", F.lit(None).cast("string"))
    for more in found[1:]:
        reached = reached.unionByName(more)
    reached = reached.withColumnRenamed("month", "moved_month")
    joined = rows.join(reached, (F.col("part.O8_PART_NO") == F.col("origin")) & (F.col("month") == F.col("moved_month")), "left")
    over = F.coalesce(F.col("part.ends") < F.col("month"), F.lit(False))
    status = (F.when(F.col("part").isNull(), "unknown").when(~over, "kept").when(F.col("reached").isNotNull(), "moved").otherwise("stranded"))
    return joined.select(*DEMAND_COLUMNS, F.coalesce("reached", "part.O8_PART_NO").alias("planned_part"), status.alias("status"))
