"""Released snapshots, replenishment orders and reassigned demand on small rows made up for the test."""

import datetime as dt

from harmonia.operators.demand import reassign_phased_out
from harmonia.operators.release import check_snapshots, store_released
from harmonia.operators.stock import replenishment_plan
from harmonia.schema import DEMAND_COLUMNS, MATERIAL_COLUMNS
from tests.compare import bag


def materials(spark, rows):
    """Material rows of (tag, further columns); columns that aren't named hold an x."""
    values = [(*(dict.fromkeys(MATERIAL_COLUMNS, "x") | {"PLANT_CODE": "P"} | row).values(), tag, dt.datetime(2026, 1, 1)) for tag, row in rows]
    return spark.createDataFrame(values, ", ".join(f"{c} string" for c in MATERIAL_COLUMNS) + ", snapshot_tag string, file_modified timestamp")


def test_snapshots_are_compared_with_the_last_good_one(spark, scratch):
    parts = lambda tag, keys, **more: [(tag, {"O8_PART_NO": str(k), **(more if k == 0 else {})}) for k in keys]
    tagged = materials(spark, parts("20260113", range(20)) + parts("20260213", range(18)) + parts("20260313", range(1, 20))
                       + parts("20260413", range(20), MATERIAL_DESC="?", PLANT_CODE=None) + parts("20260513", range(40), MAX_LOT_SIZE=" ")
                       + [("20260513", {"O8_PART_NO": None})])
    checked = check_snapshots(tagged, most_missing=0.05, most_worse=0.04)
    assert [tuple(r) for r in checked.collect()] == [
        ("20260113", None, 20, 0, [], True), ("20260213", "20260113", 18, 2, [], False),
        ("20260313", "20260113", 19, 1, [], True),                          # exactly 5 % missing
        ("20260413", "20260313", 20, 0, ["MATERIAL_DESC", "PLANT_CODE"], False),
        ("20260513", "20260313", 40, 0, [], True)]
    store_released(tagged, checked, f"{scratch}/snapshots")
    assert spark.read.parquet(f"{scratch}/snapshots/status=released").count() == 20 + 19 + 41
    assert spark.read.parquet(f"{scratch}/snapshots/status=held").count() == 18 + 20


def test_orders_fill_the_buffer_in_whole_lots(spark):
    stock = {"O8_PART_NO": "07", "O8_ON_HAND_QTY_IN_RUOM": "10", "O8_OPEN_SHOP_ORDER_QTY_IN_RUOM": " 2 ", "O8_TOTAL_BUFFER_QTY_IN_RUOM": "5",
             "O8_MIN_LOT_SIZE": "4", "O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE": "3", "MAX_LOT_SIZE": "4", "O8_REPLENISHMENT_LEAD_TIME": "40", "O8_SUPPLIER_CODE": "S"}
    demand = spark.createDataFrame([(7, "P", 2026, 1, 99), (7, "P", 2026, 2, 8), (7, "P", 2026, 4, 13), (7, "P", 2026, 5, None)],
                                   "MATERIAL_NO int, PLANT string, YEAR_NO int, MONTH_NO int, FORECAST_VOLUME bigint")
    day = dt.date
    # February leaves 4 of 12: 6 arrive. March has no demand. April leaves 10 - 13: 8 are missing, 9 arrive.
    assert bag(replenishment_plan(materials(spark, [("20260113", stock)]), demand).collect()) == bag([
        ("20260113", "07", "P", "S", day(2026, 2, 1), day(2025, 12, 23), 6, 2, 10),
        ("20260113", "07", "P", "S", day(2026, 4, 1), day(2026, 2, 20), 9, 3, 6)])


def test_demand_moves_to_the_first_active_part(spark):
    ends = {"1": "2026-01-31", "2": "15/03/2026", "3": None, "4": "2020-01-01", "5": "2020-01-01", "6": "2020-01-01"}
    current = materials(spark, [("20260113", {"O8_PART_NO": part, "O8_PHASE_OUT_DATE": end}) for part, end in ends.items()])
    successors = spark.createDataFrame([("1", "2"), ("2", "3"), ("4", "5"), ("5", "4"), ("6", "99")], "node string, succ string")
    rows = [(1, 2026, 1), (1, 2026, 2), (1, 2026, 2), (1, 2026, 4), (1, None, 4), (4, 2026, 1), (6, 2026, 1), (8, 2026, 1), (None, 2026, 1)]
    kinds = {"MATERIAL_NO": "int", "YEAR_NO": "int", "MONTH_NO": "int"}
    demand = spark.createDataFrame(rows, "MATERIAL_NO int, YEAR_NO int, MONTH_NO int").selectExpr(
        *[c if c in kinds else f"CAST(NULL AS string) AS {c}" for c in DEMAND_COLUMNS])
    found = reassign_phased_out(demand, current, successors).select("MATERIAL_NO", "YEAR_NO", "MONTH_NO", "planned_part", "status").collect()
    assert bag(found) == bag([
        (1, 2026, 1, "1", "kept"), (1, 2026, 2, "2", "moved"), (1, 2026, 2, "2", "moved"), (1, 2026, 4, "3", "moved"), (1, None, 4, "1", "kept"),
        (4, 2026, 1, "4", "stranded"), (6, 2026, 1, "6", "stranded"), (8, 2026, 1, None, "unknown"), (None, 2026, 1, None, "unknown")])
