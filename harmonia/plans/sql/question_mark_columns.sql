-- Material columns with at least one cell containing '?'.
WITH q AS (
WITH d AS (SELECT DISTINCT * EXCLUDE (source_file, file_modified) FROM material_snapshot),
p AS (
SELECT 'O8_PART_NO' AS column_name, count(*) FILTER (WHERE contains(O8_PART_NO, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'MATERIAL_DESC' AS column_name, count(*) FILTER (WHERE contains(MATERIAL_DESC, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_SUPPLIER_CODE' AS column_name, count(*) FILTER (WHERE contains(O8_SUPPLIER_CODE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_PROCUREMENT_TYPE_DESC' AS column_name, count(*) FILTER (WHERE contains(O8_PROCUREMENT_TYPE_DESC, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_REPLENISHMENT_LEAD_TIME' AS column_name, count(*) FILTER (WHERE contains(O8_REPLENISHMENT_LEAD_TIME, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'MAX_LOT_SIZE' AS column_name, count(*) FILTER (WHERE contains(MAX_LOT_SIZE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_MIN_LOT_SIZE' AS column_name, count(*) FILTER (WHERE contains(O8_MIN_LOT_SIZE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_PHASE_IN_DATE' AS column_name, count(*) FILTER (WHERE contains(O8_PHASE_IN_DATE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_PHASE_OUT_DATE' AS column_name, count(*) FILTER (WHERE contains(O8_PHASE_OUT_DATE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_PART_TYPE_CODE' AS column_name, count(*) FILTER (WHERE contains(O8_PART_TYPE_CODE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'STANDARD_PRICE' AS column_name, count(*) FILTER (WHERE contains(STANDARD_PRICE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_ACTIVE_PART' AS column_name, count(*) FILTER (WHERE contains(O8_ACTIVE_PART, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'MATERIAL_TYPE_CODE' AS column_name, count(*) FILTER (WHERE contains(MATERIAL_TYPE_CODE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'MRP_CONTROLLER_CODE' AS column_name, count(*) FILTER (WHERE contains(MRP_CONTROLLER_CODE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_NO_OF_DAYS_STRATEGIC_BUFFER' AS column_name, count(*) FILTER (WHERE contains(O8_NO_OF_DAYS_STRATEGIC_BUFFER, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'PALLET_QTY' AS column_name, count(*) FILTER (WHERE contains(PALLET_QTY, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_PART_STATUS' AS column_name, count(*) FILTER (WHERE contains(O8_PART_STATUS, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'PRODUCT_HIERARCHY_SKU_CODE' AS column_name, count(*) FILTER (WHERE contains(PRODUCT_HIERARCHY_SKU_CODE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'MATERIAL_GROUP_CODE' AS column_name, count(*) FILTER (WHERE contains(MATERIAL_GROUP_CODE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'PLANNING_STRATEGY_GROUP_CODE' AS column_name, count(*) FILTER (WHERE contains(PLANNING_STRATEGY_GROUP_CODE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_SOURCE_LOCATION' AS column_name, count(*) FILTER (WHERE contains(O8_SOURCE_LOCATION, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_LEAD_TIME_OFFSET' AS column_name, count(*) FILTER (WHERE contains(O8_LEAD_TIME_OFFSET, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_MANUFACTURING_LEAD_TIME' AS column_name, count(*) FILTER (WHERE contains(O8_MANUFACTURING_LEAD_TIME, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_RUOM_CONVERSION_FACTOR' AS column_name, count(*) FILTER (WHERE contains(O8_RUOM_CONVERSION_FACTOR, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_REPLENISHMENT_UOM' AS column_name, count(*) FILTER (WHERE contains(O8_REPLENISHMENT_UOM, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES' AS column_name, count(*) FILTER (WHERE contains(O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_US_LOCATION_TYPE' AS column_name, count(*) FILTER (WHERE contains(O8_US_LOCATION_TYPE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'PROCUREMENT_TYPE_CODE' AS column_name, count(*) FILTER (WHERE contains(PROCUREMENT_TYPE_CODE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'PLANT_CODE' AS column_name, count(*) FILTER (WHERE contains(PLANT_CODE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_GROSS_WEIGHT' AS column_name, count(*) FILTER (WHERE contains(O8_GROSS_WEIGHT, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_MATERIAL_VOL' AS column_name, count(*) FILTER (WHERE contains(O8_MATERIAL_VOL, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_DUAL_PART_NO' AS column_name, count(*) FILTER (WHERE contains(O8_DUAL_PART_NO, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_DECOUPLED_LEAD_TIME' AS column_name, count(*) FILTER (WHERE contains(O8_DECOUPLED_LEAD_TIME, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_BASE_PART_NO' AS column_name, count(*) FILTER (WHERE contains(O8_BASE_PART_NO, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_STACKABLE_PRODUCT_IND' AS column_name, count(*) FILTER (WHERE contains(O8_STACKABLE_PRODUCT_IND, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_HAZARDOUS_PART_IND' AS column_name, count(*) FILTER (WHERE contains(O8_HAZARDOUS_PART_IND, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_HAUILER_LEAD_TIME' AS column_name, count(*) FILTER (WHERE contains(O8_HAUILER_LEAD_TIME, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS' AS column_name, count(*) FILTER (WHERE contains(O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_SUPPLIER_NAME' AS column_name, count(*) FILTER (WHERE contains(O8_SUPPLIER_NAME, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_TOTAL_BUFFER_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_TOTAL_BUFFER_QTY_IN_RUOM, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_TOTAL_BUFFER_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_TOTAL_BUFFER_VALUE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_ON_HAND_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_ON_HAND_QTY_IN_RUOM, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_ON_HAND_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_ON_HAND_VALUE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_OPEN_SHOP_ORDER_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_SHOP_ORDER_QTY_IN_RUOM, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_OPEN_SHOP_ORDER_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_SHOP_ORDER_VALUE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_OPEN_PURCHASE_ORDER_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_PURCHASE_ORDER_VALUE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_OPEN_CUSTOMER_ORDER_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_CUSTOMER_ORDER_VALUE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_OPEN_PLANNED_DEMAND_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_PLANNED_DEMAND_VALUE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_NO_OF_BUFFER_DAYS' AS column_name, count(*) FILTER (WHERE contains(O8_NO_OF_BUFFER_DAYS, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_PLANNING_RULE' AS column_name, count(*) FILTER (WHERE contains(O8_PLANNING_RULE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_REPLACEMENT_PART' AS column_name, count(*) FILTER (WHERE contains(O8_REPLACEMENT_PART, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_AVG_DAILY_USAGE' AS column_name, count(*) FILTER (WHERE contains(O8_AVG_DAILY_USAGE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'O8_FILE_SENT_DATE' AS column_name, count(*) FILTER (WHERE contains(O8_FILE_SENT_DATE, '?')) AS matched_rows, count(*) AS total_rows FROM d
UNION ALL
SELECT 'ATHENA_LOAD_DATETIME' AS column_name, count(*) FILTER (WHERE contains(ATHENA_LOAD_DATETIME, '?')) AS matched_rows, count(*) AS total_rows FROM d
)
SELECT column_name, matched_rows, total_rows, matched_rows / total_rows * 100 AS pct FROM p WHERE matched_rows > 0
)
SELECT column_name FROM q
