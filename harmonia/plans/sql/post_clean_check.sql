-- Per material column: '?' cells before and after cleaning.
WITH d AS (SELECT DISTINCT * EXCLUDE (source_file, file_modified) FROM material_snapshot),
p AS (
SELECT 'O8_PART_NO' AS column_name, count(*) FILTER (WHERE contains(O8_PART_NO, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_PART_NO, '?') THEN NULL ELSE O8_PART_NO END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'MATERIAL_DESC' AS column_name, count(*) FILTER (WHERE contains(MATERIAL_DESC, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(MATERIAL_DESC, '?') THEN NULL ELSE MATERIAL_DESC END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_SUPPLIER_CODE' AS column_name, count(*) FILTER (WHERE contains(O8_SUPPLIER_CODE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_SUPPLIER_CODE, '?') THEN NULL ELSE O8_SUPPLIER_CODE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_PROCUREMENT_TYPE_DESC' AS column_name, count(*) FILTER (WHERE contains(O8_PROCUREMENT_TYPE_DESC, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_PROCUREMENT_TYPE_DESC, '?') THEN NULL ELSE O8_PROCUREMENT_TYPE_DESC END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_REPLENISHMENT_LEAD_TIME' AS column_name, count(*) FILTER (WHERE contains(O8_REPLENISHMENT_LEAD_TIME, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_REPLENISHMENT_LEAD_TIME, '?') THEN NULL ELSE O8_REPLENISHMENT_LEAD_TIME END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'MAX_LOT_SIZE' AS column_name, count(*) FILTER (WHERE contains(MAX_LOT_SIZE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(MAX_LOT_SIZE, '?') THEN NULL ELSE MAX_LOT_SIZE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_MIN_LOT_SIZE' AS column_name, count(*) FILTER (WHERE contains(O8_MIN_LOT_SIZE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_MIN_LOT_SIZE, '?') THEN NULL ELSE O8_MIN_LOT_SIZE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE, '?') THEN NULL ELSE O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_PHASE_IN_DATE' AS column_name, count(*) FILTER (WHERE contains(O8_PHASE_IN_DATE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_PHASE_IN_DATE, '?') THEN NULL ELSE O8_PHASE_IN_DATE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_PHASE_OUT_DATE' AS column_name, count(*) FILTER (WHERE contains(O8_PHASE_OUT_DATE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_PHASE_OUT_DATE, '?') THEN NULL ELSE O8_PHASE_OUT_DATE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_PART_TYPE_CODE' AS column_name, count(*) FILTER (WHERE contains(O8_PART_TYPE_CODE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_PART_TYPE_CODE, '?') THEN NULL ELSE O8_PART_TYPE_CODE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'STANDARD_PRICE' AS column_name, count(*) FILTER (WHERE contains(STANDARD_PRICE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(STANDARD_PRICE, '?') THEN NULL ELSE STANDARD_PRICE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_ACTIVE_PART' AS column_name, count(*) FILTER (WHERE contains(O8_ACTIVE_PART, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_ACTIVE_PART, '?') THEN NULL ELSE O8_ACTIVE_PART END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'MATERIAL_TYPE_CODE' AS column_name, count(*) FILTER (WHERE contains(MATERIAL_TYPE_CODE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(MATERIAL_TYPE_CODE, '?') THEN NULL ELSE MATERIAL_TYPE_CODE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'MRP_CONTROLLER_CODE' AS column_name, count(*) FILTER (WHERE contains(MRP_CONTROLLER_CODE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(MRP_CONTROLLER_CODE, '?') THEN NULL ELSE MRP_CONTROLLER_CODE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_NO_OF_DAYS_STRATEGIC_BUFFER' AS column_name, count(*) FILTER (WHERE contains(O8_NO_OF_DAYS_STRATEGIC_BUFFER, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_NO_OF_DAYS_STRATEGIC_BUFFER, '?') THEN NULL ELSE O8_NO_OF_DAYS_STRATEGIC_BUFFER END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'PALLET_QTY' AS column_name, count(*) FILTER (WHERE contains(PALLET_QTY, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(PALLET_QTY, '?') THEN NULL ELSE PALLET_QTY END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_PART_STATUS' AS column_name, count(*) FILTER (WHERE contains(O8_PART_STATUS, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_PART_STATUS, '?') THEN NULL ELSE O8_PART_STATUS END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'PRODUCT_HIERARCHY_SKU_CODE' AS column_name, count(*) FILTER (WHERE contains(PRODUCT_HIERARCHY_SKU_CODE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(PRODUCT_HIERARCHY_SKU_CODE, '?') THEN NULL ELSE PRODUCT_HIERARCHY_SKU_CODE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'MATERIAL_GROUP_CODE' AS column_name, count(*) FILTER (WHERE contains(MATERIAL_GROUP_CODE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(MATERIAL_GROUP_CODE, '?') THEN NULL ELSE MATERIAL_GROUP_CODE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'PLANNING_STRATEGY_GROUP_CODE' AS column_name, count(*) FILTER (WHERE contains(PLANNING_STRATEGY_GROUP_CODE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(PLANNING_STRATEGY_GROUP_CODE, '?') THEN NULL ELSE PLANNING_STRATEGY_GROUP_CODE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_SOURCE_LOCATION' AS column_name, count(*) FILTER (WHERE contains(O8_SOURCE_LOCATION, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_SOURCE_LOCATION, '?') THEN NULL ELSE O8_SOURCE_LOCATION END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_LEAD_TIME_OFFSET' AS column_name, count(*) FILTER (WHERE contains(O8_LEAD_TIME_OFFSET, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_LEAD_TIME_OFFSET, '?') THEN NULL ELSE O8_LEAD_TIME_OFFSET END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_MANUFACTURING_LEAD_TIME' AS column_name, count(*) FILTER (WHERE contains(O8_MANUFACTURING_LEAD_TIME, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_MANUFACTURING_LEAD_TIME, '?') THEN NULL ELSE O8_MANUFACTURING_LEAD_TIME END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_RUOM_CONVERSION_FACTOR' AS column_name, count(*) FILTER (WHERE contains(O8_RUOM_CONVERSION_FACTOR, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_RUOM_CONVERSION_FACTOR, '?') THEN NULL ELSE O8_RUOM_CONVERSION_FACTOR END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_REPLENISHMENT_UOM' AS column_name, count(*) FILTER (WHERE contains(O8_REPLENISHMENT_UOM, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_REPLENISHMENT_UOM, '?') THEN NULL ELSE O8_REPLENISHMENT_UOM END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES' AS column_name, count(*) FILTER (WHERE contains(O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES, '?') THEN NULL ELSE O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_US_LOCATION_TYPE' AS column_name, count(*) FILTER (WHERE contains(O8_US_LOCATION_TYPE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_US_LOCATION_TYPE, '?') THEN NULL ELSE O8_US_LOCATION_TYPE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'PROCUREMENT_TYPE_CODE' AS column_name, count(*) FILTER (WHERE contains(PROCUREMENT_TYPE_CODE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(PROCUREMENT_TYPE_CODE, '?') THEN NULL ELSE PROCUREMENT_TYPE_CODE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'PLANT_CODE' AS column_name, count(*) FILTER (WHERE contains(PLANT_CODE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(PLANT_CODE, '?') THEN NULL ELSE PLANT_CODE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_GROSS_WEIGHT' AS column_name, count(*) FILTER (WHERE contains(O8_GROSS_WEIGHT, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_GROSS_WEIGHT, '?') THEN NULL ELSE O8_GROSS_WEIGHT END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_MATERIAL_VOL' AS column_name, count(*) FILTER (WHERE contains(O8_MATERIAL_VOL, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_MATERIAL_VOL, '?') THEN NULL ELSE O8_MATERIAL_VOL END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_DUAL_PART_NO' AS column_name, count(*) FILTER (WHERE contains(O8_DUAL_PART_NO, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_DUAL_PART_NO, '?') THEN NULL ELSE O8_DUAL_PART_NO END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_DECOUPLED_LEAD_TIME' AS column_name, count(*) FILTER (WHERE contains(O8_DECOUPLED_LEAD_TIME, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_DECOUPLED_LEAD_TIME, '?') THEN NULL ELSE O8_DECOUPLED_LEAD_TIME END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_BASE_PART_NO' AS column_name, count(*) FILTER (WHERE contains(O8_BASE_PART_NO, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_BASE_PART_NO, '?') THEN NULL ELSE O8_BASE_PART_NO END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_STACKABLE_PRODUCT_IND' AS column_name, count(*) FILTER (WHERE contains(O8_STACKABLE_PRODUCT_IND, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_STACKABLE_PRODUCT_IND, '?') THEN NULL ELSE O8_STACKABLE_PRODUCT_IND END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_HAZARDOUS_PART_IND' AS column_name, count(*) FILTER (WHERE contains(O8_HAZARDOUS_PART_IND, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_HAZARDOUS_PART_IND, '?') THEN NULL ELSE O8_HAZARDOUS_PART_IND END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_HAUILER_LEAD_TIME' AS column_name, count(*) FILTER (WHERE contains(O8_HAUILER_LEAD_TIME, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_HAUILER_LEAD_TIME, '?') THEN NULL ELSE O8_HAUILER_LEAD_TIME END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS' AS column_name, count(*) FILTER (WHERE contains(O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS, '?') THEN NULL ELSE O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_SUPPLIER_NAME' AS column_name, count(*) FILTER (WHERE contains(O8_SUPPLIER_NAME, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_SUPPLIER_NAME, '?') THEN NULL ELSE O8_SUPPLIER_NAME END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_TOTAL_BUFFER_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_TOTAL_BUFFER_QTY_IN_RUOM, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_TOTAL_BUFFER_QTY_IN_RUOM, '?') THEN NULL ELSE O8_TOTAL_BUFFER_QTY_IN_RUOM END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_TOTAL_BUFFER_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_TOTAL_BUFFER_VALUE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_TOTAL_BUFFER_VALUE, '?') THEN NULL ELSE O8_TOTAL_BUFFER_VALUE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_ON_HAND_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_ON_HAND_QTY_IN_RUOM, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_ON_HAND_QTY_IN_RUOM, '?') THEN NULL ELSE O8_ON_HAND_QTY_IN_RUOM END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_ON_HAND_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_ON_HAND_VALUE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_ON_HAND_VALUE, '?') THEN NULL ELSE O8_ON_HAND_VALUE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_OPEN_SHOP_ORDER_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_SHOP_ORDER_QTY_IN_RUOM, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_OPEN_SHOP_ORDER_QTY_IN_RUOM, '?') THEN NULL ELSE O8_OPEN_SHOP_ORDER_QTY_IN_RUOM END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_OPEN_SHOP_ORDER_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_SHOP_ORDER_VALUE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_OPEN_SHOP_ORDER_VALUE, '?') THEN NULL ELSE O8_OPEN_SHOP_ORDER_VALUE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM, '?') THEN NULL ELSE O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_OPEN_PURCHASE_ORDER_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_PURCHASE_ORDER_VALUE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_OPEN_PURCHASE_ORDER_VALUE, '?') THEN NULL ELSE O8_OPEN_PURCHASE_ORDER_VALUE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM, '?') THEN NULL ELSE O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_OPEN_CUSTOMER_ORDER_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_CUSTOMER_ORDER_VALUE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_OPEN_CUSTOMER_ORDER_VALUE, '?') THEN NULL ELSE O8_OPEN_CUSTOMER_ORDER_VALUE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM, '?') THEN NULL ELSE O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_OPEN_PLANNED_DEMAND_VALUE' AS column_name, count(*) FILTER (WHERE contains(O8_OPEN_PLANNED_DEMAND_VALUE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_OPEN_PLANNED_DEMAND_VALUE, '?') THEN NULL ELSE O8_OPEN_PLANNED_DEMAND_VALUE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_NO_OF_BUFFER_DAYS' AS column_name, count(*) FILTER (WHERE contains(O8_NO_OF_BUFFER_DAYS, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_NO_OF_BUFFER_DAYS, '?') THEN NULL ELSE O8_NO_OF_BUFFER_DAYS END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_PLANNING_RULE' AS column_name, count(*) FILTER (WHERE contains(O8_PLANNING_RULE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_PLANNING_RULE, '?') THEN NULL ELSE O8_PLANNING_RULE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_REPLACEMENT_PART' AS column_name, count(*) FILTER (WHERE contains(O8_REPLACEMENT_PART, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_REPLACEMENT_PART, '?') THEN NULL ELSE O8_REPLACEMENT_PART END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_AVG_DAILY_USAGE' AS column_name, count(*) FILTER (WHERE contains(O8_AVG_DAILY_USAGE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_AVG_DAILY_USAGE, '?') THEN NULL ELSE O8_AVG_DAILY_USAGE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'O8_FILE_SENT_DATE' AS column_name, count(*) FILTER (WHERE contains(O8_FILE_SENT_DATE, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(O8_FILE_SENT_DATE, '?') THEN NULL ELSE O8_FILE_SENT_DATE END, '?')) AS matched_after FROM d
UNION ALL
SELECT 'ATHENA_LOAD_DATETIME' AS column_name, count(*) FILTER (WHERE contains(ATHENA_LOAD_DATETIME, '?')) AS matched_before, count(*) FILTER (WHERE contains(CASE WHEN contains(ATHENA_LOAD_DATETIME, '?') THEN NULL ELSE ATHENA_LOAD_DATETIME END, '?')) AS matched_after FROM d
)
SELECT * FROM p WHERE matched_before > 0
