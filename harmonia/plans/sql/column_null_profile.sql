-- NULL and blank cells per column of the material and vendor extracts.
WITH p AS (
SELECT 'material_snapshot' AS table_name, 'source_file' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE source_file IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(source_file, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'file_modified' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE file_modified IS NULL) AS null_rows, CAST(0 AS BIGINT) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_PART_NO' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_PART_NO IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_PART_NO, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'MATERIAL_DESC' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE MATERIAL_DESC IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(MATERIAL_DESC, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_SUPPLIER_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_SUPPLIER_CODE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_SUPPLIER_CODE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_PROCUREMENT_TYPE_DESC' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_PROCUREMENT_TYPE_DESC IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_PROCUREMENT_TYPE_DESC, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_REPLENISHMENT_LEAD_TIME' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_REPLENISHMENT_LEAD_TIME IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_REPLENISHMENT_LEAD_TIME, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'MAX_LOT_SIZE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE MAX_LOT_SIZE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(MAX_LOT_SIZE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_MIN_LOT_SIZE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_MIN_LOT_SIZE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_MIN_LOT_SIZE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_PHASE_IN_DATE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_PHASE_IN_DATE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_PHASE_IN_DATE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_PHASE_OUT_DATE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_PHASE_OUT_DATE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_PHASE_OUT_DATE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_PART_TYPE_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_PART_TYPE_CODE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_PART_TYPE_CODE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'STANDARD_PRICE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE STANDARD_PRICE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(STANDARD_PRICE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_ACTIVE_PART' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_ACTIVE_PART IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_ACTIVE_PART, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'MATERIAL_TYPE_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE MATERIAL_TYPE_CODE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(MATERIAL_TYPE_CODE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'MRP_CONTROLLER_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE MRP_CONTROLLER_CODE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(MRP_CONTROLLER_CODE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_NO_OF_DAYS_STRATEGIC_BUFFER' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_NO_OF_DAYS_STRATEGIC_BUFFER IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_NO_OF_DAYS_STRATEGIC_BUFFER, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'PALLET_QTY' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE PALLET_QTY IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(PALLET_QTY, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_PART_STATUS' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_PART_STATUS IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_PART_STATUS, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'PRODUCT_HIERARCHY_SKU_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE PRODUCT_HIERARCHY_SKU_CODE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(PRODUCT_HIERARCHY_SKU_CODE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'MATERIAL_GROUP_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE MATERIAL_GROUP_CODE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(MATERIAL_GROUP_CODE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'PLANNING_STRATEGY_GROUP_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE PLANNING_STRATEGY_GROUP_CODE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(PLANNING_STRATEGY_GROUP_CODE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_SOURCE_LOCATION' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_SOURCE_LOCATION IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_SOURCE_LOCATION, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_LEAD_TIME_OFFSET' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_LEAD_TIME_OFFSET IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_LEAD_TIME_OFFSET, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_MANUFACTURING_LEAD_TIME' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_MANUFACTURING_LEAD_TIME IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_MANUFACTURING_LEAD_TIME, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_RUOM_CONVERSION_FACTOR' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_RUOM_CONVERSION_FACTOR IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_RUOM_CONVERSION_FACTOR, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_REPLENISHMENT_UOM' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_REPLENISHMENT_UOM IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_REPLENISHMENT_UOM, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_US_LOCATION_TYPE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_US_LOCATION_TYPE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_US_LOCATION_TYPE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'PROCUREMENT_TYPE_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE PROCUREMENT_TYPE_CODE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(PROCUREMENT_TYPE_CODE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'PLANT_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE PLANT_CODE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(PLANT_CODE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_GROSS_WEIGHT' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_GROSS_WEIGHT IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_GROSS_WEIGHT, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_MATERIAL_VOL' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_MATERIAL_VOL IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_MATERIAL_VOL, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_DUAL_PART_NO' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_DUAL_PART_NO IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_DUAL_PART_NO, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_DECOUPLED_LEAD_TIME' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_DECOUPLED_LEAD_TIME IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_DECOUPLED_LEAD_TIME, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_BASE_PART_NO' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_BASE_PART_NO IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_BASE_PART_NO, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_STACKABLE_PRODUCT_IND' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_STACKABLE_PRODUCT_IND IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_STACKABLE_PRODUCT_IND, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_HAZARDOUS_PART_IND' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_HAZARDOUS_PART_IND IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_HAZARDOUS_PART_IND, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_HAUILER_LEAD_TIME' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_HAUILER_LEAD_TIME IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_HAUILER_LEAD_TIME, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_SUPPLIER_NAME' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_SUPPLIER_NAME IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_SUPPLIER_NAME, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_TOTAL_BUFFER_QTY_IN_RUOM' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_TOTAL_BUFFER_QTY_IN_RUOM IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_TOTAL_BUFFER_QTY_IN_RUOM, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_TOTAL_BUFFER_VALUE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_TOTAL_BUFFER_VALUE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_TOTAL_BUFFER_VALUE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_ON_HAND_QTY_IN_RUOM' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_ON_HAND_QTY_IN_RUOM IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_ON_HAND_QTY_IN_RUOM, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_ON_HAND_VALUE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_ON_HAND_VALUE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_ON_HAND_VALUE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_OPEN_SHOP_ORDER_QTY_IN_RUOM' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_OPEN_SHOP_ORDER_QTY_IN_RUOM IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_OPEN_SHOP_ORDER_QTY_IN_RUOM, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_OPEN_SHOP_ORDER_VALUE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_OPEN_SHOP_ORDER_VALUE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_OPEN_SHOP_ORDER_VALUE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_OPEN_PURCHASE_ORDER_VALUE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_OPEN_PURCHASE_ORDER_VALUE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_OPEN_PURCHASE_ORDER_VALUE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_OPEN_CUSTOMER_ORDER_VALUE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_OPEN_CUSTOMER_ORDER_VALUE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_OPEN_CUSTOMER_ORDER_VALUE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_OPEN_PLANNED_DEMAND_VALUE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_OPEN_PLANNED_DEMAND_VALUE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_OPEN_PLANNED_DEMAND_VALUE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_NO_OF_BUFFER_DAYS' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_NO_OF_BUFFER_DAYS IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_NO_OF_BUFFER_DAYS, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_PLANNING_RULE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_PLANNING_RULE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_PLANNING_RULE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_REPLACEMENT_PART' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_REPLACEMENT_PART IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_REPLACEMENT_PART, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_AVG_DAILY_USAGE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_AVG_DAILY_USAGE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_AVG_DAILY_USAGE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'O8_FILE_SENT_DATE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE O8_FILE_SENT_DATE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(O8_FILE_SENT_DATE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'material_snapshot' AS table_name, 'ATHENA_LOAD_DATETIME' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE ATHENA_LOAD_DATETIME IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(ATHENA_LOAD_DATETIME, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM material_snapshot
UNION ALL
SELECT 'vendor_extract' AS table_name, 'source_file' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE source_file IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(source_file, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM vendor_extract
UNION ALL
SELECT 'vendor_extract' AS table_name, 'VENDOR_OR_CREDITOR_ACCOUNT_NO' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE VENDOR_OR_CREDITOR_ACCOUNT_NO IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(VENDOR_OR_CREDITOR_ACCOUNT_NO, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM vendor_extract
UNION ALL
SELECT 'vendor_extract' AS table_name, 'VENDOR_NAME_1' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE VENDOR_NAME_1 IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(VENDOR_NAME_1, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM vendor_extract
UNION ALL
SELECT 'vendor_extract' AS table_name, 'VENDOR_ADDRESS' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE VENDOR_ADDRESS IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(VENDOR_ADDRESS, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM vendor_extract
UNION ALL
SELECT 'vendor_extract' AS table_name, 'VENDOR_CITY_NAME' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE VENDOR_CITY_NAME IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(VENDOR_CITY_NAME, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM vendor_extract
UNION ALL
SELECT 'vendor_extract' AS table_name, 'VENDOR_POSTAL_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE VENDOR_POSTAL_CODE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(VENDOR_POSTAL_CODE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM vendor_extract
UNION ALL
SELECT 'vendor_extract' AS table_name, 'VENDOR_RECORD_CREATE_BY' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE VENDOR_RECORD_CREATE_BY IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(VENDOR_RECORD_CREATE_BY, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM vendor_extract
UNION ALL
SELECT 'vendor_extract' AS table_name, 'VENDOR_COUNTRY_CODE' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE VENDOR_COUNTRY_CODE IS NULL) AS null_rows, count(*) FILTER (WHERE regexp_matches(VENDOR_COUNTRY_CODE, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$')) AS blank_rows FROM vendor_extract
)
SELECT table_name, column_name, total_rows, null_rows, blank_rows,
       CASE WHEN total_rows = 0 THEN NULL ELSE null_rows / total_rows * 100 END AS null_pct
FROM p
