-- Demand rows with the attributes of matching current materials.
WITH c AS (
WITH r AS (SELECT *, regexp_extract(source_file, '(\d{8})', 1) AS tag
           FROM material_snapshot WHERE O8_PART_NO IS NOT NULL),
s AS (SELECT *, min(tag) OVER k AS first_tag, max(tag) OVER k AS last_tag,
             row_number() OVER (PARTITION BY O8_PART_NO, PLANT_CODE
                                ORDER BY tag DESC, file_modified DESC, O8_PART_NO ASC NULLS FIRST, MATERIAL_DESC ASC NULLS FIRST, O8_SUPPLIER_CODE ASC NULLS FIRST, O8_PROCUREMENT_TYPE_DESC ASC NULLS FIRST, O8_REPLENISHMENT_LEAD_TIME ASC NULLS FIRST, MAX_LOT_SIZE ASC NULLS FIRST, O8_MIN_LOT_SIZE ASC NULLS FIRST, O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE ASC NULLS FIRST, O8_PHASE_IN_DATE ASC NULLS FIRST, O8_PHASE_OUT_DATE ASC NULLS FIRST, O8_PART_TYPE_CODE ASC NULLS FIRST, STANDARD_PRICE ASC NULLS FIRST, O8_ACTIVE_PART ASC NULLS FIRST, MATERIAL_TYPE_CODE ASC NULLS FIRST, MRP_CONTROLLER_CODE ASC NULLS FIRST, O8_NO_OF_DAYS_STRATEGIC_BUFFER ASC NULLS FIRST, PALLET_QTY ASC NULLS FIRST, O8_PART_STATUS ASC NULLS FIRST, PRODUCT_HIERARCHY_SKU_CODE ASC NULLS FIRST, MATERIAL_GROUP_CODE ASC NULLS FIRST, PLANNING_STRATEGY_GROUP_CODE ASC NULLS FIRST, O8_SOURCE_LOCATION ASC NULLS FIRST, O8_LEAD_TIME_OFFSET ASC NULLS FIRST, O8_MANUFACTURING_LEAD_TIME ASC NULLS FIRST, O8_RUOM_CONVERSION_FACTOR ASC NULLS FIRST, O8_REPLENISHMENT_UOM ASC NULLS FIRST, O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES ASC NULLS FIRST, O8_US_LOCATION_TYPE ASC NULLS FIRST, PROCUREMENT_TYPE_CODE ASC NULLS FIRST, PLANT_CODE ASC NULLS FIRST, O8_GROSS_WEIGHT ASC NULLS FIRST, O8_MATERIAL_VOL ASC NULLS FIRST, O8_DUAL_PART_NO ASC NULLS FIRST, O8_DECOUPLED_LEAD_TIME ASC NULLS FIRST, O8_BASE_PART_NO ASC NULLS FIRST, O8_STACKABLE_PRODUCT_IND ASC NULLS FIRST, O8_HAZARDOUS_PART_IND ASC NULLS FIRST, O8_HAUILER_LEAD_TIME ASC NULLS FIRST, O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS ASC NULLS FIRST, O8_SUPPLIER_NAME ASC NULLS FIRST, O8_TOTAL_BUFFER_QTY_IN_RUOM ASC NULLS FIRST, O8_TOTAL_BUFFER_VALUE ASC NULLS FIRST, O8_ON_HAND_QTY_IN_RUOM ASC NULLS FIRST, O8_ON_HAND_VALUE ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_VALUE ASC NULLS FIRST, O8_NO_OF_BUFFER_DAYS ASC NULLS FIRST, O8_PLANNING_RULE ASC NULLS FIRST, O8_REPLACEMENT_PART ASC NULLS FIRST, O8_AVG_DAILY_USAGE ASC NULLS FIRST, O8_FILE_SENT_DATE ASC NULLS FIRST, ATHENA_LOAD_DATETIME ASC NULLS FIRST) AS rn
      FROM r WINDOW k AS (PARTITION BY O8_PART_NO, PLANT_CODE))
SELECT O8_PART_NO, PLANT_CODE, MATERIAL_DESC, O8_SUPPLIER_CODE, O8_PROCUREMENT_TYPE_DESC, O8_REPLENISHMENT_LEAD_TIME, MAX_LOT_SIZE, O8_MIN_LOT_SIZE, O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE, O8_PHASE_IN_DATE, O8_PHASE_OUT_DATE, O8_PART_TYPE_CODE, STANDARD_PRICE, O8_ACTIVE_PART, MATERIAL_TYPE_CODE, MRP_CONTROLLER_CODE, O8_NO_OF_DAYS_STRATEGIC_BUFFER, PALLET_QTY, O8_PART_STATUS, PRODUCT_HIERARCHY_SKU_CODE, MATERIAL_GROUP_CODE, PLANNING_STRATEGY_GROUP_CODE, O8_SOURCE_LOCATION, O8_LEAD_TIME_OFFSET, O8_MANUFACTURING_LEAD_TIME, O8_RUOM_CONVERSION_FACTOR, O8_REPLENISHMENT_UOM, O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES, O8_US_LOCATION_TYPE, PROCUREMENT_TYPE_CODE, O8_GROSS_WEIGHT, O8_MATERIAL_VOL, O8_DUAL_PART_NO, O8_DECOUPLED_LEAD_TIME, O8_BASE_PART_NO, O8_STACKABLE_PRODUCT_IND, O8_HAZARDOUS_PART_IND, O8_HAUILER_LEAD_TIME, O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS, O8_SUPPLIER_NAME, O8_TOTAL_BUFFER_QTY_IN_RUOM, O8_TOTAL_BUFFER_VALUE, O8_ON_HAND_QTY_IN_RUOM, O8_ON_HAND_VALUE, O8_OPEN_SHOP_ORDER_QTY_IN_RUOM, O8_OPEN_SHOP_ORDER_VALUE, O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM, O8_OPEN_PURCHASE_ORDER_VALUE, O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM, O8_OPEN_CUSTOMER_ORDER_VALUE, O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM, O8_OPEN_PLANNED_DEMAND_VALUE, O8_NO_OF_BUFFER_DAYS, O8_PLANNING_RULE, O8_REPLACEMENT_PART, O8_AVG_DAILY_USAGE, O8_FILE_SENT_DATE, ATHENA_LOAD_DATETIME, first_tag, last_tag FROM s WHERE rn = 1
),
k AS (SELECT coalesce(nullif(ltrim(O8_PART_NO, '0'), ''), '0') AS pkey, O8_PART_NO, PLANT_CODE, STANDARD_PRICE,
             O8_SUPPLIER_CODE, O8_PART_STATUS FROM c WHERE regexp_matches(O8_PART_NO, '^[0-9]+$'))
SELECT d.DELCO_CODE, d.MATERIAL_NO, d.CUSTOMER_CODE, d.ACTUAL_DEMAND, d.FORECAST_VOLUME, d.YEAR_NO, d.MONTH_NO, d.PLANT, d.SHIP_TO, d.DIVISION, d.DISTRIBUTION_CHANNEL, d.UNIT_OF_MEASURE, d.CUSTOMER_NAME, d.MATERIAL_NAME, d.ACCOUNT_MANAGER, d.ACCOUNT_MANAGER_NAME, d.DEMAND_CLASSIFICATION, d.SALES_ORGANIZATION, d.DELCO_COUNTRY, k.O8_PART_NO, k.PLANT_CODE, k.STANDARD_PRICE, k.O8_SUPPLIER_CODE, k.O8_PART_STATUS
FROM demand_forecast d LEFT JOIN k ON CAST(d.MATERIAL_NO AS VARCHAR) = k.pkey
