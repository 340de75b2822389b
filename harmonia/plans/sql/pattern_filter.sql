-- Distinct 58-column material rows with a question mark in any column.
SELECT DISTINCT * EXCLUDE (source_file, file_modified) FROM material_snapshot
WHERE contains(O8_PART_NO, '?')
   OR contains(MATERIAL_DESC, '?')
   OR contains(O8_SUPPLIER_CODE, '?')
   OR contains(O8_PROCUREMENT_TYPE_DESC, '?')
   OR contains(O8_REPLENISHMENT_LEAD_TIME, '?')
   OR contains(MAX_LOT_SIZE, '?')
   OR contains(O8_MIN_LOT_SIZE, '?')
   OR contains(O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE, '?')
   OR contains(O8_PHASE_IN_DATE, '?')
   OR contains(O8_PHASE_OUT_DATE, '?')
   OR contains(O8_PART_TYPE_CODE, '?')
   OR contains(STANDARD_PRICE, '?')
   OR contains(O8_ACTIVE_PART, '?')
   OR contains(MATERIAL_TYPE_CODE, '?')
   OR contains(MRP_CONTROLLER_CODE, '?')
   OR contains(O8_NO_OF_DAYS_STRATEGIC_BUFFER, '?')
   OR contains(PALLET_QTY, '?')
   OR contains(O8_PART_STATUS, '?')
   OR contains(PRODUCT_HIERARCHY_SKU_CODE, '?')
   OR contains(MATERIAL_GROUP_CODE, '?')
   OR contains(PLANNING_STRATEGY_GROUP_CODE, '?')
   OR contains(O8_SOURCE_LOCATION, '?')
   OR contains(O8_LEAD_TIME_OFFSET, '?')
   OR contains(O8_MANUFACTURING_LEAD_TIME, '?')
   OR contains(O8_RUOM_CONVERSION_FACTOR, '?')
   OR contains(O8_REPLENISHMENT_UOM, '?')
   OR contains(O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES, '?')
   OR contains(O8_US_LOCATION_TYPE, '?')
   OR contains(PROCUREMENT_TYPE_CODE, '?')
   OR contains(PLANT_CODE, '?')
   OR contains(O8_GROSS_WEIGHT, '?')
   OR contains(O8_MATERIAL_VOL, '?')
   OR contains(O8_DUAL_PART_NO, '?')
   OR contains(O8_DECOUPLED_LEAD_TIME, '?')
   OR contains(O8_BASE_PART_NO, '?')
   OR contains(O8_STACKABLE_PRODUCT_IND, '?')
   OR contains(O8_HAZARDOUS_PART_IND, '?')
   OR contains(O8_HAUILER_LEAD_TIME, '?')
   OR contains(O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS, '?')
   OR contains(O8_SUPPLIER_NAME, '?')
   OR contains(O8_TOTAL_BUFFER_QTY_IN_RUOM, '?')
   OR contains(O8_TOTAL_BUFFER_VALUE, '?')
   OR contains(O8_ON_HAND_QTY_IN_RUOM, '?')
   OR contains(O8_ON_HAND_VALUE, '?')
   OR contains(O8_OPEN_SHOP_ORDER_QTY_IN_RUOM, '?')
   OR contains(O8_OPEN_SHOP_ORDER_VALUE, '?')
   OR contains(O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM, '?')
   OR contains(O8_OPEN_PURCHASE_ORDER_VALUE, '?')
   OR contains(O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM, '?')
   OR contains(O8_OPEN_CUSTOMER_ORDER_VALUE, '?')
   OR contains(O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM, '?')
   OR contains(O8_OPEN_PLANNED_DEMAND_VALUE, '?')
   OR contains(O8_NO_OF_BUFFER_DAYS, '?')
   OR contains(O8_PLANNING_RULE, '?')
   OR contains(O8_REPLACEMENT_PART, '?')
   OR contains(O8_AVG_DAILY_USAGE, '?')
   OR contains(O8_FILE_SENT_DATE, '?')
   OR contains(ATHENA_LOAD_DATETIME, '?')
