-- Material rows with every text cell containing '?' set to NULL.
SELECT source_file,
       file_modified,
       CASE WHEN contains(O8_PART_NO, '?') THEN NULL ELSE O8_PART_NO END AS O8_PART_NO,
       CASE WHEN contains(MATERIAL_DESC, '?') THEN NULL ELSE MATERIAL_DESC END AS MATERIAL_DESC,
       CASE WHEN contains(O8_SUPPLIER_CODE, '?') THEN NULL ELSE O8_SUPPLIER_CODE END AS O8_SUPPLIER_CODE,
       CASE WHEN contains(O8_PROCUREMENT_TYPE_DESC, '?') THEN NULL ELSE O8_PROCUREMENT_TYPE_DESC END AS O8_PROCUREMENT_TYPE_DESC,
       CASE WHEN contains(O8_REPLENISHMENT_LEAD_TIME, '?') THEN NULL ELSE O8_REPLENISHMENT_LEAD_TIME END AS O8_REPLENISHMENT_LEAD_TIME,
       CASE WHEN contains(MAX_LOT_SIZE, '?') THEN NULL ELSE MAX_LOT_SIZE END AS MAX_LOT_SIZE,
       CASE WHEN contains(O8_MIN_LOT_SIZE, '?') THEN NULL ELSE O8_MIN_LOT_SIZE END AS O8_MIN_LOT_SIZE,
       CASE WHEN contains(O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE, '?') THEN NULL ELSE O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE END AS O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE,
       CASE WHEN contains(O8_PHASE_IN_DATE, '?') THEN NULL ELSE O8_PHASE_IN_DATE END AS O8_PHASE_IN_DATE,
       CASE WHEN contains(O8_PHASE_OUT_DATE, '?') THEN NULL ELSE O8_PHASE_OUT_DATE END AS O8_PHASE_OUT_DATE,
       CASE WHEN contains(O8_PART_TYPE_CODE, '?') THEN NULL ELSE O8_PART_TYPE_CODE END AS O8_PART_TYPE_CODE,
       CASE WHEN contains(STANDARD_PRICE, '?') THEN NULL ELSE STANDARD_PRICE END AS STANDARD_PRICE,
       CASE WHEN contains(O8_ACTIVE_PART, '?') THEN NULL ELSE O8_ACTIVE_PART END AS O8_ACTIVE_PART,
       CASE WHEN contains(MATERIAL_TYPE_CODE, '?') THEN NULL ELSE MATERIAL_TYPE_CODE END AS MATERIAL_TYPE_CODE,
       CASE WHEN contains(MRP_CONTROLLER_CODE, '?') THEN NULL ELSE MRP_CONTROLLER_CODE END AS MRP_CONTROLLER_CODE,
       CASE WHEN contains(O8_NO_OF_DAYS_STRATEGIC_BUFFER, '?') THEN NULL ELSE O8_NO_OF_DAYS_STRATEGIC_BUFFER END AS O8_NO_OF_DAYS_STRATEGIC_BUFFER,
       CASE WHEN contains(PALLET_QTY, '?') THEN NULL ELSE PALLET_QTY END AS PALLET_QTY,
       CASE WHEN contains(O8_PART_STATUS, '?') THEN NULL ELSE O8_PART_STATUS END AS O8_PART_STATUS,
       CASE WHEN contains(PRODUCT_HIERARCHY_SKU_CODE, '?') THEN NULL ELSE PRODUCT_HIERARCHY_SKU_CODE END AS PRODUCT_HIERARCHY_SKU_CODE,
       CASE WHEN contains(MATERIAL_GROUP_CODE, '?') THEN NULL ELSE MATERIAL_GROUP_CODE END AS MATERIAL_GROUP_CODE,
       CASE WHEN contains(PLANNING_STRATEGY_GROUP_CODE, '?') THEN NULL ELSE PLANNING_STRATEGY_GROUP_CODE END AS PLANNING_STRATEGY_GROUP_CODE,
       CASE WHEN contains(O8_SOURCE_LOCATION, '?') THEN NULL ELSE O8_SOURCE_LOCATION END AS O8_SOURCE_LOCATION,
       CASE WHEN contains(O8_LEAD_TIME_OFFSET, '?') THEN NULL ELSE O8_LEAD_TIME_OFFSET END AS O8_LEAD_TIME_OFFSET,
       CASE WHEN contains(O8_MANUFACTURING_LEAD_TIME, '?') THEN NULL ELSE O8_MANUFACTURING_LEAD_TIME END AS O8_MANUFACTURING_LEAD_TIME,
       CASE WHEN contains(O8_RUOM_CONVERSION_FACTOR, '?') THEN NULL ELSE O8_RUOM_CONVERSION_FACTOR END AS O8_RUOM_CONVERSION_FACTOR,
       CASE WHEN contains(O8_REPLENISHMENT_UOM, '?') THEN NULL ELSE O8_REPLENISHMENT_UOM END AS O8_REPLENISHMENT_UOM,
       CASE WHEN contains(O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES, '?') THEN NULL ELSE O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES END AS O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES,
       CASE WHEN contains(O8_US_LOCATION_TYPE, '?') THEN NULL ELSE O8_US_LOCATION_TYPE END AS O8_US_LOCATION_TYPE,
       CASE WHEN contains(PROCUREMENT_TYPE_CODE, '?') THEN NULL ELSE PROCUREMENT_TYPE_CODE END AS PROCUREMENT_TYPE_CODE,
       CASE WHEN contains(PLANT_CODE, '?') THEN NULL ELSE PLANT_CODE END AS PLANT_CODE,
       CASE WHEN contains(O8_GROSS_WEIGHT, '?') THEN NULL ELSE O8_GROSS_WEIGHT END AS O8_GROSS_WEIGHT,
       CASE WHEN contains(O8_MATERIAL_VOL, '?') THEN NULL ELSE O8_MATERIAL_VOL END AS O8_MATERIAL_VOL,
       CASE WHEN contains(O8_DUAL_PART_NO, '?') THEN NULL ELSE O8_DUAL_PART_NO END AS O8_DUAL_PART_NO,
       CASE WHEN contains(O8_DECOUPLED_LEAD_TIME, '?') THEN NULL ELSE O8_DECOUPLED_LEAD_TIME END AS O8_DECOUPLED_LEAD_TIME,
       CASE WHEN contains(O8_BASE_PART_NO, '?') THEN NULL ELSE O8_BASE_PART_NO END AS O8_BASE_PART_NO,
       CASE WHEN contains(O8_STACKABLE_PRODUCT_IND, '?') THEN NULL ELSE O8_STACKABLE_PRODUCT_IND END AS O8_STACKABLE_PRODUCT_IND,
       CASE WHEN contains(O8_HAZARDOUS_PART_IND, '?') THEN NULL ELSE O8_HAZARDOUS_PART_IND END AS O8_HAZARDOUS_PART_IND,
       CASE WHEN contains(O8_HAUILER_LEAD_TIME, '?') THEN NULL ELSE O8_HAUILER_LEAD_TIME END AS O8_HAUILER_LEAD_TIME,
       CASE WHEN contains(O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS, '?') THEN NULL ELSE O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS END AS O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS,
       CASE WHEN contains(O8_SUPPLIER_NAME, '?') THEN NULL ELSE O8_SUPPLIER_NAME END AS O8_SUPPLIER_NAME,
       CASE WHEN contains(O8_TOTAL_BUFFER_QTY_IN_RUOM, '?') THEN NULL ELSE O8_TOTAL_BUFFER_QTY_IN_RUOM END AS O8_TOTAL_BUFFER_QTY_IN_RUOM,
       CASE WHEN contains(O8_TOTAL_BUFFER_VALUE, '?') THEN NULL ELSE O8_TOTAL_BUFFER_VALUE END AS O8_TOTAL_BUFFER_VALUE,
       CASE WHEN contains(O8_ON_HAND_QTY_IN_RUOM, '?') THEN NULL ELSE O8_ON_HAND_QTY_IN_RUOM END AS O8_ON_HAND_QTY_IN_RUOM,
       CASE WHEN contains(O8_ON_HAND_VALUE, '?') THEN NULL ELSE O8_ON_HAND_VALUE END AS O8_ON_HAND_VALUE,
       CASE WHEN contains(O8_OPEN_SHOP_ORDER_QTY_IN_RUOM, '?') THEN NULL ELSE O8_OPEN_SHOP_ORDER_QTY_IN_RUOM END AS O8_OPEN_SHOP_ORDER_QTY_IN_RUOM,
       CASE WHEN contains(O8_OPEN_SHOP_ORDER_VALUE, '?') THEN NULL ELSE O8_OPEN_SHOP_ORDER_VALUE END AS O8_OPEN_SHOP_ORDER_VALUE,
       CASE WHEN contains(O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM, '?') THEN NULL ELSE O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM END AS O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM,
       CASE WHEN contains(O8_OPEN_PURCHASE_ORDER_VALUE, '?') THEN NULL ELSE O8_OPEN_PURCHASE_ORDER_VALUE END AS O8_OPEN_PURCHASE_ORDER_VALUE,
       CASE WHEN contains(O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM, '?') THEN NULL ELSE O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM END AS O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM,
       CASE WHEN contains(O8_OPEN_CUSTOMER_ORDER_VALUE, '?') THEN NULL ELSE O8_OPEN_CUSTOMER_ORDER_VALUE END AS O8_OPEN_CUSTOMER_ORDER_VALUE,
       CASE WHEN contains(O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM, '?') THEN NULL ELSE O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM END AS O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM,
       CASE WHEN contains(O8_OPEN_PLANNED_DEMAND_VALUE, '?') THEN NULL ELSE O8_OPEN_PLANNED_DEMAND_VALUE END AS O8_OPEN_PLANNED_DEMAND_VALUE,
       CASE WHEN contains(O8_NO_OF_BUFFER_DAYS, '?') THEN NULL ELSE O8_NO_OF_BUFFER_DAYS END AS O8_NO_OF_BUFFER_DAYS,
       CASE WHEN contains(O8_PLANNING_RULE, '?') THEN NULL ELSE O8_PLANNING_RULE END AS O8_PLANNING_RULE,
       CASE WHEN contains(O8_REPLACEMENT_PART, '?') THEN NULL ELSE O8_REPLACEMENT_PART END AS O8_REPLACEMENT_PART,
       CASE WHEN contains(O8_AVG_DAILY_USAGE, '?') THEN NULL ELSE O8_AVG_DAILY_USAGE END AS O8_AVG_DAILY_USAGE,
       CASE WHEN contains(O8_FILE_SENT_DATE, '?') THEN NULL ELSE O8_FILE_SENT_DATE END AS O8_FILE_SENT_DATE,
       CASE WHEN contains(ATHENA_LOAD_DATETIME, '?') THEN NULL ELSE ATHENA_LOAD_DATETIME END AS ATHENA_LOAD_DATETIME
FROM material_snapshot
