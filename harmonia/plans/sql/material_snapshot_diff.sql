-- Parts added, removed or changed between consecutive snapshot tags.
WITH r AS (SELECT DISTINCT regexp_extract(source_file, '(\d{8})', 1) AS tag, * EXCLUDE (source_file, file_modified)
           FROM material_snapshot WHERE O8_PART_NO IS NOT NULL),
tags AS (SELECT tag, lag(tag) OVER (ORDER BY tag) AS prev, lead(tag) OVER (ORDER BY tag) AS nxt
         FROM (SELECT DISTINCT tag FROM r)),
g AS (SELECT tag, O8_PART_NO, PLANT_CODE, list_sort(list(to_json(struct_pack(O8_PART_NO := O8_PART_NO, MATERIAL_DESC := MATERIAL_DESC, O8_SUPPLIER_CODE := O8_SUPPLIER_CODE, O8_PROCUREMENT_TYPE_DESC := O8_PROCUREMENT_TYPE_DESC, O8_REPLENISHMENT_LEAD_TIME := O8_REPLENISHMENT_LEAD_TIME, MAX_LOT_SIZE := MAX_LOT_SIZE, O8_MIN_LOT_SIZE := O8_MIN_LOT_SIZE, O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE := O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE, O8_PHASE_IN_DATE := O8_PHASE_IN_DATE, O8_PHASE_OUT_DATE := O8_PHASE_OUT_DATE, O8_PART_TYPE_CODE := O8_PART_TYPE_CODE, STANDARD_PRICE := STANDARD_PRICE, O8_ACTIVE_PART := O8_ACTIVE_PART, MATERIAL_TYPE_CODE := MATERIAL_TYPE_CODE, MRP_CONTROLLER_CODE := MRP_CONTROLLER_CODE, O8_NO_OF_DAYS_STRATEGIC_BUFFER := O8_NO_OF_DAYS_STRATEGIC_BUFFER, PALLET_QTY := PALLET_QTY, O8_PART_STATUS := O8_PART_STATUS, PRODUCT_HIERARCHY_SKU_CODE := PRODUCT_HIERARCHY_SKU_CODE, MATERIAL_GROUP_CODE := MATERIAL_GROUP_CODE, PLANNING_STRATEGY_GROUP_CODE := PLANNING_STRATEGY_GROUP_CODE, O8_SOURCE_LOCATION := O8_SOURCE_LOCATION, O8_LEAD_TIME_OFFSET := O8_LEAD_TIME_OFFSET, O8_MANUFACTURING_LEAD_TIME := O8_MANUFACTURING_LEAD_TIME, O8_RUOM_CONVERSION_FACTOR := O8_RUOM_CONVERSION_FACTOR, O8_REPLENISHMENT_UOM := O8_REPLENISHMENT_UOM, O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES := O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES, O8_US_LOCATION_TYPE := O8_US_LOCATION_TYPE, PROCUREMENT_TYPE_CODE := PROCUREMENT_TYPE_CODE, PLANT_CODE := PLANT_CODE, O8_GROSS_WEIGHT := O8_GROSS_WEIGHT, O8_MATERIAL_VOL := O8_MATERIAL_VOL, O8_DUAL_PART_NO := O8_DUAL_PART_NO, O8_DECOUPLED_LEAD_TIME := O8_DECOUPLED_LEAD_TIME, O8_BASE_PART_NO := O8_BASE_PART_NO, O8_STACKABLE_PRODUCT_IND := O8_STACKABLE_PRODUCT_IND, O8_HAZARDOUS_PART_IND := O8_HAZARDOUS_PART_IND, O8_HAUILER_LEAD_TIME := O8_HAUILER_LEAD_TIME, O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS := O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS, O8_SUPPLIER_NAME := O8_SUPPLIER_NAME, O8_TOTAL_BUFFER_QTY_IN_RUOM := O8_TOTAL_BUFFER_QTY_IN_RUOM, O8_TOTAL_BUFFER_VALUE := O8_TOTAL_BUFFER_VALUE, O8_ON_HAND_QTY_IN_RUOM := O8_ON_HAND_QTY_IN_RUOM, O8_ON_HAND_VALUE := O8_ON_HAND_VALUE, O8_OPEN_SHOP_ORDER_QTY_IN_RUOM := O8_OPEN_SHOP_ORDER_QTY_IN_RUOM, O8_OPEN_SHOP_ORDER_VALUE := O8_OPEN_SHOP_ORDER_VALUE, O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM := O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM, O8_OPEN_PURCHASE_ORDER_VALUE := O8_OPEN_PURCHASE_ORDER_VALUE, O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM := O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM, O8_OPEN_CUSTOMER_ORDER_VALUE := O8_OPEN_CUSTOMER_ORDER_VALUE, O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM := O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM, O8_OPEN_PLANNED_DEMAND_VALUE := O8_OPEN_PLANNED_DEMAND_VALUE, O8_NO_OF_BUFFER_DAYS := O8_NO_OF_BUFFER_DAYS, O8_PLANNING_RULE := O8_PLANNING_RULE, O8_REPLACEMENT_PART := O8_REPLACEMENT_PART, O8_AVG_DAILY_USAGE := O8_AVG_DAILY_USAGE, O8_FILE_SENT_DATE := O8_FILE_SENT_DATE, ATHENA_LOAD_DATETIME := ATHENA_LOAD_DATETIME)))) AS rs,
       list_sort(list(DISTINCT coalesce('v:' || O8_PART_NO, 'NULL'))) AS s0,
       list_sort(list(DISTINCT coalesce('v:' || MATERIAL_DESC, 'NULL'))) AS s1,
       list_sort(list(DISTINCT coalesce('v:' || O8_SUPPLIER_CODE, 'NULL'))) AS s2,
       list_sort(list(DISTINCT coalesce('v:' || O8_PROCUREMENT_TYPE_DESC, 'NULL'))) AS s3,
       list_sort(list(DISTINCT coalesce('v:' || O8_REPLENISHMENT_LEAD_TIME, 'NULL'))) AS s4,
       list_sort(list(DISTINCT coalesce('v:' || MAX_LOT_SIZE, 'NULL'))) AS s5,
       list_sort(list(DISTINCT coalesce('v:' || O8_MIN_LOT_SIZE, 'NULL'))) AS s6,
       list_sort(list(DISTINCT coalesce('v:' || O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE, 'NULL'))) AS s7,
       list_sort(list(DISTINCT coalesce('v:' || O8_PHASE_IN_DATE, 'NULL'))) AS s8,
       list_sort(list(DISTINCT coalesce('v:' || O8_PHASE_OUT_DATE, 'NULL'))) AS s9,
       list_sort(list(DISTINCT coalesce('v:' || O8_PART_TYPE_CODE, 'NULL'))) AS s10,
       list_sort(list(DISTINCT coalesce('v:' || STANDARD_PRICE, 'NULL'))) AS s11,
       list_sort(list(DISTINCT coalesce('v:' || O8_ACTIVE_PART, 'NULL'))) AS s12,
       list_sort(list(DISTINCT coalesce('v:' || MATERIAL_TYPE_CODE, 'NULL'))) AS s13,
       list_sort(list(DISTINCT coalesce('v:' || MRP_CONTROLLER_CODE, 'NULL'))) AS s14,
       list_sort(list(DISTINCT coalesce('v:' || O8_NO_OF_DAYS_STRATEGIC_BUFFER, 'NULL'))) AS s15,
       list_sort(list(DISTINCT coalesce('v:' || PALLET_QTY, 'NULL'))) AS s16,
       list_sort(list(DISTINCT coalesce('v:' || O8_PART_STATUS, 'NULL'))) AS s17,
       list_sort(list(DISTINCT coalesce('v:' || PRODUCT_HIERARCHY_SKU_CODE, 'NULL'))) AS s18,
       list_sort(list(DISTINCT coalesce('v:' || MATERIAL_GROUP_CODE, 'NULL'))) AS s19,
       list_sort(list(DISTINCT coalesce('v:' || PLANNING_STRATEGY_GROUP_CODE, 'NULL'))) AS s20,
       list_sort(list(DISTINCT coalesce('v:' || O8_SOURCE_LOCATION, 'NULL'))) AS s21,
       list_sort(list(DISTINCT coalesce('v:' || O8_LEAD_TIME_OFFSET, 'NULL'))) AS s22,
       list_sort(list(DISTINCT coalesce('v:' || O8_MANUFACTURING_LEAD_TIME, 'NULL'))) AS s23,
       list_sort(list(DISTINCT coalesce('v:' || O8_RUOM_CONVERSION_FACTOR, 'NULL'))) AS s24,
       list_sort(list(DISTINCT coalesce('v:' || O8_REPLENISHMENT_UOM, 'NULL'))) AS s25,
       list_sort(list(DISTINCT coalesce('v:' || O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES, 'NULL'))) AS s26,
       list_sort(list(DISTINCT coalesce('v:' || O8_US_LOCATION_TYPE, 'NULL'))) AS s27,
       list_sort(list(DISTINCT coalesce('v:' || PROCUREMENT_TYPE_CODE, 'NULL'))) AS s28,
       list_sort(list(DISTINCT coalesce('v:' || PLANT_CODE, 'NULL'))) AS s29,
       list_sort(list(DISTINCT coalesce('v:' || O8_GROSS_WEIGHT, 'NULL'))) AS s30,
       list_sort(list(DISTINCT coalesce('v:' || O8_MATERIAL_VOL, 'NULL'))) AS s31,
       list_sort(list(DISTINCT coalesce('v:' || O8_DUAL_PART_NO, 'NULL'))) AS s32,
       list_sort(list(DISTINCT coalesce('v:' || O8_DECOUPLED_LEAD_TIME, 'NULL'))) AS s33,
       list_sort(list(DISTINCT coalesce('v:' || O8_BASE_PART_NO, 'NULL'))) AS s34,
       list_sort(list(DISTINCT coalesce('v:' || O8_STACKABLE_PRODUCT_IND, 'NULL'))) AS s35,
       list_sort(list(DISTINCT coalesce('v:' || O8_HAZARDOUS_PART_IND, 'NULL'))) AS s36,
       list_sort(list(DISTINCT coalesce('v:' || O8_HAUILER_LEAD_TIME, 'NULL'))) AS s37,
       list_sort(list(DISTINCT coalesce('v:' || O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS, 'NULL'))) AS s38,
       list_sort(list(DISTINCT coalesce('v:' || O8_SUPPLIER_NAME, 'NULL'))) AS s39,
       list_sort(list(DISTINCT coalesce('v:' || O8_TOTAL_BUFFER_QTY_IN_RUOM, 'NULL'))) AS s40,
       list_sort(list(DISTINCT coalesce('v:' || O8_TOTAL_BUFFER_VALUE, 'NULL'))) AS s41,
       list_sort(list(DISTINCT coalesce('v:' || O8_ON_HAND_QTY_IN_RUOM, 'NULL'))) AS s42,
       list_sort(list(DISTINCT coalesce('v:' || O8_ON_HAND_VALUE, 'NULL'))) AS s43,
       list_sort(list(DISTINCT coalesce('v:' || O8_OPEN_SHOP_ORDER_QTY_IN_RUOM, 'NULL'))) AS s44,
       list_sort(list(DISTINCT coalesce('v:' || O8_OPEN_SHOP_ORDER_VALUE, 'NULL'))) AS s45,
       list_sort(list(DISTINCT coalesce('v:' || O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM, 'NULL'))) AS s46,
       list_sort(list(DISTINCT coalesce('v:' || O8_OPEN_PURCHASE_ORDER_VALUE, 'NULL'))) AS s47,
       list_sort(list(DISTINCT coalesce('v:' || O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM, 'NULL'))) AS s48,
       list_sort(list(DISTINCT coalesce('v:' || O8_OPEN_CUSTOMER_ORDER_VALUE, 'NULL'))) AS s49,
       list_sort(list(DISTINCT coalesce('v:' || O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM, 'NULL'))) AS s50,
       list_sort(list(DISTINCT coalesce('v:' || O8_OPEN_PLANNED_DEMAND_VALUE, 'NULL'))) AS s51,
       list_sort(list(DISTINCT coalesce('v:' || O8_NO_OF_BUFFER_DAYS, 'NULL'))) AS s52,
       list_sort(list(DISTINCT coalesce('v:' || O8_PLANNING_RULE, 'NULL'))) AS s53,
       list_sort(list(DISTINCT coalesce('v:' || O8_REPLACEMENT_PART, 'NULL'))) AS s54,
       list_sort(list(DISTINCT coalesce('v:' || O8_AVG_DAILY_USAGE, 'NULL'))) AS s55,
       list_sort(list(DISTINCT coalesce('v:' || O8_FILE_SENT_DATE, 'NULL'))) AS s56,
       list_sort(list(DISTINCT coalesce('v:' || ATHENA_LOAD_DATETIME, 'NULL'))) AS s57
      FROM r GROUP BY tag, O8_PART_NO, PLANT_CODE),
c AS (SELECT g.*, tags.prev FROM g JOIN tags USING (tag) WHERE tags.prev IS NOT NULL),
p AS (SELECT g.*, tags.nxt FROM g JOIN tags USING (tag) WHERE tags.nxt IS NOT NULL),
j AS (SELECT coalesce(c.tag, p.nxt) AS snapshot_tag, coalesce(c.prev, p.tag) AS previous_tag,
             CASE WHEN c.tag IS NOT NULL THEN c.O8_PART_NO ELSE p.O8_PART_NO END AS O8_PART_NO,
             CASE WHEN c.tag IS NOT NULL THEN c.PLANT_CODE ELSE p.PLANT_CODE END AS PLANT_CODE,
             CASE WHEN p.tag IS NULL THEN 'added' WHEN c.tag IS NULL THEN 'removed'
                  WHEN c.rs <> p.rs THEN 'changed' END AS change_type,
             CASE WHEN c.tag IS NOT NULL AND p.tag IS NOT NULL THEN list_filter([
        CASE WHEN c.s0 <> p.s0 THEN 'O8_PART_NO' END,
        CASE WHEN c.s1 <> p.s1 THEN 'MATERIAL_DESC' END,
        CASE WHEN c.s2 <> p.s2 THEN 'O8_SUPPLIER_CODE' END,
        CASE WHEN c.s3 <> p.s3 THEN 'O8_PROCUREMENT_TYPE_DESC' END,
        CASE WHEN c.s4 <> p.s4 THEN 'O8_REPLENISHMENT_LEAD_TIME' END,
        CASE WHEN c.s5 <> p.s5 THEN 'MAX_LOT_SIZE' END,
        CASE WHEN c.s6 <> p.s6 THEN 'O8_MIN_LOT_SIZE' END,
        CASE WHEN c.s7 <> p.s7 THEN 'O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE' END,
        CASE WHEN c.s8 <> p.s8 THEN 'O8_PHASE_IN_DATE' END,
        CASE WHEN c.s9 <> p.s9 THEN 'O8_PHASE_OUT_DATE' END,
        CASE WHEN c.s10 <> p.s10 THEN 'O8_PART_TYPE_CODE' END,
        CASE WHEN c.s11 <> p.s11 THEN 'STANDARD_PRICE' END,
        CASE WHEN c.s12 <> p.s12 THEN 'O8_ACTIVE_PART' END,
        CASE WHEN c.s13 <> p.s13 THEN 'MATERIAL_TYPE_CODE' END,
        CASE WHEN c.s14 <> p.s14 THEN 'MRP_CONTROLLER_CODE' END,
        CASE WHEN c.s15 <> p.s15 THEN 'O8_NO_OF_DAYS_STRATEGIC_BUFFER' END,
        CASE WHEN c.s16 <> p.s16 THEN 'PALLET_QTY' END,
        CASE WHEN c.s17 <> p.s17 THEN 'O8_PART_STATUS' END,
        CASE WHEN c.s18 <> p.s18 THEN 'PRODUCT_HIERARCHY_SKU_CODE' END,
        CASE WHEN c.s19 <> p.s19 THEN 'MATERIAL_GROUP_CODE' END,
        CASE WHEN c.s20 <> p.s20 THEN 'PLANNING_STRATEGY_GROUP_CODE' END,
        CASE WHEN c.s21 <> p.s21 THEN 'O8_SOURCE_LOCATION' END,
        CASE WHEN c.s22 <> p.s22 THEN 'O8_LEAD_TIME_OFFSET' END,
        CASE WHEN c.s23 <> p.s23 THEN 'O8_MANUFACTURING_LEAD_TIME' END,
        CASE WHEN c.s24 <> p.s24 THEN 'O8_RUOM_CONVERSION_FACTOR' END,
        CASE WHEN c.s25 <> p.s25 THEN 'O8_REPLENISHMENT_UOM' END,
        CASE WHEN c.s26 <> p.s26 THEN 'O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES' END,
        CASE WHEN c.s27 <> p.s27 THEN 'O8_US_LOCATION_TYPE' END,
        CASE WHEN c.s28 <> p.s28 THEN 'PROCUREMENT_TYPE_CODE' END,
        CASE WHEN c.s29 <> p.s29 THEN 'PLANT_CODE' END,
        CASE WHEN c.s30 <> p.s30 THEN 'O8_GROSS_WEIGHT' END,
        CASE WHEN c.s31 <> p.s31 THEN 'O8_MATERIAL_VOL' END,
        CASE WHEN c.s32 <> p.s32 THEN 'O8_DUAL_PART_NO' END,
        CASE WHEN c.s33 <> p.s33 THEN 'O8_DECOUPLED_LEAD_TIME' END,
        CASE WHEN c.s34 <> p.s34 THEN 'O8_BASE_PART_NO' END,
        CASE WHEN c.s35 <> p.s35 THEN 'O8_STACKABLE_PRODUCT_IND' END,
        CASE WHEN c.s36 <> p.s36 THEN 'O8_HAZARDOUS_PART_IND' END,
        CASE WHEN c.s37 <> p.s37 THEN 'O8_HAUILER_LEAD_TIME' END,
        CASE WHEN c.s38 <> p.s38 THEN 'O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS' END,
        CASE WHEN c.s39 <> p.s39 THEN 'O8_SUPPLIER_NAME' END,
        CASE WHEN c.s40 <> p.s40 THEN 'O8_TOTAL_BUFFER_QTY_IN_RUOM' END,
        CASE WHEN c.s41 <> p.s41 THEN 'O8_TOTAL_BUFFER_VALUE' END,
        CASE WHEN c.s42 <> p.s42 THEN 'O8_ON_HAND_QTY_IN_RUOM' END,
        CASE WHEN c.s43 <> p.s43 THEN 'O8_ON_HAND_VALUE' END,
        CASE WHEN c.s44 <> p.s44 THEN 'O8_OPEN_SHOP_ORDER_QTY_IN_RUOM' END,
        CASE WHEN c.s45 <> p.s45 THEN 'O8_OPEN_SHOP_ORDER_VALUE' END,
        CASE WHEN c.s46 <> p.s46 THEN 'O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM' END,
        CASE WHEN c.s47 <> p.s47 THEN 'O8_OPEN_PURCHASE_ORDER_VALUE' END,
        CASE WHEN c.s48 <> p.s48 THEN 'O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM' END,
        CASE WHEN c.s49 <> p.s49 THEN 'O8_OPEN_CUSTOMER_ORDER_VALUE' END,
        CASE WHEN c.s50 <> p.s50 THEN 'O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM' END,
        CASE WHEN c.s51 <> p.s51 THEN 'O8_OPEN_PLANNED_DEMAND_VALUE' END,
        CASE WHEN c.s52 <> p.s52 THEN 'O8_NO_OF_BUFFER_DAYS' END,
        CASE WHEN c.s53 <> p.s53 THEN 'O8_PLANNING_RULE' END,
        CASE WHEN c.s54 <> p.s54 THEN 'O8_REPLACEMENT_PART' END,
        CASE WHEN c.s55 <> p.s55 THEN 'O8_AVG_DAILY_USAGE' END,
        CASE WHEN c.s56 <> p.s56 THEN 'O8_FILE_SENT_DATE' END,
        CASE WHEN c.s57 <> p.s57 THEN 'ATHENA_LOAD_DATETIME' END], lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS changed_columns
      FROM c FULL OUTER JOIN p ON c.O8_PART_NO = p.O8_PART_NO
           AND c.PLANT_CODE IS NOT DISTINCT FROM p.PLANT_CODE AND c.tag = p.nxt)
SELECT * FROM j WHERE change_type IS NOT NULL
