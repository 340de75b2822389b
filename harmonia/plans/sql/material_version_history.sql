-- Versions of each part and plant: runs of neighbouring snapshots with equal published values.
WITH r AS (SELECT *, regexp_extract(source_file, '(\d{8})', 1) AS tag FROM material_snapshot WHERE O8_PART_NO IS NOT NULL),
s AS (SELECT * FROM r WHERE tag <> ''
      QUALIFY row_number() OVER (PARTITION BY O8_PART_NO, PLANT_CODE, tag
                                 ORDER BY file_modified DESC, O8_PART_NO ASC NULLS FIRST, MATERIAL_DESC ASC NULLS FIRST, O8_SUPPLIER_CODE ASC NULLS FIRST, O8_PROCUREMENT_TYPE_DESC ASC NULLS FIRST, O8_REPLENISHMENT_LEAD_TIME ASC NULLS FIRST, MAX_LOT_SIZE ASC NULLS FIRST, O8_MIN_LOT_SIZE ASC NULLS FIRST, O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE ASC NULLS FIRST, O8_PHASE_IN_DATE ASC NULLS FIRST, O8_PHASE_OUT_DATE ASC NULLS FIRST, O8_PART_TYPE_CODE ASC NULLS FIRST, STANDARD_PRICE ASC NULLS FIRST, O8_ACTIVE_PART ASC NULLS FIRST, MATERIAL_TYPE_CODE ASC NULLS FIRST, MRP_CONTROLLER_CODE ASC NULLS FIRST, O8_NO_OF_DAYS_STRATEGIC_BUFFER ASC NULLS FIRST, PALLET_QTY ASC NULLS FIRST, O8_PART_STATUS ASC NULLS FIRST, PRODUCT_HIERARCHY_SKU_CODE ASC NULLS FIRST, MATERIAL_GROUP_CODE ASC NULLS FIRST, PLANNING_STRATEGY_GROUP_CODE ASC NULLS FIRST, O8_SOURCE_LOCATION ASC NULLS FIRST, O8_LEAD_TIME_OFFSET ASC NULLS FIRST, O8_MANUFACTURING_LEAD_TIME ASC NULLS FIRST, O8_RUOM_CONVERSION_FACTOR ASC NULLS FIRST, O8_REPLENISHMENT_UOM ASC NULLS FIRST, O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES ASC NULLS FIRST, O8_US_LOCATION_TYPE ASC NULLS FIRST, PROCUREMENT_TYPE_CODE ASC NULLS FIRST, PLANT_CODE ASC NULLS FIRST, O8_GROSS_WEIGHT ASC NULLS FIRST, O8_MATERIAL_VOL ASC NULLS FIRST, O8_DUAL_PART_NO ASC NULLS FIRST, O8_DECOUPLED_LEAD_TIME ASC NULLS FIRST, O8_BASE_PART_NO ASC NULLS FIRST, O8_STACKABLE_PRODUCT_IND ASC NULLS FIRST, O8_HAZARDOUS_PART_IND ASC NULLS FIRST, O8_HAUILER_LEAD_TIME ASC NULLS FIRST, O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS ASC NULLS FIRST, O8_SUPPLIER_NAME ASC NULLS FIRST, O8_TOTAL_BUFFER_QTY_IN_RUOM ASC NULLS FIRST, O8_TOTAL_BUFFER_VALUE ASC NULLS FIRST, O8_ON_HAND_QTY_IN_RUOM ASC NULLS FIRST, O8_ON_HAND_VALUE ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_VALUE ASC NULLS FIRST, O8_NO_OF_BUFFER_DAYS ASC NULLS FIRST, O8_PLANNING_RULE ASC NULLS FIRST, O8_REPLACEMENT_PART ASC NULLS FIRST, O8_AVG_DAILY_USAGE ASC NULLS FIRST, O8_FILE_SENT_DATE ASC NULLS FIRST, ATHENA_LOAD_DATETIME ASC NULLS FIRST) = 1),
p AS (SELECT tag, O8_PART_NO AS PartNumber, CASE WHEN NOT contains(MATERIAL_DESC, '?') THEN MATERIAL_DESC END AS MaterialDescription, CASE WHEN NOT contains(O8_SUPPLIER_CODE, '?') THEN O8_SUPPLIER_CODE END AS SupplierCode, CASE WHEN NOT contains(O8_PROCUREMENT_TYPE_DESC, '?') THEN O8_PROCUREMENT_TYPE_DESC END AS ProcurementTypeDescription, CASE WHEN NOT contains(O8_REPLENISHMENT_LEAD_TIME, '?') THEN O8_REPLENISHMENT_LEAD_TIME END AS ReplenishmentLeadTime, CASE WHEN NOT contains(MAX_LOT_SIZE, '?') THEN MAX_LOT_SIZE END AS MaxLotSize, CASE WHEN NOT contains(O8_MIN_LOT_SIZE, '?') THEN O8_MIN_LOT_SIZE END AS MinLotSize, CASE WHEN NOT contains(O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE, '?') THEN O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE END AS OrderQuantityRoundingValue, CASE WHEN NOT contains(O8_PHASE_IN_DATE, '?') THEN O8_PHASE_IN_DATE END AS PhaseInDate, CASE WHEN NOT contains(O8_PHASE_OUT_DATE, '?') THEN O8_PHASE_OUT_DATE END AS PhaseOutDate, CASE WHEN NOT contains(O8_PART_TYPE_CODE, '?') THEN O8_PART_TYPE_CODE END AS PartTypeCode, CASE WHEN NOT contains(STANDARD_PRICE, '?') THEN STANDARD_PRICE END AS StandardPrice, CASE WHEN NOT contains(O8_ACTIVE_PART, '?') THEN O8_ACTIVE_PART END AS ActivePart, CASE WHEN NOT contains(MATERIAL_TYPE_CODE, '?') THEN MATERIAL_TYPE_CODE END AS MaterialTypeCode, CASE WHEN NOT contains(MRP_CONTROLLER_CODE, '?') THEN MRP_CONTROLLER_CODE END AS MRPControllerCode, CASE WHEN NOT contains(O8_NO_OF_DAYS_STRATEGIC_BUFFER, '?') THEN O8_NO_OF_DAYS_STRATEGIC_BUFFER END AS StrategicBufferDays, CASE WHEN NOT contains(PALLET_QTY, '?') THEN PALLET_QTY END AS PalletQuantity, CASE WHEN NOT contains(O8_PART_STATUS, '?') THEN O8_PART_STATUS END AS PartStatus, CASE WHEN NOT contains(PRODUCT_HIERARCHY_SKU_CODE, '?') THEN PRODUCT_HIERARCHY_SKU_CODE END AS ProductHierarchySKUCode, CASE WHEN NOT contains(MATERIAL_GROUP_CODE, '?') THEN MATERIAL_GROUP_CODE END AS MaterialGroupCode, CASE WHEN NOT contains(PLANNING_STRATEGY_GROUP_CODE, '?') THEN PLANNING_STRATEGY_GROUP_CODE END AS PlanningStrategyGroupCode, CASE WHEN NOT contains(O8_SOURCE_LOCATION, '?') THEN O8_SOURCE_LOCATION END AS SourceLocation, PLANT_CODE AS PlantCode FROM s),
t AS (SELECT tag, row_number() OVER (ORDER BY tag) AS n, lead(tag) OVER (ORDER BY tag) AS next_tag
      FROM (SELECT DISTINCT tag FROM s)),
v AS (SELECT p.*, t.n, t.next_tag, n - row_number() OVER (PARTITION BY PartNumber, MaterialDescription, SupplierCode, ProcurementTypeDescription, ReplenishmentLeadTime, MaxLotSize, MinLotSize, OrderQuantityRoundingValue, PhaseInDate, PhaseOutDate, PartTypeCode, StandardPrice, ActivePart, MaterialTypeCode, MRPControllerCode, StrategicBufferDays, PalletQuantity, PartStatus, ProductHierarchySKUCode, MaterialGroupCode, PlanningStrategyGroupCode, SourceLocation, PlantCode ORDER BY n) AS run FROM p JOIN t USING (tag))
SELECT PartNumber, MaterialDescription, SupplierCode, ProcurementTypeDescription, ReplenishmentLeadTime, MaxLotSize, MinLotSize, OrderQuantityRoundingValue, PhaseInDate, PhaseOutDate, PartTypeCode, StandardPrice, ActivePart, MaterialTypeCode, MRPControllerCode, StrategicBufferDays, PalletQuantity, PartStatus, ProductHierarchySKUCode, MaterialGroupCode, PlanningStrategyGroupCode, SourceLocation, PlantCode, CAST(strptime(min(tag), '%Y%m%d') AS DATE) AS valid_from,
       CAST(try_strptime(arg_max(coalesce(next_tag, ''), tag), '%Y%m%d') AS DATE) AS valid_to
FROM v GROUP BY PartNumber, MaterialDescription, SupplierCode, ProcurementTypeDescription, ReplenishmentLeadTime, MaxLotSize, MinLotSize, OrderQuantityRoundingValue, PhaseInDate, PhaseOutDate, PartTypeCode, StandardPrice, ActivePart, MaterialTypeCode, MRPControllerCode, StrategicBufferDays, PalletQuantity, PartStatus, ProductHierarchySKUCode, MaterialGroupCode, PlanningStrategyGroupCode, SourceLocation, PlantCode, run
