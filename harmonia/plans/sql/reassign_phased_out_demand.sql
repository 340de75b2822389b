-- Demand passed on from phased-out parts along their replacements, walked part by part.
WITH RECURSIVE r AS (SELECT *, regexp_extract(source_file, '(\d{8})', 1) AS tag FROM material_snapshot WHERE O8_PART_NO IS NOT NULL),
c AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY O8_PART_NO, PLANT_CODE
                                                 ORDER BY tag DESC, file_modified DESC, O8_PART_NO ASC NULLS FIRST, MATERIAL_DESC ASC NULLS FIRST, O8_SUPPLIER_CODE ASC NULLS FIRST, O8_PROCUREMENT_TYPE_DESC ASC NULLS FIRST, O8_REPLENISHMENT_LEAD_TIME ASC NULLS FIRST, MAX_LOT_SIZE ASC NULLS FIRST, O8_MIN_LOT_SIZE ASC NULLS FIRST, O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE ASC NULLS FIRST, O8_PHASE_IN_DATE ASC NULLS FIRST, O8_PHASE_OUT_DATE ASC NULLS FIRST, O8_PART_TYPE_CODE ASC NULLS FIRST, STANDARD_PRICE ASC NULLS FIRST, O8_ACTIVE_PART ASC NULLS FIRST, MATERIAL_TYPE_CODE ASC NULLS FIRST, MRP_CONTROLLER_CODE ASC NULLS FIRST, O8_NO_OF_DAYS_STRATEGIC_BUFFER ASC NULLS FIRST, PALLET_QTY ASC NULLS FIRST, O8_PART_STATUS ASC NULLS FIRST, PRODUCT_HIERARCHY_SKU_CODE ASC NULLS FIRST, MATERIAL_GROUP_CODE ASC NULLS FIRST, PLANNING_STRATEGY_GROUP_CODE ASC NULLS FIRST, O8_SOURCE_LOCATION ASC NULLS FIRST, O8_LEAD_TIME_OFFSET ASC NULLS FIRST, O8_MANUFACTURING_LEAD_TIME ASC NULLS FIRST, O8_RUOM_CONVERSION_FACTOR ASC NULLS FIRST, O8_REPLENISHMENT_UOM ASC NULLS FIRST, O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES ASC NULLS FIRST, O8_US_LOCATION_TYPE ASC NULLS FIRST, PROCUREMENT_TYPE_CODE ASC NULLS FIRST, PLANT_CODE ASC NULLS FIRST, O8_GROSS_WEIGHT ASC NULLS FIRST, O8_MATERIAL_VOL ASC NULLS FIRST, O8_DUAL_PART_NO ASC NULLS FIRST, O8_DECOUPLED_LEAD_TIME ASC NULLS FIRST, O8_BASE_PART_NO ASC NULLS FIRST, O8_STACKABLE_PRODUCT_IND ASC NULLS FIRST, O8_HAZARDOUS_PART_IND ASC NULLS FIRST, O8_HAUILER_LEAD_TIME ASC NULLS FIRST, O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS ASC NULLS FIRST, O8_SUPPLIER_NAME ASC NULLS FIRST, O8_TOTAL_BUFFER_QTY_IN_RUOM ASC NULLS FIRST, O8_TOTAL_BUFFER_VALUE ASC NULLS FIRST, O8_ON_HAND_QTY_IN_RUOM ASC NULLS FIRST, O8_ON_HAND_VALUE ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_VALUE ASC NULLS FIRST, O8_NO_OF_BUFFER_DAYS ASC NULLS FIRST, O8_PLANNING_RULE ASC NULLS FIRST, O8_REPLACEMENT_PART ASC NULLS FIRST, O8_AVG_DAILY_USAGE ASC NULLS FIRST, O8_FILE_SENT_DATE ASC NULLS FIRST, ATHENA_LOAD_DATETIME ASC NULLS FIRST) = 1),
p AS (SELECT O8_PART_NO AS part, CASE WHEN count(*) = count(CASE WHEN regexp_matches(trim(O8_PHASE_OUT_DATE), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(O8_PHASE_OUT_DATE), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(O8_PHASE_OUT_DATE), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(trim(O8_PHASE_OUT_DATE), '%d/%m/%Y') AS DATE) END) THEN max(CASE WHEN regexp_matches(trim(O8_PHASE_OUT_DATE), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(O8_PHASE_OUT_DATE), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(O8_PHASE_OUT_DATE), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(trim(O8_PHASE_OUT_DATE), '%d/%m/%Y') AS DATE) END) END AS ends FROM c GROUP BY O8_PART_NO),
n AS (SELECT coalesce(nullif(ltrim(part, '0'), ''), '0') AS pkey, min(part) AS part FROM p WHERE regexp_matches(part, '^[0-9]+$') GROUP BY ALL),
t AS (SELECT O8_PART_NO AS part, tag, min(O8_REPLACEMENT_PART) AS succ FROM r GROUP BY ALL),
u AS (SELECT part, succ FROM t QUALIFY row_number() OVER (PARTITION BY part ORDER BY tag DESC) = 1),
d AS (SELECT f.*, n.part, CASE WHEN YEAR_NO IS NOT NULL AND MONTH_NO BETWEEN 1 AND 12 THEN make_date(YEAR_NO, MONTH_NO, 1) END AS month
      FROM demand_forecast f LEFT JOIN n ON CAST(f.MATERIAL_NO AS VARCHAR) = n.pkey),
o AS (SELECT DISTINCT d.part, d.month FROM d JOIN p ON d.part = p.part WHERE p.ends < d.month),
w AS (SELECT part AS origin, month, part AS reached, [part] AS passed, true AS over FROM o
      UNION ALL
      SELECT w.origin, w.month, u.succ, list_append(w.passed, u.succ), coalesce(p.ends < w.month, false)
      FROM w JOIN u ON w.reached = u.part JOIN p ON u.succ = p.part WHERE w.over AND NOT list_contains(w.passed, u.succ)),
g AS (SELECT origin, month, reached FROM w WHERE NOT over)
SELECT d.DELCO_CODE, d.MATERIAL_NO, d.CUSTOMER_CODE, d.ACTUAL_DEMAND, d.FORECAST_VOLUME, d.YEAR_NO, d.MONTH_NO, d.PLANT, d.SHIP_TO, d.DIVISION, d.DISTRIBUTION_CHANNEL, d.UNIT_OF_MEASURE, d.CUSTOMER_NAME, d.MATERIAL_NAME, d.ACCOUNT_MANAGER, d.ACCOUNT_MANAGER_NAME, d.DEMAND_CLASSIFICATION, d.SALES_ORGANIZATION, d.DELCO_COUNTRY, coalesce(g.reached, d.part) AS planned_part,
       CASE WHEN d.part IS NULL THEN 'unknown' WHEN o.part IS NULL THEN 'kept' WHEN g.reached IS NOT NULL THEN 'moved' ELSE 'stranded' END AS status
FROM d LEFT JOIN o ON d.part = o.part AND d.month = o.month LEFT JOIN g ON d.part = g.origin AND d.month = g.month
