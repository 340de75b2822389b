-- Per snapshot, the parts whose forecast demand exceeds the stock on hand, and the first such month.
WITH r AS (SELECT *, regexp_extract(source_file, '(\d{8})', 1) AS tag FROM material_snapshot WHERE O8_PART_NO IS NOT NULL),
s AS (SELECT * FROM r WHERE tag <> ''
      QUALIFY row_number() OVER (PARTITION BY O8_PART_NO, PLANT_CODE, tag
                                 ORDER BY file_modified DESC, O8_PART_NO ASC NULLS FIRST, MATERIAL_DESC ASC NULLS FIRST, O8_SUPPLIER_CODE ASC NULLS FIRST, O8_PROCUREMENT_TYPE_DESC ASC NULLS FIRST, O8_REPLENISHMENT_LEAD_TIME ASC NULLS FIRST, MAX_LOT_SIZE ASC NULLS FIRST, O8_MIN_LOT_SIZE ASC NULLS FIRST, O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE ASC NULLS FIRST, O8_PHASE_IN_DATE ASC NULLS FIRST, O8_PHASE_OUT_DATE ASC NULLS FIRST, O8_PART_TYPE_CODE ASC NULLS FIRST, STANDARD_PRICE ASC NULLS FIRST, O8_ACTIVE_PART ASC NULLS FIRST, MATERIAL_TYPE_CODE ASC NULLS FIRST, MRP_CONTROLLER_CODE ASC NULLS FIRST, O8_NO_OF_DAYS_STRATEGIC_BUFFER ASC NULLS FIRST, PALLET_QTY ASC NULLS FIRST, O8_PART_STATUS ASC NULLS FIRST, PRODUCT_HIERARCHY_SKU_CODE ASC NULLS FIRST, MATERIAL_GROUP_CODE ASC NULLS FIRST, PLANNING_STRATEGY_GROUP_CODE ASC NULLS FIRST, O8_SOURCE_LOCATION ASC NULLS FIRST, O8_LEAD_TIME_OFFSET ASC NULLS FIRST, O8_MANUFACTURING_LEAD_TIME ASC NULLS FIRST, O8_RUOM_CONVERSION_FACTOR ASC NULLS FIRST, O8_REPLENISHMENT_UOM ASC NULLS FIRST, O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES ASC NULLS FIRST, O8_US_LOCATION_TYPE ASC NULLS FIRST, PROCUREMENT_TYPE_CODE ASC NULLS FIRST, PLANT_CODE ASC NULLS FIRST, O8_GROSS_WEIGHT ASC NULLS FIRST, O8_MATERIAL_VOL ASC NULLS FIRST, O8_DUAL_PART_NO ASC NULLS FIRST, O8_DECOUPLED_LEAD_TIME ASC NULLS FIRST, O8_BASE_PART_NO ASC NULLS FIRST, O8_STACKABLE_PRODUCT_IND ASC NULLS FIRST, O8_HAZARDOUS_PART_IND ASC NULLS FIRST, O8_HAUILER_LEAD_TIME ASC NULLS FIRST, O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS ASC NULLS FIRST, O8_SUPPLIER_NAME ASC NULLS FIRST, O8_TOTAL_BUFFER_QTY_IN_RUOM ASC NULLS FIRST, O8_TOTAL_BUFFER_VALUE ASC NULLS FIRST, O8_ON_HAND_QTY_IN_RUOM ASC NULLS FIRST, O8_ON_HAND_VALUE ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_VALUE ASC NULLS FIRST, O8_NO_OF_BUFFER_DAYS ASC NULLS FIRST, O8_PLANNING_RULE ASC NULLS FIRST, O8_REPLACEMENT_PART ASC NULLS FIRST, O8_AVG_DAILY_USAGE ASC NULLS FIRST, O8_FILE_SENT_DATE ASC NULLS FIRST, ATHENA_LOAD_DATETIME ASC NULLS FIRST) = 1),
h AS (SELECT tag, O8_PART_NO, PLANT_CODE, TRY_CAST(trim(O8_ON_HAND_QTY_IN_RUOM) AS BIGINT) AS on_hand,
             coalesce(nullif(ltrim(O8_PART_NO, '0'), ''), '0') AS pkey
      FROM s WHERE regexp_matches(trim(O8_ON_HAND_QTY_IN_RUOM), '^[0-9]+$') AND regexp_matches(O8_PART_NO, '^[0-9]+$')),
m AS (SELECT CAST(MATERIAL_NO AS VARCHAR) AS pkey, PLANT, make_date(YEAR_NO, MONTH_NO, 1) AS month,
             sum(coalesce(FORECAST_VOLUME, 0)) AS volume
      FROM (SELECT DISTINCT * FROM demand_forecast) WHERE YEAR_NO IS NOT NULL AND MONTH_NO BETWEEN 1 AND 12 GROUP BY ALL),
w AS (SELECT h.*, m.month, sum(volume) OVER (PARTITION BY h.tag, h.O8_PART_NO, h.PLANT_CODE ORDER BY m.month) AS demand
      FROM h JOIN m ON h.pkey = m.pkey AND h.PLANT_CODE = m.PLANT
           AND m.month > CAST(strptime(h.tag, '%Y%m%d') AS DATE))
SELECT tag AS snapshot_tag, O8_PART_NO, PLANT_CODE, on_hand, month AS stockout_month, CAST(demand AS BIGINT) AS demand,
       CAST(demand - on_hand AS BIGINT) AS shortage
FROM w WHERE demand > on_hand QUALIFY row_number() OVER (PARTITION BY tag, O8_PART_NO, PLANT_CODE ORDER BY month) = 1
