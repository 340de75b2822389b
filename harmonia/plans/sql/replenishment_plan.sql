-- Monthly orders per snapshot, part and plant, simulated month by month.
WITH RECURSIVE r AS (SELECT *, regexp_extract(source_file, '(\d{8})', 1) AS tag FROM material_snapshot WHERE O8_PART_NO IS NOT NULL),
s AS (SELECT * FROM r WHERE tag <> ''
      QUALIFY row_number() OVER (PARTITION BY O8_PART_NO, PLANT_CODE, tag
                                 ORDER BY file_modified DESC, O8_PART_NO ASC NULLS FIRST, MATERIAL_DESC ASC NULLS FIRST, O8_SUPPLIER_CODE ASC NULLS FIRST, O8_PROCUREMENT_TYPE_DESC ASC NULLS FIRST, O8_REPLENISHMENT_LEAD_TIME ASC NULLS FIRST, MAX_LOT_SIZE ASC NULLS FIRST, O8_MIN_LOT_SIZE ASC NULLS FIRST, O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE ASC NULLS FIRST, O8_PHASE_IN_DATE ASC NULLS FIRST, O8_PHASE_OUT_DATE ASC NULLS FIRST, O8_PART_TYPE_CODE ASC NULLS FIRST, STANDARD_PRICE ASC NULLS FIRST, O8_ACTIVE_PART ASC NULLS FIRST, MATERIAL_TYPE_CODE ASC NULLS FIRST, MRP_CONTROLLER_CODE ASC NULLS FIRST, O8_NO_OF_DAYS_STRATEGIC_BUFFER ASC NULLS FIRST, PALLET_QTY ASC NULLS FIRST, O8_PART_STATUS ASC NULLS FIRST, PRODUCT_HIERARCHY_SKU_CODE ASC NULLS FIRST, MATERIAL_GROUP_CODE ASC NULLS FIRST, PLANNING_STRATEGY_GROUP_CODE ASC NULLS FIRST, O8_SOURCE_LOCATION ASC NULLS FIRST, O8_LEAD_TIME_OFFSET ASC NULLS FIRST, O8_MANUFACTURING_LEAD_TIME ASC NULLS FIRST, O8_RUOM_CONVERSION_FACTOR ASC NULLS FIRST, O8_REPLENISHMENT_UOM ASC NULLS FIRST, O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES ASC NULLS FIRST, O8_US_LOCATION_TYPE ASC NULLS FIRST, PROCUREMENT_TYPE_CODE ASC NULLS FIRST, PLANT_CODE ASC NULLS FIRST, O8_GROSS_WEIGHT ASC NULLS FIRST, O8_MATERIAL_VOL ASC NULLS FIRST, O8_DUAL_PART_NO ASC NULLS FIRST, O8_DECOUPLED_LEAD_TIME ASC NULLS FIRST, O8_BASE_PART_NO ASC NULLS FIRST, O8_STACKABLE_PRODUCT_IND ASC NULLS FIRST, O8_HAZARDOUS_PART_IND ASC NULLS FIRST, O8_HAUILER_LEAD_TIME ASC NULLS FIRST, O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS ASC NULLS FIRST, O8_SUPPLIER_NAME ASC NULLS FIRST, O8_TOTAL_BUFFER_QTY_IN_RUOM ASC NULLS FIRST, O8_TOTAL_BUFFER_VALUE ASC NULLS FIRST, O8_ON_HAND_QTY_IN_RUOM ASC NULLS FIRST, O8_ON_HAND_VALUE ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_VALUE ASC NULLS FIRST, O8_NO_OF_BUFFER_DAYS ASC NULLS FIRST, O8_PLANNING_RULE ASC NULLS FIRST, O8_REPLACEMENT_PART ASC NULLS FIRST, O8_AVG_DAILY_USAGE ASC NULLS FIRST, O8_FILE_SENT_DATE ASC NULLS FIRST, ATHENA_LOAD_DATETIME ASC NULLS FIRST) = 1),
h AS (SELECT tag, O8_PART_NO, PLANT_CODE, O8_SUPPLIER_CODE, coalesce(nullif(ltrim(O8_PART_NO, '0'), ''), '0') AS pkey,
             CASE WHEN regexp_matches(trim(O8_ON_HAND_QTY_IN_RUOM), '^[0-9]+$') THEN coalesce(TRY_CAST(trim(O8_ON_HAND_QTY_IN_RUOM) AS BIGINT), 0) ELSE 0 END + CASE WHEN regexp_matches(trim(O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM), '^[0-9]+$') THEN coalesce(TRY_CAST(trim(O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM) AS BIGINT), 0) ELSE 0 END + CASE WHEN regexp_matches(trim(O8_OPEN_SHOP_ORDER_QTY_IN_RUOM), '^[0-9]+$') THEN coalesce(TRY_CAST(trim(O8_OPEN_SHOP_ORDER_QTY_IN_RUOM) AS BIGINT), 0) ELSE 0 END AS stock,
             CASE WHEN regexp_matches(trim(O8_TOTAL_BUFFER_QTY_IN_RUOM), '^[0-9]+$') THEN coalesce(TRY_CAST(trim(O8_TOTAL_BUFFER_QTY_IN_RUOM) AS BIGINT), 0) ELSE 0 END AS buffer, CASE WHEN regexp_matches(trim(O8_MIN_LOT_SIZE), '^[0-9]+$') THEN coalesce(TRY_CAST(trim(O8_MIN_LOT_SIZE) AS BIGINT), 0) ELSE 0 END AS least, CASE WHEN regexp_matches(trim(MAX_LOT_SIZE), '^[0-9]+$') THEN coalesce(TRY_CAST(trim(MAX_LOT_SIZE) AS BIGINT), 0) ELSE 0 END AS most,
             CASE WHEN regexp_matches(trim(O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE), '^[0-9]+$') THEN coalesce(TRY_CAST(trim(O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE) AS BIGINT), 0) ELSE 0 END AS unit, CASE WHEN regexp_matches(trim(O8_REPLENISHMENT_LEAD_TIME), '^[0-9]+$') THEN coalesce(TRY_CAST(trim(O8_REPLENISHMENT_LEAD_TIME) AS BIGINT), 0) ELSE 0 END AS lead
      FROM s WHERE regexp_matches(trim(O8_ON_HAND_QTY_IN_RUOM), '^[0-9]+$') AND regexp_matches(O8_PART_NO, '^[0-9]+$')),
m AS (SELECT CAST(MATERIAL_NO AS VARCHAR) AS pkey, PLANT, make_date(YEAR_NO, MONTH_NO, 1) AS month, sum(FORECAST_VOLUME) AS volume
      FROM (SELECT DISTINCT * FROM demand_forecast)
      WHERE FORECAST_VOLUME IS NOT NULL AND YEAR_NO IS NOT NULL AND MONTH_NO BETWEEN 1 AND 12 GROUP BY ALL),
e AS (SELECT pkey, PLANT, max(month) AS last FROM m GROUP BY ALL),
w AS (SELECT h.*, e.last, CAST(date_trunc('month', strptime(tag, '%Y%m%d')) AS DATE) AS month, CAST(0 AS BIGINT) AS quantity
      FROM h JOIN e ON h.pkey = e.pkey AND h.PLANT_CODE = e.PLANT
      UNION ALL
      SELECT tag, O8_PART_NO, PLANT_CODE, O8_SUPPLIER_CODE, pkey, CAST(rest + wanted AS BIGINT), buffer, least, most, unit, lead, last, next, CAST(wanted AS BIGINT)
      FROM (SELECT *, CASE WHEN rest >= buffer THEN 0 WHEN unit = 0 THEN greatest(buffer - rest, least)
                           ELSE CAST(ceil(greatest(buffer - rest, least) / unit) AS BIGINT) * unit END AS wanted
            FROM (SELECT w.*, CAST(w.month + INTERVAL 1 MONTH AS DATE) AS next, w.stock - coalesce(m.volume, 0) AS rest
                  FROM w LEFT JOIN m ON w.pkey = m.pkey AND w.PLANT_CODE = m.PLANT AND m.month = w.month + INTERVAL 1 MONTH
                  WHERE w.month < w.last)))
SELECT tag AS snapshot_tag, O8_PART_NO, PLANT_CODE, O8_SUPPLIER_CODE, month, CAST(month - CAST(lead AS INTEGER) AS DATE) AS order_by, quantity,
       CASE WHEN most > 0 THEN CAST(ceil(quantity / most) AS BIGINT) ELSE 1 END AS lots, stock AS stock_after
FROM w WHERE quantity > 0
