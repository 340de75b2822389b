-- Forecast demand per customer region that depends on each supplier, each demand row counted once per supplier.
WITH r AS (SELECT *, regexp_extract(source_file, '(\d{8})', 1) AS tag FROM material_snapshot WHERE O8_PART_NO IS NOT NULL),
c AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY O8_PART_NO, PLANT_CODE
                                                 ORDER BY tag DESC, file_modified DESC, O8_PART_NO ASC NULLS FIRST, MATERIAL_DESC ASC NULLS FIRST, O8_SUPPLIER_CODE ASC NULLS FIRST, O8_PROCUREMENT_TYPE_DESC ASC NULLS FIRST, O8_REPLENISHMENT_LEAD_TIME ASC NULLS FIRST, MAX_LOT_SIZE ASC NULLS FIRST, O8_MIN_LOT_SIZE ASC NULLS FIRST, O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE ASC NULLS FIRST, O8_PHASE_IN_DATE ASC NULLS FIRST, O8_PHASE_OUT_DATE ASC NULLS FIRST, O8_PART_TYPE_CODE ASC NULLS FIRST, STANDARD_PRICE ASC NULLS FIRST, O8_ACTIVE_PART ASC NULLS FIRST, MATERIAL_TYPE_CODE ASC NULLS FIRST, MRP_CONTROLLER_CODE ASC NULLS FIRST, O8_NO_OF_DAYS_STRATEGIC_BUFFER ASC NULLS FIRST, PALLET_QTY ASC NULLS FIRST, O8_PART_STATUS ASC NULLS FIRST, PRODUCT_HIERARCHY_SKU_CODE ASC NULLS FIRST, MATERIAL_GROUP_CODE ASC NULLS FIRST, PLANNING_STRATEGY_GROUP_CODE ASC NULLS FIRST, O8_SOURCE_LOCATION ASC NULLS FIRST, O8_LEAD_TIME_OFFSET ASC NULLS FIRST, O8_MANUFACTURING_LEAD_TIME ASC NULLS FIRST, O8_RUOM_CONVERSION_FACTOR ASC NULLS FIRST, O8_REPLENISHMENT_UOM ASC NULLS FIRST, O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES ASC NULLS FIRST, O8_US_LOCATION_TYPE ASC NULLS FIRST, PROCUREMENT_TYPE_CODE ASC NULLS FIRST, PLANT_CODE ASC NULLS FIRST, O8_GROSS_WEIGHT ASC NULLS FIRST, O8_MATERIAL_VOL ASC NULLS FIRST, O8_DUAL_PART_NO ASC NULLS FIRST, O8_DECOUPLED_LEAD_TIME ASC NULLS FIRST, O8_BASE_PART_NO ASC NULLS FIRST, O8_STACKABLE_PRODUCT_IND ASC NULLS FIRST, O8_HAZARDOUS_PART_IND ASC NULLS FIRST, O8_HAUILER_LEAD_TIME ASC NULLS FIRST, O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS ASC NULLS FIRST, O8_SUPPLIER_NAME ASC NULLS FIRST, O8_TOTAL_BUFFER_QTY_IN_RUOM ASC NULLS FIRST, O8_TOTAL_BUFFER_VALUE ASC NULLS FIRST, O8_ON_HAND_QTY_IN_RUOM ASC NULLS FIRST, O8_ON_HAND_VALUE ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_SHOP_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PURCHASE_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_CUSTOMER_ORDER_VALUE ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM ASC NULLS FIRST, O8_OPEN_PLANNED_DEMAND_VALUE ASC NULLS FIRST, O8_NO_OF_BUFFER_DAYS ASC NULLS FIRST, O8_PLANNING_RULE ASC NULLS FIRST, O8_REPLACEMENT_PART ASC NULLS FIRST, O8_AVG_DAILY_USAGE ASC NULLS FIRST, O8_FILE_SENT_DATE ASC NULLS FIRST, ATHENA_LOAD_DATETIME ASC NULLS FIRST) = 1),
k AS (
WITH k AS (SELECT CASE WHEN regexp_matches(trim(Customer_Code), '^[0-9]+$') THEN TRY_CAST(trim(Customer_Code) AS BIGINT) END AS customer_code,
                  Customer_Name, Customer_Type_Name, Region_Code, Region_Name, Country_Name, Country_Code, Customer_Banding_Name,
                  CASE WHEN regexp_matches(trim(last_update_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(last_update_date), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(last_update_date), '^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$') THEN CAST(try_strptime(trim(last_update_date), '%d.%m.%Y') AS DATE) END AS update_date, workbook_file
           FROM customer_sheet)
SELECT * FROM k WHERE customer_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY update_date DESC NULLS LAST,
        workbook_file DESC NULLS LAST, Customer_Name ASC NULLS FIRST, Customer_Type_Name ASC NULLS FIRST, Region_Code ASC NULLS FIRST, Region_Name ASC NULLS FIRST, Country_Name ASC NULLS FIRST, Country_Code ASC NULLS FIRST, Customer_Banding_Name ASC NULLS FIRST) = 1
),
d AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM demand_forecast) WHERE FORECAST_VOLUME IS NOT NULL),
p AS (SELECT d.*, k.Region_Code FROM d LEFT JOIN k ON d.CUSTOMER_CODE = k.customer_code),
e AS (SELECT DISTINCT c.O8_SUPPLIER_CODE, p.* FROM p JOIN c ON CAST(p.MATERIAL_NO AS VARCHAR) = coalesce(nullif(ltrim(c.O8_PART_NO, '0'), ''), '0')
             AND p.PLANT = c.PLANT_CODE WHERE regexp_matches(c.O8_PART_NO, '^[0-9]+$') AND c.O8_SUPPLIER_CODE IS NOT NULL),
g AS (SELECT Region_Code, sum(FORECAST_VOLUME) AS total FROM p GROUP BY Region_Code)
SELECT e.O8_SUPPLIER_CODE, e.Region_Code, count(DISTINCT MATERIAL_NO) AS materials, count(DISTINCT CUSTOMER_CODE) AS customers,
       CAST(sum(FORECAST_VOLUME) AS BIGINT) AS forecast_volume,
       CASE WHEN any_value(total) <> 0 THEN sum(FORECAST_VOLUME) / any_value(total) * 100 END AS region_share
FROM e JOIN g ON e.Region_Code IS NOT DISTINCT FROM g.Region_Code GROUP BY e.O8_SUPPLIER_CODE, e.Region_Code
