-- Distinct material rows carrying a special character, naming the flagged checked columns.
WITH d AS (SELECT DISTINCT * EXCLUDE (source_file, file_modified) FROM material_snapshot),
f AS (SELECT *, list_filter([
        CASE WHEN coalesce(regexp_matches(MATERIAL_DESC, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'MATERIAL_DESC' END,
        CASE WHEN coalesce(regexp_matches(O8_SUPPLIER_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'O8_SUPPLIER_CODE' END,
        CASE WHEN coalesce(regexp_matches(O8_PROCUREMENT_TYPE_DESC, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'O8_PROCUREMENT_TYPE_DESC' END,
        CASE WHEN coalesce(regexp_matches(O8_REPLENISHMENT_LEAD_TIME, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'O8_REPLENISHMENT_LEAD_TIME' END,
        CASE WHEN coalesce(regexp_matches(O8_PART_TYPE_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'O8_PART_TYPE_CODE' END,
        CASE WHEN coalesce(regexp_matches(O8_ACTIVE_PART, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'O8_ACTIVE_PART' END,
        CASE WHEN coalesce(regexp_matches(MATERIAL_TYPE_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'MATERIAL_TYPE_CODE' END,
        CASE WHEN coalesce(regexp_matches(MRP_CONTROLLER_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'MRP_CONTROLLER_CODE' END,
        CASE WHEN coalesce(regexp_matches(O8_PART_STATUS, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'O8_PART_STATUS' END,
        CASE WHEN coalesce(regexp_matches(PRODUCT_HIERARCHY_SKU_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'PRODUCT_HIERARCHY_SKU_CODE' END,
        CASE WHEN coalesce(regexp_matches(MATERIAL_GROUP_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'MATERIAL_GROUP_CODE' END,
        CASE WHEN coalesce(regexp_matches(PLANNING_STRATEGY_GROUP_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'PLANNING_STRATEGY_GROUP_CODE' END,
        CASE WHEN coalesce(regexp_matches(O8_SOURCE_LOCATION, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false) THEN 'O8_SOURCE_LOCATION' END], lambda x: x IS NOT NULL) AS flagged_columns FROM d)
SELECT * FROM f WHERE len(flagged_columns) > 0
