-- Share of distinct material rows with a special character in a checked column.
WITH d AS (SELECT DISTINCT * EXCLUDE (source_file, file_modified) FROM material_snapshot),
f AS (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE coalesce(regexp_matches(MATERIAL_DESC, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(O8_SUPPLIER_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(O8_PROCUREMENT_TYPE_DESC, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(O8_REPLENISHMENT_LEAD_TIME, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(O8_PART_TYPE_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(O8_ACTIVE_PART, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(MATERIAL_TYPE_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(MRP_CONTROLLER_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(O8_PART_STATUS, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(PRODUCT_HIERARCHY_SKU_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(MATERIAL_GROUP_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(PLANNING_STRATEGY_GROUP_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(O8_SOURCE_LOCATION, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)) AS flagged_rows FROM d)
SELECT total_rows, flagged_rows,
       CASE WHEN total_rows = 0 THEN NULL ELSE flagged_rows / total_rows * 100 END AS pct
FROM f
