-- Share of complete vendor rows with a special character in a checked column.
WITH d AS (SELECT * FROM vendor_extract WHERE VENDOR_OR_CREDITOR_ACCOUNT_NO IS NOT NULL AND VENDOR_NAME_1 IS NOT NULL AND VENDOR_ADDRESS IS NOT NULL AND VENDOR_CITY_NAME IS NOT NULL AND VENDOR_POSTAL_CODE IS NOT NULL AND VENDOR_RECORD_CREATE_BY IS NOT NULL),
f AS (SELECT count(*) AS total_rows,
             count(*) FILTER (WHERE coalesce(regexp_matches(VENDOR_NAME_1, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(VENDOR_ADDRESS, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(VENDOR_CITY_NAME, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(VENDOR_POSTAL_CODE, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
    OR coalesce(regexp_matches(VENDOR_RECORD_CREATE_BY, '[^a-zA-Z0-9\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)) AS flagged_rows FROM d)
SELECT total_rows, flagged_rows,
       CASE WHEN total_rows = 0 THEN NULL ELSE flagged_rows / total_rows * 100 END AS pct
FROM f
