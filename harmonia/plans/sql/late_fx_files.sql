-- Exchange-rate files that landed more than 7 days after the time in their name.
WITH f AS (SELECT file_name, max(file_modified) AS landed, count(*) AS rows FROM fx_rate_feed GROUP BY 1),
n AS (SELECT *, CASE WHEN regexp_matches(regexp_extract(file_name, '([^_/]*)_([^_/]*)[.]csv$', 1), '^[0-9]{8}$')
                      AND regexp_matches(regexp_extract(file_name, '([^_/]*)_([^_/]*)[.]csv$', 2), '^[0-9]{6}$')
                     THEN try_strptime(regexp_extract(file_name, '([^_/]*)_([^_/]*)[.]csv$', 1) || regexp_extract(file_name, '([^_/]*)_([^_/]*)[.]csv$', 2), '%d%m%Y%H%M%S') END AS named_time FROM f)
SELECT file_name, named_time, landed AS file_modified,
       CAST(datediff('day', CAST(named_time AS DATE), CAST(landed AS DATE)) AS INTEGER) AS delay_days, rows
FROM n WHERE landed > named_time + INTERVAL 7 DAY
