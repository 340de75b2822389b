-- Runs of due periods without a file: the whole calendar is written out and compared with the files.
WITH n AS (SELECT DISTINCT file_name, CAST(try_strptime(regexp_extract(file_name, '([^_/]*)_([^_/]*)\.csv$', 1), '%d%m%Y') AS DATE) AS day
           FROM fx_rate_feed WHERE regexp_matches(file_name, '(^|_)[0-9]{8}_[^_/]*\.csv$')),
f AS (SELECT * FROM n WHERE day IS NOT NULL),
c AS (SELECT config_id, upper(trim(country_CODE)) AS country_code, lower(trim(frequency)) AS frequency,
             CASE lower(trim(frequency)) WHEN 'daily' THEN 'day' WHEN 'weekly' THEN 'week' WHEN 'monthly' THEN 'month' END AS unit
      FROM feed_config WHERE country_CODE IS NOT NULL),
d AS (SELECT DISTINCT c.*, CAST(date_trunc(unit, CAST(t AS DATE)) AS DATE) AS period
      FROM c, (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS t FROM f) WHERE unit IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY config_id ORDER BY period) AS n FROM d),
m AS (SELECT *, n - row_number() OVER (PARTITION BY config_id ORDER BY period) AS run FROM o
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE starts_with(f.file_name, 'fx_' || country_code || '_' || frequency || '_')
                                              AND date_trunc(unit, f.day) = o.period))
SELECT config_id, country_code, frequency, min(period) AS first_missing, max(period) AS last_missing, count(*) AS missing_periods
FROM m GROUP BY config_id, country_code, frequency, run
