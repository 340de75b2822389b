-- Exchange-rate rows stamped with load id 1, the file name and the time read from it.
WITH f AS (SELECT *, regexp_extract(file_name, '([^_/]*)_([^_/]*)[.]csv$', 1) AS d,
                  regexp_extract(file_name, '([^_/]*)_([^_/]*)[.]csv$', 2) AS t FROM fx_rate_feed)
SELECT Country_cd, Country_name, from_Currency, to_Currency, Exchange_rate, Exchange_date,
       CAST(1 AS INTEGER) AS load_id, file_name,
       CASE WHEN regexp_matches(d, '^[0-9]{8}$') AND regexp_matches(t, '^[0-9]{6}$')
            THEN try_strptime(d || t, '%d%m%Y%H%M%S') END AS file_timestamp
FROM f
