-- Typed exchange-rate rows.
WITH t AS (SELECT Country_cd AS country_cd, Country_name AS country_name,
                  upper(trim(from_Currency)) AS from_currency, upper(trim(to_Currency)) AS to_currency,
                  CASE WHEN regexp_matches(trim(Exchange_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(Exchange_date), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(trim(Exchange_date), '%d/%m/%Y') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{8}$') THEN CAST(try_strptime(trim(Exchange_date), '%Y%m%d') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$') THEN CAST(try_strptime(trim(Exchange_date), '%d.%m.%Y') AS DATE) END AS exchange_date, CASE WHEN regexp_matches(replace(trim(Exchange_rate), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(trim(Exchange_rate), ',', '.') AS DOUBLE) END AS exchange_rate,
                  file_name AS filename, Rate_type AS rate_type
           FROM fx_rate_feed)
SELECT country_cd, country_name, from_currency, to_currency, exchange_date, exchange_rate,
       CAST(year(exchange_date) AS INTEGER) AS year, CAST(month(exchange_date) AS INTEGER) AS month, filename, rate_type
FROM t
