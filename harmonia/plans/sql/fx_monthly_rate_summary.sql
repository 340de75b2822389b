-- Monthly mean, lowest and highest rate per type and currency pair.
WITH r AS (
WITH k AS (SELECT Rate_type AS rate_type, Country_cd AS country_cd, upper(trim(from_Currency)) AS from_currency,
                  upper(trim(to_Currency)) AS to_currency, CASE WHEN regexp_matches(trim(Exchange_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(Exchange_date), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(trim(Exchange_date), '%d/%m/%Y') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{8}$') THEN CAST(try_strptime(trim(Exchange_date), '%Y%m%d') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$') THEN CAST(try_strptime(trim(Exchange_date), '%d.%m.%Y') AS DATE) END AS exchange_date, CASE WHEN regexp_matches(replace(trim(Exchange_rate), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(trim(Exchange_rate), ',', '.') AS DOUBLE) END AS exchange_rate,
                  file_name, file_modified FROM fx_rate_feed),
u AS (SELECT * FROM k WHERE exchange_date IS NOT NULL AND exchange_rate IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY rate_type, country_cd, from_currency, to_currency, exchange_date
                                 ORDER BY file_modified DESC, file_name DESC, exchange_rate DESC) = 1)
SELECT rate_type, from_currency, to_currency, country_cd, exchange_date, exchange_rate, file_name FROM u
)
SELECT rate_type, from_currency, to_currency, CAST(year(exchange_date) AS INTEGER) AS year,
       CAST(month(exchange_date) AS INTEGER) AS month, count(*) AS days, avg(exchange_rate) AS avg_rate,
       min(exchange_rate) AS min_rate, max(exchange_rate) AS max_rate
FROM r GROUP BY ALL
