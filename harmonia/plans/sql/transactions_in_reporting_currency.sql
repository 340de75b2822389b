-- Transaction amounts converted to USD at the latest rate-type 1000 rate on or before the sale date.
WITH t AS (
SELECT source_file, ARN, SITE_ID, SALES_ORG, CURRENCY,
       CASE WHEN regexp_matches(TRANSACTION_DATE, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(TRANSACTION_DATE, '%Y-%m-%d %H:%M:%S') END AS transaction_ts,
       CASE WHEN regexp_matches(trim(SETTLEMENT_DATE), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(SETTLEMENT_DATE), '%Y-%m-%d') AS DATE) END AS settlement_date,
       CASE WHEN regexp_matches(trim(TRANSACTION_AMOUNT), '^-?[0-9]+([.,][0-9]{1,2})?$') THEN TRY_CAST(replace(trim(TRANSACTION_AMOUNT), ',', '.') AS DECIMAL(18,2)) END AS amount,
       CASE WHEN regexp_matches(trim(QUANTITY), '^-?[0-9]+([.,][0-9]{1,3})?$') THEN TRY_CAST(replace(trim(QUANTITY), ',', '.') AS DECIMAL(18,3)) END AS quantity,
       CASE WHEN regexp_matches(SEQUENCE, '^[0-9]+$') THEN TRY_CAST(SEQUENCE AS INTEGER) END AS sequence,
       LOCAL_PRODUCT_GROUP, CONNEXXUS_PRODUCT_CODE
FROM pos_transactions
),
r AS (
WITH k AS (SELECT Rate_type AS rate_type, Country_cd AS country_cd, upper(trim(from_Currency)) AS from_currency,
                  upper(trim(to_Currency)) AS to_currency, CASE WHEN regexp_matches(trim(Exchange_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(Exchange_date), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(trim(Exchange_date), '%d/%m/%Y') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{8}$') THEN CAST(try_strptime(trim(Exchange_date), '%Y%m%d') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$') THEN CAST(try_strptime(trim(Exchange_date), '%d.%m.%Y') AS DATE) END AS exchange_date, CASE WHEN regexp_matches(replace(trim(Exchange_rate), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(trim(Exchange_rate), ',', '.') AS DOUBLE) END AS exchange_rate,
                  file_name, file_modified FROM fx_rate_feed),
u AS (SELECT * FROM k WHERE exchange_date IS NOT NULL AND exchange_rate IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY rate_type, country_cd, from_currency, to_currency, exchange_date
                                 ORDER BY file_modified DESC, file_name DESC, exchange_rate DESC) = 1)
SELECT rate_type, from_currency, to_currency, country_cd, exchange_date, exchange_rate, file_name FROM u
),
pick AS (SELECT from_currency, exchange_date, arg_min(exchange_rate, coalesce('a' || country_cd, 'b')) AS rate
         FROM r WHERE rate_type = '1000' AND to_currency = 'USD' GROUP BY ALL),
tx AS (SELECT *, CAST(transaction_ts AS DATE) AS day, upper(trim(CURRENCY)) AS ccy FROM t),
j AS (SELECT tx.*, pick.rate AS prate, pick.exchange_date AS pdate
      FROM tx ASOF LEFT JOIN pick ON tx.ccy = pick.from_currency AND tx.day >= pick.exchange_date)
SELECT ARN, SITE_ID, transaction_ts, CURRENCY, amount,
       CASE WHEN day IS NULL THEN NULL WHEN ccy = 'USD' THEN day ELSE pdate END AS rate_date,
       CASE WHEN ccy = 'USD' THEN 1.0 WHEN day IS NULL THEN NULL ELSE prate END AS rate,
       CAST(amount AS DOUBLE) * (CASE WHEN ccy = 'USD' THEN 1.0 WHEN day IS NULL THEN NULL ELSE prate END) AS amount_target
FROM j
