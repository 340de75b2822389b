-- Monthly sales in USD by country, product class and category, each sound transaction converted by itself.
WITH v AS (
SELECT p.*, list_filter([
       CASE WHEN (CASE WHEN regexp_matches(TRANSACTION_DATE, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(TRANSACTION_DATE, '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'date' END,
       CASE WHEN (CASE WHEN regexp_matches(trim(TRANSACTION_AMOUNT), '^-?[0-9]+([.,][0-9]{1,2})?$') THEN TRY_CAST(replace(trim(TRANSACTION_AMOUNT), ',', '.') AS DECIMAL(18,2)) END) IS NULL THEN 'amount' END,
       CASE WHEN s.SITE_ID IS NULL THEN 'site' END,
       CASE WHEN coalesce(trim(p.CURRENCY), '') = '' OR (coalesce(trim(s.CURRENCY), '') <> ''
                 AND upper(trim(p.CURRENCY)) <> upper(trim(s.CURRENCY))) THEN 'currency' END,
       CASE WHEN LOCAL_PRODUCT_GROUP IS NULL OR LOCAL_PRODUCT_GROUP NOT IN (
                 SELECT Sub_Category_Code FROM product_hierarchy WHERE Sub_Category_Code IS NOT NULL) THEN 'product' END],
       lambda x: x IS NOT NULL) AS problems
FROM pos_transactions p LEFT JOIN site_master s ON p.SITE_ID = s.SITE_ID
),
t AS (SELECT DISTINCT * EXCLUDE (problems) FROM v WHERE len(problems) = 0),
x AS (SELECT t.SITE_ID, LOCAL_PRODUCT_GROUP, upper(trim(t.CURRENCY)) AS ccy, CASE WHEN regexp_matches(TRANSACTION_DATE, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(TRANSACTION_DATE, '%Y-%m-%d %H:%M:%S') END AS ts, CASE WHEN regexp_matches(trim(TRANSACTION_AMOUNT), '^-?[0-9]+([.,][0-9]{1,2})?$') THEN TRY_CAST(replace(trim(TRANSACTION_AMOUNT), ',', '.') AS DECIMAL(18,2)) END AS amount, CASE WHEN regexp_matches(trim(QUANTITY), '^-?[0-9]+([.,][0-9]{1,3})?$') THEN TRY_CAST(replace(trim(QUANTITY), ',', '.') AS DECIMAL(18,3)) END AS quantity,
             upper(trim(s.COUNTRY_CODE)) AS country_code FROM t LEFT JOIN site_master s ON t.SITE_ID = s.SITE_ID),
r AS (
WITH k AS (SELECT Rate_type AS rate_type, Country_cd AS country_cd, upper(trim(from_Currency)) AS from_currency,
                  upper(trim(to_Currency)) AS to_currency, CASE WHEN regexp_matches(trim(Exchange_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(Exchange_date), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN CAST(try_strptime(trim(Exchange_date), '%d/%m/%Y') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{8}$') THEN CAST(try_strptime(trim(Exchange_date), '%Y%m%d') AS DATE) WHEN regexp_matches(trim(Exchange_date), '^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$') THEN CAST(try_strptime(trim(Exchange_date), '%d.%m.%Y') AS DATE) END AS exchange_date, CASE WHEN regexp_matches(replace(trim(Exchange_rate), ',', '.'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(replace(trim(Exchange_rate), ',', '.') AS DOUBLE) END AS exchange_rate,
                  file_name, file_modified FROM fx_rate_feed),
u AS (SELECT * FROM k WHERE exchange_date IS NOT NULL AND exchange_rate IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY rate_type, country_cd, from_currency, to_currency, exchange_date
                                 ORDER BY file_modified DESC, file_name DESC, exchange_rate DESC) = 1)
SELECT rate_type, from_currency, to_currency, country_cd, exchange_date, exchange_rate, file_name FROM u
),
pick AS (SELECT from_currency, exchange_date, exchange_rate AS rate
         FROM r WHERE to_currency = 'USD' AND rate_type IN (SELECT Rate_type FROM fx_rate_type WHERE lower(trim(Rate_type_name)) = 'average')
         QUALIFY row_number() OVER (PARTITION BY from_currency, exchange_date ORDER BY rate_type, country_cd NULLS LAST) = 1),
h AS (SELECT Sub_Category_Code, Country_Code, Product_Class_Code, Category_Code FROM product_hierarchy
      QUALIFY row_number() OVER (PARTITION BY Sub_Category_Code, Country_Code
              ORDER BY TDH_Ingestion_Date DESC NULLS LAST, TDH_Ingestion_Revision_Date DESC NULLS LAST,
                       Product_Class_Code NULLS LAST, Category_Code NULLS LAST) = 1),
j AS (SELECT x.*, CASE WHEN ccy = 'USD' THEN 1.0 ELSE pick.rate END AS rate
      FROM x ASOF LEFT JOIN pick ON x.ccy = pick.from_currency AND CAST(x.ts AS DATE) >= pick.exchange_date)
SELECT j.country_code, h.Product_Class_Code AS product_class_code, h.Category_Code AS category_code,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS transactions, sum(quantity) AS quantity,
       sum(CAST(amount AS DOUBLE) * rate) AS sales, count(*) FILTER (WHERE rate IS NULL) AS unconverted
FROM j LEFT JOIN h ON j.LOCAL_PRODUCT_GROUP = h.Sub_Category_Code AND j.country_code = h.Country_Code
GROUP BY ALL
