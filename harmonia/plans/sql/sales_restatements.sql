-- Sales per site, currency and month as reported after each month of loading.
WITH o AS (SELECT ARN, SITE_ID, SALES_ORG, CURRENCY, SETTLEMENT_DATE, year, month, SEQUENCE, TRANSACTION_DATE, TRANSACTION_AMOUNT, LOCAL_PRODUCT_GROUP, CONNEXXUS_PRODUCT_CODE, QUANTITY, min(CAST(try_strptime(regexp_extract(source_file, '([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE)) AS loaded
           FROM pos_transactions GROUP BY ALL),
t AS (SELECT SITE_ID, CURRENCY, CAST(date_trunc('month', CASE WHEN regexp_matches(TRANSACTION_DATE, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(TRANSACTION_DATE, '%Y-%m-%d %H:%M:%S') END) AS DATE) AS sales_month,
             CAST(date_trunc('month', loaded) AS DATE) AS load_month, CASE WHEN regexp_matches(trim(TRANSACTION_AMOUNT), '^-?[0-9]+([.,][0-9]{1,2})?$') THEN TRY_CAST(replace(trim(TRANSACTION_AMOUNT), ',', '.') AS DECIMAL(18,2)) END AS amount FROM o),
m AS (SELECT SITE_ID, CURRENCY, sales_month, load_month, count(*) AS transactions, coalesce(sum(amount), 0) AS amount
      FROM t WHERE sales_month IS NOT NULL AND load_month IS NOT NULL GROUP BY ALL)
SELECT m.*, sum(e.amount) AS reported_amount, coalesce(sum(e.amount) FILTER (WHERE e.load_month > e.sales_month), 0) AS restated
FROM m JOIN m e ON m.SITE_ID IS NOT DISTINCT FROM e.SITE_ID AND m.CURRENCY IS NOT DISTINCT FROM e.CURRENCY
     AND m.sales_month = e.sales_month AND e.load_month <= m.load_month GROUP BY ALL
