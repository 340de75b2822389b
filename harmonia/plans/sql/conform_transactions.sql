-- Typed transactions.
SELECT source_file, ARN, SITE_ID, SALES_ORG, CURRENCY,
       CASE WHEN regexp_matches(TRANSACTION_DATE, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
            THEN try_strptime(TRANSACTION_DATE, '%Y-%m-%d %H:%M:%S') END AS transaction_ts,
       CASE WHEN regexp_matches(trim(SETTLEMENT_DATE), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(SETTLEMENT_DATE), '%Y-%m-%d') AS DATE) END AS settlement_date,
       CASE WHEN regexp_matches(trim(TRANSACTION_AMOUNT), '^-?[0-9]+([.,][0-9]{1,2})?$') THEN TRY_CAST(replace(trim(TRANSACTION_AMOUNT), ',', '.') AS DECIMAL(18,2)) END AS amount,
       CASE WHEN regexp_matches(trim(QUANTITY), '^-?[0-9]+([.,][0-9]{1,3})?$') THEN TRY_CAST(replace(trim(QUANTITY), ',', '.') AS DECIMAL(18,3)) END AS quantity,
       CASE WHEN regexp_matches(SEQUENCE, '^[0-9]+$') THEN TRY_CAST(SEQUENCE AS INTEGER) END AS sequence,
       LOCAL_PRODUCT_GROUP, CONNEXXUS_PRODUCT_CODE
FROM pos_transactions
