-- Every transaction row with the checks it fails.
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
