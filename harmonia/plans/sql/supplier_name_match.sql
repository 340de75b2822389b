-- For supplier codes that are no vendor account, the vendor with the most similar name: every pair is compared.
WITH sought AS (SELECT DISTINCT O8_SUPPLIER_CODE, O8_SUPPLIER_NAME FROM material_snapshot m
                WHERE O8_SUPPLIER_NAME IS NOT NULL AND NOT EXISTS (
                    SELECT 1 FROM vendor_extract v WHERE v.VENDOR_OR_CREDITOR_ACCOUNT_NO = m.O8_SUPPLIER_CODE)),
s AS (SELECT *, regexp_replace(lower(O8_SUPPLIER_NAME), '[^\p{L}\p{Nd}]', '', 'g') AS name FROM sought),
v AS (SELECT DISTINCT VENDOR_OR_CREDITOR_ACCOUNT_NO, VENDOR_NAME_1,
             regexp_replace(lower(VENDOR_NAME_1), '[^\p{L}\p{Nd}]', '', 'g') AS name
      FROM vendor_extract WHERE VENDOR_OR_CREDITOR_ACCOUNT_NO IS NOT NULL AND VENDOR_NAME_1 IS NOT NULL),
sp AS (SELECT *, list_distinct([name[i:i+2] FOR i IN range(1, length(name) - 1)]) AS p FROM s WHERE length(name) >= 3),
vp AS (SELECT *, list_distinct([name[i:i+2] FOR i IN range(1, length(name) - 1)]) AS p FROM v WHERE length(name) >= 3),
pairs AS (SELECT sp.O8_SUPPLIER_CODE, sp.O8_SUPPLIER_NAME, vp.VENDOR_OR_CREDITOR_ACCOUNT_NO, vp.VENDOR_NAME_1,
                 len(list_intersect(sp.p, vp.p)) AS both_, len(sp.p) + len(vp.p) AS total FROM sp, vp),
best AS (SELECT *, both_ / (total - both_) AS similarity FROM pairs WHERE both_ / (total - both_) >= 0.7
         QUALIFY row_number() OVER (PARTITION BY O8_SUPPLIER_CODE, O8_SUPPLIER_NAME
                                    ORDER BY both_ / (total - both_) DESC, VENDOR_OR_CREDITOR_ACCOUNT_NO, VENDOR_NAME_1) = 1)
SELECT s.O8_SUPPLIER_CODE, s.O8_SUPPLIER_NAME, best.VENDOR_OR_CREDITOR_ACCOUNT_NO, best.VENDOR_NAME_1, best.similarity
FROM s LEFT JOIN best ON s.O8_SUPPLIER_CODE IS NOT DISTINCT FROM best.O8_SUPPLIER_CODE
                     AND s.O8_SUPPLIER_NAME = best.O8_SUPPLIER_NAME
