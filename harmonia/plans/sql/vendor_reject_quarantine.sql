-- Vendor rows failing the completeness rule, naming the missing fields.
SELECT *, list_filter([
        CASE WHEN VENDOR_OR_CREDITOR_ACCOUNT_NO IS NULL THEN 'VENDOR_OR_CREDITOR_ACCOUNT_NO' END,
        CASE WHEN VENDOR_NAME_1 IS NULL THEN 'VENDOR_NAME_1' END,
        CASE WHEN VENDOR_ADDRESS IS NULL THEN 'VENDOR_ADDRESS' END,
        CASE WHEN VENDOR_CITY_NAME IS NULL THEN 'VENDOR_CITY_NAME' END,
        CASE WHEN VENDOR_POSTAL_CODE IS NULL THEN 'VENDOR_POSTAL_CODE' END,
        CASE WHEN VENDOR_RECORD_CREATE_BY IS NULL THEN 'VENDOR_RECORD_CREATE_BY' END], lambda x: x IS NOT NULL) AS missing_columns
FROM vendor_extract
WHERE NOT (VENDOR_OR_CREDITOR_ACCOUNT_NO IS NOT NULL AND VENDOR_NAME_1 IS NOT NULL AND VENDOR_ADDRESS IS NOT NULL AND VENDOR_CITY_NAME IS NOT NULL AND VENDOR_POSTAL_CODE IS NOT NULL AND VENDOR_RECORD_CREATE_BY IS NOT NULL)
