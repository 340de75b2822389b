-- Vendor rows with an integer completeness flag.
SELECT *, CAST(CASE WHEN VENDOR_OR_CREDITOR_ACCOUNT_NO IS NOT NULL AND VENDOR_NAME_1 IS NOT NULL AND VENDOR_ADDRESS IS NOT NULL AND VENDOR_CITY_NAME IS NOT NULL AND VENDOR_POSTAL_CODE IS NOT NULL AND VENDOR_RECORD_CREATE_BY IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS isValid
FROM vendor_extract
