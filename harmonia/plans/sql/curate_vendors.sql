-- Curated vendors: complete rows under business names.
SELECT VENDOR_OR_CREDITOR_ACCOUNT_NO AS VendorAccountNumber, VENDOR_NAME_1 AS VendorName, VENDOR_ADDRESS AS VendorAddress, VENDOR_CITY_NAME AS VendorCity, VENDOR_POSTAL_CODE AS VendorPostalCode, VENDOR_RECORD_CREATE_BY AS RecordCreatedBy
FROM vendor_extract
WHERE VENDOR_OR_CREDITOR_ACCOUNT_NO IS NOT NULL AND VENDOR_NAME_1 IS NOT NULL AND VENDOR_ADDRESS IS NOT NULL AND VENDOR_CITY_NAME IS NOT NULL AND VENDOR_POSTAL_CODE IS NOT NULL AND VENDOR_RECORD_CREATE_BY IS NOT NULL
