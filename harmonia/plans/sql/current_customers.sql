-- Current customer master: per customer code the row with the latest update date.
WITH k AS (SELECT CASE WHEN regexp_matches(trim(Customer_Code), '^[0-9]+$') THEN TRY_CAST(trim(Customer_Code) AS BIGINT) END AS customer_code,
                  Customer_Name, Customer_Type_Name, Region_Code, Region_Name, Country_Name, Country_Code, Customer_Banding_Name,
                  CASE WHEN regexp_matches(trim(last_update_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(trim(last_update_date), '%Y-%m-%d') AS DATE) WHEN regexp_matches(trim(last_update_date), '^[0-9]{2}[.][0-9]{2}[.][0-9]{4}$') THEN CAST(try_strptime(trim(last_update_date), '%d.%m.%Y') AS DATE) END AS update_date, workbook_file
           FROM customer_sheet)
SELECT * FROM k WHERE customer_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_code ORDER BY update_date DESC NULLS LAST,
        workbook_file DESC NULLS LAST, Customer_Name ASC NULLS FIRST, Customer_Type_Name ASC NULLS FIRST, Region_Code ASC NULLS FIRST, Region_Name ASC NULLS FIRST, Country_Name ASC NULLS FIRST, Country_Code ASC NULLS FIRST, Customer_Banding_Name ASC NULLS FIRST) = 1
