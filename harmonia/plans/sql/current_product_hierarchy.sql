-- Current product hierarchy: per sub-category and country the latest ingestion.
SELECT TDH_Ingestion_Date, Country_Code, Source_Sub_Category_Global_Code, Product_Class_Code, Product_Class_Name, Category_Group_Code, Category_Group_Name, Category_Code, Category_Name, Sub_Category_Code, Sub_Category_Name, TDH_Ingestion_Revision_Date FROM product_hierarchy WHERE Sub_Category_Code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Sub_Category_Code, Country_Code
        ORDER BY TDH_Ingestion_Date DESC NULLS LAST, TDH_Ingestion_Revision_Date DESC NULLS LAST,
        TDH_Ingestion_Date ASC NULLS FIRST, Country_Code ASC NULLS FIRST, Source_Sub_Category_Global_Code ASC NULLS FIRST, Product_Class_Code ASC NULLS FIRST, Product_Class_Name ASC NULLS FIRST, Category_Group_Code ASC NULLS FIRST, Category_Group_Name ASC NULLS FIRST, Category_Code ASC NULLS FIRST, Category_Name ASC NULLS FIRST, Sub_Category_Code ASC NULLS FIRST, Sub_Category_Name ASC NULLS FIRST, TDH_Ingestion_Revision_Date ASC NULLS FIRST) = 1
