"""Current-state masters: customers from workbooks and the product hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harmonia.functions.parse import parse_date
from harmonia.operators.history import latest_per_key

CUSTOMER_TEXT = ["Customer_Name", "Customer_Type_Name", "Region_Code", "Region_Name",
                 "Country_Name", "Country_Code", "Customer_Banding_Name"]

HIERARCHY_COLUMNS = [
    "TDH_Ingestion_Date", "Country_Code", "Source_Sub_Category_Global_Code", "Product_Class_Code",
    "Product_Class_Name", "Category_Group_Code", "Category_Group_Name", "Category_Code",
    "Category_Name", "Sub_Category_Code", "Sub_Category_Name", "TDH_Ingestion_Revision_Date",
]


def keyed_customers(sheet: DataFrame) -> DataFrame:
    """Workbook rows with a numeric customer code and a typed update date."""
    code = F.trim("Customer_Code")
    return (sheet.select(
        F.when(code.rlike(r"^[0-9]+$"), code.try_cast("bigint")).alias("customer_code"),
        *CUSTOMER_TEXT,
        parse_date("last_update_date", ["yyyy-MM-dd", "dd.MM.yyyy"]).alias("update_date"),
        "workbook_file")
        .where(F.col("customer_code").isNotNull()))


def _customer_order():
    return ([F.col("update_date").desc_nulls_last(), F.col("workbook_file").desc_nulls_last(),
             F.col("Customer_Name").asc_nulls_first()]
            + [F.col(c).asc_nulls_first() for c in CUSTOMER_TEXT[1:]])


def current_customers(sheet: DataFrame) -> DataFrame:
    """One row per customer code: the row with the latest update date wins."""
    return latest_per_key(keyed_customers(sheet), ["customer_code"], _customer_order())


def merge_customers(current: DataFrame, incoming_sheet: DataFrame) -> DataFrame:
    """Merge new workbook rows into a current customer table by code."""
    return latest_per_key(current.unionByName(keyed_customers(incoming_sheet)),
                          ["customer_code"], _customer_order())


def current_product_hierarchy(hierarchy: DataFrame) -> DataFrame:
    """One row per (sub-category, country) from its latest ingestion."""
    order = ([F.col("TDH_Ingestion_Date").desc_nulls_last(),
              F.col("TDH_Ingestion_Revision_Date").desc_nulls_last()]
             + [F.col(c).asc_nulls_first() for c in HIERARCHY_COLUMNS])
    rows = hierarchy.select(*HIERARCHY_COLUMNS).where(F.col("Sub_Category_Code").isNotNull())
    return latest_per_key(rows, ["Sub_Category_Code", "Country_Code"], order)


def product_categories(hierarchy: DataFrame) -> DataFrame:
    """Product class and category per sub-category and country, from its latest ingestion.

    Where the latest ingestion holds several rows, the smallest class code wins, then the smallest
    category code, a missing one last.
    """
    latest = Window.partitionBy("Sub_Category_Code", "Country_Code").orderBy(
        F.col("TDH_Ingestion_Date").desc_nulls_last(), F.col("TDH_Ingestion_Revision_Date").desc_nulls_last())
    rows = (hierarchy.where("Sub_Category_Code IS NOT NULL").withColumn("__rank", F.rank().over(latest))
            .where("__rank = 1"))
    choice = F.struct(F.col("Product_Class_Code").isNull(), F.col("Product_Class_Code").alias("class"),
                      F.col("Category_Code").isNull(), F.col("Category_Code").alias("category"))
    return (rows.groupBy("Sub_Category_Code", "Country_Code").agg(F.min(choice).alias("c"))
            .select("Sub_Category_Code", "Country_Code", F.col("c.class").alias("product_class_code"),
                    F.col("c.category").alias("category_code")))
