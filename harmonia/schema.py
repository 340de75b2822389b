"""Column layouts of the material and vendor masters and their business names."""

from __future__ import annotations

# The 58 source columns of a material master extract, in file order.
MATERIAL_COLUMNS: list[str] = [
    "O8_PART_NO", "MATERIAL_DESC", "O8_SUPPLIER_CODE", "O8_PROCUREMENT_TYPE_DESC",
    "O8_REPLENISHMENT_LEAD_TIME", "MAX_LOT_SIZE", "O8_MIN_LOT_SIZE",
    "O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE", "O8_PHASE_IN_DATE", "O8_PHASE_OUT_DATE",
    "O8_PART_TYPE_CODE", "STANDARD_PRICE", "O8_ACTIVE_PART", "MATERIAL_TYPE_CODE",
    "MRP_CONTROLLER_CODE", "O8_NO_OF_DAYS_STRATEGIC_BUFFER", "PALLET_QTY", "O8_PART_STATUS",
    "PRODUCT_HIERARCHY_SKU_CODE", "MATERIAL_GROUP_CODE", "PLANNING_STRATEGY_GROUP_CODE",
    "O8_SOURCE_LOCATION", "O8_LEAD_TIME_OFFSET", "O8_MANUFACTURING_LEAD_TIME",
    "O8_RUOM_CONVERSION_FACTOR", "O8_REPLENISHMENT_UOM", "O8_OMAN_CURRENCY_NO_OF_DECIMAL_PLACES",
    "O8_US_LOCATION_TYPE", "PROCUREMENT_TYPE_CODE", "PLANT_CODE", "O8_GROSS_WEIGHT",
    "O8_MATERIAL_VOL", "O8_DUAL_PART_NO", "O8_DECOUPLED_LEAD_TIME", "O8_BASE_PART_NO",
    "O8_STACKABLE_PRODUCT_IND", "O8_HAZARDOUS_PART_IND", "O8_HAUILER_LEAD_TIME",
    "O8_HAUILER_LEAD_TIME_ADJUSTMENT_DAYS", "O8_SUPPLIER_NAME",
    "O8_TOTAL_BUFFER_QTY_IN_RUOM", "O8_TOTAL_BUFFER_VALUE",
    "O8_ON_HAND_QTY_IN_RUOM", "O8_ON_HAND_VALUE",
    "O8_OPEN_SHOP_ORDER_QTY_IN_RUOM", "O8_OPEN_SHOP_ORDER_VALUE",
    "O8_OPEN_PURCHASE_ORDER_QTY_IN_RUOM", "O8_OPEN_PURCHASE_ORDER_VALUE",
    "O8_OPEN_CUSTOMER_ORDER_QTY_IN_RUOM", "O8_OPEN_CUSTOMER_ORDER_VALUE",
    "O8_OPEN_PLANNED_DEMAND_QTY_IN_RUOM", "O8_OPEN_PLANNED_DEMAND_VALUE",
    "O8_NO_OF_BUFFER_DAYS", "O8_PLANNING_RULE", "O8_REPLACEMENT_PART", "O8_AVG_DAILY_USAGE",
    "O8_FILE_SENT_DATE", "ATHENA_LOAD_DATETIME",
]

# Source column -> business name for the 23 material columns that are published, in output order.
MATERIAL_BUSINESS_NAMES: dict[str, str] = {
    "O8_PART_NO": "PartNumber",
    "MATERIAL_DESC": "MaterialDescription",
    "O8_SUPPLIER_CODE": "SupplierCode",
    "O8_PROCUREMENT_TYPE_DESC": "ProcurementTypeDescription",
    "O8_REPLENISHMENT_LEAD_TIME": "ReplenishmentLeadTime",
    "MAX_LOT_SIZE": "MaxLotSize",
    "O8_MIN_LOT_SIZE": "MinLotSize",
    "O8_ORDER_QTY_IN_RUOM_ROUNDING_VALUE": "OrderQuantityRoundingValue",
    "O8_PHASE_IN_DATE": "PhaseInDate",
    "O8_PHASE_OUT_DATE": "PhaseOutDate",
    "O8_PART_TYPE_CODE": "PartTypeCode",
    "STANDARD_PRICE": "StandardPrice",
    "O8_ACTIVE_PART": "ActivePart",
    "MATERIAL_TYPE_CODE": "MaterialTypeCode",
    "MRP_CONTROLLER_CODE": "MRPControllerCode",
    "O8_NO_OF_DAYS_STRATEGIC_BUFFER": "StrategicBufferDays",
    "PALLET_QTY": "PalletQuantity",
    "O8_PART_STATUS": "PartStatus",
    "PRODUCT_HIERARCHY_SKU_CODE": "ProductHierarchySKUCode",
    "MATERIAL_GROUP_CODE": "MaterialGroupCode",
    "PLANNING_STRATEGY_GROUP_CODE": "PlanningStrategyGroupCode",
    "O8_SOURCE_LOCATION": "SourceLocation",
    "PLANT_CODE": "PlantCode",
}
MATERIAL_OUTPUT_COLUMNS: list[str] = list(MATERIAL_BUSINESS_NAMES.values())

# The 13 material columns checked for special characters.
MATERIAL_CHECKED_COLUMNS: list[str] = [
    "MATERIAL_DESC", "O8_SUPPLIER_CODE", "O8_PROCUREMENT_TYPE_DESC", "O8_REPLENISHMENT_LEAD_TIME",
    "O8_PART_TYPE_CODE", "O8_ACTIVE_PART", "MATERIAL_TYPE_CODE", "MRP_CONTROLLER_CODE",
    "O8_PART_STATUS", "PRODUCT_HIERARCHY_SKU_CODE", "MATERIAL_GROUP_CODE",
    "PLANNING_STRATEGY_GROUP_CODE", "O8_SOURCE_LOCATION",
]

# The six declared (and required) vendor columns, in file order.
VENDOR_COLUMNS: list[str] = [
    "VENDOR_OR_CREDITOR_ACCOUNT_NO", "VENDOR_NAME_1", "VENDOR_ADDRESS", "VENDOR_CITY_NAME",
    "VENDOR_POSTAL_CODE", "VENDOR_RECORD_CREATE_BY",
]
VENDOR_OPTIONAL_COLUMNS: list[str] = ["VENDOR_COUNTRY_CODE"]

# Source column -> business name for the six published vendor columns, in output order.
VENDOR_BUSINESS_NAMES: dict[str, str] = {
    "VENDOR_OR_CREDITOR_ACCOUNT_NO": "VendorAccountNumber",
    "VENDOR_NAME_1": "VendorName",
    "VENDOR_ADDRESS": "VendorAddress",
    "VENDOR_CITY_NAME": "VendorCity",
    "VENDOR_POSTAL_CODE": "VendorPostalCode",
    "VENDOR_RECORD_CREATE_BY": "RecordCreatedBy",
}
VENDOR_OUTPUT_COLUMNS: list[str] = list(VENDOR_BUSINESS_NAMES.values())

# The five vendor columns checked for special characters (the account number is not).
VENDOR_CHECKED_COLUMNS: list[str] = [
    "VENDOR_NAME_1", "VENDOR_ADDRESS", "VENDOR_CITY_NAME", "VENDOR_POSTAL_CODE",
    "VENDOR_RECORD_CREATE_BY",
]

HARMONISED_COLUMNS: list[str] = MATERIAL_OUTPUT_COLUMNS + VENDOR_OUTPUT_COLUMNS

# The narrow part-to-vendor lookup.
VENDOR_LOOKUP_COLUMNS: list[str] = [
    "PartNumber", "MaterialDescription", "SupplierCode", "VendorName", "VendorAddress",
    "VendorCity", "VendorPostalCode",
]

# Exchange-rate files: the data columns of one landed file.
FX_DATA_COLUMNS: list[str] = [
    "Rate_type", "Country_cd", "Country_name", "from_Currency", "to_Currency",
    "Exchange_rate", "Exchange_date",
]

CUSTOMER_COLUMNS: list[str] = [
    "Customer_Code", "Customer_Name", "Customer_Type_Name", "Region_Code", "Region_Name",
    "Country_Name", "Country_Code", "Customer_Banding_Name", "last_update_date",
]

DEMAND_COLUMNS: list[str] = [
    "DELCO_CODE", "MATERIAL_NO", "CUSTOMER_CODE", "ACTUAL_DEMAND", "FORECAST_VOLUME", "YEAR_NO",
    "MONTH_NO", "PLANT", "SHIP_TO", "DIVISION", "DISTRIBUTION_CHANNEL", "UNIT_OF_MEASURE",
    "CUSTOMER_NAME", "MATERIAL_NAME", "ACCOUNT_MANAGER", "ACCOUNT_MANAGER_NAME",
    "DEMAND_CLASSIFICATION", "SALES_ORGANIZATION", "DELCO_COUNTRY",
]

TRANSACTION_COLUMNS: list[str] = [
    "ARN", "SITE_ID", "SALES_ORG", "CURRENCY", "SETTLEMENT_DATE", "year", "month", "SEQUENCE",
    "TRANSACTION_DATE", "TRANSACTION_AMOUNT", "LOCAL_PRODUCT_GROUP", "CONNEXXUS_PRODUCT_CODE",
    "QUANTITY",
]

CONTROL_COLUMNS: list[str] = [
    "ObjectID", "ObjectName", "SourcePath", "RawPath", "AcquisitionPath",
    "EnrichedUnharmonisedPath", "EnrichedHarmonisedPath", "ApprovalStatus", "Comments",
]

MATERIAL_OBJECT = "o8_master_data"
VENDOR_OBJECT = "vendor_master_data"
