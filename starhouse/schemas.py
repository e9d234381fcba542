"""Declared schemas of the twelve raw source tables.

Column names and types are what the warehouse expects from the source system.
Readers validate stored files against these schemas and fail on any
difference in type instead of coercing values.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
WEIGHT = DecimalType(8, 2)
TS = TimestampNTZType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALES_CUSTOMER = _struct(
    ("CustomerID", LongType()),
    ("PersonID", LongType()),
    ("StoreID", LongType()),
    ("TerritoryID", LongType()),
    ("AccountNumber", StringType()),
    ("ModifiedDate", TS),
)

PERSON = _struct(
    ("BusinessEntityID", LongType()),
    ("PersonType", StringType()),
    ("NameStyle", BooleanType()),
    ("Title", StringType()),
    ("FirstName", StringType()),
    ("MiddleName", StringType()),
    ("LastName", StringType()),
    ("Suffix", StringType()),
    ("EmailPromotion", IntegerType()),
    ("AdditionalContactInfo", StringType()),
    ("Demographics", StringType()),
    ("ModifiedDate", TS),
)

POSTAL_ADDRESS = _struct(
    ("AddressID", LongType()),
    ("AddressLine1", StringType()),
    ("AddressLine2", StringType()),
    ("City", StringType()),
    ("StateProvinceID", LongType()),
    ("PostalCode", StringType()),
    ("SpatialLocation", BinaryType()),
    ("ModifiedDate", TS),
)

ENTITY_ADDRESS = _struct(
    ("BusinessEntityID", LongType()),
    ("AddressID", LongType()),
    ("AddressTypeID", IntegerType()),
    ("ModifiedDate", TS),
)

STATE_PROVINCE = _struct(
    ("StateProvinceID", LongType()),
    ("StateProvinceCode", StringType()),
    ("CountryRegionCode", StringType()),
    ("IsOnlyStateProvinceFlag", BooleanType()),
    ("Name", StringType()),
    ("TerritoryID", LongType()),
    ("ModifiedDate", TS),
)

EMPLOYEE = _struct(
    ("BusinessEntityID", LongType()),
    ("NationalIDNumber", StringType()),
    ("LoginID", StringType()),
    ("OrganizationNode", BinaryType()),
    ("OrganizationLevel", IntegerType()),
    ("JobTitle", StringType()),
    ("BirthDate", DateType()),
    ("MaritalStatus", StringType()),
    ("Gender", StringType()),
    ("HireDate", DateType()),
    ("SalariedFlag", BooleanType()),
    ("VacationHours", IntegerType()),
    ("SickLeaveHours", IntegerType()),
    ("CurrentFlag", BooleanType()),
    ("ModifiedDate", TS),
)

DEPARTMENT_HISTORY = _struct(
    ("BusinessEntityID", LongType()),
    ("DepartmentID", LongType()),
    ("DepartmentName", StringType()),
    ("GroupName", StringType()),
    ("ShiftID", IntegerType()),
    ("StartDate", DateType()),
    ("EndDate", DateType()),
    ("ModifiedDate", TS),
)

PRODUCT = _struct(
    ("ProductID", LongType()),
    ("Name", StringType()),
    ("ProductNumber", StringType()),
    ("MakeFlag", BooleanType()),
    ("FinishedGoodsFlag", BooleanType()),
    ("Color", StringType()),
    ("SafetyStockLevel", IntegerType()),
    ("ReorderPoint", IntegerType()),
    ("StandardCost", MONEY),
    ("ListPrice", MONEY),
    ("Size", StringType()),
    ("SizeUnitMeasureCode", StringType()),
    ("WeightUnitMeasureCode", StringType()),
    ("Weight", WEIGHT),
    ("DaysToManufacture", IntegerType()),
    ("ProductLine", StringType()),
    ("Class", StringType()),
    ("Style", StringType()),
    ("ProductSubcategoryID", LongType()),
    ("SubcategoryName", StringType()),
    ("ProductCategoryID", LongType()),
    ("ProductModelID", LongType()),
    ("SellStartDate", TS),
    ("SellEndDate", TS),
    ("DiscontinuedDate", TS),
    ("ModifiedDate", TS),
)

PRODUCT_COST_HISTORY = _struct(
    ("ProductID", LongType()),
    ("StartDate", TS),
    ("EndDate", TS),
    ("StandardCost", MONEY),
    ("ModifiedDate", TS),
)

PRODUCT_DESCRIPTION = _struct(
    ("ProductDescriptionID", LongType()),
    ("ProductModelID", LongType()),
    ("CultureID", StringType()),
    ("Description", StringType()),
    ("ModifiedDate", TS),
)

ORDER_HEADER = _struct(
    ("SalesOrderID", LongType()),
    ("RevisionNumber", IntegerType()),
    ("OrderDate", TS),
    ("DueDate", TS),
    ("ShipDate", TS),
    ("Status", IntegerType()),
    ("OnlineOrderFlag", BooleanType()),
    ("SalesOrderNumber", StringType()),
    ("PurchaseOrderNumber", StringType()),
    ("AccountNumber", StringType()),
    ("CustomerID", LongType()),
    ("SalesPersonID", LongType()),
    ("TerritoryID", LongType()),
    ("CreditCardApprovalCode", StringType()),
    ("SubTotal", MONEY),
    ("TaxAmt", MONEY),
    ("Freight", MONEY),
    ("TotalDue", MONEY),
    ("Comment", StringType()),
    ("ModifiedDate", TS),
)

ORDER_DETAIL = _struct(
    ("SalesOrderID", LongType()),
    ("SalesOrderDetailID", LongType()),
    ("CarrierTrackingNumber", StringType()),
    ("OrderQty", IntegerType()),
    ("ProductID", LongType()),
    ("UnitPrice", MONEY),
    ("UnitPriceDiscount", MONEY),
    ("LineTotal", MONEY),
    ("ModifiedDate", TS),
)

# Source tables in load order, with the column that range-partitions a
# parallel read of the large ones (None: read as one range).
SOURCE_SCHEMAS: dict[str, StructType] = {
    "sales_customer": SALES_CUSTOMER,
    "person": PERSON,
    "postal_address": POSTAL_ADDRESS,
    "entity_address": ENTITY_ADDRESS,
    "state_province": STATE_PROVINCE,
    "employee": EMPLOYEE,
    "department_history": DEPARTMENT_HISTORY,
    "product": PRODUCT,
    "product_cost_history": PRODUCT_COST_HISTORY,
    "product_description": PRODUCT_DESCRIPTION,
    "order_header": ORDER_HEADER,
    "order_detail": ORDER_DETAIL,
}

SOURCE_RANGE_KEYS: dict[str, str | None] = {
    "sales_customer": "CustomerID",
    "person": "BusinessEntityID",
    "postal_address": "AddressID",
    "entity_address": "BusinessEntityID",
    "state_province": None,
    "employee": None,
    "department_history": None,
    "product": None,
    "product_cost_history": None,
    "product_description": None,
    "order_header": "SalesOrderID",
    "order_detail": "SalesOrderID",
}
