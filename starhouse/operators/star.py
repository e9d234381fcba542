"""The star: four dimensions and the order-line fact, built from bronze tables.

Dimensions keep natural keys and current state only. They are denormalised and
need not have unique keys: a person with two addresses gives two customer rows,
two open department rows give two employee rows, and two open cost periods or
two English texts multiply product rows. The fact has one row per order line.

All joins are equi-joins without hints. Spark broadcasts a side when its size
is known to be under ``spark.sql.autoBroadcastJoinThreshold`` (statically or,
with adaptive execution, at run time) and otherwise sorts and merges; adaptive
execution also splits a skewed partition of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.staging import date_table

CUSTOMER_COLUMNS = (
    "CustomerID",
    "CustomerName",
    "AccountNumber",
    "PersonType",
    "NameStyle",
    "Title",
    "Suffix",
    "EmailPromotion",
    "AdditionalContactInfo",
    "Demographics",
    "AddressLine1",
    "AddressLine2",
    "City",
    "PostalCode",
    "SpatialLocation",
    "StateProvinceCode",
    "CountryRegionCode",
    "IsOnlyStateProvinceFlag",
    "stateName",
)

EMPLOYEE_COLUMNS = (
    "EmployeeID",
    "EmployeeName",
    "NationalIDNumber",
    "LoginID",
    "OrganizationNode",
    "OrganizationLevel",
    "JobTitle",
    "BirthDate",
    "MaritalStatus",
    "Gender",
    "HireDate",
    "SalariedFlag",
    "VacationHours",
    "SickLeaveHours",
    "CurrentFlag",
    "GroupName",
    "PersonType",
    "NameStyle",
    "Title",
    "Suffix",
    "EmailPromotion",
    "AdditionalContactInfo",
    "Demographics",
    "AddressLine1",
    "AddressLine2",
    "City",
    "PostalCode",
    "SpatialLocation",
    "StateProvinceCode",
    "CountryRegionCode",
    "IsOnlyStateProvinceFlag",
    "stateName",
)

PRODUCT_COLUMNS = (
    "ProductID",
    "productName",
    "ProductNumber",
    "MakeFlag",
    "FinishedGoodsFlag",
    "Color",
    "SafetyStockLevel",
    "ReorderPoint",
    "StandardCost",
    "ListPrice",
    "Size",
    "SizeUnitMeasureCode",
    "WeightUnitMeasureCode",
    "Weight",
    "DaysToManufacture",
    "ProductLine",
    "Class",
    "Style",
    "SellStartDate",
    "SellEndDate",
    "DiscontinuedDate",
    "subCategoryName",
    "Description",
)

FACT_COLUMNS = (
    "SalesOrderID",
    "CustomerKey",
    "EmployeeKey",
    "ProductKey",
    "RevisionNumber",
    "OrderQty",
    "UnitPrice",
    "UnitPriceDiscount",
    "SubTotal",
    "TaxAmt",
    "Freight",
    "TotalDue",
    "OrderDate",
    "DueDate",
    "ShipDate",
    "Status",
    "OnlineOrderFlag",
    "SalesOrderNumber",
    "PurchaseOrderNumber",
    "AccountNumber",
    "CreditCardApprovalCode",
    "Comment",
    "CarrierTrackingNumber",
    "LineTotal",
)

_ADDRESS_COLUMNS = ("AddressID", "AddressLine1", "AddressLine2", "City", "PostalCode",
                    "SpatialLocation", "StateProvinceID")
_STATE_COLUMNS = ("StateProvinceID", "StateProvinceCode", "CountryRegionCode",
                  "IsOnlyStateProvinceFlag", "stateName")


def _located_links(entity_address: DataFrame, address: DataFrame, state: DataFrame) -> DataFrame:
    """Person-to-address links with the address and its state; all required."""
    return (
        entity_address.select("BusinessEntityID", "AddressID")
        .join(address.select(*_ADDRESS_COLUMNS), "AddressID")
        .join(state.select(*_STATE_COLUMNS), "StateProvinceID")
    )


def dim_customer(
    customer: DataFrame,
    person: DataFrame,
    entity_address: DataFrame,
    address: DataFrame,
    state: DataFrame,
) -> DataFrame:
    """Each account with its contact person and each of that person's addresses.

    Accounts without a known person, link, address or state give no row.
    """
    people = person.select(
        F.col("BusinessEntityID").alias("PersonID"),
        F.col("EmployeeName").alias("CustomerName"),
        "PersonType", "NameStyle", "Title", "Suffix", "EmailPromotion",
        "AdditionalContactInfo", "Demographics",
    )
    links = _located_links(entity_address, address, state).withColumnRenamed(
        "BusinessEntityID", "PersonID"
    )
    return (
        customer.select("CustomerID", "PersonID", "AccountNumber")
        .join(people, "PersonID")
        .join(links, "PersonID")
        .select(*CUSTOMER_COLUMNS)
    )


def dim_employee(
    employee: DataFrame,
    current_department: DataFrame,
    person: DataFrame,
    entity_address: DataFrame,
    address: DataFrame,
    state: DataFrame,
) -> DataFrame:
    """Each employee with its current department group, profile and addresses.

    One row per (employee, open department row, address link); an employee
    without an open department row, a person or an address gives none. Persons
    and links are cut to employees first, who are few among them.
    """
    staff = employee.select("BusinessEntityID")
    departments = current_department.select("BusinessEntityID", "GroupName")
    people = person.select(
        "BusinessEntityID", "EmployeeName", "PersonType", "NameStyle", "Title",
        "Suffix", "EmailPromotion", "AdditionalContactInfo", "Demographics",
    ).join(staff, "BusinessEntityID", "left_semi")
    links = entity_address.join(staff, "BusinessEntityID", "left_semi")
    return (
        employee.join(departments, "BusinessEntityID")
        .join(people, "BusinessEntityID")
        .join(_located_links(links, address, state), "BusinessEntityID")
        .withColumnRenamed("BusinessEntityID", "EmployeeID")
        .select(*EMPLOYEE_COLUMNS)
    )


def dim_product(
    product: DataFrame,
    current_cost: DataFrame,
    english_description: DataFrame,
) -> DataFrame:
    """Every product with its subcategory name and English description.

    A product is repeated once per open cost period and, independently, once
    per English text of its model; it keeps one row when it has none. The cost
    lookup only sets the number of rows: StandardCost is the product's own.
    """
    costs = current_cost.select(F.col("ProductID").alias("cost_ProductID"))
    texts = english_description.select(
        F.col("ProductModelID").alias("text_ProductModelID"), "Description"
    )
    return (
        product.join(costs, F.col("ProductID") == F.col("cost_ProductID"), "left")
        .join(texts, F.col("ProductModelID") == F.col("text_ProductModelID"), "left")
        .select(*PRODUCT_COLUMNS)
    )


def dim_date(order_header: DataFrame) -> DataFrame:
    """One row per distinct order timestamp with its text date parts and quarter."""
    return date_table(order_header)


def fact_sales(
    order_header: DataFrame,
    order_detail: DataFrame,
    product: DataFrame,
    customer: DataFrame,
) -> DataFrame:
    """One row per order line of a known product and customer, with its header.

    The product and customer lookups only test existence (semi joins), so they
    never multiply lines; the salesperson is not checked. The customer test is
    applied to headers, one row per order, before the line join. Header amounts
    repeat on each line of the order, and exactly repeated lines stay repeated.
    """
    known_orders = order_header.join(
        customer.select("CustomerID"), "CustomerID", "left_semi"
    )
    known_lines = order_detail.join(product.select("ProductID"), "ProductID", "left_semi")
    return (
        known_lines.join(known_orders, "SalesOrderID")
        .withColumnRenamed("CustomerID", "CustomerKey")
        .withColumnRenamed("SalesPersonID", "EmployeeKey")
        .withColumnRenamed("ProductID", "ProductKey")
        .select(*FACT_COLUMNS)
    )
