"""Bronze staging: projected copies of the sources.

Each staged table keeps the columns the star needs, in a fixed order, with a
few renames; history tables keep only their current rows and descriptions only
their English texts. Nothing is de-duplicated: repeated source rows stay
repeated. The specs below drive one generic function.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions import date_parts, full_name, rtrim_equals


@dataclass(frozen=True)
class StageSpec:
    """How one bronze table is derived from one source table.

    ``columns`` lists kept columns in order; a pair renames a source column
    or names a derived expression (a function returning the column).
    """

    source: str
    columns: tuple[str | tuple[str, str | Callable[[], Column]], ...]
    keep: Callable[[], Column] | None = None
    note: str = field(default="", compare=False)


# The language of descriptions kept in the warehouse.
DESCRIPTION_LANGUAGE = "en"

STAGES: dict[str, StageSpec] = {
    "customer": StageSpec(
        "sales_customer",
        ("CustomerID", "PersonID", "StoreID", "TerritoryID", "AccountNumber"),
    ),
    "current_department": StageSpec(
        "department_history",
        ("BusinessEntityID", "DepartmentID", "GroupName"),
        keep=lambda: F.col("EndDate").isNull(),
        note="open assignments only",
    ),
    "person": StageSpec(
        "person",
        (
            "BusinessEntityID",
            ("EmployeeName", lambda: full_name("FirstName", "LastName")),
            "PersonType",
            "NameStyle",
            "Title",
            "Suffix",
            "EmailPromotion",
            "AdditionalContactInfo",
            "Demographics",
        ),
    ),
    "address": StageSpec(
        "postal_address",
        (
            "AddressID",
            "AddressLine1",
            "AddressLine2",
            "City",
            "StateProvinceID",
            "PostalCode",
            "SpatialLocation",
        ),
    ),
    "entity_address": StageSpec("entity_address", ("BusinessEntityID", "AddressID")),
    "state": StageSpec(
        "state_province",
        (
            "StateProvinceID",
            "StateProvinceCode",
            "CountryRegionCode",
            "IsOnlyStateProvinceFlag",
            ("stateName", "Name"),
        ),
    ),
    "employee": StageSpec(
        "employee",
        (
            "BusinessEntityID",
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
        ),
    ),
    "product": StageSpec(
        "product",
        (
            "ProductID",
            ("productName", "Name"),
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
            "ProductSubcategoryID",
            ("subCategoryName", "SubcategoryName"),
            "ProductCategoryID",
            "ProductModelID",
            "SellStartDate",
            "SellEndDate",
            "DiscontinuedDate",
        ),
    ),
    "current_cost": StageSpec(
        "product_cost_history",
        ("ProductID", "StandardCost"),
        keep=lambda: F.col("EndDate").isNull(),
        note="open cost periods only",
    ),
    "english_description": StageSpec(
        "product_description",
        ("ProductModelID", "ProductDescriptionID", "CultureID", "Description"),
        keep=lambda: rtrim_equals("CultureID", DESCRIPTION_LANGUAGE),
        note="English texts, padding of the code ignored",
    ),
    "order_header": StageSpec(
        "order_header",
        (
            "SalesOrderID",
            "RevisionNumber",
            "OrderDate",
            "DueDate",
            "ShipDate",
            "Status",
            "OnlineOrderFlag",
            "SalesOrderNumber",
            "PurchaseOrderNumber",
            "AccountNumber",
            "CustomerID",
            "SalesPersonID",
            "TerritoryID",
            "CreditCardApprovalCode",
            "SubTotal",
            "TaxAmt",
            "Freight",
            "TotalDue",
            "Comment",
        ),
    ),
    "order_detail": StageSpec(
        "order_detail",
        (
            "SalesOrderID",
            "SalesOrderDetailID",
            "CarrierTrackingNumber",
            "OrderQty",
            "ProductID",
            "UnitPrice",
            "UnitPriceDiscount",
            "LineTotal",
        ),
    ),
}


def stage(source: DataFrame, spec: StageSpec) -> DataFrame:
    """Apply one staging spec: filter first, so it reaches the scan, then project."""
    df = source if spec.keep is None else source.where(spec.keep())
    columns = []
    for c in spec.columns:
        if isinstance(c, str):
            columns.append(F.col(c))
        else:
            alias, source = c
            expr = F.col(source) if isinstance(source, str) else source()
            columns.append(expr.alias(alias))
    return df.select(columns)


def stage_table(sources: Mapping[str, DataFrame], name: str) -> DataFrame:
    """The bronze table ``name`` staged from ``sources``."""
    spec = STAGES[name]
    return stage(sources[spec.source], spec)


def date_table(order_header: DataFrame) -> DataFrame:
    """One row per distinct non-null order timestamp with its date parts.

    DateKey keeps the time of day, so one calendar day may have several rows;
    days without orders have none.
    """
    keys = (
        order_header.select(F.col("OrderDate").alias("DateKey"))
        .where(F.col("DateKey").isNotNull())
        .distinct()
    )
    parts = date_parts("DateKey")
    return keys.select("DateKey", *[c.alias(n) for n, c in parts.items()])


def stage_all(sources: Mapping[str, DataFrame]):
    """Every bronze table, keyed by its table name, including ``datetable``.

    Tables are built on first access, reading only the sources they need.
    """
    from starhouse.plans.layers import LazyFrames

    definitions = {name: (lambda n=name: stage_table(sources, n)) for name in STAGES}
    definitions["datetable"] = lambda: date_table(sources["order_header"])
    return LazyFrames(definitions)
