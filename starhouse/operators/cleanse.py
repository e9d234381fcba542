"""Cleansing of the star, by profile.

Two profiles of the warehouse cleanse differently:

* ``all_sales`` keeps every fact line and only employees with both an
  organisation node and level;
* ``rep_sales`` keeps only fact lines with a salesperson, a purchase order
  number and a tracking number, and employees with a node or a level.

Both pack the two address lines of the customer dimension into one array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions import pack_array

_CONTACT_COLUMNS = ("AdditionalContactInfo", "Suffix", "Title")


def _pack_address(df: DataFrame) -> DataFrame:
    return df.withColumn("Address", pack_array("AddressLine1", "AddressLine2")).drop(
        "AddressLine1", "AddressLine2"
    )


def clean_customer(dim_customer: DataFrame) -> DataFrame:
    """Address lines packed into ``Address``; unused contact columns removed."""
    return _pack_address(dim_customer).drop(*_CONTACT_COLUMNS)


def clean_employee(dim_employee: DataFrame) -> DataFrame:
    """Employees with both organisation node and level; contact columns removed."""
    return dim_employee.dropna(
        how="any", subset=["OrganizationNode", "OrganizationLevel"]
    ).drop(*_CONTACT_COLUMNS)


def clean_employee_rep(dim_employee: DataFrame) -> DataFrame:
    """Employees with a node or a level; address packed; contact columns removed."""
    kept = dim_employee.where(
        F.col("OrganizationNode").isNotNull() | F.col("OrganizationLevel").isNotNull()
    )
    return _pack_address(kept).drop(*_CONTACT_COLUMNS)


def clean_fact(fact_sales: DataFrame) -> DataFrame:
    """Every fact line; the purchase order number removed."""
    return fact_sales.drop("PurchaseOrderNumber")


def clean_fact_rep(fact_sales: DataFrame) -> DataFrame:
    """Lines with salesperson, purchase order and tracking number present.

    Empty strings count as present; an unknown but non-null salesperson stays.
    """
    kept = fact_sales.where(
        F.col("EmployeeKey").isNotNull()
        & F.col("PurchaseOrderNumber").isNotNull()
        & F.col("CarrierTrackingNumber").isNotNull()
    )
    return kept.drop("Comment", "CreditCardApprovalCode")


def clean_product_rep(dim_product: DataFrame) -> DataFrame:
    """The product dimension without the discontinued date."""
    return dim_product.drop("DiscontinuedDate")
