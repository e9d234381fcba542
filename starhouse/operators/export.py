"""Sales data for analysts, with tokens in place of the keys that name people.

A token is the HMAC-SHA256 of a key under a secret. Equal keys get equal
tokens, so joins and counts still work, but without the secret nobody can
compute a customer's token from the customer's number.
"""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def token(kind: str, key: str, secret: str) -> Column:
    """64 hex digits for a key column; ``kind`` keeps, say, order 7 and customer
    7 apart. A null key has a token of its own.

    An Arrow function computes them, because it keeps the secret to itself.
    Literals of Spark expressions stand in query plans, which are logged.
    """

    @F.arrow_udf("string")
    def keyed_token(keys: pa.Array) -> pa.Array:
        known: dict[str | None, str] = {}
        for value in keys.unique().to_pylist():
            known[value] = hmac.digest(secret.encode(), f"{kind}:{value or ''}".encode(), "sha256").hex()
        return pa.array([known[value] for value in keys.to_pylist()], pa.string())

    return keyed_token(F.col(key).cast("string"))


def sales_lines(fact: DataFrame, secret: str) -> DataFrame:
    """Every fact line with tokens for its customer and order."""
    return fact.select(
        token("customer", "CustomerKey", secret).alias("CustomerToken"),
        token("order", "SalesOrderID", secret).alias("OrderToken"),
        "ProductKey", "OrderDate", "OrderQty", "LineTotal", "TotalDue",
    )


def customers(dim_customer: DataFrame, secret: str) -> DataFrame:
    """The customer dimension with the same tokens and nothing that names a person."""
    return dim_customer.select(
        token("customer", "CustomerID", secret).alias("CustomerToken"),
        "PersonType", "EmailPromotion", "StateProvinceCode", "CountryRegionCode", "stateName",
    )
