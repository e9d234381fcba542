"""Checks of the sources before a load.

Two kinds of rules: a column's values must occur as keys of another table, and
order amounts must add up. Failing rows are returned with their rule, so a job
can set them aside; the sources stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = {
    "person": "BusinessEntityID",
    "postal_address": "AddressID",
    "state_province": "StateProvinceID",
    "employee": "BusinessEntityID",
    "product": "ProductID",
    "sales_customer": "CustomerID",
    "order_header": "SalesOrderID",
}

#: (table, column, table whose keys the column's values must be)
REFERENCES = (
    ("sales_customer", "PersonID", "person"),
    ("entity_address", "BusinessEntityID", "person"),
    ("employee", "BusinessEntityID", "person"),
    ("entity_address", "AddressID", "postal_address"),
    ("postal_address", "StateProvinceID", "state_province"),
    ("department_history", "BusinessEntityID", "employee"),
    ("order_header", "SalesPersonID", "employee"),
    ("product_cost_history", "ProductID", "product"),
    ("order_detail", "ProductID", "product"),
    ("order_header", "CustomerID", "sales_customer"),
    ("order_detail", "SalesOrderID", "order_header"),
)
AMOUNTS = (("order_header", "TotalDue"), ("order_header", "SubTotal"))


def _with_rule(rows: DataFrame, table: str, column: str) -> DataFrame:
    return rows.select(F.lit(f"{table}.{column}").alias("rule"), F.to_json(F.struct(*rows.columns)).alias("row"))


def failing_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """``rule`` and ``row`` (as JSON) of each row that breaks a rule.

    A null value is not checked. An order's subtotal is compared with the sum
    over its lines, each line id once; an order without lines must have 0.
    """
    failing = []
    for table, column, parent in REFERENCES:
        known = sources[parent].select(F.col(KEYS[parent]).alias("_known"))
        unknown = sources[table].where(F.col(column).isNotNull()).join(
            known, F.col(column) == F.col("_known"), "left_anti"
        )
        failing.append(_with_rule(unknown, table, column))
    header = sources["order_header"]
    parts = F.col("SubTotal") + F.col("TaxAmt") + F.col("Freight")
    failing.append(
        _with_rule(header.where(F.col("TotalDue").isNotNull() & ~F.col("TotalDue").eqNullSafe(parts)), "order_header", "TotalDue")
    )
    sums = (
        sources["order_detail"].groupBy("SalesOrderID", "SalesOrderDetailID")
        .agg(F.any_value("LineTotal").alias("LineTotal"))
        .groupBy(F.col("SalesOrderID").alias("_order"))
        .agg(F.sum("LineTotal").alias("_lines"))
    )
    uneven = header.join(sums, F.col("SalesOrderID") == F.col("_order"), "left").where(
        F.col("SubTotal") != F.coalesce("_lines", F.lit(0))
    )
    failing.append(_with_rule(uneven.select(*header.columns), "order_header", "SubTotal"))
    return reduce(DataFrame.unionByName, failing)


def rule_summary(sources: Mapping[str, DataFrame], failed: DataFrame) -> DataFrame:
    """``rule``, ``checked_rows`` and ``failed_rows`` of every rule, from the
    rows that ``failing_rows`` gave. Each table is read once to count values."""
    columns: dict[str, list[str]] = {}
    for table, column, *_ in (*REFERENCES, *AMOUNTS):
        columns.setdefault(table, []).append(column)
    checked = [
        sources[table].agg(*[F.count(name).alias(name) for name in names]).select(
            F.inline(F.array(*[
                F.struct(F.lit(f"{table}.{name}").alias("rule"), F.col(name).alias("checked_rows")) for name in names
            ]))
        )
        for table, names in columns.items()
    ]
    failures = failed.groupBy("rule").agg(F.count(F.lit(1)).alias("failed_rows"))
    return reduce(DataFrame.unionByName, checked).join(failures, "rule", "left").select(
        "rule", "checked_rows", F.coalesce("failed_rows", F.lit(0)).alias("failed_rows")
    )
