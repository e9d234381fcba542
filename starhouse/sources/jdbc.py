"""Extraction of the source tables from the operational database over JDBC.

Each table is read through a derived table, so Catalyst can still push column
pruning and filters into the database query. Three sources hold columns of
several database tables and are joined there. Large tables are read
in parallel: the key range between its minimum and maximum is split into
``partitions`` strides, one query and one task per stride. The connection URL
and credentials come from the caller; none is stored here.

After reading, every table is checked against its declared schema: a column
whose type differs fails the extract instead of being coerced.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.schemas import SOURCE_RANGE_KEYS, SOURCE_SCHEMAS
from starhouse.sources.files import conform

# Source tables in the operational database: ``[schema].[table]`` names.
DATABASE_TABLES: dict[str, str] = {
    "sales_customer": "[Sales].[Customer]",
    "person": "[Person].[Person]",
    "postal_address": "[Person].[Address]",
    "entity_address": "[Person].[BusinessEntityAddress]",
    "state_province": "[Person].[StateProvince]",
    "employee": "[HumanResources].[Employee]",
    "department_history": "[HumanResources].[EmployeeDepartmentHistory]",
    "product": "[Production].[Product]",
    "product_cost_history": "[Production].[ProductCostHistory]",
    "product_description": "[Production].[ProductDescription]",
    "order_header": "[Sales].[SalesOrderHeader]",
    "order_detail": "[Sales].[SalesOrderDetail]",
}


# Sources joined in the database: the tables (the main one is ``t``) and the columns taken from the others.
JOINED_SOURCES: dict[str, tuple[str, dict[str, str]]] = {
    "department_history": (
        "[HumanResources].[EmployeeDepartmentHistory] AS t"
        " JOIN [HumanResources].[Department] AS d ON d.[DepartmentID] = t.[DepartmentID]",
        {"DepartmentName": "d.[Name]", "GroupName": "d.[GroupName]"},
    ),
    "product": (
        "[Production].[Product] AS t"
        " LEFT JOIN [Production].[ProductSubcategory] AS s ON s.[ProductSubcategoryID] = t.[ProductSubcategoryID]",
        {"SubcategoryName": "s.[Name]", "ProductCategoryID": "s.[ProductCategoryID]"},
    ),
    "product_description": (
        "[Production].[ProductDescription] AS t"
        " JOIN [Production].[ProductModelProductDescriptionCulture] AS l"
        " ON l.[ProductDescriptionID] = t.[ProductDescriptionID]",
        {"ProductModelID": "l.[ProductModelID]", "CultureID": "l.[CultureID]"},
    ),
}


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of the operational database."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    fetch_size: int = 10_000
    partitions: int = 16


def derived_table(table: str) -> str:
    """The ``select *`` derived table through which a source is read."""
    return f"(SELECT * FROM {table}) AS src"


def source_query(name: str) -> str:
    """The derived table that supplies every declared column of a source."""
    if name not in JOINED_SOURCES:
        return derived_table(DATABASE_TABLES[name])
    tables, joined = JOINED_SOURCES[name]
    columns = ", ".join(
        f"{joined.get(column, f't.[{column}]')} AS [{column}]" for column in SOURCE_SCHEMAS[name].names
    )
    return f"(SELECT {columns} FROM {tables}) AS src"


def range_options(key: str, lower: int, upper: int, partitions: int) -> dict[str, str]:
    """Options for a parallel read split on the integer column ``key``.

    Spark issues one query per stride of ``[lower, upper]``; rows outside the
    bounds still go to the first or last stride, so the bounds only balance
    the work and never filter rows.
    """
    return {
        "partitionColumn": key,
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(max(1, partitions)),
    }


def custom_schema(name: str) -> str:
    """The declared column types of a source, as JDBC ``customSchema`` text.

    The database's own types (``int`` keys, ``smallint`` levels) are read as
    the declared Spark types; a column that cannot be read so fails the read.
    """
    return ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in SOURCE_SCHEMAS[name].fields
    )


def _reader(spark: SparkSession, source: JdbcSource, dbtable: str):
    reader = (
        spark.read.format("jdbc")
        .option("url", source.url)
        .option("dbtable", dbtable)
        .option("fetchsize", str(source.fetch_size))
        .option("preferTimestampNTZ", "true")
    )
    for k, v in source.properties.items():
        reader = reader.option(k, v)
    return reader


def key_bounds(spark: SparkSession, source: JdbcSource, table: str, key: str) -> tuple[int, int] | None:
    """Minimum and maximum of ``key``, computed by the database (one row)."""
    row = (
        _reader(spark, source, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) AS b")
        .load()
        .select(F.col("lo").cast("long"), F.col("hi").cast("long"))
        .first()
    )
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc_table(spark: SparkSession, source: JdbcSource, name: str) -> DataFrame:
    """Read one source table, in parallel ranges of its key when it has one."""
    table = DATABASE_TABLES[name]
    reader = _reader(spark, source, source_query(name)).option(
        "customSchema", custom_schema(name)
    )
    key = SOURCE_RANGE_KEYS.get(name)
    if key is not None and source.partitions > 1:
        bounds = key_bounds(spark, source, table, key)
        if bounds is not None:
            reader = reader.options(**range_options(key, *bounds, source.partitions))
    return conform(reader.load(), SOURCE_SCHEMAS[name], name)


def jdbc_extract(
    spark: SparkSession, source: JdbcSource, tables: tuple[str, ...] | None = None
) -> dict[str, DataFrame]:
    """All (or the named) source tables, keyed by table name, de-duplicated."""
    names = tuple(dict.fromkeys(tables if tables is not None else DATABASE_TABLES))
    return {name: read_jdbc_table(spark, source, name) for name in names}
