"""Data quality: null profiles, duplicates, key coverage and reconciliation.

Profiles compute every column's measure in one aggregation (one scan of the
table, partial aggregates per task) and then turn the single result row into
one row per column, so the cost does not grow with the number of columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _per_column(df: DataFrame, measure, value_name: str) -> DataFrame:
    """One row per column of ``df`` (schema order) with ``measure(column)``."""
    names = df.columns
    aggregated = df.agg(*[measure(F.col(f"`{n}`")).alias(f"m{i}") for i, n in enumerate(names)])
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("column_name"), F.col(f"m{i}").alias(value_name))
            for i, n in enumerate(names)
        ]
    )
    return aggregated.select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """For each column, the number of null values (a NaN is not null)."""
    return _per_column(df, lambda c: F.count_if(c.isNull()), "null_count")


def observe_null_counts(df: DataFrame, observation: Observation) -> DataFrame:
    """``df`` unchanged; once it has been written, ``observation`` has the
    number of nulls of each column by name, without another scan."""
    return df.observe(observation, *[F.count_if(F.col(f"`{n}`").isNull()).alias(n) for n in df.columns])


def non_null_counts(df: DataFrame) -> DataFrame:
    """For each column, the number of non-null values."""
    return _per_column(df, lambda c: F.count(c), "non_null_count")


def null_flags(df: DataFrame) -> DataFrame:
    """For each column, whether any value is null (false for an empty table)."""
    return _per_column(df, lambda c: F.coalesce(F.bool_or(c.isNull()), F.lit(False)), "has_nulls")


def first_rows(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """A preview: the first ``n`` rows, in ``order_by`` order when given (a
    top-k without a full sort), else any ``n`` rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values found in two or more rows, with their number of rows.

    A null key value forms its own group.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def key_cardinality(fact: DataFrame) -> DataFrame:
    """Exact distinct customers, products, employees and orders of the fact."""
    return fact.agg(
        F.count_distinct("CustomerKey").alias("customers"),
        F.count_distinct("ProductKey").alias("products"),
        F.count_distinct("EmployeeKey").alias("employees"),
        F.count_distinct("SalesOrderID").alias("orders"),
        F.count(F.lit(1)).alias("line_rows"),
    )


COVERAGE_KEYS = (
    ("customer", "CustomerKey", "CustomerID"),
    ("employee", "EmployeeKey", "EmployeeID"),
    ("product", "ProductKey", "ProductID"),
    ("date", "OrderDate", "DateKey"),
)


def _keyed(df: DataFrame, pairs) -> DataFrame:
    """One row per (dimension, key) of ``df`` for each (dimension, column)
    pair, the key as its canonical text so that keys of different types share
    one column; null keys are dropped."""
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("dimension"), F.col(column).cast("string").alias("k"))
            for name, column in pairs
        ])
    )
    return df.select(rows.alias("_r")).select("_r.*").where(F.col("k").isNotNull())


def fact_key_coverage(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_employee: DataFrame,
    dim_product: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """For each dimension key of the fact: distinct keys, missing keys and the
    fact rows that carry a missing key.

    The fact is read once: its four keys are unpivoted into (dimension, key)
    rows, counted per key, and matched against the union of the dimensions'
    distinct keys in a single join.
    """
    per_key = (
        _keyed(fact, [(name, f) for name, f, _ in COVERAGE_KEYS])
        .groupBy("dimension", "k")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    dims = {"customer": dim_customer, "employee": dim_employee, "product": dim_product, "date": dim_date}
    known = None
    for name, _, key in COVERAGE_KEYS:
        part = _keyed(dims[name], [(name, key)])
        known = part if known is None else known.unionByName(part)
    known = known.distinct().withColumn("known", F.lit(True))
    flagged = per_key.join(known, ["dimension", "k"], "left")
    counted = flagged.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("fact_keys"),
        F.count_if(F.col("known").isNull()).alias("missing_keys"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("missing_rows"),
    )
    names = fact.sparkSession.createDataFrame([(n,) for n, _, _ in COVERAGE_KEYS], "dimension string")
    return names.join(counted, "dimension", "left").select(
        "dimension",
        F.coalesce("fact_keys", F.lit(0)).alias("fact_keys"),
        F.coalesce("missing_keys", F.lit(0)).alias("missing_keys"),
        F.coalesce("missing_rows", F.lit(0)).cast("bigint").alias("missing_rows"),
    )


def order_detail_dedup(order_detail: DataFrame) -> DataFrame:
    """One row per line id with its columns and how many copies it has.

    Rows with the same line id are exact copies, so the line's columns are
    taken from any of them.
    """
    return order_detail.groupBy("SalesOrderDetailID").agg(
        F.any_value("SalesOrderID").alias("SalesOrderID"),
        F.any_value("ProductID").alias("ProductID"),
        F.any_value("OrderQty").alias("OrderQty"),
        F.any_value("LineTotal").alias("LineTotal"),
        F.count(F.lit(1)).alias("copies"),
    )


def fact_rejected_lines(
    order_header: DataFrame,
    order_detail: DataFrame,
    product: DataFrame,
    customer: DataFrame,
) -> DataFrame:
    """Order lines the fact drops, each with the first reason that applies:
    ``no_order`` (no header), ``unknown_product``, ``unknown_customer``.

    Every line is tested once: headers are marked with whether their customer
    is known (a join on the customer key), lines with whether their product is
    known, and one left join on the order key brings the two together.
    """
    known_customers = customer.select("CustomerID").distinct().withColumn("customer_known", F.lit(True))
    orders = order_header.select("SalesOrderID", "CustomerID").join(
        known_customers, "CustomerID", "left"
    ).withColumn("order_known", F.lit(True))
    known_products = product.select("ProductID").distinct().withColumn("product_known", F.lit(True))
    lines = order_detail.select("SalesOrderID", "SalesOrderDetailID", "ProductID").join(
        known_products, "ProductID", "left"
    )
    reason = (
        F.when(F.col("order_known").isNull(), "no_order")
        .when(F.col("product_known").isNull(), "unknown_product")
        .when(F.col("customer_known").isNull(), "unknown_customer")
    )
    return (
        lines.join(orders, "SalesOrderID", "left")
        .select("SalesOrderID", "SalesOrderDetailID", "ProductID", "CustomerID", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def revenue_reconciliation(fact: DataFrame, clv: DataFrame, trends: DataFrame) -> DataFrame:
    """Total revenue of the fact, the customer mart and the product mart.

    ``balanced`` is true when the customer mart's total equals the fact's.
    The product mart's total is reported: it equals the fact's only when every
    line joins exactly one product and one date row.
    """
    money = "decimal(38,4)"
    fact_total = fact.agg(F.sum("TotalDue").cast(money).alias("fact_total"))
    clv_total = clv.agg(F.sum("TotalRevenue").cast(money).alias("clv_total"))
    trend_total = trends.agg(F.sum("MonthlySales").cast(money).alias("trend_total"))
    f = fact_total.select("fact_total").scalar()
    c = clv_total.select("clv_total").scalar()
    t = trend_total.select("trend_total").scalar()
    return fact.sparkSession.range(1).select(
        f.alias("fact_total"),
        c.alias("clv_total"),
        t.alias("trend_total"),
        F.coalesce(c == f, c.isNull() & f.isNull()).alias("balanced"),
    )


def customer_last_order(fact: DataFrame) -> DataFrame:
    """Each customer's first and latest order timestamp and distinct orders."""
    return fact.groupBy("CustomerKey").agg(
        F.min("OrderDate").alias("FirstOrderDate"),
        F.max("OrderDate").alias("LastOrderDate"),
        F.count_distinct("SalesOrderID").alias("orders"),
    )


def employee_org_depth(employee: DataFrame) -> DataFrame:
    """Current employees per organisation level; a null level is its own row."""
    return (
        employee.where(F.col("CurrentFlag"))
        .groupBy("OrganizationLevel")
        .agg(F.count(F.lit(1)).alias("employees"))
    )


def source_row_counts(sources) -> DataFrame:
    """One row per source table: layer 'source', its name and row count.

    Each count is a separate aggregate (Parquet answers it from file footers);
    the results are combined with a union.
    """
    frames = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("source").alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in sources.items()
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def customer_rejected_accounts(
    customer: DataFrame,
    person: DataFrame,
    entity_address: DataFrame,
    address: DataFrame,
    state: DataFrame,
) -> DataFrame:
    """Accounts the customer dimension drops, each with the first reason that
    applies: ``no_person`` (no PersonID), ``unknown_person``, ``no_address``
    (the person has no address link), ``unknown_address`` (no link names a
    known address) or ``unknown_state`` (no linked address has a known state).

    Each person's links are summarised once (how many links, how many reach a
    known address, how many reach a known state), so the check is a few
    grouped joins on the person key rather than a join per account.
    """
    located = (
        entity_address.select("BusinessEntityID", "AddressID")
        .join(address.select("AddressID", "StateProvinceID"), "AddressID", "left")
        .join(
            state.select("StateProvinceID").distinct().withColumn("_state_known", F.lit(True)),
            "StateProvinceID",
            "left",
        )
        .groupBy(F.col("BusinessEntityID").alias("PersonID"))
        .agg(
            F.count(F.lit(1)).alias("_links"),
            F.count("StateProvinceID").alias("_known_addresses"),
            F.count("_state_known").alias("_known_states"),
        )
    )
    people = person.select(F.col("BusinessEntityID").alias("PersonID")).distinct().withColumn(
        "_person_known", F.lit(True)
    )
    checked = (
        customer.select("CustomerID", "PersonID", "AccountNumber")
        .join(people, "PersonID", "left")
        .join(located, "PersonID", "left")
    )
    reason = (
        F.when(F.col("PersonID").isNull(), "no_person")
        .when(F.col("_person_known").isNull(), "unknown_person")
        .when(F.coalesce("_links", F.lit(0)) == 0, "no_address")
        .when(F.col("_known_addresses") == 0, "unknown_address")
        .when(F.col("_known_states") == 0, "unknown_state")
    )
    return checked.select("CustomerID", "PersonID", "AccountNumber", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
