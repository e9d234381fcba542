"""Business marts over the cleansed star.

The default measures reproduce the warehouse's established numbers, which
credit an order's header total (``TotalDue``) to every one of its lines. Named
options give the corrected readings: ``grain="order"`` counts each order's
total once, and ``amount="LineTotal"`` credits each line with its own amount.

Every mart aggregates the fact before it joins a dimension, so joins and the
shuffles behind them see one row per key (or per key and day) instead of one
row per line, and a hot customer, salesperson or product never lands whole in
one join task. Dimension rows that repeat a key multiply the measures exactly
as a join of every line would: the multiplicity is counted once per key and
applied to the pre-aggregated sums.

Each mart is built in two steps: totals per key from the fact, and the mart from
the totals. Totals of separate sets of orders can be added up, which is how
stored marts take in new orders.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions import bounded_decimal, date_parts, profit as profit_expr

MONEY_SUM = "decimal(29,4)"
MEAN_SCALE = "decimal(23,8)"

Grain = Literal["line", "order"]


def _mean(total: Column, count: Column) -> Column:
    """Mean of money values as Spark's ``avg`` gives it: 8 places, half up."""
    return (total / count).cast(MEAN_SCALE)


def _order_totals(fact: DataFrame, key: str) -> DataFrame:
    """One row per (key, order) with the order's total, counted once."""
    return fact.groupBy(key, "SalesOrderID").agg(F.max("TotalDue").alias("OrderTotal"))


def customer_totals(fact: DataFrame, grain: Grain = "line") -> DataFrame:
    """Revenue and distinct orders per customer."""
    if grain == "line":
        return fact.groupBy("CustomerKey").agg(
            F.sum("TotalDue").alias("TotalRevenue"),
            F.count_distinct("SalesOrderID").alias("NumberOfOrders"),
        )
    return _order_totals(fact, "CustomerKey").groupBy("CustomerKey").agg(
        F.sum("OrderTotal").alias("TotalRevenue"),
        F.count(F.lit(1)).alias("NumberOfOrders"),
    )


def lifetime_value(totals: DataFrame, precision: int = 10, scale: int = 4) -> DataFrame:
    """The mart of customer values from ``customer_totals``."""
    return totals.select(
        "CustomerKey",
        "TotalRevenue",
        "NumberOfOrders",
        bounded_decimal(F.col("TotalRevenue") / F.col("NumberOfOrders"), precision, scale).alias("CLV"),
    )


def customer_lifetime_value(
    fact: DataFrame, grain: Grain = "line", precision: int = 10, scale: int = 4
) -> DataFrame:
    """Revenue, distinct orders and revenue per order (``CLV``) per customer.

    With ``grain="line"`` an order's TotalDue counts once per line, repeated
    lines included; with ``grain="order"`` once per order. CLV is rounded half
    up to decimal(precision, scale) and is null when it does not fit.
    """
    return lifetime_value(customer_totals(fact, grain), precision, scale)


def last_orders(fact: DataFrame) -> DataFrame:
    """Latest order timestamp per customer."""
    return fact.groupBy("CustomerKey").agg(F.max("OrderDate").alias("LastPurchaseDate"))


def lapsed_customers(last: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """The churn mart from ``last_orders``."""
    cutoff = last.select(
        F.date_sub(F.to_date(F.max("LastPurchaseDate")), days).cast("timestamp_ntz")
    ).scalar()
    lapsed = last.where(
        (F.col("LastPurchaseDate") <= cutoff) | F.col("LastPurchaseDate").isNull()
    )
    names = customers.select("CustomerID", "CustomerName")
    return (
        names.join(lapsed, names["CustomerID"] == lapsed["CustomerKey"])
        .groupBy("CustomerID", "CustomerName")
        .agg(F.max("LastPurchaseDate").alias("LastPurchaseDate"))
    )


def customer_churn(fact: DataFrame, customers: DataFrame, days: int = 90) -> DataFrame:
    """Customers with no order in the ``days`` before the latest order date.

    The cutoff is the calendar date of the latest OrderDate in the fact minus
    ``days``, at midnight; an order strictly after it makes a customer recent.
    The reference date comes from the data, not the clock. Each distinct
    (CustomerID, CustomerName) of the customer dimension whose account is not
    recent is reported with its latest order timestamp; accounts missing from
    the dimension give no row.
    """
    return lapsed_customers(last_orders(fact), customers, days)


def employee_totals(fact: DataFrame, grain: Grain = "line") -> DataFrame:
    """Sales, their number and distinct orders per salesperson."""
    sold = fact.where(F.col("EmployeeKey").isNotNull())
    if grain == "line":
        return sold.groupBy("EmployeeKey").agg(
            F.sum("TotalDue").alias("sales"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("SalesOrderID").alias("orders"),
        )
    return _order_totals(sold, "EmployeeKey").groupBy("EmployeeKey").agg(
        F.sum("OrderTotal").alias("sales"), F.count(F.lit(1)).alias("rows")
    ).withColumn("orders", F.col("rows"))


def employee_performance(
    totals: DataFrame, employees: DataFrame, grain: Grain = "line", precision: int = 10, scale: int = 4
) -> DataFrame:
    """The salesperson mart from ``employee_totals`` of the same grain."""
    mean = _mean(F.col("sales"), F.col("rows")) if grain == "line" else F.col("sales") / F.col("rows")
    multiplicity = employees.groupBy("EmployeeID", "EmployeeName").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return totals.join(multiplicity, totals["EmployeeKey"] == multiplicity["EmployeeID"]).select(
        "EmployeeID",
        "EmployeeName",
        (F.col("sales") * F.col("copies")).cast(MONEY_SUM).alias("TotalSales"),
        bounded_decimal(mean, precision, scale).alias("AvgOrderValue"),
        F.col("orders").alias("TotalOrders"),
    )


def employee_sales_performance(
    fact: DataFrame,
    employees: DataFrame,
    grain: Grain = "line",
    precision: int = 10,
    scale: int = 4,
) -> DataFrame:
    """Total sales, mean sale and distinct orders per salesperson.

    Lines join employees on EmployeeKey = EmployeeID; unknown or missing
    salespeople drop out, and an employee with k dimension rows counts each of
    its lines k times. With ``grain="line"`` TotalSales sums TotalDue per line
    and AvgOrderValue is the per-line mean (rounded half up to 8 places, then
    to 4); with ``grain="order"`` both use each order's total once and the mean
    is rounded once. AvgOrderValue is null when it does not fit
    decimal(precision, scale).
    """
    return employee_performance(employee_totals(fact, grain), employees, grain, precision, scale)


def product_months(fact: DataFrame, amount: Literal["TotalDue", "LineTotal"] = "TotalDue") -> DataFrame:
    """Sales per product and calendar month, and their number of lines; lines
    without an order date drop out."""
    parts = date_parts("OrderDate")
    return (
        fact.where(F.col("OrderDate").isNotNull())
        .groupBy("ProductKey", parts["Year"].alias("Year"), parts["Month"].alias("Month"))
        .agg(F.sum(amount).alias("amount"), F.count(F.lit(1)).alias("lines"))
    )


def monthly_trends(months: DataFrame, products: DataFrame) -> DataFrame:
    """The product mart from ``product_months``."""
    multiplicity = products.groupBy("ProductID", "productName").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        months.join(multiplicity, months["ProductKey"] == multiplicity["ProductID"])
        .select(
            "ProductID",
            "productName",
            "Year",
            "Month",
            (F.col("amount") * F.col("copies")).cast(MONEY_SUM).alias("MonthlySales"),
        )
        .orderBy("ProductID", "Year", "Month")
    )


def product_trends(
    fact: DataFrame, products: DataFrame, amount: Literal["TotalDue", "LineTotal"] = "TotalDue"
) -> DataFrame:
    """Monthly sales per product, sorted by product, year and month.

    Lines join the product dimension on ProductKey = ProductID. The date
    dimension holds every order timestamp, so months are taken from OrderDate
    itself. ``amount="TotalDue"`` credits each line with its whole order's
    total; ``amount="LineTotal"`` with its own amount. Months without sales
    have no row.
    """
    return monthly_trends(product_months(fact, amount), products)


def product_trends_gap_filled(trends: DataFrame) -> DataFrame:
    """``trends`` plus a zero row for every month without sales between a
    product's first and last month with sales, sorted like ``trends``.

    One pass: a window per product finds the next month with sales, and each
    row emits itself followed by zero rows for the months in between. A
    product's window holds one row per month with sales, bounded by the
    calendar.
    """
    month = F.make_date(F.col("Year").cast("int"), F.col("Month").cast("int"), F.lit(1))
    by_product = Window.partitionBy("ProductID", "productName").orderBy("_m")
    dated = trends.withColumn("_m", month).withColumn("_next", F.lead("_m").over(by_product))
    gap = F.when(
        F.col("_next") > F.add_months("_m", 1),
        F.sequence(F.add_months("_m", 1), F.add_months("_next", -1), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))
    zero = F.lit(0).cast(MONEY_SUM)
    rows = F.concat(
        F.array(F.struct(F.col("_m").alias("m"), F.col("MonthlySales").alias("s"))),
        F.transform(gap, lambda m: F.struct(m.alias("m"), zero.alias("s"))),
    )
    return (
        dated.select("ProductID", "productName", F.explode(rows).alias("_r"))
        .select(
            "ProductID",
            "productName",
            F.date_format("_r.m", "yyyy").alias("Year"),
            F.date_format("_r.m", "MM").alias("Month"),
            F.col("_r.s").alias("MonthlySales"),
        )
        .orderBy("ProductID", "Year", "Month")
    )


def profit(fact: DataFrame) -> DataFrame:
    """Every fact line with ``Profit = SubTotal - TaxAmt - Freight``.

    Profit is the order's value net of tax and freight, repeated on each line;
    it uses no product cost.
    """
    return fact.withColumn("Profit", profit_expr())


def top_customers(clv: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest CLV; null CLV last, ties by key."""
    return clv.orderBy(F.desc_nulls_last("CLV"), F.asc("CustomerKey")).limit(k)


def top_employees(performance: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` salespeople with the most distinct orders; ties by id, name."""
    return performance.orderBy(
        F.desc("TotalOrders"), F.asc("EmployeeID"), F.asc("EmployeeName")
    ).limit(k)
