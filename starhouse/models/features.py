"""Per-customer order-history features as of a point in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def customer_history(fact: DataFrame, as_of: Column) -> DataFrame:
    """Features of each customer from fact lines with OrderDate <= ``as_of``.

    Orders are first reduced to one row each (its total counted once), then
    summed per customer. Returns CustomerKey, recency_days, tenure_days,
    frequency, monetary, avg_order_value, recent_orders (orders in the 90
    days up to ``as_of``), online_share and products (distinct products).
    """
    lines = fact.where(F.col("OrderDate") <= as_of)
    orders = lines.groupBy("CustomerKey", "SalesOrderID").agg(
        F.max("OrderDate").alias("OrderDate"),
        F.max("TotalDue").alias("TotalDue"),
        F.max(F.col("OnlineOrderFlag").cast("int")).alias("online"),
    )
    per_customer = orders.groupBy("CustomerKey").agg(
        F.max("OrderDate").alias("_last"),
        F.min("OrderDate").alias("_first"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("TotalDue").cast("double").alias("monetary"),
        F.count_if(F.col("OrderDate") > as_of - F.expr("INTERVAL 90 DAYS")).alias("recent_orders"),
        F.avg("online").alias("online_share"),
    )
    products = lines.groupBy("CustomerKey").agg(F.count_distinct("ProductKey").alias("products"))
    return per_customer.join(products, "CustomerKey").select(
        "CustomerKey",
        F.timestamp_diff("DAY", F.col("_last"), as_of).cast("double").alias("recency_days"),
        F.timestamp_diff("DAY", F.col("_first"), as_of).cast("double").alias("tenure_days"),
        F.col("frequency").cast("double").alias("frequency"),
        "monetary",
        (F.col("monetary") / F.col("frequency")).alias("avg_order_value"),
        F.col("recent_orders").cast("double").alias("recent_orders"),
        "online_share",
        F.col("products").cast("double").alias("products"),
    )


FEATURES = (
    "recency_days",
    "tenure_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "recent_orders",
    "online_share",
    "products",
)


def log_scaled(df: DataFrame, columns) -> DataFrame:
    """``log1p`` of non-negative measures, so heavy buyers do not dominate."""
    return df.select(
        "*", *[F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"log_{c}") for c in columns]
    )
