"""Distinct customers of any period, from stored daily summaries.

A summary is a theta sketch of customer numbers. Sketches can be merged, so
days add up to any period, and intersected, so the customers of two products
can be compared. The orders are read once, when their day is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.functions import month_start

# 2^14 values a sketch: exact up to 16,384 customers, then a standard error of 0.8%.
PRECISION = 14


def most_ordered_products(order_header: DataFrame, order_detail: DataFrame, n: int = 2) -> list[int]:
    """The ``n`` products on the most distinct orders, the lower number first on ties."""
    lines = order_detail.join(order_header, "SalesOrderID", "left_semi").select("ProductID", "SalesOrderID").distinct()
    ranked = lines.where("ProductID is not null").groupBy("ProductID").count().orderBy(F.desc("count"), "ProductID")
    return [row.ProductID for row in ranked.limit(n).collect()]


class CustomerReach:
    """One summary per day, and per day and product, in the tables ``days`` and
    ``product_days`` of a folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def add(self, order_header: DataFrame, order_detail: DataFrame) -> None:
        """Summarise the given orders and their lines, for instance those of a
        new day. Lines without a header are left out. Adding orders again, or
        late ones of an earlier day, is safe: merged summaries count each
        customer once."""
        orders = order_header.select("SalesOrderID", "CustomerID", F.to_date("OrderDate").alias("day"))
        summary = F.theta_sketch_agg("CustomerID", PRECISION).alias("customers")
        orders.groupBy("day").agg(summary).write.mode("append").parquet(f"{self.folder}/days")
        lines = order_detail.select("SalesOrderID", "ProductID").join(orders, "SalesOrderID")
        lines.groupBy("ProductID", "day").agg(summary).hint("rebalance", "ProductID").write.mode("append").parquet(
            f"{self.folder}/product_days"
        )

    def by_period(self, first_product: int | None, second_product: int | None) -> DataFrame:
        """For every period of whole months between the first and the last day
        stored: its distinct customers, and those who bought both products."""
        month = month_start("day").alias("month")
        merged = lambda value: F.theta_union_agg(value, PRECISION)
        days = self.spark.read.parquet(f"{self.folder}/days").select(month, "customers")
        sold = self.spark.read.parquet(f"{self.folder}/product_days")
        of_product = lambda number: F.when(F.col("ProductID") == number, F.col("customers"))
        buyers = (
            sold.where(F.col("ProductID").isin(first_product, second_product))
            .groupBy(month)
            .agg(merged(of_product(first_product)).alias("a"), merged(of_product(second_product)).alias("b"))
        )
        span = days.agg(F.min("month").alias("earliest"), F.max("month").alias("latest"))
        step = F.expr("interval 1 month")
        months = span.select("earliest", F.explode(F.sequence("earliest", "latest", step)).alias("month"))
        summaries = months.join(days.groupBy("month").agg(merged("customers").alias("customers")), "month", "left").join(
            buyers, "month", "left"
        )
        # A period grows by one month at a time, so each merges one summary with the shorter one's.
        so_far = Window.partitionBy("first_month").orderBy("month")
        periods = summaries.withColumn("first_month", F.explode(F.sequence("earliest", "month", step))).select(
            "first_month", F.col("month").alias("last_month"),
            *[merged(name).over(so_far).alias(name) for name in ("customers", "a", "b")],
        )
        return periods.select(
            "first_month", "last_month",
            F.theta_sketch_estimate("customers").alias("customers"),
            F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("customers_both"),
        )
