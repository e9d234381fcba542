"""Market basket analysis: frequent product sets and pair affinity.

Pairs are counted directly, after dropping products that are in too few orders
to form one. Sets of any size use Spark ML's FP-growth. It counts item sets through conditional
transactions partitioned by item, so it never lists every pair (or larger
set) inside an order, and an order with very many products costs one
conditional transaction per item partition rather than a quadratic number of
rows. Support thresholds are exact: FP-growth keeps a set when its count is
at least ``ceil(minSupport * orders)``, and ``minSupport`` is chosen half an
order below the wanted count so rounding of the fraction cannot move it.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import checkpointed


def baskets(lines: DataFrame) -> DataFrame:
    """One row per order: the sorted array of its distinct products."""
    return lines.groupBy("SalesOrderID").agg(
        F.array_sort(F.collect_set("ProductID")).alias("items")
    )


def frequent_sets(
    baskets_df: DataFrame, min_orders: int, partitions: int | None = None, total: int | None = None
) -> DataFrame:
    """Every product set contained in at least ``min_orders`` orders.

    Returns ``items`` (sorted array of products) and ``orders``. ``total`` is
    the number of baskets when already known.
    """
    total = baskets_df.count() if total is None else total
    if total == 0:
        return baskets_df.sparkSession.createDataFrame([], "items array<bigint>, orders bigint")
    growth = FPGrowth(
        itemsCol="items",
        minSupport=min(1.0, (min_orders - 0.5) / total),
        minConfidence=1.0,
        numPartitions=partitions or baskets_df.sparkSession.sparkContext.defaultParallelism,
    )
    model = growth.fit(baskets_df)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.col("freq").alias("orders")
    )


def frequent_product_sets(order_detail: DataFrame, share: float = 0.01) -> DataFrame:
    """Product sets bought together in at least ``share`` of orders (the
    count rounded up), of any size."""
    b = checkpointed(baskets(order_detail))
    orders = b.count()
    return frequent_sets(b, max(1, math.ceil(Fraction(str(share)) * orders)), total=orders)


def product_orders(bought: DataFrame, min_orders: int) -> DataFrame:
    """``ProductID`` and ``product_orders`` of products in at least
    ``min_orders`` orders; ``bought`` has each product of an order once."""
    counted = bought.groupBy("ProductID").agg(F.count(F.lit(1)).alias("product_orders"))
    return counted.where(F.col("product_orders") >= min_orders)


def pair_orders(bought: DataFrame, singles: DataFrame, min_orders: int) -> DataFrame:
    """``product_a`` < ``product_b`` and ``orders`` of pairs in at least
    ``min_orders`` orders. ``singles`` are the products in that many orders: a
    pair is in no more orders than either product, so the rest cannot count."""
    return (
        baskets(bought.join(singles, "ProductID", "left_semi"))
        .select("items", F.posexplode("items").alias("_at", "product_a"))
        .select("product_a", F.explode(F.expr("slice(items, _at + 2, size(items))")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def product_pair_affinity(order_detail: DataFrame, product: DataFrame, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with
    ``confidence_ab`` = orders with both / orders with ``product_a``.

    Only lines of known products count.
    """
    bought = (
        order_detail.join(product.select("ProductID"), "ProductID", "left_semi")
        .select("SalesOrderID", "ProductID")
        .distinct()
    )
    singles = checkpointed(product_orders(bought, min_orders))
    return (
        pair_orders(bought, singles, min_orders)
        .join(singles, F.col("product_a") == F.col("ProductID"))
        .select(
            "product_a",
            "product_b",
            "orders",
            (F.col("orders") / F.col("product_orders")).cast("double").alias("confidence_ab"),
        )
    )
