"""How long customers take to order again, with those who haven't yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reorder_waiting_time(order_header: DataFrame) -> DataFrame:
    """Share of orders not yet followed by another, by days since the order.

    Every order starts a wait that the customer's next order ends; the wait
    after the last order is still open on the latest date of the table. Per
    OnlineOrderFlag of the starting order and number of days after which waits
    ended: ``at_risk``, the waits that lasted so long; ``reordered``, those that
    ended then; ``still_waiting``, the product-limit estimate of the share that
    lasts longer.

    Of a customer's orders of one day, all but the last wait 0 days. So orders
    are summed up per customer and day before the window looks for the next
    day, and an account with very many orders has one row per day there.
    """
    orders = order_header.select("CustomerID", F.to_date("OrderDate").alias("day"), "OrderDate", "SalesOrderID", "OnlineOrderFlag")
    latest = orders.select(F.max("day")).scalar()
    flags = {"online": F.lit(True), "offline": F.lit(False)}
    counts = [F.count_if(F.col("OnlineOrderFlag") == flag).alias(name) for name, flag in flags.items()]
    days = orders.groupBy("CustomerID", "day").agg(
        F.max(F.struct("OrderDate", "SalesOrderID", "OnlineOrderFlag"))["OnlineOrderFlag"].alias("last"), *counts
    )
    following = F.lead("day").over(Window.partitionBy("CustomerID").orderBy("day"))
    wait = lambda flag, length, ended, still_open: F.struct(
        flag.alias("OnlineOrderFlag"), length.alias("days"),
        ended.cast("long").alias("ended"), still_open.cast("long").alias("open"),
    )
    within = [
        wait(flag, F.lit(0), F.col(name) - (F.col("last") == flag).cast("long"), F.lit(0)) for name, flag in flags.items()
    ]
    after = wait(
        F.col("last"), F.date_diff(F.coalesce("following", latest), "day"),
        F.col("following").isNotNull(), F.col("following").isNull(),
    )
    lengths = (
        days.withColumn("following", following)
        .select(F.inline(F.array(*within, after)))
        .groupBy("OnlineOrderFlag", "days")
        .agg(F.sum("ended").alias("reordered"), F.sum("open").alias("open"))
    )
    # From here on there is one row per flag and number of days.
    by_flag = Window.partitionBy("OnlineOrderFlag")
    lasting = F.sum(F.col("reordered") + F.col("open")).over(by_flag.orderBy(F.desc("days")))
    ended = lengths.withColumn("at_risk", lasting).where("reordered > 0")
    staying = F.product(1 - F.col("reordered") / F.col("at_risk")).over(by_flag.orderBy("days"))
    return ended.select("OnlineOrderFlag", "days", "at_risk", "reordered", staying.alias("still_waiting"))
