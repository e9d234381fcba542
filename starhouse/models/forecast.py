"""Monthly revenue forecast per territory by a least-squares trend.

For each territory the monthly revenue history (months without orders count
as zero between its first and last month) is fitted with a straight line by
ordinary least squares. The fit needs only five sums per territory, so it is
one grouped aggregation, and the forecast extends the line ``horizon``
months past the territory's last month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions import month_start


def monthly_revenue(order_header: DataFrame) -> DataFrame:
    """Revenue per territory and month, zero for months without orders
    between the territory's first and last month."""
    monthly = order_header.groupBy("TerritoryID", month_start("OrderDate").alias("month")).agg(
        F.sum("TotalDue").cast("double").alias("revenue")
    )
    spans = monthly.groupBy("TerritoryID").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    calendar = spans.select(
        "TerritoryID",
        "first",
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    # Orders without a territory are a territory of their own, so null equals null.
    same = F.col("c.TerritoryID").eqNullSafe(F.col("m.TerritoryID")) & (F.col("c.month") == F.col("m.month"))
    return calendar.alias("c").join(monthly.alias("m"), same, "left").select(
        "c.TerritoryID",
        "c.month",
        F.months_between("c.month", "first").cast("int").alias("t"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def linear_forecast(order_header: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast revenue for the ``horizon`` months after each territory's
    last month: TerritoryID, month, forecast_revenue, slope, intercept and
    the number of history months."""
    history = monthly_revenue(order_header)
    sums = history.groupBy("TerritoryID").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").cast("double").alias("st"),
        F.sum("revenue").alias("sy"),
        F.sum(F.col("t") * F.col("t")).cast("double").alias("stt"),
        F.sum(F.col("t") * F.col("revenue")).alias("sty"),
        F.max("t").alias("last_t"),
        F.max("month").alias("last_month"),
    )
    denominator = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denominator != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denominator).otherwise(0.0)
    fitted = sums.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n")
    )
    ahead = fitted.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step")
    )
    return ahead.select(
        "TerritoryID",
        F.add_months("last_month", F.col("step")).alias("month"),
        (F.col("intercept") + F.col("slope") * (F.col("last_t") + F.col("step"))).alias("forecast_revenue"),
        "slope",
        "intercept",
        F.col("n").cast("int").alias("history_months"),
    )
