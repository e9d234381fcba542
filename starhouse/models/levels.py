"""Lasting changes of a product's monthly sales level."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions import month_start


def level_periods(counts: Sequence[int]) -> list[tuple[int, int]]:
    """Cut a series of monthly counts into periods of steady level, each given
    by its first month and the month after its last.

    A period of m months with the sum S scores S ln(S / m), the log-likelihood
    of a constant rate. Each boundary costs ln(n) for a series of n months. Of
    equally good cuts, that with the fewest periods is taken, then that with
    the earliest boundaries.
    """
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(np.asarray(counts, np.float64))])
    rest, periods, ends = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    rounding = 1e-12 * (1 + sums[-1] * np.log(1 + sums[-1]))
    for first in range(n - 1, -1, -1):
        end = np.arange(first + 1, n + 1)
        orders = sums[end] - sums[first]
        score = orders * np.log(np.where(orders > 0, orders, 1) / (end - first)) * (orders > 0)
        total = score + rest[end] - np.log(n) * (end < n)
        best = np.flatnonzero(total >= total.max() - rounding)
        chosen = best[periods[end[best]].argmin()]  # the first, so the earliest, of the fewest
        rest[first], periods[first], ends[first] = total[chosen], periods[end[chosen]] + 1, end[chosen]
    cuts, first = [], 0
    while first < n:
        cuts.append((first, int(ends[first])))
        first = cuts[-1][1]
    return cuts


def _periods(months: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for products in months:
        found = []
        for series in products.to_pylist():
            counts = [0] * series["length"]
            for month in series["sold"]:
                counts[month["at"]] = month["orders"]
            found.append(
                [{"first": a, "last": b - 1, "orders": sum(counts[a:b])} for a, b in level_periods(counts)]
            )
        yield pa.array(found, pa.list_(pa.struct({"first": pa.int32(), "last": pa.int32(), "orders": pa.int64()})))


def product_level_shifts(fact: DataFrame) -> DataFrame:
    """Periods of steady monthly order numbers of every product in the fact.

    A series runs from the product's first month with an order to the latest
    month of the fact. Spark counts the distinct orders of each month; only the
    series, one number a month, reach the search for boundaries. Lines without
    a date are left out.
    """
    monthly = (
        fact.where("OrderDate is not null")
        .groupBy("ProductKey", month_start("OrderDate").alias("month"))
        .agg(F.count_distinct("SalesOrderID").alias("orders"))
    )
    latest = fact.select(month_start(F.max("OrderDate"))).scalar()
    number = lambda month: F.year(month) * 12 + F.month(month)
    sold = monthly.groupBy("ProductKey").agg(
        F.min("month").alias("start"), F.collect_list(F.struct("month", "orders")).alias("months")
    )
    series = F.struct(
        (number(latest) - number(F.col("start")) + 1).alias("length"),
        F.transform("months", lambda m: F.struct((number(m["month"]) - number(F.col("start"))).alias("at"), m["orders"].alias("orders"))).alias("sold"),
    )
    periods_of = F.arrow_udf(_periods, "array<struct<first: int, last: int, orders: long>>")
    periods = sold.select("ProductKey", "start", series.alias("series")).select(
        "ProductKey", "start", F.inline(periods_of("series"))
    )
    month = lambda offset: F.add_months("start", F.col(offset))
    return periods.select(
        "ProductKey", month("first").alias("first_month"), month("last").alias("last_month"), "orders",
        (F.col("orders") / (F.col("last") - F.col("first") + 1)).alias("monthly_level"),
    )
