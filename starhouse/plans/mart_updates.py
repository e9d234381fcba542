"""Stored marts that take in new and changed orders.

Totals per customer, salesperson and product month are sums over orders. An
update reads the lines of the orders that are new or changed, takes what these
orders added before out of the stored totals, adds what they amount to now, and
writes the marts anew from the totals, which have one row per key. Only the
latest order of a customer whose old order changed is looked up in all stored
lines. The profit mart has one row per line: an update writes the lines of its
orders, which replace earlier ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators import marts
from starhouse.session import checkpointed
from starhouse.sources.versions import VersionedTable

SUMS = {
    "customer_totals": marts.customer_totals,
    "employee_totals": marts.employee_totals,
    "product_months": marts.product_months,
}
#: The column that counts what a key's totals are made of: without any, the key goes.
_COUNTS = {"customer_totals": "NumberOfOrders", "employee_totals": "rows", "product_months": "lines"}
_KEYS = {"CustomerKey", "EmployeeKey", "ProductKey", "Year", "Month"}
_AMOUNTS = {
    "customer_lifetime_value": "TotalRevenue",
    "employee_sales_performance": "TotalSales",
    "product_trends": "MonthlySales",
    "profit": "Profit",
}


def added_up(stored: DataFrame, added: DataFrame, taken: DataFrame, count: str) -> DataFrame:
    """``stored`` totals with those of other orders ``added`` and ``taken`` out."""
    keys = [name for name in stored.columns if name in _KEYS]
    values = [name for name in stored.columns if name not in _KEYS]
    negated = taken.select(*keys, *[(-F.col(name)).alias(name) for name in values])
    sums = [F.sum(name).cast(stored.schema[name].dataType).alias(name) for name in values]
    return stored.unionByName(added).unionByName(negated).groupBy(*keys).agg(*sums).where(F.col(count) > 0)


def differing_orders(stored: DataFrame, fact: DataFrame) -> DataFrame:
    """Ids of orders whose lines are not the same in both, also of those that one lacks."""
    content = lambda lines: lines.groupBy("SalesOrderID").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*fact.columns).cast("decimal(20,0)")).alias("hashes")
    )
    both = content(stored).unionByName(content(fact)).groupBy("SalesOrderID", "n", "hashes").count()
    return both.where("count = 1").select("SalesOrderID").distinct()


class StoredMarts(VersionedTable):
    """The five marts under one folder."""

    def _store(self, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _lines(self, version: int) -> DataFrame:
        """All lines as of a version: of each order those that were written last."""
        lines = self.spark.read.parquet(f"{self.root}/profit").where(F.col("version") <= version)
        newest = (
            self.spark.read.schema("SalesOrderID long, version int").parquet(f"{self.root}/orders")
            .where(F.col("version") <= version).groupBy("SalesOrderID").agg(F.max("version").alias("newest"))
        )
        return lines.join(newest, "SalesOrderID", "left").where("newest is null or version = newest").select(
            *[name for name in lines.columns if name != "version"]
        )

    def update(
        self, gold: Mapping[str, DataFrame], changed: DataFrame | None = None, watermark: dt.datetime | None = None
    ) -> None:
        """Bring the marts up to date with the cleansed star ``gold``.

        ``changed`` holds the SalesOrderIDs of orders that may have come, gone or
        changed since the last update; only their lines are read. Without it
        all orders are compared with the stored lines. A repeat changes nothing.
        """
        version = self.next_version()
        fact = gold["factsales"]
        if version:
            stored = self._lines(version - 1)
            ids = differing_orders(stored.select(*fact.columns), fact) if changed is None else changed.select("SalesOrderID")
            orders = self._store(ids.distinct(), f"{self.root}/orders/version={version}")
            fact, old = fact.join(orders, "SalesOrderID", "left_semi"), stored.join(orders, "SalesOrderID", "left_semi")
        else:
            self._store(fact.select("SalesOrderID").limit(0), f"{self.root}/orders/version=0")
        lines = self._store(marts.profit(fact), f"{self.root}/profit/version={version}")
        read = lambda name: self.spark.read.parquet(f"{self.version_path(version - 1)}/{name}")
        totals = {name: total(lines) for name, total in SUMS.items()} | {"last_orders": marts.last_orders(lines)}
        if version:
            old = checkpointed(old)
            for name, total in SUMS.items():
                totals[name] = added_up(read(name), totals[name], total(old), _COUNTS[name])
            # A customer whose order changed may have another latest order now.
            customers = old.select("CustomerKey").distinct()
            again = marts.last_orders(self._lines(version).join(customers, "CustomerKey", "left_semi"))
            kept = read("last_orders").join(customers, "CustomerKey", "left_anti")
            totals["last_orders"] = (
                kept.unionByName(again).unionByName(totals["last_orders"])
                .groupBy("CustomerKey").agg(F.max("LastPurchaseDate").alias("LastPurchaseDate"))
            )
        totals = {name: self._store(total, f"{self.version_path(version)}/{name}") for name, total in totals.items()}
        built = {
            "customer_churn90": marts.lapsed_customers(totals["last_orders"], gold["dimcustomer"]),
            "customer_lifetime_value": marts.lifetime_value(totals["customer_totals"]),
            "employee_sales_performance": marts.employee_performance(totals["employee_totals"], gold["dimemployee"]),
            "product_trends": marts.monthly_trends(totals["product_months"], gold["dimproduct"]),
        }
        for name, mart in built.items():
            self._store(mart, f"{self.version_path(version)}/{name}")
        self.record(version, watermark)

    def marts(self) -> dict[str, DataFrame]:
        """The current marts by name."""
        version, _ = self.state()
        return {
            name: self.spark.read.parquet(f"{self.version_path(version)}/{name}")
            for name in ("customer_churn90", "customer_lifetime_value", "employee_sales_performance", "product_trends")
        } | {"profit": self._lines(version)}


def mart_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_count`` and ``total`` (the sum of its amounts, null
    for a mart without any) of each mart."""
    rows = []
    for name, mart in tables.items():
        total = F.sum(_AMOUNTS[name]) if name in _AMOUNTS else F.lit(None)
        rows.append(
            mart.agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(38,4)").alias("total"))
            .select(F.lit(name).alias("table_name"), "row_count", "total")
        )
    return reduce(DataFrame.unionByName, rows)
