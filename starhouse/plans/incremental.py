"""Incremental maintenance of the sales fact by modification time.

The fact is stored in ranges of SalesOrderID. A merge finds the orders whose
header or any line changed after the recorded watermark, and those with a line
that waited for its header, product or customer and can now be taken. Only the
ranges that hold such an order are built anew, from the current sources; the
files of all other ranges stay as they are. The merged fact equals a rebuild
from the same sources, as long as products and customers are never removed.

A merge writes its ranges as a new version and records it at the end, so a
merge that fails leaves the fact as it was. Without a change nothing is written.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.quality import fact_rejected_lines
from starhouse.operators.star import fact_sales
from starhouse.schemas import SOURCE_SCHEMAS
from starhouse.session import checkpointed
from starhouse.sources.versions import VersionedTable

_TABLES = ("order_header", "order_detail", "product", "sales_customer")
_BUILDERS = {"rows": fact_sales, "waiting": fact_rejected_lines}


def changed_orders(order_header: DataFrame, order_detail: DataFrame, watermark) -> DataFrame:
    """Ids of orders whose header or any line changed after ``watermark``."""
    after = F.col("ModifiedDate") > F.lit(watermark)
    return order_header.where(after).select("SalesOrderID").unionByName(
        order_detail.where(after).select("SalesOrderID")
    )


def completed_orders(waiting: DataFrame, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Ids of orders with a waiting line whose header, product and customer are all known now."""
    orders = sources["order_header"].join(sources["sales_customer"], "CustomerID", "left_semi")
    return (
        waiting.join(sources["product"], "ProductID", "left_semi")
        .join(orders, "SalesOrderID", "left_semi")
        .select("SalesOrderID")
    )


@dataclass
class IncrementalFact(VersionedTable):
    """A stored sales fact that takes in changed orders.

    ``orders_per_range`` is the width of a range of SalesOrderID; it must stay
    the same for the life of the table.
    """

    orders_per_range: int = 100_000

    def load(self, sources: Mapping[str, DataFrame], watermark) -> None:
        """First load: the fact of all header and line rows modified up to
        ``watermark``; rows without a modification time count as old."""
        upto = F.coalesce(F.col("ModifiedDate") <= F.lit(watermark), F.lit(True))
        old = {name: sources[name].where(upto) for name in ("order_header", "order_detail")}
        ranges = self._ranges_of(old["order_detail"])
        if self.state() is not None:
            ranges = ranges.unionByName(self._newest().select("order_range")).distinct()
        self._replace(dict(sources) | old, checkpointed(ranges), watermark)

    def merge(self, sources: Mapping[str, DataFrame]) -> bool:
        """Bring in every change since the last merge; False if there is none."""
        _, watermark = self.state()
        headers, lines = sources["order_header"], sources["order_detail"]
        changed = changed_orders(headers, lines, watermark).unionByName(
            completed_orders(self._stored("waiting"), sources)
        )
        ranges = checkpointed(self._ranges_of(changed))
        if ranges.isEmpty():
            return False
        latest = headers.select("ModifiedDate").unionByName(lines.select("ModifiedDate")).agg(F.max("ModifiedDate"))
        self._replace(sources, ranges, max(latest.first()[0] or watermark, watermark))
        return True

    def current(self) -> DataFrame:
        """The fact as of the last load or merge."""
        return self._stored("rows")

    def _range(self) -> Column:
        return F.expr(f"SalesOrderID div {self.orders_per_range}").alias("order_range")

    def _ranges_of(self, orders: DataFrame) -> DataFrame:
        return orders.where("SalesOrderID is not null").select(self._range()).distinct()

    def _replace(self, sources: Mapping[str, DataFrame], ranges: DataFrame, watermark) -> None:
        """Build ``ranges`` from the sources as the next version."""
        version = self.next_version()
        inside = lambda df: df.join(ranges, self._range() == ranges["order_range"], "left_semi")
        orders = {name: inside(sources[name]) for name in ("order_header", "order_detail")}
        tables = [(dict(sources) | orders)[name] for name in _TABLES]
        for name, build in _BUILDERS.items():
            (
                build(*tables).select("*", self._range())
                .hint("rebalance", "order_range")
                .write.mode("overwrite").partitionBy("order_range")
                .parquet(f"{self.root}/{name}/version={version}")
            )
        ranges.write.mode("overwrite").parquet(f"{self.root}/ranges/version={version}")
        self.record(version, watermark)

    def _newest(self) -> DataFrame:
        """``order_range`` and the ``version`` that holds its current rows."""
        state = self.state()
        if state is None:
            raise ValueError(f"no table loaded under {self.root}")
        written = self.spark.read.schema("order_range long, version int").parquet(f"{self.root}/ranges")
        return written.where(F.col("version") <= state[0]).groupBy("order_range").agg(F.max("version").alias("version"))

    def _stored(self, name: str) -> DataFrame:
        empty = [self.spark.createDataFrame([], SOURCE_SCHEMAS[table]) for table in _TABLES]
        shape = _BUILDERS[name](*empty)
        placed = shape.select("*", F.lit(0).alias("version"), F.lit(0).cast("long").alias("order_range"))
        stored = self.spark.read.schema(placed.schema).parquet(f"{self.root}/{name}")
        return stored.join(self._newest(), ["version", "order_range"], "left_semi").select(*shape.columns)
