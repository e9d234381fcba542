"""Warehouse layers: namespaces of tables on shared storage.

A layer (bronze, silver or gold) is a catalog namespace whose tables live in
``{root}/{layer}/{table}``. Writing a table replaces its contents; the row
count is then read back from the written files (Parquet keeps counts in its
footers, so this reads no data pages). Reading a layer back before the next
one is built cuts the lineage, so a lost executor only recomputes from the
last written layer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("bronze", "silver", "gold")


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class Warehouse:
    """Tables of one warehouse under ``root``, grouped in layer namespaces.

    ``prefix`` is prepended to each namespace name so that several warehouses
    can live in one catalog (for instance one per profile).
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def qualified(self, layer: str, table: str) -> str:
        return f"{_quote(self.namespace(layer))}.{_quote(table.lower())}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table.lower()}"

    def create_layer(self, layer: str) -> None:
        """Create the layer's namespace if it does not exist yet."""
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote(self.namespace(layer))} "
            f"LOCATION '{self.root}/{layer}'"
        )

    def write(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        *,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        files: int | None = None,
        fmt: str = "parquet",
        measure: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Replace ``layer.table`` with ``df`` and return its row count.

        ``cluster_by`` groups rows with equal keys into the same files. With
        ``files`` it hash-distributes them into exactly that many files;
        without, it rebalances them, which lets adaptive execution split a
        key holding a large share of the rows over several files instead of
        writing it from one task. ``partition_by`` writes one folder per value;
        rows are rebalanced on it too, so a folder gets few, full files.
        Parquet files are compressed with Zstandard, as layers repeat wide rows.
        ``measure`` may observe the rows in the tasks that write them, where a
        repeated task counts once.
        """
        self.create_layer(layer)
        if cluster_by:
            df = df.repartition(files, *cluster_by) if files else df.hint("rebalance", *cluster_by)
        elif partition_by:
            df = df.hint("rebalance", *partition_by)
        if measure:
            df = measure(df)
        writer = df.write.mode("overwrite").format(fmt).option("path", self.path(layer, table))
        if fmt == "parquet":
            writer = writer.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(layer, table))
        return self.count(layer, table)

    def read(self, layer: str, table: str) -> DataFrame:
        """The table as written, read back from storage."""
        return self.spark.table(self.qualified(layer, table))

    def count(self, layer: str, table: str) -> int:
        self.spark.catalog.refreshTable(self.qualified(layer, table))
        return self.read(layer, table).count()

    def tables(self, layer: str) -> list[str]:
        """Names of the tables in the layer, in lower case, sorted."""
        if not self.spark.catalog.databaseExists(self.namespace(layer)):
            return []
        return sorted(
            t.name.lower()
            for t in self.spark.catalog.listTables(self.namespace(layer))
            if not t.isTemporary
        )

    def row_counts(self, layer: str) -> DataFrame:
        """One row per table of the layer: layer, table_name, row_count.

        Each count is its own aggregate over the table; the per-table results
        are combined with a union, so nothing but counts reaches the driver.
        """
        frames = [
            self.read(layer, t).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(t).alias("table_name"), "row_count"
            )
            for t in self.tables(layer)
        ]
        if not frames:
            return self.spark.createDataFrame(
                [], "layer string, table_name string, row_count bigint"
            )
        out = frames[0]
        for frame in frames[1:]:
            out = out.unionByName(frame)
        return out


def counts_frame(spark: SparkSession, rows: Sequence[tuple[str, str, int]]) -> DataFrame:
    """Row counts of written tables as a DataFrame (layer, table_name, row_count)."""
    return spark.createDataFrame(
        list(rows), "layer string, table_name string, row_count bigint"
    )
