"""Global order positions without a single-partition window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into one
task. Here rows are range-partitioned on the sort key instead (Spark samples
the key to balance the ranges), sorted within each partition, and numbered
locally; each partition's row count then gives its offset. The per-partition
table has one row per partition, so its size is bounded by the partition
count and it is broadcast. The numbered rows are checkpointed to the shared
checkpoint folder, so both uses of them see the same materialised rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import checkpointed

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_position(df: DataFrame, *order_by: Column | str, name: str = "position") -> DataFrame:
    """``df`` with a 1-based position in the total order ``order_by``.

    ``order_by`` must be a total order (end it with a unique key) for the
    positions to be reproducible.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    numbered = checkpointed(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        )
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_part", "_local", "_offset")
    )


def ntile_of(position: Column | str, total: Column | str, buckets: int) -> Column:
    """The ``NTILE(buckets)`` group of a 1-based position among ``total`` rows.

    As in SQL, the first ``total % buckets`` groups hold one row more than the
    others.
    """
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    size = F.floor(n / buckets)
    extra = n % buckets
    big = extra * (size + 1)
    return (
        F.when(p <= big, F.floor((p - 1) / (size + 1)) + 1)
        .otherwise(extra + F.floor((p - big - 1) / size) + 1)
        .cast("int")
    )
