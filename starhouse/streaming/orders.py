"""Streaming order totals and fact lines.

Sources are landing folders of Parquet files, read in file order with the
declared schemas. Every query keeps its progress in a checkpoint folder on
shared storage; a restart after a stop resumes from the last committed
micro-batch, so rows are neither lost nor counted twice.

* ``daily_revenue`` keeps one running total per order day. It takes no
  watermark, so back-dated orders update their day whenever they arrive. The
  state has one row per order day, which bounds it by the calendar, and every
  micro-batch replaces the output table with the complete totals, so
  replaying a batch after a failure writes the same table again.
* ``start_fact_append`` joins each micro-batch of arriving order lines to
  the order headers and checks products and customers. The header table is
  read for the batch's range of order ids only, so Parquet row-group
  statistics skip the rest of a large header table instead of scanning it
  for every batch. Lines whose header, product or customer is not there yet
  wait in a table of their own and are tried again with every later batch.
  Each batch writes one folder of the output and one of the waiting lines, and
  always both, even if empty: a batch replayed after a failure replaces all of
  its earlier attempt, so no line is appended twice or lost.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starhouse.session import checkpointed


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` that match
    ``file_pattern``, oldest first."""
    reader = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_pattern)
        .option("latestFirst", "false")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, source_dir: str, name: str, schema: StructType) -> DataFrame:
    """A stream of the table ``name`` of an extract, all that is there per batch.

    A table is one Parquet file or a folder of them. A stream reads folders
    only, so a single file is picked out of the extract's folder by its name.
    """
    file = f"{name}.parquet"
    stored = spark.read.schema(schema).parquet(f"{source_dir}/{file}").inputFiles()
    if any(path.endswith(f"/{file}") for path in stored):
        return read_landing(spark, source_dir, schema, file)
    return read_landing(spark, f"{source_dir}/{file}", schema)


def daily_revenue(headers: DataFrame) -> DataFrame:
    """Order count and revenue per calendar day of OrderDate."""
    return headers.groupBy(F.to_date("OrderDate").alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("TotalDue").cast("decimal(29,4)").alias("revenue"),
    )


def start_daily_revenue(
    headers: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``output_path`` equal to the running totals of ``headers``."""

    def replace_table(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (
        daily_revenue(headers)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


FACT_STREAM_COLUMNS = ("SalesOrderID", "ProductKey", "CustomerKey", "LineTotal", "TotalDue")
FACT_STREAM_SCHEMA = (
    "SalesOrderID bigint, ProductKey bigint, CustomerKey bigint, "
    "LineTotal decimal(19,4), TotalDue decimal(19,4), batch_id bigint"
)
WAITING_SCHEMA = "SalesOrderID bigint, ProductID bigint, LineTotal decimal(19,4), batch_id bigint"


def fact_lines(
    lines: DataFrame, order_header: DataFrame, product: DataFrame, customer: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The fact rows of arriving order lines, and the lines that still lack
    their header, product or customer. Repeated lines stay repeated."""
    orders = order_header.select("SalesOrderID", "CustomerID", "TotalDue").join(
        customer.select("CustomerID"), "CustomerID", "left_semi"
    )
    products = product.select(F.col("ProductID").alias("ProductKey")).distinct()
    matched = (
        lines.select("SalesOrderID", "ProductID", "LineTotal")
        .join(products, F.col("ProductID") == F.col("ProductKey"), "left")
        .join(orders, "SalesOrderID", "left")
    )
    complete = F.col("ProductKey").isNotNull() & F.col("CustomerID").isNotNull()
    found = matched.where(complete).select(
        "SalesOrderID", "ProductKey", F.col("CustomerID").alias("CustomerKey"), "LineTotal", "TotalDue"
    )
    return found, matched.where(~complete).select("SalesOrderID", "ProductID", "LineTotal")


Table = DataFrame | Callable[[], DataFrame]


def start_fact_append(
    lines: DataFrame,
    order_header: Table,
    product: Table,
    customer: Table,
    output_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the fact rows of the order lines arriving in ``lines`` to
    ``output_path``, one ``batch_id`` folder per micro-batch.

    Give a table as a function where its rows go on arriving: a DataFrame keeps
    the list of files it was made with, while the function is called for every
    batch. Incomplete lines wait in ``output_path``-waiting: each batch takes
    over those that the batch before it left, so replaying a batch reads the
    same lines again. A line without an order or product id can never be
    completed and is dropped.
    """
    spark = lines.sparkSession
    waiting_path = f"{output_path.rstrip('/')}-waiting"
    current = lambda table: table() if callable(table) else table

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        waiting = spark.read.schema(WAITING_SCHEMA).parquet(waiting_path).where(F.col("batch_id") == batch_id - 1)
        arrived = checkpointed(
            batch.select("SalesOrderID", "ProductID", "LineTotal").unionByName(waiting.drop("batch_id"))
            .where("SalesOrderID is not null and ProductID is not null")
        )
        lowest, highest = arrived.agg(F.min("SalesOrderID"), F.max("SalesOrderID")).first()
        headers = current(order_header).where(F.col("SalesOrderID").between(F.lit(lowest), F.lit(highest)))
        found, left = fact_lines(arrived, headers, current(product), current(customer))
        for rows, path in ((found, output_path), (left, waiting_path)):
            rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    for schema, path in ((FACT_STREAM_SCHEMA, output_path), (WAITING_SCHEMA, waiting_path)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_fact_append(spark: SparkSession, output_path: str) -> DataFrame:
    """The appended fact rows, without the batch partition column."""
    return spark.read.schema(FACT_STREAM_SCHEMA).parquet(output_path).drop("batch_id")
