"""Alerts for orders that haven't shipped by their due date.

Orders and shipments arrive as one stream of events, in any sequence. The
stream's time is the latest time of any event so far. An order is late once
that time passes its due date without a shipment up to then, whether or not
anything more arrives about the order itself.

Each micro-batch takes over the open orders that the batch before it left, adds
its own events, and writes three folders: the alerts it raises or changes, the
orders that stay open, and the stream's time. No event is too late to count, as
an open order waits for as long as it takes. An order is open until it has
shipped, so what a batch takes over is bounded by the orders still to ship.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starhouse.session import checkpointed

#: An order has ``placed_at`` and ``due_at``, a shipment has ``shipped_at``.
EVENT_COLUMNS = ("SalesOrderID", "CustomerID", "placed_at", "due_at", "shipped_at")
_OPEN = "SalesOrderID long, CustomerID long, due_at timestamp_ntz, shipped_at timestamp_ntz, alerted boolean, batch_id long"
_TIME = "time timestamp_ntz, batch_id long"
_CHANGES = (
    "SalesOrderID long, CustomerID long, alert_at timestamp_ntz, shipped_at timestamp_ntz, withdrawn boolean, batch_id long"
)


def start_shipment_alerts(
    events: DataFrame, output_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the alerts under ``output_path`` up to date with the stream ``events``.

    An order ships once, and a repeated event changes nothing while the order is
    open. Events without a SalesOrderID are ignored. A batch that is replayed
    after a failure replaces all that it wrote.
    """
    spark = events.sparkSession
    paths = {name: f"{output_path.rstrip('/')}/{name}" for name in ("changes", "open", "time")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        left = lambda name, schema: spark.read.schema(schema).parquet(paths[name]).where(F.col("batch_id") == batch_id - 1)
        arrived = batch.where("SalesOrderID is not null").select(*EVENT_COLUMNS)
        latest = arrived.select(F.greatest("placed_at", "shipped_at").alias("time"))
        now = latest.unionByName(left("time", _TIME).select("time")).agg(F.max("time").alias("time")).first().time
        orders = (
            arrived.drop("placed_at").withColumn("alerted", F.lit(False))
            .unionByName(left("open", _OPEN).drop("batch_id"))
            .groupBy("SalesOrderID")
            .agg(
                F.max("CustomerID").alias("CustomerID"), F.max("due_at").alias("due_at"),
                F.min("shipped_at").alias("shipped_at"), F.max("alerted").alias("was_alerted"),
            )
        )
        in_time = F.coalesce(F.col("shipped_at") <= F.col("due_at"), F.lit(False))
        is_late = F.coalesce((F.col("due_at") < F.lit(now)) & ~in_time, F.lit(False))
        judged = checkpointed(orders.withColumns({"in_time": in_time, "is_late": is_late}))
        raised = F.col("is_late") & ~F.col("was_alerted")
        settled = F.col("was_alerted") & F.col("shipped_at").isNotNull()
        written = {
            "changes": judged.where(raised | settled).select(
                "SalesOrderID", "CustomerID", F.col("due_at").alias("alert_at"), "shipped_at", F.col("in_time").alias("withdrawn")
            ),
            "open": judged.where("due_at is null or shipped_at is null").select(
                "SalesOrderID", "CustomerID", "due_at", "shipped_at", (F.col("was_alerted") | F.col("is_late")).alias("alerted")
            ),
            "time": spark.range(1).select(F.lit(now).cast("timestamp_ntz").alias("time")),
        }
        for name, rows in written.items():
            rows.write.mode("overwrite").parquet(f"{paths[name]}/batch_id={batch_id}")

    for name, schema in (("changes", _CHANGES), ("open", _OPEN), ("time", _TIME)):
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(paths[name])
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, output_path: str) -> DataFrame:
    """One row per order that is or was late: when the alert was due, and when
    the order shipped after all."""
    changes = spark.read.schema(_CHANGES).parquet(f"{output_path.rstrip('/')}/changes")
    last = F.max_by(F.struct("CustomerID", "alert_at", "shipped_at", "withdrawn"), "batch_id").alias("last")
    return changes.groupBy("SalesOrderID").agg(last).where("not last.withdrawn").select(
        "SalesOrderID", "last.CustomerID", "last.alert_at", "last.shipped_at"
    )
