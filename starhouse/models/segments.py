"""Customer segments by k-means on recency, frequency and monetary value."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.models.features import log_scaled
from starhouse.session import checkpointed

RFM = ("recency_days", "frequency", "monetary")


def rfm(order_header: DataFrame, customer: DataFrame) -> DataFrame:
    """Recency (whole days before the latest order), order count and spend
    per known customer, from order headers."""
    orders = order_header.join(customer.select("CustomerID"), "CustomerID", "left_semi")
    per_customer = orders.groupBy("CustomerID").agg(
        F.max("OrderDate").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("TotalDue").cast("decimal(29,4)").alias("monetary"),
    )
    latest = per_customer.select(F.max("_last")).scalar()
    return per_customer.select(
        "CustomerID",
        F.timestamp_diff("DAY", F.col("_last"), latest).cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_segments(order_header: DataFrame, customer: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Each customer's RFM measures and its segment (0 to k-1).

    The measures are log-scaled and standardised before k-means, so each
    carries similar weight.
    """
    measures = checkpointed(rfm(order_header, customer))
    if measures.isEmpty():
        return measures.withColumn("segment", F.lit(None).cast("int"))
    numeric = measures.select(
        "CustomerID", *[F.col(c).cast("double").alias(f"_{c}") for c in RFM]
    )
    scaled = log_scaled(numeric, [f"_{c}" for c in RFM])
    model = Pipeline(stages=[
        VectorAssembler(inputCols=[f"log__{c}" for c in RFM], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
    ]).fit(scaled)
    return model.transform(scaled).select("CustomerID", "segment").join(
        measures, "CustomerID"
    ).select("CustomerID", *RFM, F.col("segment").cast("int").alias("segment"))
