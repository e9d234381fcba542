"""Churn propensity: the chance that a customer places no order next quarter.

A logistic regression is trained on a snapshot one horizon before the latest
order date: features from orders up to the snapshot, label 1 when the customer
then placed no order within the horizon. The model scores every customer on
features as of the latest order date. Training and scoring are Spark ML
stages over distributed DataFrames.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.models.features import FEATURES, customer_history, log_scaled
from starhouse.session import checkpointed, run_folder


def _latest(fact: DataFrame):
    return fact.select(F.max("OrderDate")).scalar()


def training_set(fact: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Customers active before the snapshot, with their features and label."""
    latest = _latest(fact)
    snapshot = latest - F.expr(f"INTERVAL {horizon_days} DAYS")
    features = customer_history(fact, snapshot)
    returned = (
        fact.where((F.col("OrderDate") > snapshot) & (F.col("OrderDate") <= latest))
        .select("CustomerKey")
        .distinct()
        .withColumn("_returned", F.lit(True))
    )
    return features.join(returned, "CustomerKey", "left").withColumn(
        "label", F.when(F.col("_returned"), 0.0).otherwise(1.0)
    ).drop("_returned")


def _pipeline() -> Pipeline:
    logs = [f"log_{c}" for c in FEATURES]
    return Pipeline(stages=[
        VectorAssembler(inputCols=logs, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def _fitted(data: DataFrame) -> PipelineModel:
    """The pipeline fitted to ``data``, stored and read back.

    A model fresh from training keeps its training summary, and with it the
    session. Spark sends both to the tasks that score, which fails once the
    session has observed a metric; a stored model has no summary.
    """
    folder = run_folder(data.sparkSession, "churn-model")
    _pipeline().fit(data).save(folder)
    return PipelineModel.load(folder)


def train(fact: DataFrame, horizon_days: int = 90) -> PipelineModel | None:
    """The fitted pipeline, or None when no customer predates the snapshot."""
    data = checkpointed(log_scaled(training_set(fact, horizon_days), FEATURES))
    if data.isEmpty():
        return None
    return _fitted(data)


def holdout_auc(fact: DataFrame, horizon_days: int = 90, seed: int = 11) -> float:
    """Area under the ROC curve on a 30% hold-out of the training snapshot."""
    data = checkpointed(log_scaled(training_set(fact, horizon_days), FEATURES))
    fit_part, test_part = data.randomSplit([0.7, 0.3], seed)
    model = _fitted(fit_part)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test_part))


SCORED_SCHEMA = (
    "CustomerKey bigint, recency_days double, frequency double, monetary double, "
    "churn_probability double"
)
HISTORY_COLUMNS = ("CustomerKey", "SalesOrderID", "ProductKey", "OrderDate", "TotalDue", "OnlineOrderFlag")


def churn_propensity(fact: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Every customer of the fact with its features as of the latest order
    date and ``churn_probability`` for the next ``horizon_days``.

    Training and scoring both read the fact's order history, so the columns
    they use are checkpointed once.
    """
    fact = checkpointed(fact.select(*HISTORY_COLUMNS))
    if fact.isEmpty():
        return fact.sparkSession.createDataFrame([], SCORED_SCHEMA)
    model = train(fact, horizon_days)
    current = log_scaled(customer_history(fact, _latest(fact)), FEATURES)
    if model is None:
        return current.select(
            "CustomerKey", "recency_days", "frequency", "monetary",
            F.lit(None).cast("double").alias("churn_probability"),
        )
    return model.transform(current).select(
        "CustomerKey",
        "recency_days",
        "frequency",
        "monetary",
        vector_to_array("probability")[1].alias("churn_probability"),
    )
