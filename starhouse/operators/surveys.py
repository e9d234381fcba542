"""Customers' survey answers beside their real orders.

A person's ``Demographics`` starts with an XML element ``survey``. Its elements
become typed columns; what follows it in the text is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: element, column and type
ANSWERS = (
    ("ytd", "survey_ytd", "decimal(19,4)"),
    ("firstPurchase", "first_purchase", "date"),
    ("income", "income", "int"),
    ("children", "children", "int"),
    ("education", "education", "string"),
    ("occupation", "occupation", "string"),
    ("homeOwner", "home_owner", "boolean"),
    ("cars", "cars", "int"),
)
_SURVEY = r"(?s)^\s*(<survey[\s>].*?</survey>)"


def survey_answers(person: DataFrame) -> DataFrame:
    """``PersonID`` and the answers of each person, null where an element is
    missing, empty or not readable as its type."""
    texts = person.groupBy(F.col("BusinessEntityID").alias("PersonID")).agg(F.min("Demographics").alias("xml"))
    schema = ", ".join(f"{element} string" for element, _, _ in ANSWERS)
    answers = F.from_xml(F.regexp_extract("xml", _SURVEY, 1), schema, {"ignoreSurroundingSpaces": "false"})
    return texts.where(F.regexp_like("xml", F.lit(_SURVEY))).select("PersonID", answers.alias("s")).select(
        "PersonID", *[F.nullif(f"s.{element}", F.lit("")).try_cast(kind).alias(name) for element, name, kind in ANSWERS]
    )


def customer_survey_profile(customer: DataFrame, person: DataFrame, order_header: DataFrame) -> DataFrame:
    """Each account with its contact person's answers, orders and revenue.

    Orders are summed per customer before the join, so a customer with very
    many orders costs one row there.
    """
    orders = order_header.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("TotalDue").alias("revenue")
    )
    return (
        customer.select("CustomerID", "PersonID")
        .join(survey_answers(person), "PersonID", "left")
        .join(orders, "CustomerID", "left")
        .select(
            "CustomerID", *[name for _, name, _ in ANSWERS],
            F.coalesce("orders", F.lit(0)).alias("orders"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(29,4)").alias("revenue"),
        )
    )
