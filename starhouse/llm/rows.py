"""Choosing whole rows of a table by their content, so that rows without a
doc_id, or with a repeated one, are told apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def row_key(docs: DataFrame) -> Column:
    """128-bit hash of a row's columns. Hashes skip nulls, so their places are hashed too."""
    content = [*docs.columns, *[F.isnull(c) for c in docs.columns]]
    return F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit(1), *content).alias("b"))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer while the table has a column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def take_rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is a ``row`` of ``wanted``, each
    ``copies`` times. Rows equal in all columns count as one row here."""
    row, copies, place, copy = (free_name(docs, name) for name in ("row_key", "row_copies", "row_place", "row_copy"))
    named = wanted.select(F.col("row").alias(row), F.col("copies").alias(copies))
    equal = Window.partitionBy(row).orderBy(row)
    return (
        docs.withColumn(row, row_key(docs))
        .join(named, row)
        .withColumn(place, F.row_number().over(equal))
        .where(F.col(place) == 1)
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
        .select(*docs.columns)
    )
