"""Delimited text storage in the Hive default layout.

One line per row, fields separated by the byte 0x01 and a null field written
as ``\\N``. Values are encoded so that reading back with the declared schema
returns every value unchanged:

* strings are escaped: a backslash becomes ``\\b``, a line feed ``\\n``, a
  carriage return ``\\r`` and the separator byte ``\\s``. Every backslash of an
  encoded value therefore starts one of these pairs, so an encoded value is
  never ``\\N`` and decoding pair by pair is unambiguous;
* binary values are written as base64;
* arrays, maps and structs are written as JSON, which keeps null elements;
* other types are written as their text form and cast back.

Encoding and decoding are built-in column expressions, so the work stays in
the JVM and in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

FIELD_SEPARATOR = "\x01"
NULL_MARK = "\\N"

# Escape pairs for string values, applied in this order when encoding and in
# reverse order when decoding (the escaped backslash is encoded first and
# decoded last).
_ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"), (FIELD_SEPARATOR, "\\s"))


def _escape(c: Column) -> Column:
    for raw, coded in _ESCAPES:
        c = F.replace(c, F.lit(raw), F.lit(coded))
    return c


def _unescape(c: Column) -> Column:
    for raw, coded in reversed(_ESCAPES):
        c = F.replace(c, F.lit(coded), F.lit(raw))
    return c


def _encode(c: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        text = c
    elif isinstance(dtype, BinaryType):
        text = F.base64(c)
    elif isinstance(dtype, (ArrayType, MapType, StructType)):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return F.coalesce(_escape(text), F.lit(NULL_MARK))


def _decode(c: Column, dtype: DataType) -> Column:
    text = F.when(c != F.lit(NULL_MARK), _unescape(c))
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, BinaryType):
        return F.unbase64(text)
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.from_json(text, dtype)
    return text.cast(dtype)


def write_text_table(df: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with ``df`` as 0x01-delimited text."""
    line = F.concat_ws(
        FIELD_SEPARATOR,
        *[_encode(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields],
    )
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_text_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_text_table`` with its declared schema."""
    fields = F.split(F.col("value"), FIELD_SEPARATOR, -1)
    return spark.read.text(path).select(
        *[
            _decode(fields.getItem(i), f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ]
    )
