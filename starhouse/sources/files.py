"""Reading the raw source tables from Parquet files with declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhouse.schemas import SOURCE_SCHEMAS


class SchemaMismatchError(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, declared: StructType, table: str) -> DataFrame:
    """Check ``df`` against ``declared`` and project it to the declared columns.

    Names match without regard to case; the result uses the declared spelling
    and order. Extra stored columns are dropped (pruned from the scan), while
    a missing column or a different type raises ``SchemaMismatchError``:
    values are never cast. Nullability is not checked.
    """
    if [(f.name, f.dataType) for f in df.schema.fields] == [
        (f.name, f.dataType) for f in declared.fields
    ]:
        return df
    stored = {field.name.lower(): field for field in df.schema.fields}
    problems = []
    columns = []
    for field in declared.fields:
        found = stored.get(field.name.lower())
        if found is None:
            problems.append(f"{field.name}: missing")
            continue
        if found.dataType != field.dataType:
            problems.append(
                f"{field.name}: stored {found.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
            continue
        columns.append(F.col(f"`{found.name}`").alias(field.name))
    if problems:
        raise SchemaMismatchError(f"{table}: " + "; ".join(problems))
    return df.select(columns)


def read_source(
    spark: SparkSession,
    source_dir: str,
    table: str,
    declared: StructType | None = None,
) -> DataFrame:
    """Read ``{source_dir}/{table}.parquet`` conformed to its declared schema."""
    schema = declared if declared is not None else SOURCE_SCHEMAS[table]
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")
    return conform(df, schema, table)


class SourceTables(Mapping[str, DataFrame]):
    """The twelve source tables of one extract, read lazily and once each."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self._spark = spark
        self._dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SOURCE_SCHEMAS:
            raise KeyError(table)
        if table not in self._frames:
            self._frames[table] = read_source(self._spark, self._dir, table)
        return self._frames[table]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)


def load_sources(spark: SparkSession, source_dir: str) -> SourceTables:
    """All source tables of the extract in ``source_dir``."""
    return SourceTables(spark, source_dir)
