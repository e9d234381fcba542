"""Tables kept as whole versions.

A table cannot be overwritten while it is read, so each update writes a new
version folder and then appends the version and its watermark to a small state
table. The highest recorded version is current: an update that fails before
its state row leaves the previous version in place.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATE_SCHEMA = "version int, watermark timestamp_ntz"


@dataclass
class VersionedTable:
    """A table under ``root`` with its versions and their watermarks."""

    spark: SparkSession
    root: str

    @property
    def state_path(self) -> str:
        return f"{self.root}/state"

    def version_path(self, version: int) -> str:
        return f"{self.root}/rows/version={version}"

    def state(self) -> tuple[int, dt.datetime | None] | None:
        """(version, watermark) of the current version, or None before the first."""
        try:
            row = (
                self.spark.read.schema(STATE_SCHEMA).parquet(self.state_path)
                .orderBy(F.desc("version")).first()
            )
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        return None if row is None else (row.version, row.watermark)

    def next_version(self) -> int:
        state = self.state()
        return 0 if state is None else state[0] + 1

    def record(self, version: int, watermark: dt.datetime | None) -> None:
        """Make a written version the current one."""
        self.spark.createDataFrame([(version, watermark)], STATE_SCHEMA).write.mode("append").parquet(self.state_path)

    def commit(self, df: DataFrame, watermark: dt.datetime | None) -> None:
        """Write ``df`` as the next version and make it current."""
        version = self.next_version()
        df.write.mode("overwrite").parquet(self.version_path(version))
        self.record(version, watermark)

    def current(self) -> DataFrame:
        state = self.state()
        if state is None:
            raise ValueError(f"no table loaded under {self.root}")
        return self.spark.read.parquet(self.version_path(state[0]))
