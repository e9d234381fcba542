"""History of a table across loads: one dated row per version of a key.

A version is one state of the tracked columns. It is valid from the load that
first showed it to the load that changed or lacked it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.sources.versions import VersionedTable

ACCOUNT_COLUMNS = ("PersonID", "StoreID", "TerritoryID", "AccountNumber")


def merge_history(
    history: DataFrame, rows: DataFrame, loaded_on: dt.date, key: str, tracked: Sequence[str]
) -> DataFrame:
    """``history`` (key, tracked columns, ``valid_from``, ``valid_to``) after the
    load ``rows`` of the day ``loaded_on``.

    Two nulls are equal. Rows without a key are left out; of rows that repeat
    one, that with the smallest tracked values counts. Closed versions pass by
    the join, which sees each key once on either side. A second load of one day
    replaces the first: what that one opened goes, and what it closed is open again.
    """
    day = F.lit(loaded_on)
    history = history.where(F.col("valid_from") < day).withColumn(
        "valid_to", F.when(F.col("valid_to") < day, F.col("valid_to"))
    )
    state = F.struct(*tracked)
    is_open = F.col("valid_to").isNull()
    before = history.where(is_open).select(key, state.alias("old"), "valid_from")
    now = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(state).alias("new"))
    version = lambda values, start, end: F.array(
        F.struct(values.alias("state"), start.alias("valid_from"), end.cast("date").alias("valid_to"))
    )
    old, new, start = F.col("old"), F.col("new"), F.col("valid_from")
    unchanged = version(old, start, F.lit(None))
    closed = F.when(start.isNotNull(), version(old, start, day))
    opened = F.when(new.isNotNull(), version(new, day, F.lit(None)))
    versions = F.when(old.eqNullSafe(new), unchanged).otherwise(
        F.flatten(F.array_compact(F.array(closed, opened)))
    )
    merged = before.join(now, key, "full_outer").select(key, F.explode(versions).alias("v"))
    return history.where(~is_open).unionByName(
        merged.select(key, "v.state.*", "v.valid_from", "v.valid_to")
    )


class AccountHistory(VersionedTable):
    """The stored history of customer accounts."""

    def load(self, accounts: DataFrame, loaded_on: dt.date) -> None:
        """Bring in all accounts as they were on ``loaded_on``. Loads come in
        order of their day; loading the same accounts again changes nothing."""
        state = self.state()
        if state is not None and loaded_on < state[1].date():
            raise ValueError(f"accounts of {state[1].date()} are already loaded")
        columns = accounts.select("CustomerID", *ACCOUNT_COLUMNS)
        history = self.current() if state else columns.limit(0).withColumns(
            {name: F.lit(None).cast("date") for name in ("valid_from", "valid_to")}
        )
        merged = merge_history(history, columns, loaded_on, "CustomerID", ACCOUNT_COLUMNS)
        self.commit(merged, dt.datetime.combine(loaded_on, dt.time()))
