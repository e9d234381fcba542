"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from starhouse.schemas import SOURCE_SCHEMAS


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(values) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in values)


def duckdb_rows(sql: str, source_dir: str, tables=None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in tables or list(SOURCE_SCHEMAS):
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()


def assert_same_rows(df, sql: str, source_dir: str, ordered: bool = False) -> int:
    """The Spark DataFrame and the DuckDB statement give the same rows.

    Column names must agree in order; rows are compared as multisets, or in
    order when ``ordered``. Returns the row count.
    """
    columns, expected = duckdb_rows(sql, source_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in columns]
    actual = [tuple(r) for r in df.collect()]
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in actual] == [
            tuple(_norm(x) for x in r) for r in expected
        ]
    else:
        a, e = _rows(actual), _rows(expected)
        missing = e - a
        extra = a - e
        assert not missing and not extra, (
            f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
            f"extra {sum(extra.values())} e.g. {list(extra)[:3]}"
        )
    return len(actual)
