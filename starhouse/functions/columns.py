"""Scalar column expressions. All are Spark built-ins, so they stay inside
whole-stage code generation; no Python runs per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by one space.

    A null part is skipped and two nulls give the empty string. Values are
    kept as stored: no trimming or case change.
    """
    return F.concat_ws(" ", _col(first), _col(last))


def date_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Zero-padded text parts of a timestamp and its calendar quarter.

    Returns the columns Date ('yyyy-MM-dd'), Year ('yyyy'), Month ('MM'),
    Day ('dd') and Quarter (1 to 4).
    """
    c = _col(ts)
    return {
        "Date": F.date_format(c, "yyyy-MM-dd"),
        "Year": F.date_format(c, "yyyy"),
        "Month": F.date_format(c, "MM"),
        "Day": F.date_format(c, "dd"),
        "Quarter": F.quarter(c),
    }


def month_start(ts: ColumnOrName) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def bounded_decimal(value: ColumnOrName, precision: int = 10, scale: int = 4) -> Column:
    """``value`` rounded half up to ``scale`` places as decimal(precision, scale).

    A value that does not fit becomes null instead of failing the job, which is
    what a plain cast does without ANSI mode; ``try_cast`` keeps that result
    whatever the session's ANSI setting.
    """
    return _col(value).try_cast(f"decimal({precision},{scale})")


def pack_array(*columns: ColumnOrName) -> Column:
    """An array of the given columns; null values stay as null elements."""
    return F.array(*[_col(c) for c in columns])


def rtrim_equals(value: ColumnOrName, code: str) -> Column:
    """True when ``value`` with trailing blanks removed equals ``code``.

    Codes stored as fixed-width text carry trailing blanks; leading blanks and
    case still count. A null value never matches.
    """
    return F.rtrim(_col(value)) == F.lit(code)


def profit(
    subtotal: ColumnOrName = "SubTotal",
    tax: ColumnOrName = "TaxAmt",
    freight: ColumnOrName = "Freight",
) -> Column:
    """Order value net of tax and freight; exact decimal, null if any input is."""
    return _col(subtotal) - _col(tax) - _col(freight)
