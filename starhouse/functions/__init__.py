"""Column expressions shared by the warehouse transformations."""

from starhouse.functions.columns import (
    bounded_decimal,
    date_parts,
    full_name,
    month_start,
    pack_array,
    profit,
    rtrim_equals,
)

__all__ = [
    "bounded_decimal",
    "date_parts",
    "full_name",
    "month_start",
    "pack_array",
    "profit",
    "rtrim_equals",
]
