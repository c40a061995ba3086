"""Column expressions shared by the operators."""

from epimarket.functions.dates import (
    date_from_offset,
    day_column_date,
    day_columns,
    header_date,
    in_period,
    in_years,
    parse_quote_date,
    sunday_week,
)
from epimarket.functions.numbers import clamp_difference, is_decimal, parse_decimal

__all__ = [
    "clamp_difference",
    "date_from_offset",
    "day_column_date",
    "day_columns",
    "header_date",
    "in_period",
    "in_years",
    "is_decimal",
    "parse_decimal",
    "parse_quote_date",
    "sunday_week",
]
