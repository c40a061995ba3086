"""Date expressions: quote dates, count-file day columns and week buckets."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote date is month/day/four-digit year, with or without zero padding.
QUOTE_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
QUOTE_DATE_FORMAT = "M/d/yyyy"

# Day columns of the wide count tables are named d_yyyy_mm_dd.
DAY_COLUMN_PATTERN = re.compile(r"^d_(\d{4})_(\d{2})_(\d{2})$")


def parse_quote_date(col: Column | str) -> Column:
    """Month/day/four-digit year text to a date; anything else gives null.

    The shape is checked first so that repeated header lines, ISO dates and
    two-digit years are rejected instead of being read leniently.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(QUOTE_DATE_PATTERN), F.try_to_date(c, QUOTE_DATE_FORMAT))


def day_column_date(name: str) -> _dt.date | None:
    """The date a day column stands for, or None for other columns."""
    m = DAY_COLUMN_PATTERN.match(name)
    if not m:
        return None
    try:
        return _dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def day_columns(columns: list[str]) -> list[tuple[_dt.date, str]]:
    """(date, column) pairs for every day column, in date order."""
    found = [(day_column_date(c), c) for c in columns]
    return sorted((d, c) for d, c in found if d is not None)


def header_date(text: str) -> _dt.date | None:
    """Date of a count-file CSV header such as ``1/22/20`` (M/d/yy)."""
    m = re.match(r"^(\d{1,2})/(\d{1,2})/(\d{2}|\d{4})$", text.strip())
    if not m:
        return None
    year = int(m.group(3))
    if year < 100:
        year += 2000
    try:
        return _dt.date(year, int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def date_from_offset(start: _dt.date | str, offset: int) -> _dt.date:
    """The date ``offset`` days after ``start``, for files that number their days instead of dating them."""
    first = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    return first + _dt.timedelta(days=offset)


def sunday_week(col: Column | str) -> Column:
    """The Sunday on or before a date (weeks start on Sunday)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(c, F.dayofweek(c) - 1)


def in_years(col: Column | str, years) -> Column:
    """True when the date's year is one of ``years``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.year(c).isin(list(years))


def in_period(col: Column | str, first, last) -> Column:
    """True when the date lies in the inclusive range [first, last]."""
    c = F.col(col) if isinstance(col, str) else col
    return c.between(F.lit(first).cast("date"), F.lit(last).cast("date"))
