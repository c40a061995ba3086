"""Number expressions for quote fields and count increments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as quote files write it: optional sign, digits with an
# optional fraction, optional exponent. N/A, empty text and words are not.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def parse_decimal(col: Column | str) -> Column:
    """Quote text to a double; anything that is not a decimal number gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def is_decimal(col: Column | str) -> Column:
    """True when the text reads as a decimal number (false for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def clamp_difference(a: Column, b: Column) -> Column:
    """``a - b`` floored at zero (null stays null)."""
    return F.when(a.isNotNull() & b.isNotNull(), F.greatest(a - b, F.lit(0)))
