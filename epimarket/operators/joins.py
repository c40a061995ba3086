"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (in rows) that is shipped whole to every task. A
# manifest row is about a hundred bytes, so this stays near 20 MB.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``limit`` rows (counts at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def broadcast_when(df: DataFrame, small: bool) -> DataFrame:
    """Mark ``df`` for broadcast when a size check on it (or its bound) passed."""
    return F.broadcast(df) if small else df


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``limit`` rows.

    The count runs over the small side only. Beyond the limit the frame is
    returned unmarked and Spark plans a shuffle join, with adaptive
    execution splitting any skewed partition.
    """
    return broadcast_when(df, fits_broadcast(df, limit))
