"""Rebasing prices to a percent distance from a per-instrument baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimarket.operators.joins import broadcast_when

SERIES_KEY = ["asset_class", "symbol"]


def _baseline(col: str, how: str) -> list[Column]:
    """Aggregates that give the baseline of ``col`` (ignoring nulls)."""
    if how == "midrange":
        return [((F.max(col) + F.min(col)) / 2).alias(f"_base_{col}")]
    if how == "mean":
        return [F.avg(col).alias(f"_base_{col}")]
    if how == "first":
        return [F.min_by(col, F.when(F.col(col).isNotNull(), F.col("date"))).alias(f"_base_{col}")]
    if how == "last":
        return [F.max_by(col, F.when(F.col(col).isNotNull(), F.col("date"))).alias(f"_base_{col}")]
    raise ValueError(f"unknown baseline {how!r}")


def _percent(value: Column, base: Column) -> Column:
    """``(value - base) / base * 100``; null for a null value or a zero base."""
    return F.when(base != 0, (value - base) / base * 100)


def percent_from_baseline(quotes: DataFrame, fields=("close", "open"),
                          baseline: str = "midrange", few_series: bool = False) -> DataFrame:
    """Add ``{field}_percentage`` for each field, relative to the series baseline.

    The baseline is taken over each instrument's whole history in ``quotes``
    (so filter dates afterwards, not before). It is computed with a grouped
    aggregate -- one row per instrument -- and joined back, instead of a
    window that would gather each instrument's rows into one task.
    ``few_series`` says the instrument count passed a broadcast size check
    (the baseline table has one row per instrument of the manifest).
    """
    aggs = [a for f in fields for a in _baseline(f, baseline)]
    bases = quotes.groupBy(*SERIES_KEY).agg(*aggs)
    joined = quotes.join(broadcast_when(bases, few_series), SERIES_KEY)
    out = joined
    for f in fields:
        out = out.withColumn(f"{f}_percentage", _percent(F.col(f), F.col(f"_base_{f}")))
    return out.drop(*[f"_base_{f}" for f in fields])


def percent_from_midrange(quotes: DataFrame, few_series: bool = False) -> DataFrame:
    """Close and open as a percent distance from their midrange, per instrument."""
    return (percent_from_baseline(quotes, ("close", "open"), "midrange", few_series)
            .select("asset_class", "symbol", "date", "close_percentage", "open_percentage"))
