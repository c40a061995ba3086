"""Putting price series and count series on a common calendar.

Calendars here are sets of days: the dates of a daily count table (at most
one per day column) or one instrument's quote dates (at most one per day of
its history). Either is small and bounded, so a calendar is passed to the
symbol side as one sorted array through a scalar subquery and expanded per
symbol. Nothing pairs rows with a join that lacks keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epimarket.functions.dates import sunday_week


def calendar_array(days: DataFrame, col: str = "date") -> Column:
    """Sorted distinct days of ``days`` as a scalar array column."""
    return days.agg(F.sort_array(F.collect_set(col))).scalar()


def keep_days(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Rows of ``series`` whose date is in the calendar (bounded, broadcast)."""
    return series.join(F.broadcast(calendar.select("date")), "date", "left_semi")


def attach_daily(series: DataFrame, daily: DataFrame, columns: list[str],
                 how: str = "left") -> DataFrame:
    """Attach same-day columns of a bounded daily table to each series row."""
    return series.join(F.broadcast(daily.select("date", *columns)), "date", how)


def weekly_series(daily_values: DataFrame, value: str, keys: list[str]) -> DataFrame:
    """Sum a daily value per Sunday week and ``keys`` (null when all are null)."""
    return (daily_values.groupBy(sunday_week("date").alias("week"), *keys)
            .agg(F.sum(value).alias(value)))


def align_on_calendar(values: DataFrame, symbols: DataFrame, calendar: DataFrame,
                      value_cols: list[str]) -> DataFrame:
    """One row per calendar day and symbol; values null where a symbol lacks the day.

    ``values`` holds (symbol, date, *value_cols). Every symbol of
    ``symbols`` gets every day of the calendar.
    """
    grid = symbols.select("symbol", F.explode(calendar_array(calendar)).alias("date"))
    return grid.join(values.select("symbol", "date", *value_cols), ["symbol", "date"], "left")


def align_on_anchor(values: DataFrame, symbols: DataFrame, anchor: DataFrame,
                    hub: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per anchor day and symbol, reaching other series through a hub calendar.

    ``anchor`` holds the anchor instrument's (symbol, date) rows. The
    anchor's own values appear on every anchor day; another symbol's values
    appear only when the hub has the date and the symbol has the day,
    otherwise they are null.
    """
    anchor_symbol = anchor.select(F.max("symbol")).scalar()
    grid = symbols.select("symbol", F.explode(calendar_array(anchor)).alias("date"))
    hub_days = F.broadcast(hub.select("date", F.lit(True).alias("_in_hub")))
    reachable = (values.join(hub_days, "date", "left")
                 .where((F.col("symbol") == anchor_symbol) | F.col("_in_hub").isNotNull())
                 .select("symbol", "date", *value_cols))
    return grid.join(reachable, ["symbol", "date"], "left")


def cross_filter(report: DataFrame, selection: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``report`` whose ``keys`` appear in ``selection``."""
    return report.join(selection.select(*keys).distinct(), keys, "left_semi")


def first_symbols(instruments: DataFrame, n: int, asset_class: str,
                  market: str | None = None) -> DataFrame:
    """The ``n`` symbols of a class (and market) first in code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    rows = instruments.where(F.col("asset_class") == asset_class)
    if market is not None:
        rows = rows.where(F.col("market") == market)
    return rows.select("symbol").orderBy("symbol").limit(n)


def label_series(instruments: DataFrame) -> DataFrame:
    """Display label per instrument: its display name, else its symbol."""
    return instruments.select("symbol", "asset_class",
                              F.coalesce("display_name", "symbol").alias("label"))
