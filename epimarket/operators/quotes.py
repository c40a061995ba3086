"""Quote lines to a typed, resolved quote table.

Quote files do not name their instrument; the manifest maps each file to its
symbol, asset class and market. Lines are typed without being validated
(prices may be negative or outside low-high), and repeated days are resolved
by one fixed rule so that the result does not depend on line order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimarket.functions.dates import parse_quote_date
from epimarket.functions.numbers import is_decimal, parse_decimal
from epimarket.operators.joins import broadcast_if_small

QUOTE_KEY = ["asset_class", "symbol", "date"]
PRICE_FIELDS = ["open", "high", "low", "close", "volume"]
QUOTE_COLUMNS = ["asset_class", "market", "symbol", "date"] + PRICE_FIELDS
# Order in which differing lines of one day compete: highest close first,
# then open, high, low and volume; a null always loses.
RESOLUTION_ORDER = ["close", "open", "high", "low", "volume"]

# Positions of the quote CSV columns: Date, Close/Last, Volume, Open, High, Low.
RAW_QUOTE_COLUMNS = ["date", "close_last", "volume", "open", "high", "low"]


def manifest_columns(instruments: DataFrame) -> DataFrame:
    """The manifest fields the quote jobs need."""
    return instruments.select("source_file", "asset_class", "market", "symbol")


def tag_lines(lines: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach asset class, market and symbol to lines of listed files.

    A line belongs to the manifest row whose ``source_file`` equals its own
    exactly; lines of unlisted files drop out. The manifest is broadcast
    when its size allows.
    """
    return lines.join(broadcast_if_small(manifest_columns(instruments)), "source_file", "inner")


def type_lines(tagged: DataFrame) -> DataFrame:
    """Typed quote rows from tagged lines, dropping lines whose date doesn't read.

    Prices and volume that are not decimal numbers become null and the line
    stays.
    """
    return (tagged
            .select("asset_class", "market", "symbol",
                    parse_quote_date("date").alias("date"),
                    parse_decimal("open").alias("open"),
                    parse_decimal("high").alias("high"),
                    parse_decimal("low").alias("low"),
                    parse_decimal("close_last").alias("close"),
                    parse_decimal("volume").alias("volume"), "source_file")
            .where(F.col("date").isNotNull()))


def parse_quote_lines(lines: DataFrame, instruments: DataFrame) -> DataFrame:
    """Every readable line of a listed file, typed and tagged, repeats kept."""
    return type_lines(tag_lines(lines, instruments)).select(*QUOTE_COLUMNS)


def quarantine_lines(lines: DataFrame, instruments: DataFrame) -> DataFrame:
    """Lines ingest rejects, with the reason: ``unlisted_file`` or ``bad_date``."""
    listed = broadcast_if_small(manifest_columns(instruments)
                                .select("source_file", F.lit(True).alias("_listed")))
    return (lines.join(listed, "source_file", "left")
            .select("source_file", F.col("date").alias("raw_date"),
                    F.when(F.col("_listed").isNull(), F.lit("unlisted_file"))
                     .when(parse_quote_date("date").isNull(), F.lit("bad_date"))
                     .alias("reason"))
            .where(F.col("reason").isNotNull()))


def _best_line(keep: tuple[str, ...] = ()) -> F.Column:
    """Struct whose maximum is the winning line of a day.

    Struct ordering compares fields in turn with null below any value, so
    ``max`` picks the highest close, then open, high, low, volume, with nulls
    losing. Identical lines collapse to one.
    """
    return F.max(F.struct(*[F.col(c) for c in (*RESOLUTION_ORDER, *keep)])).alias("_best")


def resolve_quotes(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per asset class, symbol and date by the resolution rule.

    ``keep`` names further columns to take from the winning line; among equal
    lines the highest value wins.

    A hash aggregate with map-side partial maxima: a symbol holding much of
    the data is reduced within each input partition before any shuffle.
    """
    return (typed.groupBy("asset_class", "market", "symbol", "date")
            .agg(_best_line(keep))
            .select("asset_class", "market", "symbol", "date",
                    *[F.col(f"_best.{c}").alias(c) for c in (*PRICE_FIELDS, *keep)]))


def resolved_quotes(lines: DataFrame, instruments: DataFrame) -> DataFrame:
    """Lines to the resolved quote table."""
    return resolve_quotes(parse_quote_lines(lines, instruments))


def sourced_quotes(lines: DataFrame, instruments: DataFrame) -> DataFrame:
    """The resolved quote table with the ``source_file`` that each row came from."""
    return resolve_quotes(type_lines(tag_lines(lines, instruments)), keep=("source_file",))


def union_quotes(*frames: DataFrame) -> DataFrame:
    """Quote tables joined into one by column name, resolved again where they share a day."""
    return resolve_quotes(reduce(DataFrame.unionByName, frames), keep=("source_file",))


def close_series(quotes: DataFrame, symbol: str) -> DataFrame:
    """Daily close of one instrument, matched by exact (case-sensitive) symbol."""
    return quotes.where(F.col("symbol") == F.lit(symbol)).select("date", "symbol", "market", "close")


def instrument_coverage(lines: DataFrame, instruments: DataFrame,
                        period_first: str, period_last: str) -> DataFrame:
    """Per manifest instrument: history span, days in a period and dirt counts.

    Days are distinct readable dates. ``null_volume_days`` counts dates whose
    resolved line has a volume that is not a number; ``conflicting_days``
    counts dates with two or more differing lines.
    """
    tagged = tag_lines(lines, instruments)
    typed = (tagged.select("asset_class", "symbol",
                           parse_quote_date("date").alias("date"),
                           parse_decimal("open").alias("open"),
                           parse_decimal("high").alias("high"),
                           parse_decimal("low").alias("low"),
                           parse_decimal("close_last").alias("close"),
                           parse_decimal("volume").alias("volume"),
                           is_decimal("volume").alias("_vol_ok"),
                           F.struct("date", "close_last", "volume", "open", "high", "low")
                            .alias("_raw"))
             .where(F.col("date").isNotNull()))
    per_day = (typed.groupBy("asset_class", "symbol", "date")
               .agg(F.max(F.struct(*[F.col(c) for c in RESOLUTION_ORDER], "_vol_ok")).alias("_best"),
                    F.count_distinct("_raw").alias("_variants")))
    in_period = F.col("date").between(F.lit(period_first).cast("date"),
                                      F.lit(period_last).cast("date"))
    per_symbol = (per_day.groupBy("symbol")
                  .agg(F.min("date").alias("first_date"),
                       F.max("date").alias("last_date"),
                       F.count(F.lit(1)).alias("days"),
                       F.sum(in_period.cast("long")).alias("days_in_count_period"),
                       F.sum((~F.col("_best._vol_ok")).cast("long")).alias("null_volume_days"),
                       F.sum((F.col("_variants") > 1).cast("long")).alias("conflicting_days")))
    manifest = instruments.select("asset_class", "symbol")
    return (manifest.join(per_symbol, "symbol", "left")
            .select("asset_class", "symbol", "first_date", "last_date",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("days", "days_in_count_period", "null_volume_days",
                                "conflicting_days")]))
