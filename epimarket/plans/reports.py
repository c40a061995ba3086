"""Comparison reports: rebased prices next to new case counts, by day or by week.

All reports rebase each instrument's close to a percent distance from the
midrange of its whole history before any date filter, and relate it to the
count side through the national daily table (the reports' calendar hub).
Weekly reports sum both sides per Sunday-start week separately, then join on
the week, so weekend cases are not lost to non-trading days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.functions.dates import sunday_week
from epimarket.operators import daily as D
from epimarket.operators.align import (
    align_on_anchor,
    align_on_calendar,
    attach_daily,
    cross_filter,
    first_symbols,
    keep_days,
    weekly_series,
)
from epimarket.operators.joins import broadcast_when
from epimarket.operators.rebase import percent_from_baseline
from epimarket.plans.context import Job
from epimarket.plans.counts import (
    _GLOBAL_DAILY_CTE,
    _NATIONAL_DAILY_CTE,
    WEEKLY_CASE_SUMS_CTE,
)
from epimarket.plans.quotes import PCT_CTE
from epimarket.sources.store import overwrite_table, scan_table

# Report periods of the commodity comparison, per market: first and last day
# (the metals sheet keeps the calendar years 2020 and 2021).
COMMODITY_PERIODS = {
    "Energy": ("2020-01-01", "2021-11-22"),
    "Grains": ("2020-01-01", "2021-11-22"),
    "Meats": ("2020-01-01", "2021-11-29"),
    "Metals": ("2020-01-01", "2021-12-31"),
}
# Period of the coin overview.
CRYPTO_OVERVIEW_PERIOD = ("2020-01-01", "2021-12-08")


def class_percentages(job: Job, asset_class: str | None = None) -> DataFrame:
    """Rebased close per instrument (whole-history midrange), optionally for one class."""
    quotes = job.quotes if asset_class is None else job.class_quotes(asset_class)
    return percent_from_baseline(quotes, ("close",), "midrange", job.few_instruments)


def _chosen(job: Job, symbols: DataFrame) -> DataFrame:
    return broadcast_when(symbols.select("symbol"), job.few_instruments)


def weekly_against_counts(pct: DataFrame, daily: DataFrame, count_col: str,
                          keys=("symbol",)) -> DataFrame:
    """Per week and series: summed rebased close over the hub's days, with the week's count.

    Price days are first restricted to the dates of ``daily``; the count is
    summed over all dates of the week, independent of the series' days.
    """
    weekly_prices = weekly_series(keep_days(pct, daily), "close_percentage", list(keys))
    weekly_counts = D.weekly_sum(daily, count_col)
    return (weekly_prices.join(F.broadcast(weekly_counts), "week", "left")
            .select("week", *keys, "close_percentage", count_col))


# ---------------------------------------------------------------------------
# Weekly reports


def stocks_vs_us_cases(spark: SparkSession, root: str) -> DataFrame:
    """Per Sunday week and stock index: summed rebased close and the week's new US cases."""
    job = Job(spark, root)
    return weekly_against_counts(class_percentages(job, "stocks"), job.national_daily,
                                 "sum_new_cases_us")


def stocks_vs_global_cases(spark: SparkSession, root: str) -> DataFrame:
    """Per Sunday week and stock index: summed rebased close and the week's new global cases."""
    job = Job(spark, root)
    return weekly_against_counts(class_percentages(job, "stocks"), job.global_daily,
                                 "sum_new_cases_global")


def company_size_comparison(spark: SparkSession, root: str, with_counts: bool = True) -> DataFrame:
    """Three chosen stock indices week by week, with the week's new US cases.

    The three indices are the stock symbols first in code-point order
    (standing for small, large and all companies).
    """
    job = Job(spark, root)
    chosen = _chosen(job, first_symbols(job.instruments, 3, "stocks"))
    pct = class_percentages(job, "stocks").join(chosen, "symbol", "left_semi")
    out = weekly_against_counts(pct, job.national_daily, "sum_new_cases_us")
    return out if with_counts else out.drop("sum_new_cases_us")


def all_instruments_weekly_vs_cases(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rebased close of every instrument next to weekly new US and global cases."""
    job = Job(spark, root)
    pct = class_percentages(job)
    weekly_prices = weekly_series(keep_days(pct, job.national_daily), "close_percentage",
                                  ["asset_class", "symbol"])
    weekly_counts = D.weekly_case_sums(job.national_daily, job.global_daily)
    return (weekly_prices.join(F.broadcast(weekly_counts), "week", "left")
            .select("week", "asset_class", "symbol", "close_percentage",
                    "sum_new_cases_us", "sum_new_cases_global"))


# ---------------------------------------------------------------------------
# Daily reports


def _daily_against_counts(job: Job, pct: DataFrame) -> DataFrame:
    with_us = attach_daily(pct, job.national_daily, ["sum_new_cases_us"], "inner")
    with_both = attach_daily(with_us, job.global_daily, ["sum_new_cases_global"], "left")
    return with_both.select("date", "symbol", "close_percentage", "sum_new_cases_us",
                            "sum_new_cases_global")


def coin_vs_cases(spark: SparkSession, root: str) -> DataFrame:
    """One coin's daily rebased close next to daily new US and global cases.

    The coin is the crypto symbol first in code-point order; days are those
    both the coin and the national daily table have.
    """
    return _one_coin_against_counts(Job(spark, root))


def _one_coin_against_counts(job: Job) -> DataFrame:
    chosen = _chosen(job, first_symbols(job.instruments, 1, "crypto"))
    pct = class_percentages(job, "crypto").join(chosen, "symbol", "left_semi")
    return _daily_against_counts(job, pct)


def crypto_vs_cases(spark: SparkSession, root: str) -> DataFrame:
    """Every coin's daily rebased close next to daily new US and global cases."""
    job = Job(spark, root)
    return _daily_against_counts(job, class_percentages(job, "crypto"))


def crypto_overview(spark: SparkSession, root: str,
                    period: tuple[str, str] = CRYPTO_OVERVIEW_PERIOD) -> DataFrame:
    """All coins' rebased closes on the anchor coin's calendar over a period, without counts.

    The anchor (first crypto symbol) has a row on each of its days in the
    period; another coin has a row on such a day only when the national
    daily table has the date and the coin has a quote.
    """
    job = Job(spark, root)
    pct = class_percentages(job, "crypto")
    anchor = _chosen(job, first_symbols(job.instruments, 1, "crypto"))
    anchor_rows = (pct.join(anchor, "symbol", "left_semi")
                   .where(F.col("date").between(F.lit(period[0]).cast("date"),
                                                F.lit(period[1]).cast("date"))))
    others = (pct.join(anchor, "symbol", "left_anti")
              .join(F.broadcast(anchor_rows.select("date")), "date", "left_semi"))
    others = keep_days(others, job.national_daily)
    return (anchor_rows.unionByName(others)
            .select("date", "symbol", "close_percentage"))


def commodities_vs_cases(spark: SparkSession, root: str,
                         periods: dict | None = None) -> DataFrame:
    """Per commodity market: its commodities' rebased closes on an anchor's calendar.

    The anchor of a market is its symbol first in code-point order. Each of
    the anchor's days in the market's period gives an anchor row (with the
    day's new US cases, null when the national table lacks the date) and, for
    every other symbol of the market with a quote that day, a row when the
    national table has the date.
    """
    job = Job(spark, root)
    periods = periods or COMMODITY_PERIODS
    period_rows = spark.createDataFrame(
        [(m, a, b) for m, (a, b) in periods.items()], "market string, first string, last string")
    anchors = (job.instruments.where(F.col("asset_class") == "commodities")
               .groupBy("market").agg(F.min("symbol").alias("anchor"))
               .join(period_rows, "market"))
    pct = (percent_from_baseline(job.class_quotes("commodities"), ("close",), "midrange",
                                 job.few_instruments)
           .join(broadcast_when(anchors, job.few_instruments), "market"))
    anchor_rows = pct.where((F.col("symbol") == F.col("anchor")) &
                            F.col("date").between(F.col("first").cast("date"),
                                                  F.col("last").cast("date")))
    anchor_rows = attach_daily(anchor_rows, job.national_daily, ["sum_new_cases_us"], "left")
    anchor_days = anchor_rows.select("market", "date")
    others = (pct.where(F.col("symbol") != F.col("anchor"))
              .join(anchor_days, ["market", "date"], "left_semi"))
    others = attach_daily(others, job.national_daily, ["sum_new_cases_us"], "inner")
    cols = ["market", "date", "symbol", "close_percentage", "sum_new_cases_us"]
    return anchor_rows.select(*cols).unionByName(others.select(*cols))


# ---------------------------------------------------------------------------
# Calendar alignment


def align_on_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every coin's rebased close on the US count calendar, null where a coin lacks a day."""
    job = Job(spark, root)
    symbols = job.instruments.where(F.col("asset_class") == "crypto").select("symbol")
    aligned = align_on_calendar(class_percentages(job, "crypto"), symbols,
                                job.national_daily, ["close_percentage"])
    return (attach_daily(aligned, job.national_daily, ["sum_new_cases_us"], "inner")
            .select("date", "symbol", "close_percentage", "sum_new_cases_us"))


def align_on_instrument(spark: SparkSession, root: str) -> DataFrame:
    """All stock indices on the anchor index's calendar, reached through the US count calendar."""
    job = Job(spark, root)
    pct = class_percentages(job, "stocks")
    symbols = job.instruments.where(F.col("asset_class") == "stocks").select("symbol")
    anchor_rows = pct.join(_chosen(job, first_symbols(job.instruments, 1, "stocks")),
                           "symbol", "left_semi")
    aligned = align_on_anchor(pct, symbols, anchor_rows.select("symbol", "date"),
                              job.national_daily, ["close_percentage"])
    return (attach_daily(aligned, job.national_daily, ["sum_new_cases_us"], "left")
            .select("date", "symbol", "close_percentage", "sum_new_cases_us"))


def cross_filter_days(spark: SparkSession, root: str, weeks: Sequence[dt.date] | None = None) -> DataFrame:
    """The daily coin report restricted to the ``weeks`` (Sundays) that a user picked in the weekly stock report.

    Without a pick, the surge weeks are taken: those of the weekly
    stock-versus-US-cases report whose new US cases exceed its average week.
    Both reports use the same national daily table, which is stored first so
    that the count files are read once.
    """
    job = Job(spark, root)
    hub = job.path("reports", "national_daily")
    overwrite_table(job.national_daily, hub)
    job.use(national_daily=scan_table(spark, hub))
    if weeks is None:
        report = weekly_against_counts(class_percentages(job, "stocks"), job.national_daily, "sum_new_cases_us")
        cases = report.select("week", "sum_new_cases_us").distinct()
        selection = cases.where(F.col("sum_new_cases_us") > cases.agg(F.avg("sum_new_cases_us")).scalar()).select("week")
    else:
        selection = spark.createDataFrame([(w,) for w in weeks], "week date")
    daily = _one_coin_against_counts(job).withColumn("week", sunday_week("date"))
    return cross_filter(daily, selection, ["week"]).drop("week")


def price_case_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument: correlation of its weekly rebased close with weekly new US cases.

    Built on the full weekly comparison (every instrument, Sunday weeks, days
    of the national calendar). ``weeks`` counts the weeks with a value on
    both sides; ``correlation`` is Pearson's r over them, null when either
    side is constant or fewer than two weeks exist.
    """
    weekly = all_instruments_weekly_vs_cases(spark, root).where(
        F.col("close_percentage").isNotNull() & F.col("sum_new_cases_us").isNotNull())
    return (weekly.groupBy("asset_class", "symbol")
            .agg(F.count(F.lit(1)).alias("weeks"),
                 F.corr("close_percentage", F.col("sum_new_cases_us").cast("double"))
                  .alias("correlation"))
            .select("asset_class", "symbol", "weeks",
                    F.when(F.isnan("correlation"), None).otherwise(F.col("correlation"))
                     .alias("correlation")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).

_HUBS = f"""{_NATIONAL_DAILY_CTE},
{_GLOBAL_DAILY_CTE}"""

STOCKS_VS_US_CASES_SQL = f"""WITH {PCT_CTE}, {_NATIONAL_DAILY_CTE},
kept AS (SELECT p.* FROM pct p WHERE p.asset_class = 'stocks' AND p.date IN (SELECT date FROM national_daily)),
wp AS (SELECT date - CAST(dayofweek(date) AS INTEGER) AS week, symbol, sum(close_percentage) AS close_percentage
       FROM kept GROUP BY 1, 2),
wc AS (SELECT date - CAST(dayofweek(date) AS INTEGER) AS week, sum(sum_new_cases_us)::BIGINT AS sum_new_cases_us
       FROM national_daily GROUP BY 1)
SELECT wp.week, wp.symbol, wp.close_percentage, wc.sum_new_cases_us FROM wp LEFT JOIN wc USING (week)"""

STOCKS_VS_GLOBAL_CASES_SQL = f"""WITH {PCT_CTE}, {_GLOBAL_DAILY_CTE},
kept AS (SELECT p.* FROM pct p WHERE p.asset_class = 'stocks' AND p.date IN (SELECT date FROM global_daily)),
wp AS (SELECT date - CAST(dayofweek(date) AS INTEGER) AS week, symbol, sum(close_percentage) AS close_percentage
       FROM kept GROUP BY 1, 2),
wc AS (SELECT date - CAST(dayofweek(date) AS INTEGER) AS week,
              sum(sum_new_cases_global)::BIGINT AS sum_new_cases_global FROM global_daily GROUP BY 1)
SELECT wp.week, wp.symbol, wp.close_percentage, wc.sum_new_cases_global FROM wp LEFT JOIN wc USING (week)"""

COMPANY_SIZE_COMPARISON_SQL = f"""WITH {PCT_CTE}, {_NATIONAL_DAILY_CTE},
chosen AS (SELECT symbol FROM instruments WHERE asset_class = 'stocks' ORDER BY symbol LIMIT 3),
kept AS (SELECT p.* FROM pct p WHERE p.asset_class = 'stocks' AND p.symbol IN (SELECT symbol FROM chosen)
         AND p.date IN (SELECT date FROM national_daily)),
wp AS (SELECT date - CAST(dayofweek(date) AS INTEGER) AS week, symbol, sum(close_percentage) AS close_percentage
       FROM kept GROUP BY 1, 2),
wc AS (SELECT date - CAST(dayofweek(date) AS INTEGER) AS week, sum(sum_new_cases_us)::BIGINT AS sum_new_cases_us
       FROM national_daily GROUP BY 1)
SELECT wp.week, wp.symbol, wp.close_percentage, wc.sum_new_cases_us FROM wp LEFT JOIN wc USING (week)"""

ALL_INSTRUMENTS_WEEKLY_VS_CASES_SQL = f"""WITH {PCT_CTE}, {WEEKLY_CASE_SUMS_CTE},
kept AS (SELECT p.* FROM pct p WHERE p.date IN (SELECT date FROM national_daily)),
wp AS (SELECT date - CAST(dayofweek(date) AS INTEGER) AS week, asset_class, symbol,
              sum(close_percentage) AS close_percentage FROM kept GROUP BY 1, 2, 3)
SELECT wp.week, wp.asset_class, wp.symbol, wp.close_percentage, w.sum_new_cases_us, w.sum_new_cases_global
FROM wp LEFT JOIN weekly_case_sums w USING (week)"""

_COIN_DAILY = """
SELECT p.date, p.symbol, p.close_percentage, n.sum_new_cases_us, g.sum_new_cases_global
FROM pct p JOIN national_daily n USING (date) LEFT JOIN global_daily g USING (date)
WHERE p.asset_class = 'crypto'"""

COIN_VS_CASES_SQL = f"""WITH {PCT_CTE}, {_HUBS}
{_COIN_DAILY} AND p.symbol = (SELECT min(symbol) FROM instruments WHERE asset_class = 'crypto')"""

CRYPTO_VS_CASES_SQL = f"""WITH {PCT_CTE}, {_HUBS}
{_COIN_DAILY}"""

CRYPTO_OVERVIEW_SQL = f"""WITH {PCT_CTE}, {_NATIONAL_DAILY_CTE},
anchor AS (SELECT min(symbol) AS symbol FROM instruments WHERE asset_class = 'crypto'),
arows AS (SELECT p.date, p.symbol, p.close_percentage FROM pct p
          WHERE p.asset_class = 'crypto' AND p.symbol = (SELECT symbol FROM anchor)
            AND p.date BETWEEN DATE '{CRYPTO_OVERVIEW_PERIOD[0]}' AND DATE '{CRYPTO_OVERVIEW_PERIOD[1]}')
SELECT * FROM arows
UNION ALL
SELECT p.date, p.symbol, p.close_percentage FROM pct p
WHERE p.asset_class = 'crypto' AND p.symbol <> (SELECT symbol FROM anchor)
  AND p.date IN (SELECT date FROM arows) AND p.date IN (SELECT date FROM national_daily)"""

_PERIOD_VALUES = ", ".join(f"('{m}', DATE '{a}', DATE '{b}')" for m, (a, b) in COMMODITY_PERIODS.items())

COMMODITIES_VS_CASES_SQL = f"""WITH {PCT_CTE}, {_NATIONAL_DAILY_CTE},
periods(market, first, last) AS (VALUES {_PERIOD_VALUES}),
anchors AS (SELECT market, min(symbol) AS anchor FROM instruments WHERE asset_class = 'commodities'
            GROUP BY market),
cp AS (SELECT q.market, p.date, p.symbol, p.close_percentage FROM pct p
       JOIN (SELECT DISTINCT asset_class, symbol, market FROM quotes) q USING (asset_class, symbol)
       WHERE p.asset_class = 'commodities'),
arows AS (SELECT cp.* FROM cp JOIN anchors a ON cp.market = a.market AND cp.symbol = a.anchor
          JOIN periods pr ON pr.market = cp.market WHERE cp.date BETWEEN pr.first AND pr.last)
SELECT a.market, a.date, a.symbol, a.close_percentage, n.sum_new_cases_us
FROM arows a LEFT JOIN national_daily n USING (date)
UNION ALL
SELECT cp.market, cp.date, cp.symbol, cp.close_percentage, n.sum_new_cases_us
FROM cp JOIN anchors an ON cp.market = an.market AND cp.symbol <> an.anchor
JOIN national_daily n USING (date)
WHERE (cp.market, cp.date) IN (SELECT market, date FROM arows)"""

ALIGN_ON_COUNTS_SQL = f"""WITH {PCT_CTE}, {_NATIONAL_DAILY_CTE},
grid AS (SELECT i.symbol, n.date, n.sum_new_cases_us
         FROM (SELECT symbol FROM instruments WHERE asset_class = 'crypto') i, national_daily n)
SELECT g.date, g.symbol, p.close_percentage, g.sum_new_cases_us
FROM grid g LEFT JOIN pct p ON p.symbol = g.symbol AND p.date = g.date AND p.asset_class = 'crypto'"""

ALIGN_ON_INSTRUMENT_SQL = f"""WITH {PCT_CTE}, {_NATIONAL_DAILY_CTE},
anchor AS (SELECT min(symbol) AS symbol FROM instruments WHERE asset_class = 'stocks'),
sp AS (SELECT * FROM pct WHERE asset_class = 'stocks'),
days AS (SELECT date FROM sp WHERE symbol = (SELECT symbol FROM anchor)),
grid AS (SELECT i.symbol, d.date FROM (SELECT symbol FROM instruments WHERE asset_class = 'stocks') i, days d)
SELECT g.date, g.symbol,
       CASE WHEN g.symbol = (SELECT symbol FROM anchor) OR n.date IS NOT NULL THEN sp.close_percentage END
         AS close_percentage,
       n.sum_new_cases_us
FROM grid g LEFT JOIN sp ON sp.symbol = g.symbol AND sp.date = g.date
LEFT JOIN national_daily n ON n.date = g.date"""

CROSS_FILTER_DAYS_SQL = f"""WITH {PCT_CTE}, {_HUBS},
kept AS (SELECT p.* FROM pct p WHERE p.asset_class = 'stocks' AND p.date IN (SELECT date FROM national_daily)),
wc AS (SELECT date - CAST(dayofweek(date) AS INTEGER) AS week, sum(sum_new_cases_us) AS cases
       FROM national_daily GROUP BY 1),
report_weeks AS (SELECT DISTINCT wc.week, wc.cases FROM wc
                 WHERE wc.week IN (SELECT date - CAST(dayofweek(date) AS INTEGER) FROM kept)),
weeks AS (SELECT week FROM report_weeks WHERE cases > (SELECT avg(cases) FROM report_weeks)),
coin AS ({_COIN_DAILY} AND p.symbol = (SELECT min(symbol) FROM instruments WHERE asset_class = 'crypto'))
SELECT * FROM coin WHERE date - CAST(dayofweek(date) AS INTEGER) IN (SELECT week FROM weeks)"""

PRICE_CASE_CORRELATION_SQL = f"""WITH w AS ({ALL_INSTRUMENTS_WEEKLY_VS_CASES_SQL})
SELECT asset_class, symbol, count(*)::BIGINT AS weeks,
       CASE WHEN isnan(corr(close_percentage, sum_new_cases_us::DOUBLE)) THEN NULL
            ELSE corr(close_percentage, sum_new_cases_us::DOUBLE) END AS correlation
FROM w WHERE close_percentage IS NOT NULL AND sum_new_cases_us IS NOT NULL
GROUP BY asset_class, symbol"""
