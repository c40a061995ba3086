"""How markets moved: with the epidemic's waves, and with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epimarket.functions.dates import in_period, sunday_week
from epimarket.operators.similarity import closest_series
from epimarket.plans.context import Job
from epimarket.plans.counts import _NATIONAL_DAILY_CTE
from epimarket.plans.quotes import COUNT_PERIOD, QUOTES_CTE

SERIES = ["asset_class", "symbol"]
BLOCK = 500


def find_waves(national: DataFrame) -> DataFrame:
    """Runs of consecutive days on which the seven-day new cases exceed their average over all days.

    One row per wave with its first and last day and its peak, the first day
    with the most seven-day cases. Days that the table lacks add no cases and
    end a wave. The table has one row per day at most, so its windows need no
    partitions.
    """
    week = Window.partitionBy(F.lit(0)).orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    above = (national.select("date", F.sum("sum_new_cases_us").over(week).alias("cases"))
             .withColumn("usual", F.avg("cases").over(Window.partitionBy(F.lit(0)))).where("cases > usual"))
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("date"))
    return (above.withColumn("run", F.date_sub("date", place)).groupBy("run")
            .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"),
                 F.max(F.struct("cases", -F.unix_date("date"), "date"))["date"].alias("peak_date"))
            .select("start_date", "peak_date", "end_date"))


def moves_by_wave(closes: DataFrame, waves: DataFrame) -> DataFrame:
    """Percent change of each instrument's close from before a wave to the wave's peak and end.

    ``closes`` has one non-null close per instrument and day. Each change is
    taken between the latest closes known on the days, so a closed market
    keeps its last one. Instruments without a close during a wave have no row for
    it; without a close above 0 before it, the changes are null.

    The waves' days are put among each instrument's closes, so that one pass
    in order of days finds the latest close for all of them.
    """
    days = F.array(F.date_sub("wave.start_date", 1), "wave.peak_date", "wave.end_date")
    marks = (closes.select(*SERIES).distinct()
             .select(*SERIES, F.explode(waves.agg(F.collect_list(F.struct(*waves.columns))).scalar()).alias("wave"))
             .select(*SERIES, "wave", F.posexplode(days).alias("mark", "date")))
    so_far = Window.partitionBy(*SERIES).orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, 0)
    known = (closes.select(*SERIES, "date", "close").unionByName(marks, allowMissingColumns=True)
             .withColumn("latest", F.max(F.when(F.col("close").isNotNull(), F.struct("date", "close"))).over(so_far)["close"])
             .withColumn("closes", F.count("close").over(so_far)).where("mark IS NOT NULL"))

    def at(mark: int, value: str):
        return F.max(F.when(F.col("mark") == mark, F.col(value)))

    def change(to: str):
        return F.when(F.col("base") > 0, (F.col(to) - F.col("base")) / F.col("base") * 100)

    return (known.groupBy(*SERIES, "wave")
            .agg(at(0, "latest").alias("base"), at(1, "latest").alias("peak"), at(2, "latest").alias("end"),
                 (at(2, "closes") - at(0, "closes")).alias("during")).where("during > 0")
            .select("wave.start_date", "wave.peak_date", "wave.end_date", *SERIES, "base",
                    change("peak").alias("change_to_peak"), change("end").alias("change_to_end")))


def market_moves_by_wave(spark: SparkSession, root: str) -> DataFrame:
    """How each instrument's close moved up to the peak and the end of each wave of US cases."""
    job = Job(spark, root)
    return moves_by_wave(job.quotes.where(F.col("close").isNotNull()), find_waves(job.national_daily))


def weekly_changes(closes: DataFrame) -> DataFrame:
    """Relative change of each instrument's last close of a week from that of the calendar week before.

    A week has none if either close is missing or the earlier isn't above 0.
    """
    before = F.lag(F.struct("week", "close")).over(Window.partitionBy(*SERIES).orderBy("week"))
    return (closes.groupBy(*SERIES, sunday_week("date").alias("week")).agg(F.max_by("close", "date").alias("close"))
            .withColumn("before", before)
            .where((F.date_diff("week", "before.week") == 7) & (F.col("before.close") > 0))
            .select(*SERIES, "week", ((F.col("close") - F.col("before.close")) / F.col("before.close")).alias("change")))


def closest_instruments(spark: SparkSession, root: str) -> DataFrame:
    """For every instrument, the five others whose weekly price changes moved most alike in the count period."""
    job = Job(spark, root)
    changes = weekly_changes(job.quotes.where(in_period("date", *COUNT_PERIOD) & F.col("close").isNotNull()))
    first, last = (sunday_week(F.lit(day).cast("date")) for day in COUNT_PERIOD)
    weeks = F.sequence(first, last, F.expr("INTERVAL 7 DAYS"))
    series = (changes.groupBy(*SERIES).agg(F.map_from_entries(F.collect_list(F.struct("week", "change"))).alias("by_week"))
              .select(*SERIES, F.transform(weeks, lambda week: F.try_element_at("by_week", week)).alias("changes")))
    blocks = job.instruments.agg(F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / BLOCK))).scalar()
    return (closest_series(series, SERIES, "changes", blocks)
            .select(*SERIES, "rank", F.col("peer_asset_class").alias("peer_class"), "peer_symbol", "correlation",
                    F.col("places").alias("weeks")))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).

MARKET_MOVES_BY_WAVE_SQL = f"""WITH {QUOTES_CTE},
{_NATIONAL_DAILY_CTE},
week AS (SELECT a.date, sum(b.sum_new_cases_us) AS cases FROM national_daily a
         JOIN national_daily b ON b.date BETWEEN a.date - 6 AND a.date GROUP BY a.date),
above AS (SELECT date, cases, date - CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS run
          FROM week WHERE cases > (SELECT avg(cases) FROM week)),
waves AS (SELECT min(date) AS start_date, first(date ORDER BY cases DESC, date) AS peak_date, max(date) AS end_date
          FROM above GROUP BY run),
c AS (SELECT asset_class, symbol, date, close FROM quotes WHERE close IS NOT NULL),
known AS (
  SELECT start_date, peak_date, end_date, asset_class, symbol,
         arg_max(close, date) FILTER (WHERE date < start_date) AS base,
         arg_max(close, date) FILTER (WHERE date <= peak_date) AS peak,
         arg_max(close, date) AS last
  FROM waves JOIN c ON date <= end_date GROUP BY ALL HAVING max(date) >= start_date)
SELECT start_date, peak_date, end_date, asset_class, symbol, base,
       CASE WHEN base > 0 THEN (peak - base) / base * 100 END AS change_to_peak,
       CASE WHEN base > 0 THEN (last - base) / base * 100 END AS change_to_end
FROM known"""

CLOSEST_INSTRUMENTS_SQL = f"""WITH {QUOTES_CTE},
closes AS (SELECT asset_class, symbol, date - CAST(dayofweek(date) AS INTEGER) AS week, arg_max(close, date) AS close
           FROM quotes WHERE close IS NOT NULL AND date BETWEEN DATE '{COUNT_PERIOD[0]}' AND DATE '{COUNT_PERIOD[1]}'
           GROUP BY ALL),
changes AS (SELECT a.asset_class, a.symbol, a.week, (a.close - b.close) / b.close AS change
            FROM closes a JOIN closes b ON a.asset_class = b.asset_class AND a.symbol = b.symbol AND b.week = a.week - 7
            WHERE b.close > 0),
pairs AS (SELECT a.asset_class, a.symbol, b.asset_class AS peer_class, b.symbol AS peer_symbol,
                 corr(a.change, b.change) AS correlation, count(*) AS weeks
          FROM changes a JOIN changes b ON a.week = b.week AND (a.asset_class <> b.asset_class OR a.symbol <> b.symbol)
          GROUP BY ALL
          HAVING count(*) >= 26 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT asset_class, symbol,
       CAST(row_number() OVER (PARTITION BY asset_class, symbol
                               ORDER BY round(correlation, 6) DESC, peer_class, peer_symbol) AS INTEGER) AS rank,
       peer_class, peer_symbol, correlation, weeks
FROM pairs QUALIFY rank <= 5"""
