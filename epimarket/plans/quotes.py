"""Quote jobs: raw quote lines to the typed, resolved quote table and its views.

The quote table has one row per asset class, symbol and date. It is stored
partitioned by asset class, so one class can be reloaded without touching
the others and readers of one class prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.functions.dates import in_years
from epimarket.operators import quotes as Q
from epimarket.operators.align import first_symbols, label_series as _label_series
from epimarket.operators.rebase import percent_from_midrange as _percent_from_midrange
from epimarket.plans.context import Job
from epimarket.sources import store
from epimarket.sources.files import scan_quote_files, url_decoded

# First and last day of the count files' history; quotes inside it can be
# compared with counts.
COUNT_PERIOD = ("2020-01-22", "2021-11-21")

QUOTE_TABLE = "quotes"
QUOTE_SCHEMA = ("asset_class string, market string, symbol string, date date, open double, "
                "high double, low double, close double, volume double, source_file string")
QUARANTINE_TABLE = "quote_quarantine"


def parse_quote_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every readable line of a listed quote file, typed and tagged; repeats kept."""
    job = Job(spark, root)
    return Q.parse_quote_lines(job.quote_lines, job.instruments)


def quarantine_bad_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote lines ingest rejects, with the reason, written to a quarantine table."""
    job = Job(spark, root)
    rejected = Q.quarantine_lines(job.quote_lines, job.instruments)
    path = job.path("tables", QUARANTINE_TABLE)
    store.overwrite_table(rejected, path)
    return store.scan_table(spark, path).select("source_file", "raw_date", "reason")


def ingest_quotes(spark: SparkSession, root: str, quote_files: str | None = None) -> DataFrame:
    """Load every listed quote file into the quote table, replacing it.

    With ``quote_files``, the lines come from the CSV files in that folder.

    Rejected lines go to the quarantine table. The quote table is written
    partitioned by asset class and sorted by symbol and date within files.
    """
    job = Job(spark, root)
    if quote_files is not None:
        job.use(quote_lines=scan_quote_files(spark, quote_files))
    return store_quotes(job).select(*Q.QUOTE_COLUMNS)


def store_quotes(job: Job) -> DataFrame:
    """Write a job's quote table and quarantine, replacing both; return the stored quotes with their source files."""
    store.overwrite_table(Q.quarantine_lines(job.quote_lines, job.instruments), job.path("tables", QUARANTINE_TABLE))
    path = job.path("tables", QUOTE_TABLE)
    store.overwrite_table(Q.sourced_quotes(job.quote_lines, job.instruments), path, partition_by=["asset_class"],
                          sort_by=["symbol", "date"])
    return store.scan_table(job.spark, path, schema=QUOTE_SCHEMA)


def ingest_class(spark: SparkSession, root: str, asset_class: str, quote_files: str | None = None) -> DataFrame:
    """Load one asset class into the shared quote table, replacing only its rows.

    With ``quote_files``, the lines come from the CSV files in that folder.
    """
    job = Job(spark, root)
    if quote_files is not None:
        job.use(quote_lines=scan_quote_files(spark, quote_files))
    manifest = job.instruments.where(F.col("asset_class") == asset_class)
    rows = Q.sourced_quotes(job.quote_lines, manifest)
    path = job.path("tables", QUOTE_TABLE)
    store.overwrite_partition(rows, path, "asset_class", asset_class, sort_by=["symbol", "date"])
    return (store.scan_table(spark, path, schema=QUOTE_SCHEMA)
            .where(F.col("asset_class") == asset_class).select(*Q.QUOTE_COLUMNS))


def ingest_stocks(spark: SparkSession, root: str) -> DataFrame:
    """Load the stock index files, replacing only the stocks rows."""
    return ingest_class(spark, root, "stocks")


def ingest_crypto(spark: SparkSession, root: str) -> DataFrame:
    """Load the coin files, replacing only the crypto rows; N/A volume becomes null."""
    return ingest_class(spark, root, "crypto")


def ingest_forex(spark: SparkSession, root: str) -> DataFrame:
    """Load the currency-pair files, replacing only the forex rows."""
    return ingest_class(spark, root, "forex")


def ingest_commodities(spark: SparkSession, root: str) -> DataFrame:
    """Load the commodity files of all markets, replacing only the commodities rows."""
    return ingest_class(spark, root, "commodities")


def close_series(spark: SparkSession, root: str, symbol: str | None = None) -> DataFrame:
    """Daily close of one instrument chosen by exact symbol.

    Without a symbol, the stock symbol first in code-point order is used.
    """
    job = Job(spark, root)
    if symbol is None:
        chosen = first_symbols(job.instruments, 1, "stocks")
        return (job.quotes.join(chosen, "symbol", "left_semi")
                .select("date", "symbol", "market", "close"))
    return Q.close_series(job.quotes, symbol)


def instrument_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per instrument: history span, days in the count period, and dirt counts."""
    job = Job(spark, root)
    return Q.instrument_coverage(job.quote_lines, job.instruments, *COUNT_PERIOD)


def percent_from_midrange(spark: SparkSession, root: str) -> DataFrame:
    """Close and open of every instrument as a percent distance from their midrange."""
    job = Job(spark, root)
    return _percent_from_midrange(job.quotes, job.few_instruments)


def label_series(spark: SparkSession, root: str) -> DataFrame:
    """Display label per instrument, falling back to its symbol."""
    return _label_series(Job(spark, root).instruments)


def quotes_in_period(spark: SparkSession, root: str, asset_class: str = "commodities",
                     market: str | None = "Metals", years=(2020, 2021)) -> DataFrame:
    """Resolved quotes of a class (and market) in given years, as the reports filter them."""
    job = Job(spark, root)
    chosen = job.instruments.where(F.col("asset_class") == asset_class)
    if market is not None:
        chosen = chosen.where(F.col("market") == market)
    rows = job.class_quotes(asset_class).join(F.broadcast(chosen.select("symbol"))
                                              if job.few_instruments else chosen.select("symbol"),
                                              "symbol", "left_semi")
    return (rows.where(in_years("date", years))
            .select("symbol", "date", "open", "high", "low", "close", "volume"))


def write_instrument_series(spark: SparkSession, quotes: DataFrame, path: str) -> DataFrame:
    """Write one headed CSV folder of daily close per instrument under ``path``.

    Folders nest as ``asset_class=C/instrument=S`` and, for commodities,
    ``asset_class=commodities/market_group=M/instrument=S``. The first write
    replaces the whole root; the commodity write then adds its own
    partitions. Returns rows per instrument, counted from the written files.
    """
    series = quotes.select("asset_class", "market", "symbol", "date", "close",
                           F.col("symbol").alias("instrument"),
                           F.col("market").alias("market_group"))
    series = series.repartition("asset_class", "symbol")  # one file per instrument, whose history is short
    is_commodity = F.col("asset_class") == "commodities"
    store.export_csv(series.where(~is_commodity)
                     .select("date", "symbol", "market", "close", "asset_class", "instrument"),
                     path, ["asset_class", "instrument"])
    store.export_csv(series.where(is_commodity)
                     .select("date", "symbol", "market", "close", "asset_class", "market_group",
                             "instrument"),
                     path, ["asset_class", "market_group", "instrument"], dynamic=True)
    lines = (spark.read.options(**store.CSV_OPTIONS).option("recursiveFileLookup", "true")
             .schema("date string, symbol string, market string, close string").csv(path))
    folder = F.regexp_extract("_metadata.file_path", r"/asset_class=([^/]*)/", 1)
    return (lines.groupBy(url_decoded(folder).alias("asset_class"), "market", "symbol")
            .agg(F.count(F.lit(1)).alias("rows")))


def export_instrument_series(spark: SparkSession, root: str) -> DataFrame:
    """Write one headed CSV folder of daily close per instrument; return rows per instrument."""
    job = Job(spark, root)
    return write_instrument_series(spark, job.quotes, job.path("exports", "instruments"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names).

_DECIMAL = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"


def _num(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_DECIMAL}) THEN try_cast({col} AS DOUBLE) END"


_QUOTE_DATE = ("CASE WHEN regexp_full_match(q.date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
               "THEN try_strptime(q.date, '%m/%d/%Y')::DATE END")

PARSED_CTE = f"""
parsed_all AS (
  SELECT i.asset_class, i.market, i.symbol, {_QUOTE_DATE} AS date,
         {_num('q.open')} AS open, {_num('q.high')} AS high, {_num('q.low')} AS low,
         {_num('q.close_last')} AS close, {_num('q.volume')} AS volume
  FROM quote_lines q JOIN instruments i ON q.source_file = i.source_file),
parsed AS (SELECT * FROM parsed_all WHERE date IS NOT NULL)"""

QUOTES_CTE = f"""{PARSED_CTE},
quotes AS (
  SELECT asset_class, market, symbol, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_class, symbol, date
      ORDER BY close DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
               low DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM parsed) WHERE rn = 1)"""

PCT_CTE = f"""{QUOTES_CTE},
bases AS (SELECT asset_class, symbol, (max(close) + min(close)) / 2 AS mc,
                 (max(open) + min(open)) / 2 AS mo FROM quotes GROUP BY asset_class, symbol),
pct AS (
  SELECT q.asset_class, q.symbol, q.date,
         CASE WHEN mc <> 0 THEN (q.close - mc) / mc * 100 END AS close_percentage,
         CASE WHEN mo <> 0 THEN (q.open - mo) / mo * 100 END AS open_percentage
  FROM quotes q JOIN bases b USING (asset_class, symbol))"""

PARSE_QUOTE_LINES_SQL = f"""WITH {PARSED_CTE}
SELECT asset_class, market, symbol, date, open, high, low, close, volume FROM parsed"""

QUARANTINE_BAD_QUOTES_SQL = f"""
SELECT q.source_file, q.date AS raw_date,
       CASE WHEN i.source_file IS NULL THEN 'unlisted_file' ELSE 'bad_date' END AS reason
FROM quote_lines q LEFT JOIN instruments i ON q.source_file = i.source_file
WHERE i.source_file IS NULL OR ({_QUOTE_DATE}) IS NULL"""

INGEST_QUOTES_SQL = f"WITH {QUOTES_CTE} SELECT * FROM quotes"
INGEST_STOCKS_SQL = f"WITH {QUOTES_CTE} SELECT * FROM quotes WHERE asset_class = 'stocks'"
INGEST_CRYPTO_SQL = f"WITH {QUOTES_CTE} SELECT * FROM quotes WHERE asset_class = 'crypto'"
INGEST_FOREX_SQL = f"WITH {QUOTES_CTE} SELECT * FROM quotes WHERE asset_class = 'forex'"
INGEST_COMMODITIES_SQL = f"WITH {QUOTES_CTE} SELECT * FROM quotes WHERE asset_class = 'commodities'"

CLOSE_SERIES_SQL = f"""WITH {QUOTES_CTE}
SELECT date, symbol, market, close FROM quotes
WHERE symbol = (SELECT min(symbol) FROM instruments WHERE asset_class = 'stocks')"""

PERCENT_FROM_MIDRANGE_SQL = f"WITH {PCT_CTE} SELECT * FROM pct"

LABEL_SERIES_SQL = """
SELECT symbol, asset_class, coalesce(display_name, symbol) AS label FROM instruments"""

QUOTES_IN_PERIOD_SQL = f"""WITH {QUOTES_CTE}
SELECT symbol, date, open, high, low, close, volume FROM quotes
WHERE asset_class = 'commodities' AND market = 'Metals' AND year(date) IN (2020, 2021)"""

INSTRUMENT_COVERAGE_SQL = f"""WITH {QUOTES_CTE},
raw AS (
  SELECT i.symbol, {_QUOTE_DATE} AS date, q.close_last, q.volume, q.open, q.high, q.low
  FROM quote_lines q JOIN instruments i ON q.source_file = i.source_file),
variants AS (
  SELECT symbol, date, count(*) AS n FROM (
    SELECT DISTINCT symbol, date, close_last, volume, open, high, low FROM raw WHERE date IS NOT NULL)
  GROUP BY symbol, date),
resolved_vol AS (
  SELECT q.symbol, q.date, v.n,
         (SELECT bool_or(coalesce(regexp_full_match(r.volume, {_DECIMAL}), false)) FROM raw r
          WHERE r.symbol = q.symbol AND r.date = q.date
            AND {_num('r.close_last')} IS NOT DISTINCT FROM q.close
            AND {_num('r.open')} IS NOT DISTINCT FROM q.open
            AND {_num('r.high')} IS NOT DISTINCT FROM q.high
            AND {_num('r.low')} IS NOT DISTINCT FROM q.low
            AND {_num('r.volume')} IS NOT DISTINCT FROM q.volume) AS vol_ok
  FROM quotes q JOIN variants v ON q.symbol = v.symbol AND q.date = v.date),
per_symbol AS (
  SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
         count(*) FILTER (WHERE date BETWEEN DATE '{COUNT_PERIOD[0]}' AND DATE '{COUNT_PERIOD[1]}')
           AS days_in_count_period,
         count(*) FILTER (WHERE NOT vol_ok) AS null_volume_days,
         count(*) FILTER (WHERE n > 1) AS conflicting_days
  FROM resolved_vol GROUP BY symbol)
SELECT i.asset_class, i.symbol, p.first_date, p.last_date,
       coalesce(p.days, 0)::BIGINT AS days,
       coalesce(p.days_in_count_period, 0)::BIGINT AS days_in_count_period,
       coalesce(p.null_volume_days, 0)::BIGINT AS null_volume_days,
       coalesce(p.conflicting_days, 0)::BIGINT AS conflicting_days
FROM instruments i LEFT JOIN per_symbol p USING (symbol)"""

EXPORT_INSTRUMENT_SERIES_SQL = f"""WITH {QUOTES_CTE}
SELECT asset_class, market, symbol, count(*)::BIGINT AS rows FROM quotes
GROUP BY asset_class, market, symbol"""
