"""Count jobs: wide running-total files to daily per-place, national and world tables.

Every function takes a session and the folder holding the raw tables and
returns a DataFrame. Jobs that store tables write them under the session's
shared folder (see ``epimarket.session.output_root``) and return the rows
read back from storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.operators import counts as C
from epimarket.operators import daily as D
from epimarket.operators.series import (
    FIRST_DAY_WHOLE,
    FIRST_DAY_ZERO,
    count_day_columns,
    distinct_lines,
    unpivot_days,
)
from epimarket.plans.context import Job
from epimarket.sources import store
from epimarket.sources.files import COUNT_FILE_PLACES, scan_count_csv
from epimarket.sources import tables as T

# ---------------------------------------------------------------------------
# Per-line series of the US files (one row per uid and day)


def unpivot_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each US case line as one row per day column holding its running total.

    Copies of a line give one set of rows; null totals stay as nulls.
    """
    lines = T.read_table(spark, root, T.US_CASE_LINES)
    days = [c for _, c in count_day_columns(lines)]
    return unpivot_days(distinct_lines(lines.select("uid", *days)), ["uid"], include_nulls=True)


def _uid_steps(spark: SparkSession, root: str, table: str, first_day: str) -> DataFrame:
    return C.line_increments(T.read_table(spark, root, table), ["uid"], first_day)


def daily_new_from_first(spark: SparkSession, root: str) -> DataFrame:
    """Daily new US cases per line, floored at 0, the line's first day counting 0."""
    return (_uid_steps(spark, root, T.US_CASE_LINES, FIRST_DAY_ZERO)
            .select("uid", "date", "total", "new"))


def daily_new_from_zero(spark: SparkSession, root: str) -> DataFrame:
    """Daily new US deaths per line, floored at 0, the first day counting its whole total."""
    return (_uid_steps(spark, root, T.US_DEATH_LINES, FIRST_DAY_WHOLE)
            .select("uid", "date", "total", "new"))


def daily_change_signed(spark: SparkSession, root: str) -> DataFrame:
    """Signed day-to-day changes of each US case line, so revisions show as negatives."""
    return (_uid_steps(spark, root, T.US_CASE_LINES, FIRST_DAY_ZERO)
            .select("uid", "date", "total", "change"))


# ---------------------------------------------------------------------------
# Keyed count tables (stored)

US_KEY = ["date", "city", "province"]
GLOBAL_KEY = ["date", "country"]


def _store_and_read(job: Job, df: DataFrame, name: str) -> DataFrame:
    """Store a count table. A place's days come one after the other and stay so, which needs no sort and packs well."""
    path = job.path("tables", name)
    store.overwrite_table(df, path)
    return store.scan_table(job.spark, path)


def ingest_us_cases(spark: SparkSession, root: str) -> DataFrame:
    """Store daily US cases per date, city and province (running total, clamped new)."""
    job = Job(spark, root)
    table = C.us_cases(job.table(T.US_CASE_LINES))
    return _store_and_read(job, table, "covid19_cases_us").drop("country")


def ingest_us_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Store daily US deaths per date, city and province; a line's first day counts whole."""
    job = Job(spark, root)
    table = C.us_deaths(job.table(T.US_DEATH_LINES))
    return _store_and_read(job, table, "covid19_deaths_us").drop("country")


def ingest_global_cases(spark: SparkSession, root: str) -> DataFrame:
    """Store daily cases per date and country, differencing each line before summing."""
    job = Job(spark, root)
    table = C.global_counts(job.table(T.GLOBAL_CASE_LINES), "cases")
    return _store_and_read(job, table, "covid19_cases_global")


def ingest_global_deaths(spark: SparkSession, root: str) -> DataFrame:
    """Store daily deaths per date and country, differencing each line before summing."""
    job = Job(spark, root)
    table = C.global_counts(job.table(T.GLOBAL_DEATH_LINES), "deaths")
    return _store_and_read(job, table, "covid19_deaths_global")


def ingest_global_recovered(spark: SparkSession, root: str) -> DataFrame:
    """Store daily recoveries per date and country, read from the recovery file itself."""
    job = Job(spark, root)
    table = C.global_counts(job.table(T.GLOBAL_RECOVERED_LINES), "recovered")
    return _store_and_read(job, table, "covid19_recovered_cases_global")


# Stored table name of each series of the stacked count table.
COUNT_TABLE_NAMES = {
    "cases_us": "covid19_cases_us",
    "deaths_us": "covid19_deaths_us",
    "cases_global": "covid19_cases_global",
    "deaths_global": "covid19_deaths_global",
    "recovered_global": "covid19_recovered_cases_global",
}


def _in_parallel(tasks) -> list:
    """Run independent Spark actions from a few threads; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def write_count_tables(job: Job) -> dict[str, DataFrame]:
    """Store the five keyed count tables as the single ingests do; return each read back in the stacked layout."""
    def one(series, table, level, first_day):
        measure, lines = series.rsplit("_", 1)[0], job.table(table)
        rows = C.us_counts(lines, measure, first_day) if level == "us" else C.global_counts(lines, measure)
        stored = _store_and_read(job, rows, COUNT_TABLE_NAMES[series])
        return series, C.stacked_layout(series, stored, f"{measure}_{level}")
    return dict(_in_parallel([lambda spec=spec: one(*spec) for spec in C.COUNT_SERIES]))


def ingest_counts(spark: SparkSession, root: str, count_files: dict[str, str] | None = None) -> DataFrame:
    """Build and store all five count tables in one job; return their rows stacked.

    Each series is written as its own keyed table (replacing it) and the
    stored tables are read back and stacked in one layout. ``count_files``
    maps names of raw tables to CSV files to read in their place.
    """
    job = Job(spark, root)
    job.use(**{name: scan_count_csv(spark, path, COUNT_FILE_PLACES[name])
               for name, path in (count_files or {}).items()})
    return stack_counts(write_count_tables(job))


def stack_counts(stored: dict[str, DataFrame]) -> DataFrame:
    """The five stored count tables as one: series, date, city, province, country, total, new."""
    return reduce(DataFrame.unionByName, [stored[series] for series, *_ in C.COUNT_SERIES])


# ---------------------------------------------------------------------------
# Daily sums


def state_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily case and death sums per US province, for province-days on both sides."""
    return Job(spark, root).state_daily


def national_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily US case and death sums over all lines, for dates on both sides."""
    return Job(spark, root).national_daily


def global_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily worldwide case and death sums, for dates on both sides."""
    return Job(spark, root).global_daily


def recovered_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily worldwide recovery sums, from the recovery file."""
    return Job(spark, root).recovered_daily


def states_to_national(spark: SparkSession, root: str) -> DataFrame:
    """The per-province daily table re-summed per date, as the models use it."""
    return Job(spark, root).states_to_national


def weekly_case_sums(spark: SparkSession, root: str) -> DataFrame:
    """Weekly new US and global cases on Sunday-start weeks."""
    job = Job(spark, root)
    return D.weekly_case_sums(job.national_daily, job.global_daily)


def province_weekly_new_cases(spark: SparkSession, root: str) -> DataFrame:
    """Weekly new US cases per province and the number of contributing dates."""
    return D.province_weekly_new_cases(Job(spark, root).us_case_steps)


def stack_measures(spark: SparkSession, root: str) -> DataFrame:
    """The national daily measures folded into (date, measure, value) rows."""
    return D.stack_measures(Job(spark, root).national_daily, D.NATIONAL_MEASURES)


# ---------------------------------------------------------------------------
# Data quality and revisions


def validate_count_lines(spark: SparkSession, root: str) -> DataFrame:
    """US count lines that are late, repeated or revised downward, per file and uid."""
    cases = C.line_problems(T.read_table(spark, root, T.US_CASE_LINES), "cases")
    deaths = C.line_problems(T.read_table(spark, root, T.US_DEATH_LINES), "deaths")
    return cases.unionByName(deaths)


def count_revisions_report(spark: SparkSession, root: str) -> DataFrame:
    """Downward revisions of US case totals per province."""
    return C.revisions_by_province(T.read_table(spark, root, T.US_CASE_LINES))


def rebuild_city_changes(spark: SparkSession, root: str) -> DataFrame:
    """Signed daily changes for every US city and province, summed over their lines."""
    return C.city_changes(Job(spark, root).table(T.US_CASE_LINES))


def city_timeline(spark: SparkSession, root: str, city: str = "Unassigned",
                  limit: int = 1000) -> DataFrame:
    """The first ``limit`` signed daily changes of one city name, by date and province.

    The city is matched exactly and not narrowed by province; the filter is
    applied to the raw lines, before the per-line work.
    """
    lines = T.read_table(spark, root, T.US_CASE_LINES).where(F.col("city") == F.lit(city))
    steps = C.line_increments(lines, ["province"], FIRST_DAY_ZERO)
    return (steps.groupBy("date", "province").agg(F.sum("change").alias("change"))
            .orderBy("date", "province").limit(limit))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB, tables registered as views under their names). Each
# states what the query above returns; the tests compare the two.


def _steps_sql(table: str, first_day: str, name: str = "steps") -> str:
    """CTEs ending in ``{name}``: one row per distinct line and non-null day."""
    base = "coalesce(prev, total)" if first_day == FIRST_DAY_ZERO else "coalesce(prev, 0)"
    return f"""
{name}_lines AS (SELECT row_number() OVER () AS line_id, * FROM (SELECT DISTINCT * FROM {table})),
{name}_long AS (
  SELECT * EXCLUDE (day), strptime(substr(day, 3), '%Y_%m_%d')::DATE AS date
  FROM (UNPIVOT {name}_lines ON COLUMNS('^d_[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}$') INTO NAME day VALUE total)
),
{name}_prev AS (
  SELECT *, lag(total) OVER (PARTITION BY line_id ORDER BY date) AS prev FROM {name}_long
),
{name} AS (
  SELECT *, greatest(total - {base}, 0) AS new, total - coalesce(prev, total) AS change
  FROM {name}_prev
)"""


UNPIVOT_COUNTS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM us_case_lines)
SELECT uid, strptime(substr(day, 3), '%Y_%m_%d')::DATE AS date, total
FROM lines UNPIVOT INCLUDE NULLS (total FOR day IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
"""

DAILY_NEW_FROM_FIRST_SQL = f"""WITH {_steps_sql('us_case_lines', FIRST_DAY_ZERO)}
SELECT uid, date, total, new FROM steps"""

DAILY_NEW_FROM_ZERO_SQL = f"""WITH {_steps_sql('us_death_lines', FIRST_DAY_WHOLE)}
SELECT uid, date, total, new FROM steps"""

DAILY_CHANGE_SIGNED_SQL = f"""WITH {_steps_sql('us_case_lines', FIRST_DAY_ZERO)}
SELECT uid, date, total, change FROM steps"""

INGEST_US_CASES_SQL = f"""WITH {_steps_sql('us_case_lines', FIRST_DAY_ZERO)}
SELECT date, city, province, sum(total)::BIGINT AS total_cases_us, sum(new)::BIGINT AS new_cases_us
FROM steps GROUP BY date, city, province"""

INGEST_US_DEATHS_SQL = f"""WITH {_steps_sql('us_death_lines', FIRST_DAY_WHOLE)}
SELECT date, city, province, sum(total)::BIGINT AS total_deaths_us, sum(new)::BIGINT AS new_deaths_us
FROM steps GROUP BY date, city, province"""


def _global_table_sql(table: str, measure: str) -> str:
    return f"""WITH {_steps_sql(table, FIRST_DAY_WHOLE)}
SELECT date, country, sum(total)::BIGINT AS total_{measure}_global,
       sum(new)::BIGINT AS new_{measure}_global
FROM steps GROUP BY date, country"""


INGEST_GLOBAL_CASES_SQL = _global_table_sql("global_cases_lines", "cases")
INGEST_GLOBAL_DEATHS_SQL = _global_table_sql("global_deaths_lines", "deaths")
INGEST_GLOBAL_RECOVERED_SQL = _global_table_sql("global_recovered_lines", "recovered")

INGEST_COUNTS_SQL = f"""WITH {_steps_sql('us_case_lines', FIRST_DAY_ZERO, 'uc')},
{_steps_sql('us_death_lines', FIRST_DAY_WHOLE, 'ud')},
{_steps_sql('global_cases_lines', FIRST_DAY_WHOLE, 'gc')},
{_steps_sql('global_deaths_lines', FIRST_DAY_WHOLE, 'gd')},
{_steps_sql('global_recovered_lines', FIRST_DAY_WHOLE, 'gr')}
SELECT 'cases_us' AS series, date, city, province, country, sum(total)::BIGINT AS total, sum(new)::BIGINT AS new
  FROM uc GROUP BY date, city, province, country
UNION ALL
SELECT 'deaths_us', date, city, province, country, sum(total)::BIGINT, sum(new)::BIGINT
  FROM ud GROUP BY date, city, province, country
UNION ALL
SELECT 'cases_global', date, NULL, NULL, country, sum(total)::BIGINT, sum(new)::BIGINT
  FROM gc GROUP BY date, country
UNION ALL
SELECT 'deaths_global', date, NULL, NULL, country, sum(total)::BIGINT, sum(new)::BIGINT
  FROM gd GROUP BY date, country
UNION ALL
SELECT 'recovered_global', date, NULL, NULL, country, sum(total)::BIGINT, sum(new)::BIGINT
  FROM gr GROUP BY date, country"""

_US_BOTH = f"""{_steps_sql('us_case_lines', FIRST_DAY_ZERO, 'uc')},
{_steps_sql('us_death_lines', FIRST_DAY_WHOLE, 'ud')}"""

_STATE_DAILY_CTE = f"""{_US_BOTH},
c AS (SELECT date, province, sum(total)::BIGINT AS sum_total_cases_us, sum(new)::BIGINT AS sum_new_cases_us
      FROM uc GROUP BY date, province),
d AS (SELECT date, province, sum(total)::BIGINT AS sum_total_deaths_us, sum(new)::BIGINT AS sum_new_deaths_us
      FROM ud GROUP BY date, province),
state_daily AS (
  SELECT c.date, c.province, sum_total_cases_us, sum_new_cases_us, sum_total_deaths_us, sum_new_deaths_us
  FROM c JOIN d ON c.date = d.date AND c.province IS NOT DISTINCT FROM d.province
)"""

STATE_DAILY_SQL = f"WITH {_STATE_DAILY_CTE} SELECT * FROM state_daily"

_NATIONAL_DAILY_CTE = f"""{_US_BOTH},
nc AS (SELECT date, sum(total)::BIGINT AS sum_total_cases_us, sum(new)::BIGINT AS sum_new_cases_us
       FROM uc GROUP BY date),
nd AS (SELECT date, sum(total)::BIGINT AS sum_total_deaths_us, sum(new)::BIGINT AS sum_new_deaths_us
       FROM ud GROUP BY date),
national_daily AS (SELECT * FROM nc JOIN nd USING (date))"""

NATIONAL_DAILY_SQL = f"WITH {_NATIONAL_DAILY_CTE} SELECT * FROM national_daily"

_GLOBAL_DAILY_CTE = f"""{_steps_sql('global_cases_lines', FIRST_DAY_WHOLE, 'gc')},
{_steps_sql('global_deaths_lines', FIRST_DAY_WHOLE, 'gd')},
glc AS (SELECT date, sum(total)::BIGINT AS sum_total_cases_global, sum(new)::BIGINT AS sum_new_cases_global
       FROM gc GROUP BY date),
gld AS (SELECT date, sum(total)::BIGINT AS sum_total_death_global, sum(new)::BIGINT AS sum_new_deaths_global
       FROM gd GROUP BY date),
global_daily AS (SELECT * FROM glc JOIN gld USING (date))"""

GLOBAL_DAILY_SQL = f"WITH {_GLOBAL_DAILY_CTE} SELECT * FROM global_daily"

_RECOVERED_DAILY_CTE = f"""{_steps_sql('global_recovered_lines', FIRST_DAY_WHOLE, 'gr')},
recovered_daily AS (
  SELECT date, sum(total)::BIGINT AS sum_total_recovered_global,
         sum(new)::BIGINT AS sum_new_recovered_global
  FROM gr GROUP BY date)"""

RECOVERED_DAILY_SQL = f"WITH {_RECOVERED_DAILY_CTE} SELECT * FROM recovered_daily"

_STATES_TO_NATIONAL_CTE = f"""{_STATE_DAILY_CTE},
states_to_national AS (
  SELECT date, sum(sum_total_cases_us)::BIGINT AS sum_total_cases_us,
         sum(sum_new_cases_us)::BIGINT AS sum_new_cases_us,
         sum(sum_total_deaths_us)::BIGINT AS sum_total_deaths_us,
         sum(sum_new_deaths_us)::BIGINT AS sum_new_deaths_us
  FROM state_daily GROUP BY date)"""

STATES_TO_NATIONAL_SQL = f"WITH {_STATES_TO_NATIONAL_CTE} SELECT * FROM states_to_national"

FEATURES_CTE = f"""{_STATES_TO_NATIONAL_CTE},
{_GLOBAL_DAILY_CTE},
{_RECOVERED_DAILY_CTE},
features AS (
  SELECT s.date, s.sum_total_cases_us, s.sum_new_cases_us, s.sum_total_deaths_us, s.sum_new_deaths_us,
         g.sum_total_cases_global, g.sum_new_cases_global, g.sum_total_death_global, g.sum_new_deaths_global,
         r.sum_total_recovered_global, r.sum_new_recovered_global
  FROM states_to_national s JOIN global_daily g USING (date) JOIN recovered_daily r USING (date))"""

BUILD_DAILY_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"

WEEKLY_CASE_SUMS_CTE = f"""{_NATIONAL_DAILY_CTE},
{_GLOBAL_DAILY_CTE},
wus AS (SELECT date - CAST(dayofweek(date) AS INTEGER) AS week, sum(sum_new_cases_us)::BIGINT AS sum_new_cases_us,
               count(*)::INTEGER AS days FROM national_daily GROUP BY 1),
wgl AS (SELECT date - CAST(dayofweek(date) AS INTEGER) AS week, sum(sum_new_cases_global)::BIGINT AS sum_new_cases_global
        FROM global_daily GROUP BY 1),
weekly_case_sums AS (
  SELECT coalesce(wus.week, wgl.week) AS week, sum_new_cases_us, sum_new_cases_global,
         coalesce(days, 0)::INTEGER AS days
  FROM wus FULL JOIN wgl ON wus.week = wgl.week)"""

WEEKLY_CASE_SUMS_SQL = f"WITH {WEEKLY_CASE_SUMS_CTE} SELECT * FROM weekly_case_sums"

PROVINCE_WEEKLY_NEW_CASES_SQL = f"""WITH {_steps_sql('us_case_lines', FIRST_DAY_ZERO)}
SELECT date - CAST(dayofweek(date) AS INTEGER) AS week, province, sum(new)::BIGINT AS new_cases_us,
       count(DISTINCT date)::INTEGER AS days
FROM steps GROUP BY 1, 2"""

STACK_MEASURES_SQL = f"""WITH {_NATIONAL_DAILY_CTE}
SELECT date, measure, value::BIGINT AS value FROM (
  SELECT * FROM national_daily UNPIVOT INCLUDE NULLS
  (value FOR measure IN (sum_total_cases_us, sum_new_cases_us, sum_total_deaths_us, sum_new_deaths_us)))"""


def _problems_sql(table: str, label: str) -> str:
    return f"""
{label}_long AS (
  SELECT uid, strptime(substr(day, 3), '%Y_%m_%d')::DATE AS date, total
  FROM (SELECT DISTINCT * FROM {table})
       UNPIVOT INCLUDE NULLS (total FOR day IN (COLUMNS('^d_[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}$')))),
{label}_nn AS (SELECT uid, total, lag(total) OVER (PARTITION BY uid ORDER BY date) AS prev
               FROM {label}_long WHERE total IS NOT NULL),
{label}_shape AS (
  SELECT uid, count(*) FILTER (WHERE total IS NULL)::INTEGER AS null_days FROM {label}_long GROUP BY uid),
{label}_falls AS (SELECT uid, count(*) FILTER (WHERE total < prev)::INTEGER AS falls FROM {label}_nn GROUP BY uid),
{label}_copies AS (SELECT uid, count(*)::INTEGER AS copies FROM {table} GROUP BY uid),
{label}_out AS (
  SELECT '{label}' AS file, c.uid, s.null_days, c.copies, coalesce(f.falls, 0)::INTEGER AS falls
  FROM {label}_copies c JOIN {label}_shape s USING (uid) LEFT JOIN {label}_falls f USING (uid))"""


VALIDATE_COUNT_LINES_SQL = f"""WITH {_problems_sql('us_case_lines', 'cases')},
{_problems_sql('us_death_lines', 'deaths')}
SELECT * FROM (SELECT * FROM cases_out UNION ALL SELECT * FROM deaths_out)
WHERE null_days > 0 OR copies > 1 OR falls > 0"""

COUNT_REVISIONS_REPORT_SQL = f"""WITH {_steps_sql('us_case_lines', FIRST_DAY_ZERO)}
SELECT province, count(*)::BIGINT AS revisions, count(DISTINCT line_id)::BIGINT AS lines,
       sum(prev - total)::BIGINT AS total_drop
FROM steps WHERE total < prev GROUP BY province"""

REBUILD_CITY_CHANGES_SQL = f"""WITH {_steps_sql('us_case_lines', FIRST_DAY_ZERO)}
SELECT date, city, province, sum(total)::BIGINT AS total, sum(change)::BIGINT AS change
FROM steps GROUP BY date, city, province"""

CITY_TIMELINE_SQL = f"""WITH {_steps_sql('us_case_lines', FIRST_DAY_ZERO)}
SELECT date, province, sum(change)::BIGINT AS change
FROM steps WHERE city = 'Unassigned' GROUP BY date, province
ORDER BY date, province LIMIT 1000"""
