"""Daily and weekly sums of the count series.

Each daily table has at most one row per day column of the count files, so
its size is bounded by the schema, not by the data; joins against such a
table broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epimarket.functions.dates import sunday_week
from epimarket.operators.counts import line_increments
from epimarket.operators.series import FIRST_DAY_WHOLE, FIRST_DAY_ZERO

NATIONAL_MEASURES = ["sum_total_cases_us", "sum_new_cases_us",
                     "sum_total_deaths_us", "sum_new_deaths_us"]
GLOBAL_MEASURES = ["sum_total_cases_global", "sum_new_cases_global",
                   "sum_total_death_global", "sum_new_deaths_global"]
RECOVERED_MEASURES = ["sum_total_recovered_global", "sum_new_recovered_global"]
# The ten model features, in vector order. The global death total keeps its
# singular name, as stored models and reports expect.
FEATURES = NATIONAL_MEASURES + GLOBAL_MEASURES + RECOVERED_MEASURES


def _sums(steps: DataFrame, keys: list[str], total_name: str, new_name: str) -> DataFrame:
    return steps.groupBy(*keys).agg(F.sum("total").alias(total_name),
                                    F.sum("new").alias(new_name))


def us_case_steps(case_lines: DataFrame, keep=("province",)) -> DataFrame:
    """Per-line daily case steps; a line's first day counts 0."""
    return line_increments(case_lines, list(keep), FIRST_DAY_ZERO)


def us_death_steps(death_lines: DataFrame, keep=("province",)) -> DataFrame:
    """Per-line daily death steps; a line's first day counts its whole total."""
    return line_increments(death_lines, list(keep), FIRST_DAY_WHOLE)


def global_steps(lines: DataFrame, keep=("country",)) -> DataFrame:
    """Per-line daily steps of a global file; the first day counts its whole total."""
    return line_increments(lines, list(keep), FIRST_DAY_WHOLE)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null, keeping one copy of each key."""
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    others = [c for c in right.columns if c not in keys]
    return left.join(right, cond, "inner").select(*[left[k] for k in keys],
                                                 *[c for c in left.columns if c not in keys],
                                                 *[right[c] for c in others])


def state_daily(case_steps: DataFrame, death_steps: DataFrame) -> DataFrame:
    """Case and death sums per date and province, for province-days on both sides.

    Inputs are per-line steps (see ``us_case_steps``) carrying ``province``.
    Both sides are aggregated (with map-side partial sums) on (date,
    province) before the join, so the join sees one row per key per side.
    """
    cases = _sums(case_steps, ["date", "province"],
                  "sum_total_cases_us", "sum_new_cases_us")
    deaths = _sums(death_steps, ["date", "province"],
                   "sum_total_deaths_us", "sum_new_deaths_us")
    return _null_safe_join(cases, deaths, ["date", "province"]).select(
        "date", "province", *NATIONAL_MEASURES)


def national_daily(case_steps: DataFrame, death_steps: DataFrame) -> DataFrame:
    """US case and death sums per date over all lines, for dates on both sides."""
    cases = _sums(case_steps, ["date"],
                  "sum_total_cases_us", "sum_new_cases_us")
    deaths = _sums(death_steps, ["date"],
                   "sum_total_deaths_us", "sum_new_deaths_us")
    return cases.join(F.broadcast(deaths), "date").select("date", *NATIONAL_MEASURES)


def global_daily(case_steps: DataFrame, death_steps: DataFrame) -> DataFrame:
    """Worldwide case and death sums per date, for dates on both sides."""
    cases = _sums(case_steps, ["date"],
                  "sum_total_cases_global", "sum_new_cases_global")
    deaths = _sums(death_steps, ["date"],
                   "sum_total_death_global", "sum_new_deaths_global")
    return cases.join(F.broadcast(deaths), "date").select("date", *GLOBAL_MEASURES)


def recovered_daily(recovered_steps: DataFrame) -> DataFrame:
    """Worldwide recovery sums per date, from steps of the recovery file."""
    return _sums(recovered_steps, ["date"],
                 "sum_total_recovered_global", "sum_new_recovered_global")


def states_to_national(state: DataFrame) -> DataFrame:
    """Re-sum a per-province daily table per date."""
    return state.groupBy("date").agg(*[F.sum(c).alias(c) for c in NATIONAL_MEASURES])


def daily_features(states_national: DataFrame, world: DataFrame,
                   recovered: DataFrame) -> DataFrame:
    """The ten features per date present in all three daily tables."""
    return (states_national.join(F.broadcast(world), "date")
            .join(F.broadcast(recovered), "date")
            .select("date", *FEATURES))


def weekly_sum(daily: DataFrame, measure: str, name: str | None = None,
               days_name: str | None = None) -> DataFrame:
    """Sum a daily measure per Sunday-start week; optionally count the dates."""
    aggs = [F.sum(measure).alias(name or measure)]
    if days_name:
        aggs.append(F.count(F.lit(1)).cast("int").alias(days_name))
    return daily.groupBy(sunday_week("date").alias("week")).agg(*aggs)


def weekly_case_sums(national: DataFrame, world: DataFrame) -> DataFrame:
    """Weekly new US and global cases; a side without dates that week is null."""
    us = weekly_sum(national, "sum_new_cases_us", days_name="days")
    gl = weekly_sum(world, "sum_new_cases_global")
    return (us.join(gl, "week", "full")
            .select("week", "sum_new_cases_us", "sum_new_cases_global",
                    F.coalesce("days", F.lit(0)).cast("int").alias("days")))


def province_weekly_new_cases(case_steps: DataFrame) -> DataFrame:
    """Weekly new US cases per province and the number of dates that contributed.

    Lines are first summed per (date, province) with map-side partial sums,
    so the weekly pass sees at most one row per province and day.
    """
    per_day = (case_steps
               .groupBy("date", "province").agg(F.sum("new").alias("new")))
    return (per_day.groupBy(sunday_week("date").alias("week"), "province")
            .agg(F.sum("new").alias("new_cases_us"),
                 F.count(F.lit(1)).cast("int").alias("days")))


def stack_measures(daily: DataFrame, measures: list[str]) -> DataFrame:
    """Fold side-by-side measure columns into (date, measure, value) rows."""
    return daily.unpivot("date", measures, "measure", "value")
