"""Daily and weekly tables, calendars and selections against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from epimarket.operators import align as A
from epimarket.operators import daily as D
from epimarket.plans.context import Job

SAT, SUN, MON, NEXT_SUN = (dt.date(2020, 2, d) for d in (1, 2, 3, 9))
STEPS = "date date, province string, total long, new long"


@pytest.fixture(scope="module")
def sides(spark):
    """Case and death steps: two lines share a province, one has no province, and some days are on one side only."""
    cases = [(SAT, "A", 10, 1), (SAT, "A", 20, 2), (SAT, None, 5, 5), (SUN, "A", 11, 1), (SUN, "B", 7, 7), (MON, "A", 12, 1)]
    deaths = [(SAT, "A", 3, 3), (SAT, None, 1, 1), (SUN, "A", 4, 1), (NEXT_SUN, "A", 9, 5)]
    return spark.createDataFrame(cases, STEPS), spark.createDataFrame(deaths, STEPS)


def rows(df) -> set:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_state_table_holds_province_days_of_both_sides(sides):
    assert rows(D.state_daily(*sides)) == {(SAT, "A", 30, 3, 3, 3), (SAT, None, 5, 5, 1, 1), (SUN, "A", 11, 1, 4, 1)}


def test_national_sums_take_all_lines_but_sums_of_states_do_not(sides):
    assert rows(D.national_daily(*sides)) == {(SAT, 35, 8, 4, 4), (SUN, 18, 8, 4, 1)}
    assert rows(D.states_to_national(D.state_daily(*sides))) == {(SAT, 35, 8, 4, 4), (SUN, 11, 1, 4, 1)}


def test_features_need_the_day_in_all_three_tables(sides):
    states, world = D.states_to_national(D.state_daily(*sides)), D.global_daily(*sides)
    recovered = D.recovered_daily(sides[1].where("date <> '2020-02-01'"))
    assert rows(D.daily_features(states, world, recovered)) == {(SUN, 11, 1, 4, 1, 18, 8, 4, 1, 4, 1)}


def test_weeks_start_on_sunday_and_keep_one_sided_weeks(sides):
    national = D.national_daily(*sides)
    week_before = dt.date(2020, 1, 26)
    weekly = D.weekly_case_sums(national, D.global_daily(*sides).where("date = '2020-02-02'"))
    assert rows(weekly) == {(week_before, 8, None, 1), (SUN, 8, 8, 1)}
    assert rows(D.province_weekly_new_cases(sides[0])) == {
        (week_before, "A", 3, 1), (week_before, None, 5, 1), (SUN, "A", 2, 2), (SUN, "B", 7, 1)}


def test_stacked_measures(sides):
    stacked = D.stack_measures(D.recovered_daily(sides[1]).where("date = '2020-02-01'"), D.RECOVERED_MEASURES)
    assert rows(stacked) == {(SAT, "sum_total_recovered_global", 4), (SAT, "sum_new_recovered_global", 4)}


def test_series_on_a_count_calendar_and_on_an_anchor(spark):
    closes = spark.createDataFrame([("X", SAT, 1.0), ("X", MON, 3.0), ("Y", SAT, 5.0), ("Y", SUN, 6.0), ("Y", MON, 7.0)],
                                   "symbol string, date date, close double")
    symbols = closes.select("symbol").distinct()
    hub = spark.createDataFrame([(SAT,), (SUN,)], "date date")
    assert rows(A.align_on_calendar(closes, symbols, hub, ["close"]).select("symbol", "date", "close")) == {
        ("X", SAT, 1.0), ("X", SUN, None), ("Y", SAT, 5.0), ("Y", SUN, 6.0)}
    # The hub lacks Monday: the anchor keeps its own value there, the other series can't be reached.
    anchor = closes.where("symbol = 'X'")
    assert rows(A.align_on_anchor(closes, symbols, anchor, hub, ["close"]).select("symbol", "date", "close")) == {
        ("X", SAT, 1.0), ("X", MON, 3.0), ("Y", SAT, 5.0), ("Y", MON, None)}
    assert rows(A.cross_filter(closes, hub.union(hub), ["date"]).select("symbol", "date")) == {("X", SAT), ("Y", SAT), ("Y", SUN)}


def test_jobs_with_several_actions_keep_sums_not_lines(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    job = Job(spark, root, reuse=True)
    try:
        assert rows(job.features) == rows(Job(spark, root).features)
        assert rows(job.state_daily) == rows(Job(spark, root).state_daily)
        keys = [{"date", "province"} & set(df.columns) for df in job._persisted]
        for df, key in zip(job._persisted, keys):
            assert "city" not in df.columns and df.count() == df.select(*key).distinct().count()
    finally:
        job.release()
