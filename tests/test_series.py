"""Per-line running totals: golden cases and properties against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from epimarket.operators.counts import line_increments, us_counts
from epimarket.operators.series import (
    FIRST_DAY_WHOLE, FIRST_DAY_ZERO, STRETCH, count_day_columns, daily_place_sums, fall_count, null_day_count)

DAYS = [dt.date(2020, 1, 22) + dt.timedelta(days=i) for i in range(6)]
DAY_COLS = [f"d_{d:%Y_%m_%d}" for d in DAYS]


def _frame(spark, lines):
    """Wide lines (uid, city, province, six day totals); rows are made up for the test."""
    schema = "uid long, city string, province string, " + ", ".join(f"{c} long" for c in DAY_COLS)
    return spark.createDataFrame(lines, schema)


def brute_force(totals, first_day):
    """Expected (day index, total, new, change) rows of one line, by a plain loop."""
    out, prev = [], None
    for i, t in enumerate(totals):
        if t is None:
            continue
        if prev is None:
            new = 0 if first_day == FIRST_DAY_ZERO else max(t, 0)
            change = 0
        else:
            new = max(t - prev, 0)
            change = t - prev
        out.append((i, t, new, change))
        prev = t
    return out


def _steps(spark, lines, first_day):
    rows = (line_increments(_frame(spark, lines), ["uid"], first_day)
            .select("uid", "date", "total", "new", "change").collect())
    return sorted((r.uid, DAYS.index(r.date), r.total, r.new, r.change) for r in rows)


def test_golden_first_day_zero(spark):
    rows = _steps(spark, [(1, "a", "p", 5, 8, 6, 10, None, None)], FIRST_DAY_ZERO)
    assert [r[3] for r in rows] == [0, 3, 0, 4]
    assert [r[4] for r in rows] == [0, 3, -2, 4]


def test_golden_first_day_whole(spark):
    rows = _steps(spark, [(1, "a", "p", 5, 8, 6, 10, None, None)], FIRST_DAY_WHOLE)
    assert [r[3] for r in rows] == [5, 3, 0, 4]
    assert sum(r[3] for r in rows) == 12


def test_nulls_repeats_and_empty_lines(spark):
    lines = [
        (1, "a", "p", None, 3, None, 2, 7, None),         # gaps and a fall across a gap
        (1, "a", "p", None, 3, None, 2, 7, None),         # re-delivered copy
        (2, "b", "p", None, None, None, None, None, None),  # never reported
        (3, None, " p ", 0, 0, 0, 0, 0, 0),               # zeros, odd place names
    ]
    rows = _steps(spark, lines, FIRST_DAY_ZERO)
    assert [r for r in rows if r[0] == 1] == [(1, 1, 3, 0, 0), (1, 3, 2, 0, -1), (1, 4, 7, 5, 5)]
    assert not [r for r in rows if r[0] == 2]
    assert [r[3] for r in rows if r[0] == 3] == [0] * 6


def test_row_counters(spark):
    df = _frame(spark, [(1, "a", "p", 5, None, 4, 4, 3, None)])
    days = count_day_columns(df)
    row = df.select(null_day_count(days).alias("n"), fall_count(days).alias("f")).first()
    assert (row.n, row.f) == (2, 2)


totals = st.lists(st.one_of(st.none(), st.integers(0, 50)), min_size=6, max_size=6)


@settings(max_examples=5, deadline=None)
@given(st.lists(totals, min_size=1, max_size=6), st.sampled_from([FIRST_DAY_ZERO, FIRST_DAY_WHOLE]))
def test_matches_brute_force(spark, lines, first_day):
    wide = [(i, "c", "p", *t) for i, t in enumerate(lines)]
    got = _steps(spark, wide, first_day)
    want = sorted((i, d, t, n, c) for i, tot in enumerate(lines) for d, t, n, c in brute_force(tot, first_day))
    assert got == want
    assert all(r[3] >= 0 for r in got)
    for i, tot in enumerate(lines):
        present = [t for t in tot if t is not None]
        if present:
            assert sum(r[4] for r in got if r[0] == i) == present[-1] - present[0]


def test_place_sums_match_lines_and_move_no_daily_rows(spark):
    """Gaps reach over stretches of days; rows per day are made only after the last shuffle."""
    rng = random.Random(3)
    days = [dt.date(2020, 1, 22) + dt.timedelta(days=i) for i in range(2 * STRETCH + 5)]
    lines = [[rng.randrange(50) if rng.random() < share else None for _ in days] for share in (1, 0.5, 0.03, 0.03, 0)]
    places = ["a", "a", "b", None, "c"]
    df = spark.createDataFrame([(p, *t) for p, t in zip(places, lines)],
                               "city string, " + ", ".join(f"d_{d:%Y_%m_%d} long" for d in days))
    for first_day, measure, column in ((FIRST_DAY_ZERO, "new", 2), (FIRST_DAY_WHOLE, "new", 2), (FIRST_DAY_ZERO, "change", 3)):
        want = {}
        for place, totals in zip(places, lines):
            for step in brute_force(totals, first_day):
                old = want.get((place, days[step[0]]), (0, 0))
                want[place, days[step[0]]] = (old[0] + step[1], old[1] + step[column])
        sums = daily_place_sums(df, ["city"], first_day, measure)
        got = [((r.city, r.date), (r.total, r[measure])) for r in sums.collect()]
        assert len(got) == len(want) and dict(got) == want
    plan = us_counts(df.selectExpr("1L AS uid", "city", "'p' AS province", "'n' AS country", "* EXCEPT (city)"), "cases", FIRST_DAY_ZERO)
    steps = plan._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")
    assert len(steps) == 3 and "date#" in steps[0] and not any("date#" in s for s in steps[1:])
