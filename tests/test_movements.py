"""Waves, moves by wave and closest series on small hand-made rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from epimarket.operators.similarity import closest_series
from epimarket.plans import movements

START = dt.date(2020, 3, 1)


def day(n: int) -> dt.date:
    return START + dt.timedelta(n - 1)


def closes(spark, rows):
    return spark.createDataFrame([("x", s, day(d), float(c)) for s, d, c in rows],
                                 "asset_class string, symbol string, date date, close double")


def test_waves_end_on_missing_days_and_peak_on_the_first_highest_day(spark):
    cases = {d: 0 for d in range(1, 41)} | {10: 70, 12: 30, 30: 90}
    del cases[14], cases[33]
    national = spark.createDataFrame([(day(d), n) for d, n in cases.items()], "date date, sum_new_cases_us long")
    got = sorted(tuple(r) for r in movements.find_waves(national).collect())
    # Seven-day cases: 70 from day 10, 100 from day 12 to 16, 30 on 17 and 18, 90 from day 30 to 36.
    assert got == [(day(10), day(12), day(13)), (day(15), day(15), day(16)), (day(30), day(30), day(32)),
                   (day(34), day(34), day(36))]
    assert movements.find_waves(national.where(F.lit(False))).count() == 0


def test_moves_start_from_the_last_close_before_the_wave(spark):
    waves = spark.createDataFrame([(day(10), day(12), day(15)), (day(20), day(20), day(21))],
                                  "start_date date, peak_date date, end_date date")
    rows = [("both", 8, 10), ("both", 12, 8), ("both", 14, 12), ("both", 16, 99),
            ("late", 13, 5), ("late", 20, 10), ("zero", 9, 0), ("zero", 10, 3), ("away", 9, 1), ("away", 16, 2),
            ("shut at the peak", 7, 4), ("shut at the peak", 15, 5)]
    got = {(r.symbol, r.start_date): tuple(r)[5:] for r in movements.moves_by_wave(closes(spark, rows), waves).collect()}
    assert got == {("both", day(10)): (10, -20, 20), ("late", day(10)): (None, None, None), ("late", day(20)): (5, 100, 100),
                   ("zero", day(10)): (0, None, None), ("shut at the peak", day(10)): (4, 0, 25)}


def test_weekly_changes_need_the_calendar_week_before(spark):
    rows = [("a", 1, 50), ("a", 6, 10), ("a", 8, 15), ("a", 22, 30), ("a", 29, 60), ("b", 1, -1), ("b", 8, 2)]
    got = {(r.symbol, r.week): r.change for r in movements.weekly_changes(closes(spark, rows)).collect()}
    assert got == {("a", day(8)): 0.5, ("a", day(29)): 1.0}


@pytest.mark.parametrize("blocks", [1, 4])
def test_closest_series_match_a_comparison_of_all_pairs(spark, blocks):
    rng = np.random.default_rng(3)
    table = rng.normal(size=(24, 12)).round(2)
    table[5] = table[4] * 2  # moves exactly alike
    table[6] = table[4]
    table[7] = 0.1  # never moves
    table[rng.random(table.shape) < 0.15] = np.nan
    table[8, :7] = np.nan  # too short to share eight places
    names = [f"s{i:02}" for i in range(len(table))]
    series = spark.createDataFrame([(n, [None if np.isnan(v) else float(v) for v in row]) for n, row in zip(names, table)],
                                   "name string, changes array<double>")
    want = {}
    for i, one in enumerate(table):
        found = []
        for j, two in enumerate(table):
            both = ~np.isnan(one) & ~np.isnan(two)
            if i != j and both.sum() >= 8 and np.ptp(one[both]) and np.ptp(two[both]):
                found.append((-round(np.corrcoef(one[both], two[both])[0, 1], 6), names[j], int(both.sum())))
        want |= {(names[i], rank + 1, peer, places): -r for rank, (r, peer, places) in enumerate(sorted(found)[:3])}
    rows = closest_series(series, ["name"], "changes", F.lit(blocks), peers=3, least=8).collect()
    assert {(r.name, r["rank"], r.peer_name, r.places): r.correlation for r in rows} == pytest.approx(want, abs=1e-6)
    each = {(r.name, r.peer_name): r.correlation for r in rows}
    assert all(each.get(pair[::-1], value) == value for pair, value in each.items())
