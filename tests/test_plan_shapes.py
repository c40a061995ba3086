"""Relational plans stay in the JVM: no Python evaluation, no pairing of all rows."""

from __future__ import annotations

import os

import pytest

from epimarket.plans import counts, quotes, reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("fn", [counts.national_daily, counts.state_daily, counts.province_weekly_new_cases,
                                quotes.percent_from_midrange, reports.stocks_vs_us_cases,
                                reports.all_instruments_weekly_vs_cases, reports.align_on_counts,
                                reports.align_on_instrument, reports.commodities_vs_cases],
                         ids=lambda f: f.__name__)
def test_plan_has_no_python_or_cross_pairs(spark, data_dir, fn):
    plan = fn(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, op


def test_scan_prunes_columns(spark, data_dir):
    df = quotes.label_series(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<symbol:string,asset_class:string,display_name:string>" in plan


def test_hot_keys_are_combined_before_shuffles(spark, data_dir):
    """Line copies and per-key sums are reduced map-side before each exchange.

    Every exchange of the national daily plan sits on top of a partial
    aggregate, so a group of copies or a province holding a large share of
    lines is combined within each input partition before it moves.
    """
    df = counts.national_daily(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = [ln.strip(" :+-*") for ln in plan.splitlines()]
    checked = 0
    for i, line in enumerate(lines):
        if line.startswith("Exchange hashpartitioning"):
            assert lines[i + 1].startswith("HashAggregate"), lines[i:i + 2]
            checked += 1
    assert checked >= 2
