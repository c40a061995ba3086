"""Quote typing, resolution, quarantine and rebasing on hand-built lines."""

from __future__ import annotations

import datetime as dt

import pytest

from epimarket.operators.quotes import instrument_coverage, quarantine_lines, resolved_quotes
from epimarket.operators.rebase import percent_from_midrange

LINE_SCHEMA = "source_file string, date string, close_last string, volume string, open string, high string, low string"
MANIFEST_SCHEMA = ("instrument_id long, symbol string, asset_class string, market string, "
                   "display_name string, source_file string")


@pytest.fixture()
def manifest(spark):
    # Instruments are made up for the test.
    return spark.createDataFrame([
        (1, "abc_idx", "stocks", None, "ABC", "stocks/abc_idx.csv"),
        (2, "Coin", "crypto", None, None, "crypto/Coin.csv"),
        (3, "ZZMX", "commodities", "Metals", "Zinc", "commodities/Metals/ZZMX.csv"),
    ], MANIFEST_SCHEMA)


@pytest.fixture()
def lines(spark):
    # Quote lines are made up for the test, with the kinds of dirt the files carry.
    return spark.createDataFrame([
        ("stocks/abc_idx.csv", "01/02/2020", "10", "100", "9", "11", "8"),
        ("stocks/abc_idx.csv", "01/02/2020", "10", "100", "9", "11", "8"),      # exact repeat
        ("stocks/abc_idx.csv", "01/03/2020", "12", "100", "9", "11", "8"),
        ("stocks/abc_idx.csv", "01/03/2020", "12", "100", "10", "11", "8"),     # higher open wins
        ("stocks/abc_idx.csv", "1/6/2020", None, "5", "9", "11", "8"),          # null close
        ("stocks/abc_idx.csv", "1/6/2020", "30", "5", "", "11", "8"),           # wins over null close
        ("stocks/abc_idx.csv", "Date", "Close/Last", "Volume", "Open", "High", "Low"),
        ("stocks/abc_idx.csv", "2020-01-07", "1", "1", "1", "1", "1"),
        ("crypto/Coin.csv", "1/6/2020", "-5", "N/A", "1", "1", "1"),
        ("crypto/Coin.csv", "1/7/2020", "5", "N/A", "1", "1", "1"),
        ("crypto/unlisted.csv", "1/7/2020", "5", "1", "1", "1", "1"),
        ("commodities/Metals/ZZMX.csv", "1/7/2020", "-10", "3", "1", "0.5", "2"),
        ("commodities/Metals/ZZMX.csv", "1/8/2020", "30", "3", "1", "0.5", "2"),
    ], LINE_SCHEMA)


def test_resolution(lines, manifest):
    rows = {(r.symbol, r.date): r for r in resolved_quotes(lines, manifest).collect()}
    abc = [rows[("abc_idx", dt.date(2020, 1, d))] for d in (2, 3, 6)]
    assert [(r.close, r.open) for r in abc] == [(10.0, 9.0), (12.0, 10.0), (30.0, None)]
    assert rows[("Coin", dt.date(2020, 1, 6))].volume is None
    assert rows[("ZZMX", dt.date(2020, 1, 7))].market == "Metals"
    assert len(rows) == 7


def test_quarantine(lines, manifest):
    got = sorted((r.source_file, r.raw_date, r.reason) for r in quarantine_lines(lines, manifest).collect())
    assert got == [("crypto/unlisted.csv", "1/7/2020", "unlisted_file"),
                   ("stocks/abc_idx.csv", "2020-01-07", "bad_date"),
                   ("stocks/abc_idx.csv", "Date", "bad_date")]


def test_midrange(lines, manifest):
    pct = {(r.symbol, r.date): r.close_percentage
           for r in percent_from_midrange(resolved_quotes(lines, manifest)).collect()}
    assert [round(pct[("abc_idx", dt.date(2020, 1, d))], 6) for d in (2, 3, 6)] == [-50.0, -40.0, 50.0]
    assert [pct[("ZZMX", dt.date(2020, 1, d))] for d in (7, 8)] == [-200.0, 200.0]
    assert [pct[("Coin", dt.date(2020, 1, d))] for d in (6, 7)] == [None, None]


def test_coverage(lines, manifest):
    rows = {r.symbol: r for r in instrument_coverage(lines, manifest, "2020-01-03", "2020-01-06").collect()}
    abc = rows["abc_idx"]
    assert (abc.days, abc.days_in_count_period, abc.conflicting_days) == (3, 2, 2)
    assert rows["Coin"].null_volume_days == 2
