"""CSV exports read back exactly, including awkward text."""

from __future__ import annotations

import datetime as dt
import os
from epimarket.plans.quotes import write_instrument_series


def test_every_symbol_comes_back_from_its_export(spark, scratch):
    symbols = ["EUR/USD", "A+B", "100%", "x=y:z", "caf\u00e9 1", " pad ", "_hidden"]
    rows = [(c, m, s, dt.date(2020, 1, d), 1.0) for s in symbols for d in (1, 2)
            for c, m in (("forex", None), ("commodities", "Oil / gas"))]
    quotes = spark.createDataFrame(rows, "asset_class string, market string, symbol string, date date, close double")
    got = {tuple(r) for r in write_instrument_series(spark, quotes, scratch + "/series").collect()}
    assert got == {(c, m, s, 2) for c, m, s, *_ in rows}
