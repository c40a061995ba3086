"""Raw-file readers give the same rows as the stored line tables."""

from __future__ import annotations

import csv
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from epimarket.plans.counts import ingest_counts
from epimarket.plans.quotes import ingest_quotes, write_instrument_series


def test_each_instrument_gets_one_file(spark, scratch):
    days = [dt.date(2021, 1, 1) + dt.timedelta(i) for i in range(50)]
    quotes = spark.createDataFrame(
        [(c, m, s, d, 1.0) for c, m, s in [("stocks", None, "a_idx"), ("crypto", None, "My Coin"), ("commodities", "Metals", "GoldMX")]
         for d in days], "asset_class string, market string, symbol string, date date, close double").repartition(16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        counted = write_instrument_series(spark, quotes, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(r.symbol, r.rows) for r in counted} == {("a_idx", 50), ("My Coin", 50), ("GoldMX", 50)}
    assert sum(f.endswith(".csv") for _, _, names in os.walk(scratch) for f in names) == 3
