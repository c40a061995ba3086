"""Model pieces: the split rule, scoring, and per-instrument fits on a planted signal."""

from __future__ import annotations

import datetime as dt
import hashlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from epimarket.operators.boosting import TreeSettings, grow_trees, predict_trees
from epimarket.operators.daily import FEATURES
from epimarket.operators.linear import fit_elastic_net
from epimarket.plans import models as M
from epimarket.plans.context import Job


def test_split_rule(spark):
    rows = [("ABC", dt.date(2020, 1, 22) + dt.timedelta(days=i)) for i in range(200)]
    df = spark.createDataFrame(rows, "symbol string, date date")
    got = {(r.symbol, r.date): r.flag for r in df.select("symbol", "date", M.split_flag().alias("flag")).collect()}
    for (sym, day), flag in got.items():
        digest = hashlib.md5(f"42|{sym}|{day.isoformat()}".encode()).hexdigest()
        assert flag == (digest < "c")
    share = sum(got.values()) / len(got)
    assert 0.6 < share < 0.9


ODD_SYMBOLS = ["EUR/USD", "A+B", "100%", "x=y:z", "caf\u00e9 1"]


def _planted(spark, n_days=160):
    days = [dt.date(2020, 1, 22) + dt.timedelta(days=i) for i in range(n_days)]
    feats = [(d, *[(i * (k + 3)) % 17 + k for k in range(9)], 7) for i, d in enumerate(days)]
    features = spark.createDataFrame(feats, "date date, " + ", ".join(f"{c} long" for c in FEATURES))
    # close follows the first feature for one symbol and is constant for another
    quotes = [("stocks", None, "SIG_idx", d, None, None, None, 10.0 + 3.0 * x, None) for d, x, *_ in feats]
    quotes += [("stocks", None, "FLAT_idx", d, None, None, None, 0.1, None) for d in days]
    quotes += [("forex", "a/b", s, d, None, None, None, float(x), None) for s in ODD_SYMBOLS for d, x, *_ in feats[:40]]
    schema = ("asset_class string, market string, symbol string, date date, open double, high double, "
              "low double, close double, volume double")
    return spark.createDataFrame(quotes, schema), features


@pytest.fixture()
def planted_tables(spark, scratch, monkeypatch):
    """The planted rows served to every model job in place of an input folder."""
    quotes, features = _planted(spark)
    frames = {"quotes": quotes, "features": features}
    monkeypatch.setattr(M, "Job", lambda spark, root, **kw: Job(spark, root, out=scratch, **kw).use(**frames))
    return frames


def test_trees_fit_as_well_as_the_library(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 4)).round(2)
    y = 3 * x[:, 0] + np.where(x[:, 1] > 0, 5, -5) + x[:, 2] ** 2 + rng.normal(size=400) * 0.1
    guess = predict_trees(grow_trees(x[:300], y[:300]), x)
    columns = "a double, b double, c double, d double, close double"
    old, new = (VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(
        spark.createDataFrame([(*map(float, r), float(v)) for r, v in zip(x[own], y[own])], columns))
        for own in (slice(300), slice(300, 400)))
    model = GBTRegressor(labelCol="close", maxIter=20, maxDepth=5, maxBins=32, stepSize=0.1, seed=42).fit(old)
    for table, own in ((old, slice(300)), (new, slice(300, 400))):
        library = np.mean([(r.prediction - r.close) ** 2 for r in model.transform(table).collect()])
        assert np.mean((guess[own] - y[own]) ** 2) < 1.2 * library


def test_linear_fit_is_the_library_fit(spark, planted_tables):
    """Same model once both have run to the end; all instruments take a fixed number of Spark jobs."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 4)) * [1, 50, 3, 0] + [0, 9, 0, 7]
    y = 4 * x[:, 0] - 0.3 * x[:, 1] + 0.01 * x[:, 2] + rng.normal(size=200)
    table = VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(spark.createDataFrame(
        [(*map(float, r), float(v)) for r, v in zip(x, y)], "a double, b double, c double, d double, close double"))
    library = LinearRegression(labelCol="close", maxIter=500, tol=1e-12, regParam=0.2, elasticNetParam=0.9).fit(table)
    slopes, intercept = fit_elastic_net(x, y, 0.2, 0.9, 500, 1e-12)
    assert np.allclose(slopes, library.coefficients.toArray(), atol=1e-5) and abs(intercept - library.intercept) < 1e-4
    assert slopes[2] == slopes[3] == 0
    spark.sparkContext.setJobGroup("linear", "")
    try:
        M.fit_linear_price_model(spark, "")
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("linear")) < 25
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_first_split_is_the_best_one():
    rng = np.random.default_rng(1)
    for _ in range(30):
        x, y = rng.integers(0, 9, (25, 3)).astype(float), rng.integers(0, 9, 25).astype(float)
        top = grow_trees(x, y, TreeSettings(trees=1, depth=1)).iloc[0]
        left = {(f, c): x[:, f] <= c for f in range(3) for c in np.unique(x[:, f])[:-1]}
        error = {k: sum(((y[m] - y[m].mean()) ** 2).sum() for m in (own, ~own)) for k, own in left.items()}
        own = x[:, int(top.feature)] <= top.threshold
        got = sum(((y[m] - y[m].mean()) ** 2).sum() for m in (own, ~own))
        assert abs(got - min(error.values())) < 1e-9 and abs(((y - y.mean()) ** 2).sum() - got - top.gain) < 1e-9


def test_fit_scores_and_reload(spark, planted_tables):
    scores = {r.symbol: r for r in M.train_price_models(spark, "").collect()}
    assert scores["SIG_idx"].r2 > 0.9 and scores["SIG_idx"].train_rows + scores["SIG_idx"].validate_rows == 160
    assert scores["FLAT_idx"].r2 is None and scores["FLAT_idx"].rmse == 0
    assert set(scores) == {"SIG_idx", "FLAT_idx", *ODD_SYMBOLS}
    held_out = {(r.symbol, r.date): r.prediction for r in M.predict_close(spark, "").collect()}
    assert {s for s, _ in held_out} == set(scores)
    every_day = {(r.symbol, r.date): r.prediction for r in M.predict_with_saved_models(spark, "").collect()}
    assert len(every_day) == 160 * len(scores) and all(every_day[k] == p for k, p in held_out.items())
    linear = {r.symbol: r for r in M.fit_linear_price_model(spark, "").collect()}
    assert set(linear) == set(scores) and linear["SIG_idx"].r2 > 0.9


def test_only_changed_instruments_are_fitted_again(spark, planted_tables, scratch):
    M.train_price_models(spark, "")
    files = {p: p.stat().st_mtime_ns for p in Path(scratch, "models", "saved").rglob("*.parquet")}
    table = planted_tables["quotes"]
    planted_tables["quotes"] = table.withColumn("close", F.when(F.col("symbol") == "EUR/USD", 2 * F.col("close")).otherwise(F.col("close")))
    M.train_price_models(spark, "")
    kept = [p for p, at in files.items() if p.exists() and p.stat().st_mtime_ns == at]
    assert len(files) == 2 + len(ODD_SYMBOLS) and {p.parent.name for p in files.keys() - kept} == {"symbol=EUR%2FUSD"}


def test_importance_shares(spark, planted_tables):
    shares = {}
    for r in M.model_feature_importance(spark, "").collect():
        shares.setdefault(r.symbol, {})[r.feature] = r.importance
    assert all(set(own) == set(FEATURES) and 0 <= min(own.values()) for own in shares.values())
    assert set(shares.pop("FLAT_idx").values()) == {0.0}
    assert all(abs(sum(own.values()) - 1) < 1e-9 and own[FEATURES[9]] == 0 for own in shares.values())
    assert max(shares["SIG_idx"], key=shares["SIG_idx"].get) == FEATURES[0]


def test_new_days_are_predicted_by_models_of_old_days(spark, planted_tables, scratch):
    M.train_price_models(spark, "")
    saved = sorted(map(str, Path(scratch, "models", "saved").rglob("*.parquet")))
    first = {(r.symbol, r.date): r for r in M.predict_new_days(spark, "").collect()}
    new_days = {dt.date(2020, 1, 22) + dt.timedelta(days=i) for i in range(120, 160)}
    assert {d for _, d in first} == new_days and len(first) == 40 * (2 + len(ODD_SYMBOLS))
    assert first["EUR/USD", min(new_days)].close is None and first["FLAT_idx", min(new_days)].close == 0.1
    table = planted_tables["quotes"]
    changed = F.when(F.col("date") >= min(new_days), F.lit(-1.0)).otherwise(F.col("close"))
    planted_tables["quotes"] = table.withColumn("close", changed).where("date <> '2020-06-01'")
    second = {(r.symbol, r.date): r for r in M.predict_new_days(spark, "").collect()}
    assert all(second[k].prediction == r.prediction for k, r in first.items()) and len(second) == len(first)
    assert second["FLAT_idx", dt.date(2020, 6, 1)].close is None
    assert sorted(map(str, Path(scratch, "models", "saved").rglob("*.parquet"))) == saved


def test_backtest_uses_only_the_past(spark, planted_tables):
    def run():
        return {(r.symbol, r.quarter): r for r in M.backtest_price_models(spark, "").collect()}
    first = run()
    quarters = [dt.date(2020, 4, 1)]
    assert set(first) == {(s, q) for s in ("SIG_idx", "FLAT_idx") for q in quarters}
    flat, signal = first["FLAT_idx", quarters[0]], first["SIG_idx", quarters[0]]
    assert (flat.train_rows, flat.test_rows, flat.model_rmse, flat.naive_rmse) == (70, 90, 0, 0)
    closes = [10.0 + 3.0 * ((i * 3) % 17) for i in range(160)]
    naive = np.sqrt(np.mean([(closes[69] - c) ** 2 for c in closes[70:]]))
    assert abs(signal.naive_rmse - naive) < 1e-9 and signal.model_rmse < naive / 2


def test_score_formula(spark):
    preds = spark.createDataFrame([("stocks", "X", dt.date(2020, 1, d), float(c), float(p))
                                   for d, c, p in [(1, 1, 1), (2, 2, 2), (3, 3, 4)]], M.PREDICTION_SCHEMA)
    row = M.score(preds).first()
    assert round(row.r2, 6) == 0.5
    assert round(row.rmse, 5) == 0.57735
