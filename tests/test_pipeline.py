"""The end-to-end run stores every stage and is stable under a rerun."""

from __future__ import annotations

import os

from epimarket.plans import models, pipeline
from epimarket.plans.context import Job
from tests.helpers import canonical, duckdb_rows


def _files(folder):
    return {os.path.join(top, f) for top, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_run_all_and_rerun(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    spark.conf.set("epimarket.output.dir", scratch)
    try:
        first = [tuple(r) for r in pipeline.run_all(spark, root).collect()]
        # every instrument with training and validation rows gets one score row
        _, split = duckdb_rows(root, f"SELECT symbol, bool_or(is_train), bool_or(NOT is_train) "
                                     f"FROM ({models.SPLIT_TRAIN_VALIDATE_SQL}) GROUP BY symbol")
        expected = sorted(s for s, t, v in split if t and v)
        assert sorted(r[1] for r in first) == expected
        assert all(r[5] >= 0 and (r[4] is None or r[4] <= 1) for r in first)
        saved = _files(Job(spark, root).path("models", "saved"))
        second = [tuple(r) for r in pipeline.run_all(spark, root).collect()]
        assert canonical(first) == canonical(second)
        assert saved and _files(Job(spark, root).path("models", "saved")) == saved
        for table in ("covid19_cases_us", "covid19_recovered_cases_global", "quotes", "daily_features"):
            assert os.path.isdir(Job(spark, root).path("tables", table))
        # predictions: reloaded models agree with the held-out predictions, which give the rmse
        held_out = {(r.symbol, r.date): r for r in models.predict_close(spark, root).collect()}
        every_day = {(r.symbol, r.date): r.prediction
                     for r in models.predict_with_saved_models(spark, root).collect()}
        assert held_out and all(abs(every_day[k] - r.prediction) < 1e-9 for k, r in held_out.items())
        for asset_class, symbol, _, validate_rows, _, rmse in first:
            errs = [(r.prediction - r.close) ** 2 for (s, _), r in held_out.items() if s == symbol]
            assert len(errs) == validate_rows
            assert abs((sum(errs) / len(errs)) ** 0.5 - rmse) < 1e-6
        preview = [(r.symbol, r.date) for r in models.preview_predictions(spark, root).collect()]
        assert preview == sorted(held_out)[:100]
    finally:
        spark.conf.unset("epimarket.output.dir")
