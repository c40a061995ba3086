"""Stored tables after reloads, models after refits, and sources laid out as folders of part files."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

from epimarket.operators import quotes as Q
from epimarket.plans import counts, models, quotes
from epimarket.plans.context import Job
from epimarket.sources import tables as T
from epimarket.streaming.quotes import stream_quote_files


def _copy(data_dir, scratch) -> str:
    root = os.path.join(scratch, "in")
    os.mkdir(root)
    for name in (*T.COUNT_TABLES, T.INSTRUMENTS, T.QUOTE_LINES):
        shutil.copy(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), root)
    return root


def test_joint_and_single_count_ingest_store_the_same_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    counts.ingest_us_cases(spark, root)
    path = Job(spark, root).path("tables", "covid19_cases_us")
    alone = spark.read.parquet(path).columns
    counts.ingest_counts(spark, root)
    assert spark.read.parquet(path).columns == alone


def test_reload_without_rows_clears_only_its_class(spark, data_dir, scratch):
    root = _copy(data_dir, scratch)
    stocks = quotes.ingest_stocks(spark, root).count()
    assert quotes.ingest_crypto(spark, root).count() > 0
    table = os.path.join(scratch, "none")
    (spark.read.parquet(T.table_path(root, T.QUOTE_LINES)).limit(0).write.parquet(table))
    os.rename(T.table_path(root, T.QUOTE_LINES), os.path.join(scratch, "old"))
    os.rename(table, T.table_path(root, T.QUOTE_LINES))
    assert quotes.ingest_crypto(spark, root).count() == 0
    path = Job(spark, root).path("tables", quotes.QUOTE_TABLE)
    assert spark.read.schema(quotes.QUOTE_SCHEMA).parquet(path).where("asset_class = 'stocks'").count() == stocks


def test_stream_reads_a_table_of_part_files(spark, data_dir, scratch):
    root = _copy(data_dir, scratch)
    path = T.table_path(root, T.QUOTE_LINES)
    os.rename(path, os.path.join(scratch, "one"))
    spark.read.parquet(os.path.join(scratch, "one")).repartition(3).write.parquet(path)
    spark.conf.set("epimarket.output.dir", os.path.join(scratch, "out"))
    try:
        job = Job(spark, root)
        assert stream_quote_files(spark, root).count() == Q.resolved_quotes(job.quote_lines, job.instruments).count() > 0
    finally:
        spark.conf.unset("epimarket.output.dir")


def test_a_missing_model_is_fitted_again_and_others_are_reused(spark, data_dir, scratch):
    spark.conf.set("epimarket.output.dir", scratch)
    try:
        root = os.path.join(data_dir, "sf0.001")
        first = models.train_stock_models(spark, root).collect()
        models.train_crypto_models(spark, root)
        saved = Path(Job(spark, root).path("models", "saved"))
        files = {p: p.stat().st_mtime_ns for p in saved.rglob("*.parquet")}
        gone = next(p.parent for p in files if "asset_class=stocks" in str(p))
        shutil.move(gone, scratch + "/gone")
        assert models.train_stock_models(spark, root).collect() == first
        again = {p: p.stat().st_mtime_ns for p in saved.rglob("*.parquet")}
        assert {p.parent for p in again.keys() - files.keys()} == {gone}
        assert len(again) == len(files) and all(again.get(p, at) == at for p, at in files.items())
    finally:
        spark.conf.unset("epimarket.output.dir")
