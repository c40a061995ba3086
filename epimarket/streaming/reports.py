"""The weekly stock-versus-US-cases report, kept current as quote lines arrive.

A stock's rebased close depends on the midrange of its whole history so
far, so a new extreme changes all of its weeks. After each micro-batch the
report is recomputed for the symbols the batch touched, from the quote
table's current state, and their report partitions are replaced; other
symbols' rows stay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.operators.rebase import percent_from_baseline
from epimarket.plans.context import Job
from epimarket.plans.reports import weekly_against_counts
from epimarket.sources import tables as T
from epimarket.sources.store import path_exists
from epimarket.streaming.common import run_until_caught_up
from epimarket.streaming.quotes import QuoteStream, quote_line_stream

REPORT_COLUMNS = ["week", "symbol", "close_percentage", "sum_new_cases_us"]


def stream_weekly_stock_report(spark: SparkSession, root: str, folder: str | None = None,
                               file_glob: str = f"{T.QUOTE_LINES}*.parquet") -> DataFrame:
    """Consume arriving quote lines and return the current weekly stock report."""
    job = Job(spark, root)
    stream = QuoteStream(job, job.path("streams", "stock_report", "quotes"), "stock_report_quotes")
    report_path = job.path("streams", "stock_report", "report")
    # The national calendar is static here; store it once (one row per day).
    hub_path = job.path("streams", "stock_report", "national_daily")
    job.national_daily.write.mode("overwrite").parquet(hub_path)
    hub = spark.read.parquet(hub_path)
    # All classes are tagged, so that only truly unlisted files are rejected; the report takes the stocks.
    manifest = job.instruments.select("source_file", "asset_class", "market", "symbol")

    def on_batch(lines: DataFrame, batch_id: int) -> None:
        winners = stream.process_batch(lines, batch_id, manifest)
        is_stock = F.col("asset_class") == "stocks"
        touched = winners.where(is_stock).select("symbol").distinct()
        current = stream.table().where(is_stock).join(touched, "symbol", "left_semi")
        pct = percent_from_baseline(current, ("close",), "midrange", job.few_instruments)
        report = weekly_against_counts(pct, hub, "sum_new_cases_us").select(*REPORT_COLUMNS)
        (report.repartition("symbol").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
               .partitionBy("symbol").parquet(report_path))

    writer = quote_line_stream(job, folder, file_glob).writeStream.foreachBatch(on_batch)
    run_until_caught_up(writer, os.path.join(job.path("streams", "stock_report"), "checkpoint"))
    schema = "week date, close_percentage double, sum_new_cases_us bigint, symbol string"
    if not path_exists(spark, report_path):
        return spark.createDataFrame([], schema).select(*REPORT_COLUMNS)
    return spark.read.schema(schema).parquet(report_path).select(*REPORT_COLUMNS)
