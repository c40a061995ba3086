"""US case ingest as a stream of arriving lines.

Each line carries its whole running-total history, so its daily steps are
computed from the line alone. Spark's streaming state drops a line that
arrives again (copies share a uid) and keeps the running sums per city and
province, one row for every few weeks of days. Each micro-batch yields the keys it changed with their current
sums, which replace the rows of those keys in the stored US case table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epimarket.operators.counts import us_sums
from epimarket.operators.series import FIRST_DAY_ZERO, count_day_columns
from epimarket.plans.context import Job
from epimarket.plans.counts import COUNT_TABLE_NAMES
from epimarket.sources import tables as T
from epimarket.streaming.common import UpsertedTable, file_stream, latest_rows, run_until_caught_up

CASE_TABLE_SCHEMA = ("date date, city string, province string, total_cases_us bigint, "
                     "new_cases_us bigint, country string")
CASE_KEY = ["date", "city", "province"]


def stream_count_files(spark: SparkSession, root: str, folder: str | None = None,
                       file_glob: str = f"{T.US_CASE_LINES}*.parquet") -> DataFrame:
    """Ingest arriving US case line files into the stored US case table, and return it."""
    job = Job(spark, root)
    base = job.path("streams", "us_cases")
    table = UpsertedTable(spark, job.path("tables", COUNT_TABLE_NAMES["cases_us"]), base, CASE_TABLE_SCHEMA,
                          latest_rows(CASE_KEY))
    static = job.table(T.US_CASE_LINES)
    days = [c for _, c in count_day_columns(static)]
    lines = file_stream(spark, folder or root, file_glob, static.schema)
    distinct = lines.select("uid", "city", "province", "country", *days).dropDuplicates(["uid"])
    sums = us_sums(distinct, "cases", FIRST_DAY_ZERO)
    run_until_caught_up(sums.writeStream.outputMode("update").foreachBatch(table.write), os.path.join(base, "checkpoint"))
    table.merge()
    return table.read().select(*CASE_KEY, "total_cases_us", "new_cases_us")
