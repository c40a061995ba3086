"""Streaming ingest equals batch ingest, whatever the arrival order, across a restart."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest

from epimarket.operators import quotes as Q
from epimarket.plans import counts as PC
from epimarket.plans import quotes as PQ
from epimarket.plans.context import Job
from epimarket.sources.store import overwrite_table
from epimarket.streaming.common import BatchLog, UpsertedTable, latest_rows
from epimarket.streaming.counts import stream_count_files
from epimarket.streaming.quotes import QuoteStream, stream_quote_files
from tests.helpers import canonical, spark_rows


def _split(src: str, dest: str, prefix: str, parts: int, seed: int) -> list[str]:
    """Write the rows of ``src`` shuffled into ``parts`` files; return their paths."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    paths = []
    for i in range(parts):
        chunk = table.take(order[i::parts])
        path = os.path.join(dest, f"{prefix}_{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_quote_stream_with_restart(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    files = _split(os.path.join(root, "quote_lines.parquet"), staged, "quote_lines", 4, 7)
    out = os.path.join(scratch, "out")
    spark.conf.set("epimarket.output.dir", out)
    try:
        for path in files[:2]:
            os.link(path, os.path.join(arrivals, os.path.basename(path)))
        stream_quote_files(spark, root, folder=arrivals).count()
        for path in files[2:]:
            os.link(path, os.path.join(arrivals, os.path.basename(path)))
        got = stream_quote_files(spark, root, folder=arrivals)
        rows = canonical(spark_rows(got)[1])
        assert canonical(spark_rows(PQ.ingest_quotes(spark, root))[1]) == rows
    finally:
        spark.conf.unset("epimarket.output.dir")


def test_count_stream_with_repeats(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    arrivals = os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    _split(os.path.join(root, "us_case_lines.parquet"), arrivals, "us_case_lines", 3, 11)
    # one file arrives twice: its lines must still count once
    first = sorted(os.listdir(arrivals))[0]
    os.link(os.path.join(arrivals, first), os.path.join(arrivals, "us_case_lines_again.parquet"))
    spark.conf.set("epimarket.output.dir", os.path.join(scratch, "out"))
    try:
        got = stream_count_files(spark, root, folder=arrivals)
        rows = canonical(spark_rows(got)[1])
        stored = spark.read.parquet(Job(spark, root).path("tables", "covid19_cases_us")).select(*got.columns)
        assert canonical(spark_rows(stored)[1]) == rows
        assert canonical(spark_rows(PC.ingest_us_cases(spark, root))[1]) == rows
        # The running sums take a few rows per place, not one per place and day.
        state = spark.read.format("statestore").option("operatorId", 0).load(Job(spark, root).path("streams", "us_cases", "checkpoint"))
        assert 0 < state.count() < len(rows) / 10
    finally:
        spark.conf.unset("epimarket.output.dir")


def test_streamed_rows_reach_the_stored_tables_after_a_stop(spark, data_dir, scratch, monkeypatch):
    """The job stops inside a batch, then inside a merge; a restart leaves tables as if it had never stopped."""
    root, arrivals = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "arrivals")
    os.makedirs(arrivals)
    _split(os.path.join(root, "quote_lines.parquet"), arrivals, "quote_lines", 5, 3)
    spark.conf.set("epimarket.output.dir", os.path.join(scratch, "out"))
    spark.conf.set("epimarket.stream.batchBytes", "1")
    job = Job(spark, root)
    stored = job.path("tables", PQ.QUOTE_TABLE)

    class Stop(Exception):
        pass

    def failing(original, when):
        def call(self, *args):
            result = original(self, *args)
            if when(self, *args):
                raise Stop
            return result
        return call

    try:
        want = canonical(spark_rows(Q.resolved_quotes(job.quote_lines, job.instruments))[1])
        old = spark.createDataFrame([("stocks", None, "gone_idx", dt.date(2020, 1, 2), 1.0, 1.0, 1.0, 1.0, 1.0, "old.csv")],
                                    PQ.QUOTE_SCHEMA)
        old.write.partitionBy("asset_class").parquet(stored)  # a row from before the stream
        with monkeypatch.context() as m:
            m.setattr(BatchLog, "write", failing(BatchLog.write, lambda log, rows, batch: batch == 2 and log.slots))
            with pytest.raises(Exception, match="Stop"):
                stream_quote_files(spark, root, folder=arrivals)
        with monkeypatch.context() as m:
            m.setattr(UpsertedTable, "_set_mark", failing(UpsertedTable._set_mark, lambda table, name, batch: name == "staged"))
            with pytest.raises(Stop):
                stream_quote_files(spark, root, folder=arrivals)
        overwrite_table(spark.read.schema(PQ.QUOTE_SCHEMA).parquet(stored).limit(0), stored + "_none")
        overwrite_table(spark.read.parquet(stored + "_none"), stored)  # what a half-finished copy may leave
        got = stream_quote_files(spark, root, folder=arrivals)
        kept = canonical(spark_rows(old.select(*Q.QUOTE_COLUMNS))[1])
        assert canonical(spark_rows(got)[1]) == sorted(want + kept, key=lambda t: tuple((x is None, str(x)) for x in t))
        table = spark.read.schema(PQ.QUOTE_SCHEMA).parquet(stored).select(*Q.QUOTE_COLUMNS)
        assert canonical(spark_rows(table)[1]) == canonical(spark_rows(got)[1])
        rejected = canonical(map(tuple, QuoteStream(job, stored).rejected().collect()))
        assert rejected == canonical(map(tuple, Q.quarantine_lines(job.quote_lines, job.instruments).collect()))
    finally:
        spark.conf.unset("epimarket.output.dir")
        spark.conf.unset("epimarket.stream.batchBytes")


def test_log_slots_are_merged_before_they_are_used_again(spark, scratch):
    table = UpsertedTable(spark, scratch + "/table", scratch + "/work", "k long, v long", latest_rows(["k"]), merge_every=3)
    for batch in range(8):
        table.write(spark.createDataFrame([(batch, batch), (0, batch)], "k long, v long"), batch)
        assert {tuple(r) for r in table.read().collect()} == {(0, batch), *((k, k) for k in range(1, batch + 1))}
    assert len([d for d in os.listdir(scratch + "/work/updates") if d.startswith("slot")]) == 3
    assert {tuple(r) for r in spark.read.parquet(scratch + "/table").collect()} == {(0, 5), *((k, k) for k in range(1, 6))}


def test_job_paths_follow_output_setting(spark, scratch):
    spark.conf.set("epimarket.output.dir", scratch)
    try:
        assert Job(spark, "/data/x").out.startswith(scratch)
    finally:
        spark.conf.unset("epimarket.output.dir")
