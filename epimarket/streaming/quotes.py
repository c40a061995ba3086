"""Quote ingest as a stream: quote lines arriving in any order and batching.

Each micro-batch tags and types its lines, logs the rejected ones in a
quarantine and brings the day winners of the batch into the quote table.
Because the resolution rule is a maximum (highest close, then open, high, low,
volume, nulls losing), this gives the same table as loading all lines at once,
whatever the arrival order: a late line replaces a stored day only when it wins
under the rule.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.operators import quotes as Q
from epimarket.plans.context import Job
from epimarket.plans.quotes import QUOTE_SCHEMA, QUOTE_TABLE
from epimarket.sources import tables as T
from epimarket.streaming.common import BatchLog, UpsertedTable, file_stream, run_until_caught_up

QUARANTINE_SCHEMA = "source_file string, raw_date string, reason string"


class QuoteStream:
    """A quote table at ``path`` and a quarantine, fed by a stream of quote lines."""

    def __init__(self, job: Job, path: str, name: str = "quote_stream"):
        self.job = job
        self.root = job.path("streams", name)
        self.quotes = UpsertedTable(job.spark, path, self.root, QUOTE_SCHEMA,
                                    lambda stored, changes: Q.union_quotes(stored, changes.drop("batch_id")),
                                    partition_by=["asset_class"], sort_by=["symbol", "date"])
        self.quarantine = BatchLog(os.path.join(self.root, "quarantine"))
        self.checkpoint = os.path.join(self.root, "checkpoint")

    def process_batch(self, lines: DataFrame, batch_id: int, manifest: DataFrame) -> DataFrame:
        """Take in one batch; return its resolved rows (for callers that react to them)."""
        self.quarantine.write(Q.quarantine_lines(lines, manifest), batch_id)
        winners = Q.sourced_quotes(lines, manifest)
        self.quotes.write(winners, batch_id)
        return winners

    def table(self) -> DataFrame:
        """The quote table: one row per asset class, symbol and date."""
        return self.quotes.read().select(*Q.QUOTE_COLUMNS)

    def rejected(self) -> DataFrame:
        return self.quarantine.read(self.job.spark, QUARANTINE_SCHEMA).drop("batch_id")


def quote_line_stream(job: Job, folder: str | None = None,
                      file_glob: str = f"{T.QUOTE_LINES}*.parquet") -> DataFrame:
    """Quote lines arriving as Parquet files in ``folder`` (default: the input root)."""
    schema = job.quote_lines.schema
    return file_stream(job.spark, folder or job.root, file_glob, schema)


def stream_quote_files(spark: SparkSession, root: str, folder: str | None = None,
                       file_glob: str = f"{T.QUOTE_LINES}*.parquet") -> DataFrame:
    """Ingest arriving quote line files into the stored quote table, and return it.

    Restarting resumes from the checkpoint: finished batches are skipped and
    an unfinished one rewrites its own log folders.
    """
    job = Job(spark, root)
    stream = QuoteStream(job, job.path("tables", QUOTE_TABLE))
    manifest = F.broadcast(Q.manifest_columns(job.instruments)) if job.few_instruments \
        else Q.manifest_columns(job.instruments)
    lines = quote_line_stream(job, folder, file_glob)
    writer = lines.writeStream.foreachBatch(
        lambda batch, batch_id: stream.process_batch(batch, batch_id, manifest))
    run_until_caught_up(writer, stream.checkpoint)
    stream.quotes.merge()
    return stream.table()
