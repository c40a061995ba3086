"""Pieces shared by the streaming jobs: file sources, batch logs, tables kept up to date, and run control.

A micro-batch's output goes into a folder of its own, named by the batch id.
Spark replays an unfinished batch with the same input after a restart, so a
replay rewrites the same folder: nothing is lost or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from epimarket.sources.store import overwrite_table, scan_table


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema: StructType) -> DataFrame:
    """Parquet arriving in ``folder`` as files or folders of part files whose names match ``file_glob``, as a stream.

    A micro-batch takes whole files up to the session setting
    epimarket.stream.batchBytes (1 GB unless set), and one file at least.
    """
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", spark.conf.get("epimarket.stream.batchBytes", str(1 << 30)))
            .parquet(os.path.join(folder, file_glob)))


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from the checkpoint)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


class BatchLog:
    """Per-batch output folders under one root.

    With ``slots``, batch N shares the folder of batch N - slots, so the log
    stays short; its reader must have taken the older batch in by then.
    """

    def __init__(self, root: str, slots: int | None = None):
        self.root = root
        self.slots = slots

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write (or rewrite, on replay) one batch's rows."""
        slot = batch_id if self.slots is None else batch_id % self.slots
        overwrite_table(df.withColumn("batch_id", F.lit(batch_id).cast("long")), os.path.join(self.root, f"slot={slot}"))

    def read(self, spark: SparkSession, schema: str | StructType) -> DataFrame:
        """All logged rows with their ``batch_id``; empty when nothing was logged yet."""
        struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        return scan_table(spark, self.root, schema=struct.add("batch_id", "long")).drop("slot")


class UpsertedTable:
    """A stored table that a stream brings up to date.

    Batches are logged, and every ``merge_every`` batches the log is merged
    into the table. The merged rows are first staged next to the log and then
    copied over the table. Two small marks say up to which batch rows are
    staged and merged, so that a merge that was cut short is finished, or done
    again, before the next one. Rows that were in the table before the stream
    take part like any others.
    """

    def __init__(self, spark: SparkSession, path: str, work: str, schema: str,
                 combine: Callable[[DataFrame, DataFrame], DataFrame], merge_every: int = 16,
                 partition_by: list[str] | None = None, sort_by: list[str] | None = None):
        """``combine`` makes the new rows from the table's and the logged ones, which also have a ``batch_id``."""
        self.spark, self.path, self.work, self.schema = spark, path, work, schema
        self.combine, self.merge_every = combine, merge_every
        self.layout = {"partition_by": partition_by, "sort_by": sort_by}
        self.log = BatchLog(os.path.join(work, "updates"), slots=merge_every)

    def _mark(self, name: str) -> int:
        row = scan_table(self.spark, os.path.join(self.work, name), schema="batch_id long").first()
        return -1 if row is None else row.batch_id

    def _set_mark(self, name: str, batch_id: int) -> None:
        overwrite_table(self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id")), os.path.join(self.work, name))

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Log one batch, and merge when the log is full."""
        self.log.write(changes, batch_id)
        if batch_id % self.merge_every == self.merge_every - 1:
            self.merge()

    def read(self) -> DataFrame:
        """The table's rows with all logged batches taken in."""
        if self._mark("staged") > self._mark("merged"):
            self.merge()
        stored = scan_table(self.spark, self.path, schema=self.schema)
        changes = self.log.read(self.spark, self.schema).where(F.col("batch_id") > self._mark("merged"))
        ids = changes.agg(F.min("batch_id"), F.max("batch_id")).first()
        if ids[0] is None:
            return stored
        if ids[0] == ids[1] and stored.isEmpty():  # one batch has each key once
            return changes.drop("batch_id")
        return self.combine(stored, changes)

    def merge(self) -> None:
        """Bring the stored table up to date with the log."""
        staging = os.path.join(self.work, "merged_rows")
        staged, merged = self._mark("staged"), self._mark("merged")
        if staged > merged:  # an earlier merge may have stopped while it copied
            self._copy(staging, staged)
            merged = staged
        last = self.log.read(self.spark, self.schema).agg(F.max("batch_id")).first()[0]
        if last is not None and last > merged:
            overwrite_table(self.read(), staging)
            self._set_mark("staged", last)
            self._copy(staging, last)

    def _copy(self, staging: str, batch_id: int) -> None:
        overwrite_table(scan_table(self.spark, staging, schema=self.schema), self.path, **self.layout)
        self._set_mark("merged", batch_id)


def latest_rows(key: list[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A way to combine a table with changes: the last batch that wrote a key wins."""
    def combine(stored: DataFrame, changes: DataFrame) -> DataFrame:
        values = [c for c in stored.columns if c not in key]
        best = F.max_by(F.struct(*values), "batch_id").alias("_row")
        return (stored.withColumn("batch_id", F.lit(-1).cast("long")).unionByName(changes).groupBy(*key).agg(best)
                .select(*key, *[F.col(f"_row.{c}").alias(c) for c in values]))
    return combine
