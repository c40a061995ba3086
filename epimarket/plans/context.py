"""Shared state of one job over one input root.

A job reads the raw tables and builds the frames that several outputs share
(per-line steps of each count file, resolved quotes, the daily tables).
Within one query plan Spark reuses identical exchanges on its own. A job that
runs several actions (writes, exports, model fits) sets ``reuse`` so those
frames are persisted once and released at the end.
"""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epimarket.operators import daily as D
from epimarket.operators.joins import fits_broadcast
from epimarket.operators.quotes import resolved_quotes
from epimarket.session import output_root
from epimarket.sources import tables as T


class Job:
    """Lazily built inputs and intermediates for one input root."""

    def __init__(self, spark: SparkSession, root: str, out: str | None = None,
                 reuse: bool = False):
        self.spark = spark
        self.root = root
        self.reuse = reuse
        self._out = out
        self._persisted: list[DataFrame] = []

    # -- locations ---------------------------------------------------------
    @property
    def out(self) -> str:
        """Folder for this job's written tables and exports."""
        if self._out is None:
            tag = hashlib.sha1(os.path.abspath(self.root).encode()).hexdigest()[:10]
            self._out = output_root(self.spark, f"run-{tag}")
        return self._out

    def path(self, *parts: str) -> str:
        return os.path.join(self.out, *parts)

    # -- raw tables --------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """A raw table: the frame given to ``use`` under its name, else its Parquet image."""
        return self.__dict__[name] if name in self.__dict__ else T.read_table(self.spark, self.root, name)

    @property
    def instruments(self) -> DataFrame:
        return self.table(T.INSTRUMENTS)

    @property
    def quote_lines(self) -> DataFrame:
        return self.table(T.QUOTE_LINES)

    @cached_property
    def few_instruments(self) -> bool:
        """True when the manifest is small enough to broadcast per-instrument tables."""
        return fits_broadcast(self.instruments)

    def keep(self, df: DataFrame) -> DataFrame:
        """Persist a frame that several actions of this job read."""
        if not self.reuse:
            return df
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def use(self, **frames: DataFrame) -> "Job":
        """Serve some raw tables or intermediates from given frames (CSV files, stored tables) instead of building them."""
        for name, df in frames.items():
            self.__dict__[name] = df
        return self

    def release(self) -> None:
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # -- count steps -------------------------------------------------------
    @cached_property
    def us_case_steps(self) -> DataFrame:
        return D.us_case_steps(self.table(T.US_CASE_LINES), ("city", "province"))

    @cached_property
    def us_death_steps(self) -> DataFrame:
        return D.us_death_steps(self.table(T.US_DEATH_LINES), ("city", "province"))

    def _province_sums(self, steps: DataFrame) -> DataFrame:
        """The steps; for a job with several actions, their kept sums per date and province.

        The steps have one row per line and day, far too many to keep. Daily
        tables built from the sums are the same.
        """
        if not self.reuse:
            return steps
        return self.keep(steps.groupBy("date", "province").agg(F.sum("total").alias("total"), F.sum("new").alias("new")))

    @cached_property
    def us_case_sums(self) -> DataFrame:
        return self._province_sums(self.us_case_steps)

    @cached_property
    def us_death_sums(self) -> DataFrame:
        return self._province_sums(self.us_death_steps)

    # -- daily tables ------------------------------------------------------
    @cached_property
    def state_daily(self) -> DataFrame:
        return D.state_daily(self.us_case_sums, self.us_death_sums)

    @cached_property
    def national_daily(self) -> DataFrame:
        return self.keep(D.national_daily(self.us_case_sums, self.us_death_sums))

    @cached_property
    def global_daily(self) -> DataFrame:
        return self.keep(D.global_daily(D.global_steps(self.table(T.GLOBAL_CASE_LINES)),
                                        D.global_steps(self.table(T.GLOBAL_DEATH_LINES))))

    @cached_property
    def recovered_daily(self) -> DataFrame:
        return self.keep(D.recovered_daily(D.global_steps(self.table(T.GLOBAL_RECOVERED_LINES))))

    @cached_property
    def states_to_national(self) -> DataFrame:
        return D.states_to_national(self.state_daily)

    @cached_property
    def features(self) -> DataFrame:
        return self.keep(D.daily_features(self.states_to_national, self.global_daily,
                                          self.recovered_daily))

    # -- quotes ------------------------------------------------------------
    @cached_property
    def quotes(self) -> DataFrame:
        """Resolved quotes: one row per asset class, symbol and date."""
        return self.keep(resolved_quotes(self.quote_lines, self.instruments))

    def class_quotes(self, asset_class: str) -> DataFrame:
        return self.quotes.where(F.col("asset_class") == asset_class)
