"""The end-to-end run: ingest counts and quotes, build and export features, train models.

All stages run in one session. Each stage reads what the previous stage
stored, not the raw inputs again: the daily sums and features come from the
five keyed count tables (sums of sums), the training set from the stored
quote and feature tables. Stored tables cut the lineage, so a lost executor
never forces the per-line work on the raw files to run again, and every
stage replaces what it writes, so a rerun after a stop leaves the same
tables, exports and models (saved models of unchanged data are reused).
Independent writes of one stage run concurrently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from epimarket.operators import daily as D
from epimarket.operators import quotes as Q
from epimarket.plans import models
from epimarket.plans.context import Job
from epimarket.plans.counts import write_count_tables
from epimarket.plans.exports import export_all
from epimarket.plans.quotes import store_quotes, write_instrument_series
from epimarket.sources import store
from epimarket.sources.files import scan_source_folder


def daily_tables_from_counts(job: Job, stored: dict[str, DataFrame]) -> Job:
    """Point the job's daily tables at sums of the stored count tables."""
    state = D.state_daily(stored["cases_us"], stored["deaths_us"])
    national = D.national_daily(stored["cases_us"], stored["deaths_us"])
    world = D.global_daily(stored["cases_global"], stored["deaths_global"])
    recovered = D.recovered_daily(stored["recovered_global"])
    features = D.daily_features(D.states_to_national(state), world, recovered)
    return job.use(state_daily=state, national_daily=national, global_daily=world,
                   recovered_daily=recovered, features=features)


def run_all(spark: SparkSession, root: str, source_folder: str | None = None) -> DataFrame:
    """Run every stage in order and return the per-instrument model scores.

    With ``source_folder``, the count and quote lines come from the CSV files
    of that download folder instead of the tables in ``root``.
    """
    job = Job(spark, root, reuse=True)
    if source_folder is not None:
        job.use(**scan_source_folder(spark, source_folder))
    try:
        # 1. The five keyed count tables.
        stored = write_count_tables(job)
        # 2. The quote table of all asset classes, and the quarantine.
        quotes = store_quotes(job)
        # 3. Daily sums exports and the feature table, from the stored count tables.
        daily_tables_from_counts(job, stored)
        export_all(job)
        features_path = job.path("tables", "daily_features")
        job.features.write.mode("overwrite").parquet(features_path)
        # 4. One close series folder per instrument, from the stored quote table.
        job.use(quotes=quotes.select(*Q.QUOTE_COLUMNS),
                features=spark.read.parquet(features_path))
        write_instrument_series(spark, job.quotes, job.path("exports", "instruments"))
        # 5. One model per instrument, on the stored quote and feature tables.
        run = models.ModelRun(job)
        run.fit()
        scores_path = job.path("tables", "model_scores")
        store.overwrite_table(run.scores(), scores_path)
    finally:
        job.release()
    return spark.read.parquet(scores_path).select(*models.SCORE_COLUMNS)
