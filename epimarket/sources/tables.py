"""Raw input tables and their names.

Inputs live as one Parquet image per table under a root folder:
``{root}/{name}.parquet``. The root is always an argument.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

US_CASE_LINES = "us_case_lines"
US_DEATH_LINES = "us_death_lines"
GLOBAL_CASE_LINES = "global_cases_lines"
GLOBAL_DEATH_LINES = "global_deaths_lines"
GLOBAL_RECOVERED_LINES = "global_recovered_lines"
INSTRUMENTS = "instruments"
QUOTE_LINES = "quote_lines"

COUNT_TABLES = (US_CASE_LINES, US_DEATH_LINES, GLOBAL_CASE_LINES, GLOBAL_DEATH_LINES,
                GLOBAL_RECOVERED_LINES)


def table_path(root: str, name: str) -> str:
    """Location of a raw table under ``root``."""
    return os.path.join(root.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table by name."""
    return spark.read.parquet(table_path(root, name))
