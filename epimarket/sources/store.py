"""Writing and reading stored tables and report exports.

Stored tables are Parquet folders. A write replaces the whole table (or, for
the shared quote table, only the partitions being loaded), so rerunning a job
after a stop leaves the same table as an uninterrupted run.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                    sort_by: list[str] | None = None, fmt: str = "parquet", dynamic: bool = False) -> None:
    """Replace every row of the table at ``path`` with ``df``.

    With ``dynamic``, only the ``partition_by`` folders that ``df`` has rows for are replaced.
    ``sort_by`` orders rows within each output file, which tightens Parquet
    min/max statistics so that later filters on those columns skip row
    groups.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite").format(fmt)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partition(df: DataFrame, path: str, column: str, value: str,
                        sort_by: list[str] | None = None) -> None:
    """Replace the rows of ``path`` whose partition ``column`` is ``value`` with ``df``.

    Other partitions (other asset classes of the shared quote table, say)
    stay as they are. An empty ``df`` leaves no rows of that value.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={quote(value, safe=' ')}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: str | T.StructType | None = None) -> DataFrame:
    """Read a stored table; with ``schema``, a table not written yet reads as empty."""
    if schema is not None and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# CSV text options for exports: a header line, spaces kept as they are, ISO
# dates, nulls as backslash-N so that a quoted empty field always reads back
# as the empty string.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "\\N",
}


def export_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
               dynamic: bool = False) -> None:
    """Write ``df`` as headed CSV, replacing the folder (or, with ``dynamic``,
    only the ``partition_by`` folders it has rows for)."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""')
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def scan_report_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a headed CSV export back with a declared schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("mode", "FAILFAST").csv(path))
