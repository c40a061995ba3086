"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (coalescing of
# small shuffle partitions and splitting of skewed join partitions), Arrow for
# pandas transfer, streaming state kept in RocksDB (spills to local disk and
# checkpoints incrementally instead of living on the JVM heap), and no web UI.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "epimarket",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the package's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-shared folder for checkpoints and written tables.

    The folder is the one named by ``spark.checkpoint.dir``. When that
    setting is absent and the session runs in local mode (tests, a laptop), a
    fresh local folder is made and registered as the checkpoint folder. On a
    cluster the setting must be given, since a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")).replace("file:", "", 1)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="epimarket-")
    sc.setCheckpointDir(local)
    return local


def output_root(spark: SparkSession, name: str) -> str:
    """Folder for a job's written tables: ``epimarket.output.dir`` or the shared folder."""
    base = spark.conf.get("epimarket.output.dir", None) or os.path.join(shared_dir(spark), "epimarket")
    return os.path.join(base.rstrip("/"), name)
