"""Session helpers: the shared working folder and recommended settings."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Per-request streaming state can be as large as the request table: keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra: str) -> SparkSession:
    """A session with the settings this package is tuned for (used by tools and tests)."""
    builder = SparkSession.builder.master(master).appName("priorsight")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Stored tables, model bundles and stream progress live below it.  When the
    setting is absent on a local master, a fresh private folder is created and
    registered as the checkpoint directory; on a cluster it must be set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
        return base
    registered = spark.sparkContext.getCheckpointDir()
    if registered:
        return registered
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="priorsight-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A folder for one job's stored output, keyed by the input folder."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "priorsight", key, job)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
