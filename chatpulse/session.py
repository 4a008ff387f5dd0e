"""Session settings and the shared work folder.

Jobs never create a session themselves; callers pass one in.  `build_session`
is a convenience for command-line runs and tests, and `work_root` finds the
shared folder where jobs keep checkpoints, sink tables and lineage cuts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock for any formatted time, AQE for
# runtime re-planning (skew splits, partition coalescing) and Arrow batches for
# the few pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "chatpulse", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Read from the session (`spark.checkpoint.dir`).  A session without one uses
    a folder in its warehouse, which executors share as well.
    """
    root = checkpoint_dir(spark)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/chatpulse-work"
        spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint` has a reliable folder; returns it."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of `job`."""
    return f"{work_root(spark)}/chatpulse/{job}/{uuid.uuid4().hex}"
