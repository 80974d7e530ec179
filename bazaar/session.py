"""Session settings the jobs rely on, and the shared work folder.

Timestamps in the marketplace data carry no zone, but Spark still applies the
session zone in ``date_format`` and day differences, so every job pins the
session to UTC.  ANSI mode makes a bad cast fail the job instead of silently
producing null, which is what the staging layer promises.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs; returns the same session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "bazaar",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the package settings.

    Used by the command line and the tests; on a cluster, pass the session the
    platform provides to the jobs instead and they call :func:`configure`.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints and work tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh temporary folder of its own,
    because there the local disk is what every executor sees.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder that every executor can reach")
        configured = tempfile.mkdtemp(prefix="bazaar-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark).rstrip("/")
    return os.path.join(root, "bazaar-runs", f"{job}-{uuid.uuid4().hex[:12]}")
