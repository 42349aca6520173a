"""Spark session settings and shared storage locations.

``build_session`` sets what the attribution jobs rely on: adaptive execution
(runtime broadcast of small sides, partition coalescing, skew-join splitting)
and a time zone pinned to UTC so that date functions on zone-less timestamps
never depend on the machine.

Written tables live under a shared folder: ``spark.paidtrail.tables.dir``
when the session names one, otherwise a ``paidtrail-tables`` folder in the
session's ``spark.checkpoint.dir`` (or, if that is unset too, in its
warehouse directory). On a cluster these must be shared storage (HDFS, S3,
...) so that a lost executor never takes written data with it.
"""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

TABLES_DIR_CONF = "spark.paidtrail.tables.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings every job of the library expects; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "paidtrail", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the attribution jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs need on an existing session."""
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.session.timeZone"):
        spark.conf.set(key, DEFAULT_CONF[key])


def _warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    When the session names none, a ``paidtrail-checkpoints`` folder in the
    session's warehouse directory (the cluster's shared table storage) is
    used, and the context is pointed at it.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = _warehouse_dir(spark) + "/paidtrail-checkpoints"
        _log.warning("%s is not set; using %s", CHECKPOINT_DIR_CONF, path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def tables_dir(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write (marts, dashboard datasets)."""
    path = spark.conf.get(TABLES_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/paidtrail-tables"
