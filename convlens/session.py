"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. They only fill gaps: a cluster's own settings win.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "convlens", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the package defaults and the Spark UI off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder named by spark.checkpoint.dir; set it from `fallback` only when unset.

    On a cluster this must be a shared file system, since lost executors are recomputed
    from what is written there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or fallback
    if not target:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def work_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A folder for one job's state under the shared checkpoint folder.

    With `run_id` the folder is stable, so a restarted job finds its own state again.
    """
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/convlens/{name}/{run_id or uuid.uuid4().hex}"
