"""Session settings and the shared working folder.

Jobs that write tables (staging, star, runs, stream checkpoints) put them under
the folder named by ``spark.checkpoint.dir``, which on a cluster is a shared
file system every executor can reach.  The setting is read from the session;
only a single-machine session that has none gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: exact decimals, UTC dates, runtime re-planning.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs rely on (runtime-settable ones only)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    When none is set, a single-machine session (``local`` master) gets a fresh
    local folder; on a cluster a local folder would not be visible to every
    executor, so the setting is required there.
    """
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return jsc.sc().getCheckpointDir().get()
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on a file system shared by all executors")
    local = tempfile.mkdtemp(prefix="otifkit-")
    spark.sparkContext.setCheckpointDir(local)
    return jsc.sc().getCheckpointDir().get()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under the shared folder for one job's tables."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/otifkit/{purpose}/{uuid.uuid4().hex}"


def table_path(sf_dir: str, name: str) -> str:
    return os.path.join(sf_dir, f"{name}.parquet")
