"""Session settings the jobs rely on, and the shared folder for their outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Event and stored times are UTC; make the session render them so."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. Only a local session without that setting
    gets a private folder of its own, which is then recorded as the setting.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="streamledger-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    path = f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
