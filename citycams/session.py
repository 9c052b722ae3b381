"""Session helpers: the shared checkpoint folder and per-run scratch paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    When the setting is absent a temporary folder is used, but only for a
    local session; on a cluster a machine-local folder would not be shared,
    so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="citycams-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_path(spark: SparkSession, prefix: str) -> str:
    """A fresh folder name under the checkpoint folder for one run's output."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{prefix}-{uuid.uuid4().hex[:12]}"
