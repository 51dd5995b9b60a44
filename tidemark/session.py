"""Session settings the jobs rely on, and where they keep intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# All stored instants are UTC; hour truncation, dates and rendered times follow
# the session zone, so the jobs pin it.
SESSION_ZONE = "UTC"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on: UTC session time, adaptive execution, and JSON objects that may repeat a key."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach).  Only a
    local-mode session without one gets a private temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "checkpoints and intermediate tables")
        root = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for one run's tables and state."""
    return f"{checkpoint_root(spark)}/tidemark-{label}-{uuid.uuid4().hex[:12]}"
