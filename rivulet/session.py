"""Session settings shared by every job.

Streaming checkpoints, replay staging and sink tables live under one shared folder. On a
cluster that is the folder named by ``spark.checkpoint.dir`` (or the one set with
``SparkContext.setCheckpointDir``); the library reads it from the session and never falls
back to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """All times in the tables are UTC; render and bucket them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster, raises when neither ``spark.checkpoint.dir`` nor a SparkContext checkpoint
    folder is set: a streaming job without a durable, shared checkpoint cannot survive losing
    an executor. A local-mode session (one machine, nothing to share) without the setting
    gets a fresh folder of its own, registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rivulet-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext, or None for a session without one (a Spark Connect client)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def cluster_cores(spark: SparkSession) -> int | None:
    """Cores of the cluster (default parallelism), when the session can tell."""
    sc = _context(spark)
    return None if sc is None else sc.defaultParallelism


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/rivulet/{job}-{uuid.uuid4().hex[:12]}"
