"""Shared folders and recommended session settings."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a cluster session should carry for these jobs. The library never sets them
# itself; build_session and the command line apply them to sessions they create.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "saleslake", **extra: str) -> SparkSession:
    """Create (or get) a session with the recommended settings plus `extra`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_SETTINGS, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder visible to every executor, used for job state and lineage cuts.

    It is the cluster's `spark.checkpoint.dir`. Only a local-mode session without
    that setting gets a fresh temporary folder, which is then registered as its
    checkpoint folder so that `DataFrame.checkpoint()` uses it too.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        _ensure_checkpoint_dir(spark, folder)
        return folder.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    folder = tempfile.mkdtemp(prefix="saleslake-")
    sc.setCheckpointDir(folder)
    return folder


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/saleslake/{name}-{uuid.uuid4().hex[:12]}"
