"""Session settings and the shared working folder for written tables."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_LOCK = threading.Lock()


def build_session(master: str | None = None, app_name: str = "scanlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    Timestamps are interpreted in UTC, adaptive execution re-plans shuffles at
    run time and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder the driver found it in.

    Workers on other machines need it installed there or sent with ``--py-files``.
    """
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    spark.sparkContext.environment.setdefault("PYTHONPATH", folder)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only when it is unset
    and the session runs in local mode is a private temporary folder created
    and registered, which is what tests do.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running scanlens jobs")
    root = tempfile.mkdtemp(prefix="scanlens-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder for one run of one job, below the checkpoint root."""
    return "/".join([checkpoint_root(spark), "scanlens", *parts, uuid.uuid4().hex])


def materialize(df):
    """Write ``df`` once to the checkpoint folder and continue from the stored copy.

    Used where one intermediate result feeds several jobs (for example parsed
    scan lines feeding both a co-occurrence model and a feature table), so the
    expensive upstream work runs once and lineage stays short. Nothing reads the
    query's shuffle files after that, so they are deleted when it ends; otherwise a
    job of many steps fills the disks until the driver happens to collect garbage.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with _CLEANUP_LOCK:
        # A query takes the setting over when it is made, so others of the session keep theirs.
        before = spark.conf.get(CLEANUP, None)
        spark.conf.set(CLEANUP, "true")
        try:
            cleaned = df.select("*")
        finally:
            spark.conf.unset(CLEANUP) if before is None else spark.conf.set(CLEANUP, before)
    return cleaned.checkpoint(eager=True)
