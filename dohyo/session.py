"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins at run time
# (sort-merge -> broadcast when a side turns out small, skewed partitions split),
# and ANSI mode stays on, so every parse goes through try_* functions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "dohyo",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults.

    On a cluster leave ``master`` and ``shuffle_partitions`` unset and let the
    cluster configuration decide; tests pass ``local[*]`` and a small count.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream checkpoints and models below it.
    It must be set by the deployment (a folder every executor can reach).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, local_dir: str) -> str:
    """Set ``spark.checkpoint.dir`` only where it is unset (tests, local runs)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        os.makedirs(local_dir, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", local_dir)
        spark.sparkContext.setCheckpointDir(local_dir)
        root = local_dir
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/dohyo/{name}/{run_id or uuid.uuid4().hex}"
