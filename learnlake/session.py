"""Session construction and the shared folders a job writes to.

Jobs never pick a machine-local folder on a cluster: checkpoints go to the folder named by
``spark.checkpoint.dir`` and table output to ``learnlake.lake.dir`` (or a ``lake`` folder beside
the checkpoints).  Only when no checkpoint folder is configured *and* Spark runs in local mode is a
fresh temporary folder used, which is the situation of tests and single-machine runs.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

LAKE_DIR_CONF = "learnlake.lake.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "learnlake", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with UTC time, ANSI mode, AQE (coalescing and skew join) and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Spark removes a checkpoint once nothing refers to it any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set up on first use.

    The configured ``spark.checkpoint.dir`` is used as it is.  When it is unset, a local-mode session
    gets a new temporary folder; a cluster session must configure a shared folder instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="learnlake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def lake_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write: ``learnlake.lake.dir`` or ``<checkpoints>/lake``."""
    configured = spark.conf.get(LAKE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/lake"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so runs never overwrite each other."""
    return f"{lake_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
