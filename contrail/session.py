"""Session helpers: a sensible local session and the shared work folder.

Jobs that cut lineage or keep streaming progress write into the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage, so it is never invented there; only a local session without
one gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "contrail") -> SparkSession:
    """A local session configured the way the jobs expect (UI off, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session; set only when it is unset and Spark runs in local
    mode, where a temporary folder is shared by every task.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object-store or HDFS path) before running this job"
        )
    path = tempfile.mkdtemp(prefix="contrail-checkpoint-")
    sc.setCheckpointDir(path)
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, run-unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
