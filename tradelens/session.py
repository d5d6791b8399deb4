"""Session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tradelens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured the way the library expects.

    Timestamps have no zone, so the session zone is pinned to UTC. AQE stays on
    so that shuffle partition counts and join strategies adapt at run time.
    Without ``master`` or ``shuffle_partitions`` the cluster's settings hold.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, because executors on other hosts
    have to see what is written there. In local mode an unset value is filled
    with a fresh temporary folder, as tests do.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        path = opt.get() if opt.isDefined() else None
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; jobs need a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="tradelens-")
        spark.sparkContext.setCheckpointDir(path)
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        path = opt.get() if opt.isDefined() else path
    elif spark.conf.get(CHECKPOINT_KEY, None):
        spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder under the shared folder for one run of a job."""
    root = shared_dir(spark)
    sub = f"{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" in root:
        return root.rstrip("/") + "/" + sub
    path = os.path.join(root, sub)
    return path
