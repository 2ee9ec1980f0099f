"""Session settings and the shared work folder of a job.

Jobs write their tables, staging output and streaming checkpoints below the
folder the cluster names in ``spark.checkpoint.dir``. On a cluster that
folder must be shared storage that every executor and the driver can reach;
a machine-local temporary folder would lose data when an executor goes away.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WORK_SUBDIR = "feedworks"


def build_session(master: str | None = None, app_name: str = "feedworks", **conf: str) -> SparkSession:
    """A session with the settings these jobs are designed for.

    Adaptive execution re-plans joins and coalesces or splits shuffle
    partitions at run time, including skewed ones. Streams keep their keyed state
    in RocksDB, which outgrows an executor's memory. Everything else is left to the
    cluster's defaults; ``conf`` overrides any setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh temporary folder is created and registered. On a cluster the
    setting is required.
    """
    sc = spark.sparkContext
    d = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if d:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at shared storage reachable by all executors"
        )
    d = tempfile.mkdtemp(prefix="feedworks-")
    spark.conf.set(CHECKPOINT_DIR_KEY, d)
    sc.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the job's shared work folder."""
    return "/".join([checkpoint_dir(spark), WORK_SUBDIR, *parts])


def new_version_id() -> str:
    """A sortable, unique name for one written version of a dataset."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{now}-{uuid.uuid4().hex[:8]}"
