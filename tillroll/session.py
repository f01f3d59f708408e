"""Session settings the jobs rely on, and the shared scratch location.

All jobs compute timestamps in UTC: raw invoice dates carry no zone and are
labelled UTC without shifting, so the session time zone must be UTC for month
truncation and formatting to agree with that label.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CACHE_FEW_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "tillroll", extra: dict | None = None,
                  driver_memory: str = "4g") -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job depends on onto an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def switched_on(spark: SparkSession, name: str) -> Iterator[None]:
    """Within this, a setting that is off by default is on."""
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def freeing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this, Spark deletes the shuffle files of each action when it ends.

    By default they stay until the JVM happens to collect garbage, so that those of a long run add up on disk."""
    return switched_on(spark, SHUFFLE_CLEANUP)


def caching_few_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Frames that are persisted within this get as many partitions as their size asks for.

    By default a small one that comes from a shuffle has hundreds, each of which costs a task and a file when it is written."""
    return switched_on(spark, CACHE_FEW_PARTITIONS)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system the executors can all
    reach; without one this raises an error.  A local session that has none
    gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="tillroll-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one job's tables."""
    root = checkpoint_root(spark)
    return os.path.join(root.rstrip("/"), "tillroll", f"{purpose}-{uuid.uuid4().hex[:12]}")
