"""Spark session settings and the shared work folder.

Jobs that must cut lineage or keep durable progress (streaming checkpoints,
published reports, ingest manifests) write below the folder the cluster names
in ``spark.checkpoint.dir``.  The library only reads that setting; a local
session built by :func:`local_session` sets it to a fresh temporary folder
when it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Temporary folders made for local sessions that name no checkpoint folder.
_LOCAL_FOLDERS: dict[int, str] = {}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "ordermill", checkpoint: str | None = None) -> SparkSession:
    """A single-machine session with the settings the operators expect.

    Adaptive execution is on (partition coalescing and skew-join splitting),
    the session time zone is UTC so that timestamp text parses without a zone
    shift, and the web UI is off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("ORDERMILL_DRIVER_MEMORY", "8g"))
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if checkpoint:
        builder = builder.config(CHECKPOINT_CONF, checkpoint)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one if unset.

    Only local-mode sessions without a configured folder (local runs and
    tests) get a new temporary folder; on a cluster an unset folder is an
    error, and a configured one is never replaced.
    """
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; configure a shared folder for checkpoints")
    folder = tempfile.mkdtemp(prefix="ordermill-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    _LOCAL_FOLDERS[id(spark.sparkContext)] = folder
    return folder


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder named by ``spark.checkpoint.dir``, or None when unset."""
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not value:
        value = _LOCAL_FOLDERS.get(id(spark.sparkContext))
    return value or None


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared checkpoint folder.

    Used for outputs a query writes and reads back (exports, ingest tables,
    streaming checkpoints).  On a cluster it raises when the session names
    no checkpoint folder, so nothing lands on a machine-local disk by
    accident; a local-mode session gets a temporary folder instead.
    """
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/ordermill/{name}-{uuid.uuid4().hex[:12]}"


def durable(df):
    """Materialise ``df`` to the checkpoint folder and cut its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local
    checkpoint, and gives every later use of the result identical rows.
    """
    ensure_checkpoint_dir(spark_of(df))
    # Persist first: the checkpoint writes the computed partitions instead of
    # computing the plan a second time.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def spark_of(df) -> SparkSession:
    return df.sparkSession
