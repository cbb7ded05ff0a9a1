"""Spark session set-up shared by jobs, tests and command-line runs.

Every job in this package works on event time in UTC, relies on adaptive
query execution to size shuffles at run time, and keeps stateful streaming
state in RocksDB so that large keyed state spills to local disk instead of
the executor heap.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every session of this package needs, whatever the cluster.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "eventide",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package's base settings.

    ``master`` is only set when given, so that ``spark-submit`` decides on a
    cluster. ``shuffle_partitions`` defaults to Spark's own value; on a small
    local run pass the core count.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming checkpoints and lineage cuts go below it. The setting must come
    from the cluster (or, in tests, from a fixture); a machine-local default
    would not survive the loss of an executor, so there is none.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder")
        # A single-machine session has no executors elsewhere to lose, so a
        # folder of its own machine serves.
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="eventide-checkpoints-"))
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when it is unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        root = fallback
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), *parts)


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from
    it. Used between chained scans: the next stage reads the written rows
    once instead of recomputing them for each of its branches, and a lost
    executor no longer sends recomputation back through earlier stages."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark, checkpoint_root(spark))
    return df.checkpoint(eager=True)
