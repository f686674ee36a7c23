"""Spark session settings and the shared scratch folder for cut lineage and staged outputs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC time buckets, adaptive execution for skew and
# partition coalescing, Arrow for the few Python-side steps.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # The scorer's array projections make constraint inference over joins explode in
    # planning time; the filters it would infer are not needed by any job here.
    "spark.sql.constraintPropagation.enabled": "false",
    # files of checkpointed intermediate results are removed once nothing references them
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "revlens",
                  checkpoint_dir: str | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    ``master``, ``shuffle_partitions`` and ``driver_memory`` are set only when given, so a cluster
    submission keeps its own (in local mode the driver heap is all executors' memory).

    ``checkpoint_dir`` is applied only when the cluster does not already name
    ``spark.checkpoint.dir``; on a cluster that setting points at shared storage.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in BASE_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    prepare_session(spark)
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    if spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Session settings every job relies on, applied to a session created elsewhere.

    Event-time buckets and date prefixes are defined in UTC whatever the host
    zone, and constraint inference is off (see ``BASE_CONF``). Tables of many
    folders are listed by a few tasks, as one task for each folder costs more than its listing.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(2 * spark.sparkContext.defaultParallelism))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Staged tables, snapshots and stream checkpoints live below it, so a lost
    executor never takes state with it. Raises when the setting is missing:
    a machine-local temporary folder is not safe on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of one job."""
    path = f"{shared_dir(spark)}/revlens/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/"):
        os.makedirs(path, exist_ok=True)
    return path
