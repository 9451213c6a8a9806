"""Session settings and the shared work location.

Jobs that write intermediate tables, serving tables or stream checkpoints put
them under the cluster's checkpoint directory (``spark.checkpoint.dir``), which a
cluster points at shared storage so that any executor, or a restarted driver,
can read them back.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on; builders of a session may add their own.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Bucketed tables are bucketed on orderid alone, while sales joins also
    # match (dt, dn); this lets the bucketing satisfy the join's distribution.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Streaming state (question sets per user, course and point) outgrows
    # memory at scale; RocksDB keeps it on local disk with checkpointed changes.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory named by the session.

    A cluster session must name one: a machine-local folder would break as soon
    as tasks run on more than one host. A local-mode session without one gets a
    new temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root and sc.master.startswith("local"):
        # A single-machine session has no shared storage to lose: use a fresh local folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tutorlake-checkpoints-"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    return root.rstrip("/")


def work_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint directory for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
