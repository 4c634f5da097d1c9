"""Where jobs keep intermediate tables.

Written intermediates and checkpoints go to the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when a session has none (a local run or a test) is
a fresh temporary folder chosen and set as that session's checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def cluster_settings(input_bytes: int | None = None, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for large runs of the workflows.

    Adaptive execution re-plans joins from runtime sizes, merges small shuffle
    partitions and splits skewed ones (one county or land-use code can hold most
    rows).  With ``input_bytes`` the initial shuffle width is sized so that each
    partition starts near ``partition_bytes``; adaptive execution then coalesces.
    """
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if input_bytes:
        settings["spark.sql.shuffle.partitions"] = str(max(200, -(-int(input_bytes) // partition_bytes)))
    return settings


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tabprep-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder for one run's output."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    Later passes read just the columns they need, and a lost executor costs a re-read
    instead of a rerun of everything before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
