"""Session settings the jobs rely on, and the shared work folder.

Dates are cut in UTC, so every job pins the session time zone.  Scratch output
(landing files, stored tables, stream checkpoints) goes under the folder the
cluster names in ``spark.checkpoint.dir``, which must be visible to every
executor; a machine-local temporary folder would not survive a lost executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a very frequent key's partition even if the next step then needs one more shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Tables stored by day have thousands of files; by default each path is listed in a task of its own.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}
# Most bytes of a file that one task reads.  Invoice lines take some fifteen times their Parquet size
# in memory, and tasks that group or sort whole lines hold all they read.
READ_BYTES = 32 << 20


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job needs (UTC dates, adaptive execution, bounded reads)."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    size_of = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if size_of(spark.conf.get("spark.sql.files.maxPartitionBytes")) > READ_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(READ_BYTES))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: jobs that store tables or stream
    checkpoints must not fall back to a folder only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, uniquely named folder path under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
