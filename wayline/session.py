"""Session settings and the shared scratch folder.

Jobs that write intermediate tables (reports, exports, stream sinks and
checkpoints) put them under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting names shared storage; the library only reads it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC instants, adaptive execution with
#: skew-join splitting, and parquet vectorised reads. Shuffle partitions are
#: sized by adaptive execution toward 128 MB each (set
#: ``spark.sql.shuffle.partitions`` high on a cluster and let AQE coalesce);
#: a join partition five times the median and over 256 MB is split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.parquet.enableVectorizedReader": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime settings the jobs assume (UTC session zone, AQE)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine (``local[n]``) without that setting gets a new
    temporary folder. On a cluster the call raises instead: a machine-local
    folder would be invisible to the other machines.
    """
    root = _configured_root(spark)
    if not root and spark.sparkContext.master.partition("[")[0] == "local":
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="wayline-checkpoints-"))
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "before running jobs that write intermediate tables"
        )
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/wayline/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set.

    Meant for tests and local runs; a cluster names its own shared folder.
    """
    root = _configured_root(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(fallback)
        root = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
