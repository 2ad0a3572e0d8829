"""Session settings and the shared work folder.

Jobs that write intermediate or output tables put them under the folder named by
``spark.checkpoint.dir``: on a cluster that is shared storage every executor can
read, so lineage cut there survives lost executors. When it is unset and the
session runs in local mode (tests, a laptop), a fresh folder is created and
registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC day boundaries, AQE for skew and partition sizing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A join side is broadcast up to this stored size.
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20,
                   min_partitions: int = 200) -> dict[str, str]:
    """Scan and shuffle settings sized to the input a job reads.

    Scans split files into ``partition_bytes`` pieces. The initial shuffle
    partition count is one per ``partition_bytes`` of input, at least
    ``min_partitions``; AQE then coalesces small partitions towards
    ``partition_bytes`` at run time. A shuffle partition four times the target,
    and five times the median, counts as skewed and is split in joins.
    """
    parts = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    }


def build_session(master: str = "local[*]", app_name: str = "trendmill",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings (used by tests and tools)."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendmill-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/trendmill-work/{name}-{uuid.uuid4().hex}"
