"""Where jobs keep their own state: checkpoints, stream state and tables they write.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session (one machine, as in tests)
without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="backstop-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run of job ``name`` under the work root."""
    return os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and start a new
    lineage from it, so a lost executor costs a re-read, not a recompute of
    every earlier iteration."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Runtime SQL settings the jobs are designed for.  Adaptive execution
# coalesces small shuffle partitions and splits skewed ones (hub receiver
# accounts, the largest country); RocksDB keeps streaming state off the JVM
# heap, which matters for per-message and per-transaction state.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024, minimum: int = 200) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for ``input_bytes`` of input:
    one partition per ``target_bytes``; adaptive execution then coalesces."""
    return max(minimum, -(-int(input_bytes) // target_bytes))


def tune(spark: SparkSession, conf: dict | None = None) -> None:
    """Apply ``RECOMMENDED_CONF`` (or ``conf``) to the session's runtime SQL settings."""
    for k, v in (conf or RECOMMENDED_CONF).items():
        spark.conf.set(k, v)
