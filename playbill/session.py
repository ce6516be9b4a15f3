"""Where a job keeps what it writes: checkpoints and stored warehouse tables.

Both locations come from the session. On a cluster they must be shared
storage that every executor can reach. Stored tables go where Spark keeps its
own managed tables, unless the session names another folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Session setting that names the root folder of stored warehouse tables.
WAREHOUSE_CONF = "spark.playbill.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *parts])


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored tables: the session setting, else under the SQL warehouse folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "playbill")
    return root


def _only_local(spark: SparkSession, setting: str) -> None:
    """Raises ValueError on a cluster, whose machines would each write to their own disk."""
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {setting} to a folder that every executor can reach")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Checkpoint folder of the session; sets one beside the warehouse only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured and not spark.conf.get(WAREHOUSE_CONF, None):
        _only_local(spark, CHECKPOINT_CONF)
    target = configured or _join(warehouse_root(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


# Settings the jobs are designed for. Adaptive execution re-plans joins from
# runtime sizes (broadcasting only what is measured small), splits skewed
# shuffle partitions and coalesces small ones; the RocksDB state store keeps
# streaming de-duplication state off the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Checkpoints behind surrogate keys go when the plans that read them do.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder):
    """Applies :data:`RECOMMENDED_CONF` to a ``SparkSession.builder``."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder
