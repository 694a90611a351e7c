"""Session settings the jobs rely on, and where they keep shared intermediate data."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. AQE re-plans joins and coalesces partitions at run time and
# splits skewed sort-merge join partitions; ANSI mode stays on (Spark's default), so code
# uses try_cast where bad input is expected.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Spark removes the files of a reliable checkpoint once nothing references it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # PySpark otherwise records the Python call site of every column operation for error
    # messages, several driver-to-JVM round trips each; plans with many expressions then spend
    # more time being built than run.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def cluster_conf(total_cores: int, executor_memory_gb: int = 32) -> dict[str, str]:
    """Settings for a large cluster run (tens of TB of CDM tables), to pass to the session
    builder or ``spark-submit --conf``.

    * Shuffles start with about three partitions per core (at least 2,000) so that a stage's
      tasks stay well under executor memory; AQE then coalesces them towards 256 MB each and
      splits skewed ones (a partition counts as skewed above five times the median and 512 MB).
    * Scans read 256 MB splits, the size of a well-written Parquet row group set.
    * Broadcasts are decided at run time from measured sizes, up to 64 MB per table.
    * Stream state lives in RocksDB on local executor disk rather than on the heap.
    """
    partitions = max(2000, 3 * total_cores)
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 << 20),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(32 << 20),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.executor.memory": f"{executor_memory_gb}g",
        "spark.sql.parquet.filterPushdown": "true",
    }


def local_session(
    cores: int = 8,
    shuffle_partitions: int | None = None,
    scratch_dir: str | None = None,
    app_name: str = "cohortlens",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A local-mode session for tests and single-machine runs.

    ``scratch_dir`` holds the warehouse and checkpoint folders. On a cluster, build the
    session with the cluster's own shared warehouse and ``spark.checkpoint.dir`` instead.
    ``conf`` adds settings, such as an event log folder for stage timings.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if scratch_dir:
        builder = builder.config("spark.sql.warehouse.dir", os.path.join(scratch_dir, "warehouse"))
        builder = builder.config("spark.checkpoint.dir", os.path.join(scratch_dir, "checkpoints"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins. Only when it is unset (a local run) is a folder under
    the warehouse, or ``fallback``, set for this session.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current
    folder = fallback or os.path.join(warehouse_dir(spark), "_checkpoints")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def warehouse_dir(spark: SparkSession) -> str:
    path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint location, for stream state and staged files."""
    return os.path.join(ensure_checkpoint_dir(spark), *parts)


def unique_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh folder name under the shared checkpoint location for one run of a job."""
    return shared_folder(spark, f"{prefix}-{uuid.uuid4().hex[:12]}")
