"""Spark session settings and the shared work folder.

Jobs that write (loads, exports, streams) keep their output and streaming
checkpoints under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``).  Only a local session without that setting
gets a private folder of its own, which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from workforce_analytics.sources.files import make_folder

# Settings every job relies on: UTC calendar days, adaptive execution with
# skew-join splitting and partition coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (seen timesheet ids, running totals) in RocksDB, which
    # keeps large state off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def scale_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Shuffle and scan settings for a job reading about ``input_bytes``.

    Shuffle partitions start at about one per ``partition_bytes`` of input
    (never fewer than two per core) and adaptive execution coalesces the
    small ones and splits skewed ones at run time; scan splits are capped at
    ``partition_bytes`` so each task's input fits comfortably in memory.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 2),
    }


# A timesheet row takes about this many bytes in a Parquet file or a shuffle.
ROW_BYTES = 16


def sized_session(spark: SparkSession, rows: int, rows_per_task: int = 1_000_000) -> SparkSession:
    """A session beside ``spark``, with its settings, for jobs that read ``rows`` rows of narrow tables.

    Scans and shuffles are cut into tasks of about ``rows_per_task`` rows, so the
    memory of a task does not grow with the tables.  Streaming state is kept in
    RocksDB, off the heap and within a bound for each executor.  ``spark`` itself stays as it is.
    """
    own = spark.newSession()
    settings = {k: v for k, v in spark.conf.getAll.items() if own.conf.get(k, None) != v}
    task_bytes = str(ROW_BYTES * rows_per_task)
    settings |= {k: v for k, v in DEFAULT_CONF.items() if k.startswith("spark.sql.streaming.")} | {
        "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
        "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "1500",
        # Few, large batches: a restart copies their state back; from a changelog it would put in every row again.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
        # Counting rows would look up every key once more.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task))),
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
    }
    for key, value in settings.items():
        own.conf.set(key, value)
    return own


def build_session(
    master: str = "local[*]",
    app_name: str = "workforce-analytics",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Uses ``spark.checkpoint.dir`` when the session has it.  A local session
    without it gets a fresh private folder, recorded back into the session so
    that later calls agree.  A cluster session without it is an error: a
    machine-local folder would not survive the loss of an executor.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write or checkpoint"
        )
    local_dir = tempfile.mkdtemp(prefix="workforce-analytics-")
    spark.conf.set("spark.checkpoint.dir", local_dir)
    spark.sparkContext.setCheckpointDir(local_dir)
    return local_dir


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, path)
    return path
