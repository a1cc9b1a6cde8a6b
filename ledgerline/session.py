"""Spark session settings and the shared work folder.

Jobs that cut lineage or keep state (the layered warehouse, streaming
checkpoints, SCD2 replay state) write below the folder the cluster names in
``spark.checkpoint.dir``.  On a local master with no such setting a fresh
temporary folder is used; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every ledgerline session wants; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let Spark remove checkpoint files once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming de-duplication keeps every distinct row (there is no
    # watermark, so late rows are never dropped); RocksDB keeps that state on
    # local disk with incremental checkpoints instead of in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def sizing_conf(input_bytes: int, total_cores: int,
                target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of extracts on
    ``total_cores`` task slots.

    Scan splits and shuffle partitions aim at ``target_partition_bytes``
    each, so a task's data fits in executor memory without spilling; the
    shuffle starts with enough partitions for the largest stage (at least
    three waves of tasks) and adaptive execution coalesces small ones and
    splits skewed ones (a hot vendor in a shuffled join) at run time."""
    waves = 3 * max(1, total_cores)
    partitions = max(waves, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(target_partition_bytes // 8),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def build_session(master: str = "local[*]", app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job state.

    Reads ``spark.checkpoint.dir`` from the session.  Only on a local master,
    where every task sees the same disk, is an unset value replaced by a new
    temporary folder (and registered as the session's checkpoint dir).
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder on shared storage "
            "for jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="ledgerline-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def file_system(spark: SparkSession, path: str):
    """A Hadoop path and its file system; a path without a scheme belongs to
    the cluster's default one."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any Hadoop-supported file system."""
    hpath, fs = file_system(spark, path)
    return fs.exists(hpath)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short hash of the names, sizes and times of all files below
    ``paths``; it changes when any of them is replaced.  Missing paths count
    as empty."""
    seen = []
    for path in sorted(paths):
        hpath, fs = file_system(spark, path)
        files = fs.listFiles(hpath, True) if fs.exists(hpath) else None
        while files is not None and files.hasNext():
            f = files.next()
            seen.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return hashlib.sha256(repr(sorted(seen)).encode()).hexdigest()[:16]
