"""Session helpers: building a session and finding a shared working folder.

Jobs that write intermediate tables (the event dataset, landed positions, stream
checkpoints) put them under the folder the cluster names in ``spark.checkpoint.dir``.
Each run takes a fresh sub-folder, so no run ever has to delete what another made.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "gateflow",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session configured for the jobs: UTC, AQE on, UI off.

    Adaptive coalescing keeps partitions of at least 64 KB instead of the default 1 MB:
    event and summary tables are small next to the telemetry, and a partitioned write
    of them should still spread its gate-day folders over several tasks. Large shuffles
    are sized by the advisory partition size as usual.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # of repeated keys in a JSON payload, the last one counts
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and working tables.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or one set with
    ``setCheckpointDir``). Only a local-mode session without one gets a fresh private
    folder; a cluster session without one is an error, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None) or None
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for working tables"
        )
    folder = tempfile.mkdtemp(prefix="gateflow-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/gateflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system and ``Path`` object for a path (driver-side metadata only)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath
