"""Folder helpers that go through Hadoop's FileSystem API.

Everything here works the same on a local disk, HDFS or an object store,
because Spark resolves every path through the Hadoop FileSystem of the
session. Only folder metadata passes through the driver, never rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Marker file written by Hadoop's output committer once a job has committed.
SUCCESS_MARKER = "_SUCCESS"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a folder was fully written by a committed Spark job."""
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads the session's checkpoint folder (set from ``spark.checkpoint.dir``).
    A local-mode session without one gets a new folder in the warehouse
    (``spark.sql.warehouse.dir``); a cluster session without one is an
    error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(f"{warehouse}/_checkpoints-{uuid.uuid4().hex}")
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(HDFS or an object store) so checkpoints survive lost executors"
    )


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job's outputs under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
