"""Session-level helpers: table loading and shared work folders.

Jobs that write intermediate or output data put it under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage that every executor
and the driver can reach.  Each call takes a fresh sub-folder, so concurrent runs never
touch each other's files and nothing written earlier is ever replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_PREFIX = "tidewater"
# Folders created by this process; only these may ever be replaced.
_MADE_HERE: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` first, then the folder set with
    ``SparkContext.setCheckpointDir``.  Raises when neither is configured: a job must never
    fall back to a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder is configured; set spark.checkpoint.dir to shared storage"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under the checkpoint root."""
    path = f"{checkpoint_root(spark)}/{_WORK_PREFIX}/{job}/{uuid.uuid4().hex}"
    _MADE_HERE.add(path)
    return path


def made_here(path: str) -> bool:
    """Whether ``path`` is, or lies inside, a work folder this process created."""
    clean = path.rstrip("/")
    return any(clean == p or clean.startswith(p + "/") for p in _MADE_HERE)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def write_mode(path: str, replace: bool) -> str:
    """The save mode for writing ``path``: ``errorifexists``, unless replacing is asked for.

    Replacing deletes what a folder holds, so it is only done to folders that this process created;
    others are refused.  A folder that does not exist yet is created, and may be replaced later on.
    """
    if not replace:
        return "errorifexists"
    if made_here(path):
        return "overwrite"
    if path_exists(SparkSession.active(), path):
        raise ValueError(f"refusing to replace {path}: it was not created by this run")
    _MADE_HERE.add(path.rstrip("/"))
    return "errorifexists"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
