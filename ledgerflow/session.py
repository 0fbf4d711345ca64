"""Session settings and shared-folder helpers.

Jobs that write tables put them under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder so that runs never
see each other's output unless a caller passes the same paths on purpose.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def apply_session_rules(spark: SparkSession) -> None:
    """Session settings every job relies on.

    Every time rule in this library is UTC. A JSON object that repeats a key
    is still an object: its last value counts, as with a streaming JSON
    reader, instead of the whole message being treated as malformed.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session. Only a local-mode session without one gets a new
    folder of its own (tests, single-machine runs); a cluster must name one.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="ledgerflow-")
    sc.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared root for one run."""
    return f"{shared_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the path."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through the Hadoop file system of the path."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())
