"""Scratch and output folders for jobs that write.

Jobs that publish, checkpoint or stage data need a folder every executor can reach.  On a
cluster that is the shared folder named by ``spark.checkpoint.dir``; the session is asked for
it rather than a machine-local temporary folder.  Only a local-mode session without that
setting gets a private temporary folder, so that tests and notebooks work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's scratch data.

    Reads the checkpoint directory of the running context, then ``spark.checkpoint.dir``.
    When neither is set and the session runs in local mode, a temporary folder is created
    and registered as the checkpoint directory.  On a cluster without the setting this
    raises, because a driver-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # Spark appends a per-context subfolder; keep our folders beside it.
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: set it to a folder on shared storage "
            "(HDFS, object store) that every executor can read and write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfline-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under :func:`shared_root` (not created yet)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files directly or recursively below ``path`` whose names end in ``suffix``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out: list[str] = []
    if not fs.exists(hpath):
        return out
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        base = name.rsplit("/", 1)[-1]
        if base.startswith(("_", ".")):
            continue
        if name.endswith(suffix):
            out.append(name)
    return out


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI (scheme and authority filled in)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging); never call it on a path that
    came from an argument, a setting or the data."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
