"""Where jobs write their tables.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach and which survives
the loss of any one machine.  Only a local-mode session without that setting
gets a fresh private folder, so single-machine runs and tests still work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs when unset."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ridepulse-"))
        folder = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared folder.

    Without ``run_id`` every call gets a new folder, so runs never see each
    other's files; pass a fixed ``run_id`` to resume or replace a run.
    """
    return f"{shared_folder(spark)}/ridepulse/{job}/{run_id or uuid.uuid4().hex}"


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
