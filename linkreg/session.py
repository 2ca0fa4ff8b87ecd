"""Shared storage for intermediate tables.

Iterative jobs cut their lineage by writing each round's state as a table. The folder
comes from the session's ``spark.checkpoint.dir`` (or the context's checkpoint folder),
which on a cluster must be shared storage. Only a local-mode session with no setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for intermediate tables, setting one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
            root = tempfile.mkdtemp(prefix="linkreg-work-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def fs_and_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` in its form."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and read it back, cutting lineage.

    Unlike an in-memory checkpoint this survives executor loss, and the re-read
    plan's size estimate is the real file size.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
