"""Shared folders for the data this library writes when no explicit path is given.

On a cluster every executor must see the folder, so the default is a fresh
sub-folder of the one the cluster names in ``spark.checkpoint.dir``.  Nothing
here deletes anything: each run takes a new, uniquely named folder.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder every executor can reach, "
            "or pass explicit output paths"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/catalog_docs/{purpose}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).exists(found)


def paths_like(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders whose path matches a Hadoop glob ``pattern``; none if there are none."""
    found = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    statuses = found.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(found)
    return [s.getPath().toString() for s in statuses or []]


def _versions(spark: SparkSession, root: str, file: str = "") -> list[int]:
    return sorted(int(p.removesuffix(file).rpartition("=")[2]) for p in paths_like(spark, f"{root.rstrip('/')}/version=*{file}"))


def next_version(spark: SparkSession, root: str) -> str:
    """A folder under ``root`` for the next version of a table; what a stopped write left behind stays as it is."""
    return f"{root.rstrip('/')}/version={max(_versions(spark, root), default=0) + 1}"


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest version that was written to its end."""
    complete = _versions(spark, root, "/_SUCCESS")
    return f"{root.rstrip('/')}/version={complete[-1]}" if complete else None


def new_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists, so that of several writers only one gets True."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path)
    try:
        return marker.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(marker)
    except Py4JJavaError:
        if path_exists(spark, path):
            return False
        raise


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder under the shared root, and read again.

    That cuts a long plan: every executor can read the files, so a lost
    executor costs no more than the task it ran.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
