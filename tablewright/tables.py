"""Loading named tables and scratch folders for one run."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read a Parquet table; naming columns here keeps the scan's ReadSchema narrow."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    On a cluster this must be a shared file system (``spark.checkpoint.dir``).  Only a
    local-mode session without the setting gets a fresh temporary folder, which Spark then
    remembers as its checkpoint folder, so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder for one run's files under the scratch root."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the scratch root and return it read back.

    What follows no longer depends on the steps before, so nothing is computed twice and a
    lost executor costs only a re-read.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python's ``os`` functions can use the path."""
    return path[5:] if path.startswith("file:") else path


def folder_files(path: str, suffix: str = "") -> list[str]:
    """Data files directly inside a local folder (for tests and small checks)."""
    base = local_path(path)
    return sorted(
        os.path.join(base, f)
        for f in os.listdir(base)
        if f.endswith(suffix) and not f.startswith((".", "_"))
    )


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run wrote, on any Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
