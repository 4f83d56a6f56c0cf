"""File-system metadata calls on the Spark driver, through Hadoop's FileSystem API.

Used only to find which write attempts completed (their ``_SUCCESS``
files; Spark's own file listing skips such underscore-prefixed names) and to
note a table's layout in a folder name.  Works
for every file system Spark is configured for (local, HDFS, object stores).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern; empty when nothing matches."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(path)
    if statuses is None:
        return []
    return [str(s.getPath().toString()) for s in statuses]


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder, and those above it, where it is missing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
