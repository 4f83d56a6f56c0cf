"""Write-once folders for per-batch output.

A streaming batch may be run again after a failure.  Instead of deleting
what an earlier attempt wrote, every attempt writes a new folder
``<root>/batch_id=<n>/attempt=<id>``.  The output committer writes the
folder's ``_SUCCESS`` file only when the whole write has committed, so that
file marks a complete attempt; readers use, per batch, the last complete
attempt.  Attempts of one batch read the same inputs and hold the same rows;
an attempt that failed part-way is never read.  Nothing is ever deleted.
(This relies on the committer's success marker, which Hadoop-compatible
committers write by default.)
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changeflow.sinks.fs import glob_paths

BATCH_COL = "batch_id"


def at_once(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run writes that do not need one another side by side, so that small ones share the executors."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [job.result() for job in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


class BatchFolders:
    """Per-batch output folders under ``root`` with commit markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._committed: dict[int, str] = {}

    def _path(self, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{BATCH_COL}={int(batch_id)}/attempt={attempt}"

    def write(self, df: DataFrame, batch_id: int, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> str:
        """Write one attempt of a batch; returns the attempt id."""
        attempt = f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
        df.write.format(fmt).partitionBy(*partition_by).save(self._path(batch_id, attempt))
        self._committed[int(batch_id)] = attempt
        return attempt

    def committed(self, batch_ids: list[int] | None = None) -> dict[int, str]:
        """The last complete attempt of each listed batch (all batches when None)."""
        wanted = None if batch_ids is None else [int(b) for b in batch_ids]
        missing = None if wanted is None else [b for b in wanted if b not in self._committed]
        if wanted is None or missing:
            ids = "*" if wanted is None else "{" + ",".join(str(b) for b in missing) + "}"
            pattern = f"{self.root}/{BATCH_COL}={ids}/attempt=*/_SUCCESS"
            for found in glob_paths(self.spark, pattern):
                parts = found.rstrip("/").split("/")
                b = int(parts[-3].split("=", 1)[1])
                a = parts[-2].split("=", 1)[1]
                if a > self._committed.get(b, ""):
                    self._committed[b] = a
        if wanted is None:
            return dict(self._committed)
        return {b: self._committed[b] for b in wanted if b in self._committed}

    def paths(self, batch_ids: list[int] | None = None) -> list[str]:
        return [self._path(b, a) for b, a in sorted(self.committed(batch_ids).items())]

    def read(self, schema: T.StructType, batch_ids: list[int] | None = None,
             fmt: str = "parquet") -> DataFrame:
        """Rows of the committed attempts, with ``batch_id``; empty if none."""
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
        paths = self.paths(batch_ids)
        if not paths:
            return self.spark.createDataFrame([], full)
        df = (self.spark.read.format(fmt).schema(T.StructType(list(full.fields) + [
            T.StructField("attempt", T.StringType())])).option("basePath", self.root).load(paths))
        return df.drop("attempt")
