"""Intermediate tables and column batches shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from changeflow.session import work_folder

#: Text bytes that one vectorised step works on; one longer text is a step of its own.
STEP_BYTES = 2 << 20


def staged(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new table in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs one task and not the whole lineage.
    """
    path = f"{work_folder(frame.sparkSession, name)}/table"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def text_steps(batches: Iterator[pa.RecordBatch], column: str = "text",
               step_bytes: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices holding at most ``step_bytes`` of text (or one row)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        first = held = 0
        for i, size in enumerate(sizes):
            if i > first and held + size > step_bytes:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size
        if first < len(sizes):
            yield batch.slice(first)
