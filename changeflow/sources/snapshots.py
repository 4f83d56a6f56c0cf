"""The first snapshot of a table that keeps changing while it is read.

The table is read in chunks of keys, and the log's position is noted before and
after each.  Changes logged between the two may or may not show in the rows that
were read, so they are merged into them: afterwards the chunk holds the table as
it stood at the later position, from which its changes go on.  Nothing is
locked, and no change is lost or applied twice.
"""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.columns import change_key
from changeflow.sinks.batches import BatchFolders

POSITIONS = T.StructType([T.StructField("low", T.LongType()), T.StructField("high", T.LongType())])


class LiveTable(Protocol):
    def position(self) -> int:
        """A log position that all later changes reach or exceed."""

    def rows(self, chunk: int) -> DataFrame:
        """The chunk's present rows: ``_key, seq`` (position of the row's last change) and ``_row``."""


def chunk_of(key: Column, chunks: int) -> Column:
    """The chunk of a whole-number key: its remainder, without its sign."""
    return F.abs(key) % F.lit(chunks)


def snapshot_then_changes(table: LiveTable, log: DataFrame, key_field: str, fields: list[str], state_dir: str, chunks: int = 10) -> DataFrame:
    """Rows of the first snapshot (``op`` is ``r``) and every later change: ``seq, op, _key, _row``.

    Finished chunks are kept under ``state_dir``, so a snapshot that was stopped
    goes on with the first unfinished one.  ``_row`` holds ``fields``, and is NULL
    for a delete.  Changes without a key touch no row.
    """
    spark = log.sparkSession
    read, settled, positions = (BatchFolders(spark, f"{state_dir.rstrip('/')}/{name}") for name in ("read", "settled", "positions"))
    row = F.when((F.col("op") != "d") & F.col("after").isNotNull(), F.struct(*[F.col("after")[f].alias(f) for f in fields]))
    changes = log.select(change_key(key_field).alias("_key"), "seq", "op", row.alias("_row")).where("_key is not null")
    schema = T.StructType([changes.schema[name] for name in ("_key", "seq", "_row")])
    finished = settled.committed()
    for chunk in range(chunks):
        if chunk in finished:
            continue
        low = table.position()
        read.write(table.rows(chunk).select("_key", "seq", "_row"), chunk)
        high = table.position()
        positions.write(spark.createDataFrame([(low, high)], POSITIONS), chunk)
        during = changes.where((F.col("seq") >= low) & (F.col("seq") < high) & (chunk_of(F.col("_key"), chunks) == chunk))
        last = during.groupBy("_key").agg(F.max(F.struct("seq", "op", "_row")).alias("last")).select("_key", "last.*")
        kept = read.read(schema, [chunk]).select("_key", "seq", "_row").join(last, "_key", "left_anti")
        settled.write(kept.unionByName(last.where("op <> 'd'").select("_key", "seq", "_row")), chunk)
    ends = {r["batch_id"]: r["high"] for r in positions.read(POSITIONS).collect()}  # a row for each chunk
    end = F.element_at(F.array(*[F.lit(ends[chunk]) for chunk in range(chunks)]), (chunk_of(F.col("_key"), chunks) + 1).cast("int"))
    later = changes.where((F.col("seq") >= min(ends.values())) & (F.col("seq") >= end)).dropDuplicates(["seq"])
    first = settled.read(schema).select("seq", F.lit("r").alias("op"), "_key", "_row")
    return first.unionByName(later.select("seq", "op", "_key", "_row"))
