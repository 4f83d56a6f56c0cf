"""Which messages of a feed were delivered, kept as spans of offsets.

A queue numbers the messages of a topic partition without gaps, so what has been
delivered is a few spans per partition, however long a feed runs.  A message that
lands late falls into a gap and closes it; one that lands again lies in a span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.operators.sequences import range_bucket, with_greatest_up_to
from changeflow.sinks.batches import BATCH_COL, BatchFolders

PARTITION = ["topic", "kafka_partition"]
SPANS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
                      T.StructField("first", T.LongType()), T.StructField("last", T.LongType())])
#: Stands for a missing offset; no queue gives it, nor its neighbours.
NO_OFFSET = -3


class DeliveredOffsets:
    """Spans of delivered offsets after each batch, under ``root``.

    A batch reads what the one before it wrote, so a batch that runs again
    delivers the same messages.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folders = spark, BatchFolders(spark, root)

    def spans(self, batch_id: int) -> DataFrame:
        """``topic, kafka_partition, first, last`` as of a batch; none before batch 0."""
        if batch_id >= 0 and not self.folders.committed([batch_id]):
            raise ValueError(f"no offsets of batch {batch_id} in {self.folders.root}: "
                             "a feed goes on only with the output folder it began with")
        return self.folders.read(SPANS, [batch_id]).drop(BATCH_COL)

    def mark(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The messages of a batch that were not delivered before, once each, among the spans so far.

        ``_message`` is true for messages.  Persist the result: both
        ``messages`` and ``record`` read it.
        """
        at = F.coalesce(F.col("kafka_offset").cast("long"), F.lit(NO_OFFSET))
        landed = batch.withColumns({"first": at, "last": at, "_message": F.lit(True)})
        rows = landed.unionByName(self.spans(batch_id - 1).withColumn("_message", F.lit(False)), allowMissingColumns=True)
        rows = rows.withColumn("_range", range_bucket(landed, F.col("first")))
        known = with_greatest_up_to(rows, PARTITION, ["first", "_message"], F.col("_range"), F.col("last"), "_known", itself=False)
        return known.where("not _message or _known is null or _known < first")

    @staticmethod
    def messages(marked: DataFrame) -> DataFrame:
        return marked.where("_message").drop("first", "last", "_message", "_range", "_known")

    def record(self, marked: DataFrame, batch_id: int) -> None:
        """Write the spans that hold the delivered messages too; those that touch become one."""
        begins = F.when(F.col("_known").isNull() | (F.col("_known") + 1 < F.col("first")), F.col("first"))
        rows = with_greatest_up_to(marked.select(*PARTITION, "first", "last", "_known", "_range"), PARTITION, ["first"],
                                   F.col("_range"), begins, "_begin")
        spans = rows.groupBy(*PARTITION, F.col("_begin").alias("begin")).agg(F.max("last").alias("last"))
        self.folders.write(spans.select(*PARTITION, F.col("begin").alias("first"), "last"), batch_id)
