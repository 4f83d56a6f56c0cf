"""Streaming jobs over the landed message feed and change logs.

* The JSON change feed turns each change of one captured table into a flat
  JSON event, stored as rows or printed as lines of text.  Messages landed
  twice under the same (topic, partition, offset) come out once, and none is
  ever dropped as late.  What was delivered is kept as spans of offsets, so
  this state grows with the gaps in the feed and not with its messages.
* The windowed change rate is a streaming aggregate of house changes per
  UTC hour and operation, kept in a versioned keyed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changeflow.sinks.batches import BatchFolders, at_once
from changeflow.sinks.versioned import VersionedTable
from changeflow.sources.feed import MESSAGE_ID, decoded_messages, flat_event, split_feed
from changeflow.sources.tables import HOUSE_LOG_SCHEMA, RAW_FEED_SCHEMA, stream_table
from changeflow.streaming.delivered import DeliveredOffsets

PROGRESS_INTERVAL = "5 seconds"


def landed_feed(spark: SparkSession, feed_path: str, topic: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as it lands, copies included, optionally one topic only."""
    stream = stream_table(spark, feed_path, RAW_FEED_SCHEMA, max_files_per_trigger)
    return stream if topic is None else stream.where(F.col("topic") == topic)


def feed_stream(spark: SparkSession, feed_path: str, topic: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed as a stream of distinct messages, for sinks that take no batches.

    Spark's state then holds every message id: use the RocksDB state store.
    """
    return landed_feed(spark, feed_path, topic, max_files_per_trigger).dropDuplicates(MESSAGE_ID)


def json_events(messages: DataFrame) -> DataFrame:
    """``kafka_partition, kafka_offset, value`` for the decodable ones of distinct messages."""
    dec = decoded_messages(messages, with_copies=True)
    return dec.select("kafka_partition", "kafka_offset", flat_event(dec).alias("value"))


def _deliver_batch(output_dir: str, rejects_dir: str | None, as_text: bool):
    def deliver(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delivered = DeliveredOffsets(spark, f"{output_dir.rstrip('/')}/_delivered")
        marked = delivered.mark(batch, batch_id).persist()
        try:
            messages = delivered.messages(marked)
            # Range-partitioned writers: file i holds events before file i+1's.
            events = json_events(messages).orderBy("kafka_partition", "kafka_offset")
            if as_text:
                BatchFolders(spark, output_dir).write(events.select("value"), batch_id, "text")
            else:
                BatchFolders(spark, output_dir).write(events, batch_id)
            rest = [lambda: delivered.record(marked, batch_id)]
            if rejects_dir:
                rejects = split_feed(messages, with_copies=True)[1]
                rest.append(lambda: BatchFolders(spark, rejects_dir).write(rejects, batch_id))
            at_once(spark, *rest)
        finally:
            marked.unpersist()
    return deliver


def start_json_feed(spark: SparkSession, feed_path: str, output_dir: str, checkpoint_dir: str,
                    topic: str, rejects_dir: str | None = None, as_text: bool = False,
                    available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Deliver one table's changes as flat JSON events, batch by batch.

    Each micro-batch's events go to their own folder in (partition, offset)
    order: range-partitioned writers keep that order across files, so no
    single task carries a whole batch.  With ``as_text`` the output is text,
    one event a line and nothing else; line breaks inside values stay escaped.
    Messages that cannot be decoded go to ``rejects_dir``.  A replayed batch
    writes a new attempt of its folder and readers take the last committed
    attempt.  Spans of delivered offsets lie beside the batches, in
    ``_delivered``.
    """
    stream = landed_feed(spark, feed_path, topic, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(_deliver_batch(output_dir, rejects_dir, as_text))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=PROGRESS_INTERVAL)
    return writer.start()


def read_printed_feed(spark: SparkSession, output_dir: str) -> DataFrame:
    """The printed events, one JSON text per row as ``value``."""
    schema = T.StructType([T.StructField("value", T.StringType())])
    return BatchFolders(spark, output_dir).read(schema, fmt="text").select("value")


def read_json_feed(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = T.StructType([T.StructField("kafka_partition", T.IntegerType()),
                           T.StructField("kafka_offset", T.LongType()),
                           T.StructField("value", T.StringType())])
    return BatchFolders(spark, output_dir).read(schema).drop("batch_id")


def start_json_feed_to_folder(spark: SparkSession, feed_path: str, output_dir: str,
                              checkpoint_dir: str, topic: str, available_now: bool = False,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Deliver the JSON events into a folder with the exactly-once file sink:
    each batch's files are committed atomically in the sink's log, and a
    restart resumes from the last committed batch."""
    events = json_events(feed_stream(spark, feed_path, topic, max_files_per_trigger))
    writer = (events.writeStream.format("parquet").option("path", output_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=PROGRESS_INTERVAL)
    return writer.start()


# -- windowed change rate -----------------------------------------------------

RATE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("op", T.StringType()),
    T.StructField("_order", T.LongType()), T.StructField("_deleted", T.BooleanType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("changes", T.LongType()),
])


def change_rate_store(spark: SparkSession, state_dir: str) -> VersionedTable:
    return VersionedTable(spark, state_dir, ["window_start", "op"], RATE_SCHEMA)


def hourly_change_counts(changes: DataFrame) -> DataFrame:
    """Changes per UTC hour of commit time and operation; copies count once.

    The hour windows are aligned to the epoch, hence to UTC hours.  Without a
    watermark no change is ever dropped as late.
    """
    distinct = changes.dropDuplicates(["seq"])
    return (distinct.groupBy(F.window("commit_time", "1 hour").alias("w"), "op")
            .agg(F.count(F.lit(1)).alias("changes"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "op", "changes"))


def start_change_rate(spark: SparkSession, house_path: str, state_dir: str, checkpoint_dir: str,
                      available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-hour change counts up to date as house changes land."""
    store = change_rate_store(spark, state_dir).initialize()
    counts = hourly_change_counts(stream_table(spark, house_path, HOUSE_LOG_SCHEMA,
                                               max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.select("window_start", "op", F.lit(int(batch_id)).cast("long").alias("_order"),
                                 F.lit(False).alias("_deleted"), "window_end", "changes"), batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=PROGRESS_INTERVAL)
    return writer.start()


# The same counts stated over the landed table, for comparison.
WINDOWED_CHANGE_RATE_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, commit_time) AS window_start,
  time_bucket(INTERVAL 1 HOUR, commit_time) + INTERVAL 1 HOUR AS window_end, op, count(*) AS changes
FROM (SELECT DISTINCT seq, op, commit_time FROM house_changes) GROUP BY ALL
"""


def read_change_rate(spark: SparkSession, state_dir: str) -> DataFrame:
    return change_rate_store(spark, state_dir).current().select(
        "window_start", "window_end", "op", "changes")
