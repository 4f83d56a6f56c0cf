"""Decoding a landed message-queue feed of change envelopes.

Each landed row holds ``topic`` (``server.schema.table``), the queue
partition and offset, the landing time, the message key and the message value:
a JSON change envelope with ``before``, ``after``, ``source`` (commit time
``ts_ms``, ``commit_lsn``, ``change_lsn`` ...) and ``op``.  A NULL value is a
tombstone sent after a delete.

Decoding is done with built-in JSON expressions over the whole feed: the
envelope is parsed once with a fixed schema in which both images are kept as
JSON text, so images of any table -- and columns added later -- pass through
without a declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.columns import OP_TYPE_NAMES, op_type_name

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("before", T.StringType(), True),
    T.StructField("after", T.StringType(), True),
    T.StructField("op", T.StringType(), True),
    T.StructField("ts_ms", T.LongType(), True),
    T.StructField("source", T.StructType([
        T.StructField("ts_ms", T.LongType(), True),
        T.StructField("db", T.StringType(), True),
        T.StructField("schema", T.StringType(), True),
        T.StructField("table", T.StringType(), True),
        T.StructField("change_lsn", T.StringType(), True),
        T.StructField("commit_lsn", T.StringType(), True),
    ]), True),
])
MESSAGE_ID = ["topic", "kafka_partition", "kafka_offset"]
KNOWN_OPS = list(OP_TYPE_NAMES)


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per message: rows landed twice under the same
    (topic, partition, offset) are identical copies."""
    return feed.distinct()


def topic_parts(topic: Column) -> Column:
    return F.split(topic, "[.]")


def with_envelope(feed: DataFrame) -> DataFrame:
    """Add routing and envelope columns: ``_parts`` of the topic, ``_is_object``
    (the value is a JSON object), and the parsed envelope ``_env``."""
    return (feed.withColumn("_parts", topic_parts(F.col("topic")))
            .withColumn("_is_object", F.json_object_keys("msg_value").isNotNull())
            .withColumn("_env", F.from_json("msg_value", ENVELOPE_SCHEMA)))


def reject_reason() -> Column:
    """Why a message cannot be decoded (first match wins); NULL when it can."""
    op = F.col("_env.op")
    return (F.when(F.size("_parts") < 3, F.lit("short_topic"))
            .when(~F.col("_is_object"), F.lit("bad_json"))
            .when(op.isNull() | ~op.isin(*KNOWN_OPS), F.lit("unknown_op")))


def split_feed(feed: DataFrame, with_copies: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split the feed into decodable messages (with envelope columns) and
    rejects ``topic, kafka_partition, kafka_offset, reason``.  Tombstones are
    neither: they carry no change.  ``with_copies`` leaves it to the caller to
    count messages that landed twice once."""
    messages = feed if with_copies else distinct_messages(feed)
    parsed = with_envelope(messages.where(F.col("msg_value").isNotNull()))
    parsed = parsed.withColumn("_reason", reject_reason())
    good = parsed.where(F.col("_reason").isNull())
    bad = parsed.where(F.col("_reason").isNotNull()).select(*MESSAGE_ID, F.col("_reason").alias("reason"))
    return good, bad


def decoded_messages(feed: DataFrame, with_copies: bool = False) -> DataFrame:
    """Decodable messages with routing fields, type, image and commit time.

    Columns: topic, kafka_partition, kafka_offset, ingest_time, msg_key,
    database (topic part 1), table_name (topic part 2), op, type, data (the
    after object, else the before object, as JSON text), before, after,
    commit_ms, commit_lsn, change_lsn.
    """
    good, _ = split_feed(feed, with_copies)
    env = F.col("_env")
    return good.select(
        *MESSAGE_ID, "ingest_time", "msg_key",
        F.get(F.col("_parts"), 1).alias("database"),
        F.get(F.col("_parts"), 2).alias("table_name"),
        env["op"].alias("op"), op_type_name(env["op"]).alias("type"),
        F.coalesce(env["after"], env["before"]).alias("data"),
        env["before"].alias("before"), env["after"].alias("after"),
        env["source"]["ts_ms"].alias("commit_ms"),
        env["source"]["commit_lsn"].alias("commit_lsn"),
        env["source"]["change_lsn"].alias("change_lsn"))


def message_facts(feed: DataFrame, *columns) -> DataFrame:
    """A few small columns of every decodable message, each message once.

    They are selected before copies are removed, so message texts are parsed
    where they are read and never shuffled.
    """
    return decoded_messages(feed, with_copies=True).select(*MESSAGE_ID, *columns).distinct().drop(*MESSAGE_ID)


def json_without_nulls(json_object: Column) -> Column:
    """A JSON object's fields as a map of JSON values with null-valued fields
    dropped; values keep their JSON types."""
    fields = F.from_json(json_object, "map<string,variant>")
    return F.map_filter(fields, lambda k, v: ~F.is_variant_null(v))


def flat_event(decoded: DataFrame) -> Column:
    """The flat JSON event of a change: database, table, data, type.

    ``data`` is the after image, else the before image, with null fields
    omitted; it is omitted when both images are absent.
    """
    return F.to_json(F.struct(
        F.col("database").alias("database"), F.col("table_name").alias("table"),
        json_without_nulls(F.col("data")).alias("data"), F.col("type").alias("type")))


def epoch_millis_to_wall_clock(ms: Column) -> Column:
    """Epoch milliseconds as a zone-less timestamp equal to that instant's UTC wall clock."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def from_queue_records(records: DataFrame) -> DataFrame:
    """Shape records as a queue source delivers them (``topic, partition,
    offset, timestamp, key, value`` with binary key and value) into the landed
    feed's columns, so every feed job runs unchanged on a live queue stream."""
    return records.select(
        F.col("topic"), F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("long").alias("kafka_offset"), F.col("timestamp").alias("ingest_time"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("msg_value"))


def read_queue(spark, bootstrap_servers: str, topics: str, starting_offsets: str = "earliest") -> DataFrame:
    """Read change envelopes from a Kafka-compatible queue as a stream with the
    landed feed's columns.  Needs Spark's Kafka connector on the classpath."""
    records = (spark.readStream.format("kafka")
               .option("kafka.bootstrap.servers", bootstrap_servers)
               .option("subscribePattern", topics)
               .option("startingOffsets", starting_offsets)
               .load())
    return from_queue_records(records)


def position(decoded: DataFrame) -> Column:
    """Log position of a decoded message: commit position, then change
    position (a missing one lowest), then landing time, partition and offset."""
    return F.struct(F.col("commit_lsn").alias("commit_lsn"),
                    F.col("change_lsn").isNotNull().alias("has_change_lsn"),
                    F.col("change_lsn").alias("change_lsn"), F.col("ingest_time").alias("ingest_time"),
                    F.col("kafka_partition").alias("kafka_partition"),
                    F.col("kafka_offset").alias("kafka_offset"))


def bind_images(decoded: DataFrame, image: T.StructType, epoch_ms_fields: list[str]) -> DataFrame:
    """Typed ``before``/``after`` images of decoded messages, matched by field
    name to a declared schema; ``epoch_ms_fields`` arrive as epoch milliseconds
    and become zone-less wall-clock timestamps (UTC)."""
    wire = T.StructType([T.StructField(f.name, T.LongType() if f.name in epoch_ms_fields else f.dataType)
                         for f in image.fields])

    def typed(col: str) -> Column:
        parsed = F.from_json(F.col(col), wire)
        fields = [epoch_millis_to_wall_clock(parsed[f.name]).alias(f.name) if f.name in epoch_ms_fields
                  else parsed[f.name].alias(f.name) for f in image.fields]
        return F.when(F.col(col).isNotNull(), F.struct(*fields))

    return decoded.withColumn("before", typed("before")).withColumn("after", typed("after"))


def feed_change_log(decoded: DataFrame, topic: str, image: T.StructType,
                    epoch_ms_fields: list[str]) -> DataFrame:
    """One captured table's row changes from the decoded feed, as a change
    frame ordered by ``_pos`` instead of ``seq``: ``_pos, op, before, after``.
    Truncate and message events carry no rows and are left out."""
    rows = decoded.where((F.col("topic") == topic) & F.col("op").isin("r", "c", "u", "d"))
    rows = bind_images(rows, image, epoch_ms_fields)
    return rows.select(position(rows).alias("_pos"), "op", "before", "after")
