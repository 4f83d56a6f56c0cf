"""Reading landed tables, in batch or as streams, and the declared row schemas."""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Row images of the captured source tables, as the sync jobs declare them.
HOUSE_FIELDS = [
    ("HOUSE_ID", T.LongType()), ("SITE_CODE", T.StringType()), ("HOUSE_CODE", T.StringType()),
    ("HOUSE_NAME", T.StringType()), ("TEMPERATURE", T.StringType()),
    ("TEMPERATE_ZONE", T.StringType()), ("CREATE_TIME", T.TimestampNTZType()),
    ("CREATED_BY", T.StringType()), ("UPDATE_TIME", T.TimestampNTZType()),
    ("UPDATED_BY", T.StringType()), ("REC_STATUS", T.StringType()),
]
SITE_FIELDS = [
    ("WAREHOUSE_CODE", T.StringType()), ("SITE_COS_NAME", T.StringType()),
    ("SITE_CODE", T.StringType()),
]
MEMBER_FIELDS = [("ID", T.LongType()), ("USER_NAME", T.StringType()), ("SEX", T.StringType())]


def image_type(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


def change_log_schema(fields) -> T.StructType:
    """Schema of a landed change log: seq, op, before, after, commit_time."""
    image = image_type(fields)
    return T.StructType([
        T.StructField("seq", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("before", image, True),
        T.StructField("after", image, True),
        T.StructField("commit_time", T.TimestampType(), True),
    ])


HOUSE_LOG_SCHEMA = change_log_schema(HOUSE_FIELDS)
SITE_LOG_SCHEMA = change_log_schema(SITE_FIELDS)
MEMBER_LOG_SCHEMA = change_log_schema(MEMBER_FIELDS)

PHONE_CT_SCHEMA = T.StructType([
    T.StructField("start_lsn", T.BinaryType(), True),
    T.StructField("end_lsn", T.BinaryType(), True),
    T.StructField("seqval", T.BinaryType(), True),
    T.StructField("operation", T.IntegerType(), True),
    T.StructField("update_mask", T.BinaryType(), True),
    T.StructField("command_id", T.IntegerType(), True),
    T.StructField("id", T.LongType(), True),
    T.StructField("phone", T.StringType(), True),
])

RAW_FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("kafka_partition", T.IntegerType(), True),
    T.StructField("kafka_offset", T.LongType(), True),
    T.StructField("ingest_time", T.TimestampType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("msg_value", T.StringType(), True),
])

COUNT_CHANGELOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), True),
    T.StructField("row_kind", T.StringType(), True),
    T.StructField("emitted_at", T.TimestampType(), True),
    T.StructField("n", T.LongType(), True),
    T.StructField("item", T.LongType(), True),
    T.StructField("shop", T.IntegerType(), True),
])

SCHEMAS = {
    "house_changes": HOUSE_LOG_SCHEMA,
    "site_changes": SITE_LOG_SCHEMA,
    "member_changes": MEMBER_LOG_SCHEMA,
    "phone_ct": PHONE_CT_SCHEMA,
    "raw_feed": RAW_FEED_SCHEMA,
    "count_changelog": COUNT_CHANGELOG_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table: ``<base_dir>/<name>.parquet`` (file or folder)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed table.  Known tables are read with their declared schema,
    so columns bind by name and a missing optional column reads as NULL."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def _stream_path(path: str) -> str:
    """A streaming file source lists a folder.  A single landed file is
    addressed through a one-file glob so the source can list it."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        head, tail = os.path.split(path)
        escaped = _glob.escape(tail)
        return f"{head}/{escaped[:-1]}[{escaped[-1]}]"
    return path


def stream_table(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed Parquet table as a stream of appended files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path))
