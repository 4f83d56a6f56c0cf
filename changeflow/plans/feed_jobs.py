"""Jobs over the landed message feed: decoding, routing, monitoring, mirrors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.columns import MICROS_PER_DAY, utc_hour
from changeflow.sources.feed import (
    MESSAGE_ID, decoded_messages, distinct_messages, epoch_millis_to_wall_clock, flat_event,
    message_facts, split_feed, topic_parts,
)
from changeflow.sources.tables import read_table

MEMBER_PHONE_TOPIC = "wms_src.dbo.member_phone"
HOUSE_TOPIC = "wms_src.dbo.house_info"


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "raw_feed")


# DuckDB statement of the decodable messages, shared by the SQL below.
DECODED_CTE = """
m AS (SELECT DISTINCT * FROM raw_feed WHERE msg_value IS NOT NULL),
p AS (SELECT *, string_split(topic, '.') AS parts,
  CASE WHEN json_valid(msg_value) THEN json_type(msg_value::JSON) = 'OBJECT' ELSE false END AS is_obj FROM m),
e AS (SELECT *, CASE WHEN is_obj THEN json_extract_string(msg_value, '$.op') END AS op FROM p),
dec AS (SELECT topic, kafka_partition, kafka_offset, ingest_time, msg_key, msg_value, parts[2] AS database, parts[3] AS table_name, op,
  CASE op WHEN 'r' THEN 'read' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
    WHEN 't' THEN 'truncate' WHEN 'm' THEN 'message' END AS type,
  CASE WHEN json_type(json_extract(msg_value, '$.after')) NOT IN ('NULL') THEN json_extract(msg_value, '$.after')
       WHEN json_type(json_extract(msg_value, '$.before')) NOT IN ('NULL') THEN json_extract(msg_value, '$.before') END AS data,
  json_extract(msg_value, '$.after') AS after_j, json_extract(msg_value, '$.before') AS before_j,
  CAST(json_extract(msg_value, '$.source.ts_ms') AS BIGINT) AS commit_ms,
  json_extract_string(msg_value, '$.source.commit_lsn') AS commit_lsn,
  json_extract_string(msg_value, '$.source.change_lsn') AS change_lsn
  FROM e WHERE len(parts) >= 3 AND is_obj AND op IN ('r', 'c', 'u', 'd', 't', 'm'))
"""


def decode_envelopes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every decodable message of the mixed feed: routing fields, change type,
    row image (as JSON text, any table's fields) and commit time."""
    return decoded_messages(_feed(spark, source_dir)).select(
        *MESSAGE_ID, "database", "table_name", "type", "data", "commit_ms")


DECODE_ENVELOPES_SQL = "WITH " + DECODED_CTE + """
SELECT topic, kafka_partition, kafka_offset, database, table_name, type, CAST(data AS VARCHAR) AS data, commit_ms FROM dec
"""


def quarantine_bad_envelopes(spark: SparkSession, source_dir: str,
                             rejects: str | None = None) -> DataFrame:
    """Messages that cannot be decoded, with the reason; written to ``rejects`` when given."""
    _, bad = split_feed(_feed(spark, source_dir))
    if rejects:
        bad.write.parquet(rejects)
    return bad


QUARANTINE_BAD_ENVELOPES_SQL = """
WITH m AS (SELECT DISTINCT * FROM raw_feed WHERE msg_value IS NOT NULL),
p AS (SELECT *, CASE WHEN json_valid(msg_value) THEN json_type(msg_value::JSON) = 'OBJECT' ELSE false END AS is_obj FROM m),
e AS (SELECT *, CASE WHEN is_obj THEN json_extract_string(msg_value, '$.op') END AS op FROM p),
r AS (SELECT topic, kafka_partition, kafka_offset,
  CASE WHEN len(string_split(topic, '.')) < 3 THEN 'short_topic' WHEN NOT is_obj THEN 'bad_json'
    WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd', 't', 'm') THEN 'unknown_op' END AS reason
  FROM e)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def schema_drift_by_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source table, every image field name seen, with first and last landing time."""
    dec = decoded_messages(_feed(spark, source_dir))
    names = F.array_union(F.coalesce(F.json_object_keys("after"), F.array().cast("array<string>")),
                          F.coalesce(F.json_object_keys("before"), F.array().cast("array<string>")))
    fields = dec.select("database", "table_name", "ingest_time", F.explode(names).alias("field"))
    return fields.groupBy("database", "table_name", "field").agg(
        F.count(F.lit(1)).alias("messages"), F.min("ingest_time").alias("first_seen"),
        F.max("ingest_time").alias("last_seen"))


SCHEMA_DRIFT_BY_TABLE_SQL = "WITH " + DECODED_CTE + """,
f AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, database, table_name, ingest_time,
  unnest(list_concat(CASE WHEN json_type(after_j) = 'OBJECT' THEN json_keys(after_j) ELSE [] END,
                     CASE WHEN json_type(before_j) = 'OBJECT' THEN json_keys(before_j) ELSE [] END)) AS field FROM dec)
SELECT database, table_name, field, count(*) AS messages, min(ingest_time) AS first_seen, max(ingest_time) AS last_seen
FROM f GROUP BY ALL
"""


def change_counts_by_table_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Captured changes per source table, change type and UTC commit day."""
    day = F.date_from_unix_date(F.floor(F.col("commit_ms") * 1000 / F.lit(MICROS_PER_DAY)).cast("int"))
    return (message_facts(_feed(spark, source_dir), "table_name", "type", day.alias("day"))
            .groupBy("table_name", "type", "day").agg(F.count(F.lit(1)).alias("messages")))


CHANGE_COUNTS_BY_TABLE_DAY_SQL = "WITH " + DECODED_CTE + """
SELECT table_name, type, CAST(to_timestamp(commit_ms / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages
FROM dec GROUP BY ALL
"""


def replication_lag_quantiles(spark: SparkSession, source_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Per source table and landing hour: commit-to-landing delay, exact count
    and maximum, approximate median, 95th and 99th percentiles."""
    lag = (F.unix_millis("ingest_time") - F.col("commit_ms")).alias("lag_ms")
    rows = message_facts(_feed(spark, source_dir), "table_name", utc_hour(F.col("ingest_time")).alias("hour"), lag)
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy("table_name", "hour")
            .agg(F.count(F.lit(1)).alias("messages"), F.max("lag_ms").alias("max_ms"), q.alias("_q"))
            .select("table_name", "hour", "messages", "max_ms",
                    F.col("_q")[0].cast("double").alias("p50_ms"),
                    F.col("_q")[1].cast("double").alias("p95_ms"),
                    F.col("_q")[2].cast("double").alias("p99_ms")))


def feed_offset_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps in the offsets of each topic partition: messages lost before landing.

    Every offset whose successor is missing starts a gap and every offset
    whose predecessor is missing ends one; both are found with equi-joins on
    the full (topic, partition, offset), which spread evenly however large a
    partition is.  Only these boundary offsets are then numbered in order and
    paired, so no task ever holds a whole partition's offsets.
    """
    offsets = _feed(spark, source_dir).select("topic", "kafka_partition", "kafka_offset").distinct()
    part = ["topic", "kafka_partition"]
    shifted_down = offsets.select(*part, (F.col("kafka_offset") - 1).alias("kafka_offset"))
    shifted_up = offsets.select(*part, (F.col("kafka_offset") + 1).alias("kafka_offset"))
    starts = offsets.join(shifted_down, part + ["kafka_offset"], "left_anti")
    ends = offsets.join(shifted_up, part + ["kafka_offset"], "left_anti")
    w = Window.partitionBy(*part).orderBy("kafka_offset")
    starts = starts.select(*part, F.col("kafka_offset").alias("offset_before"),
                           F.row_number().over(w).alias("_i"))
    ends = ends.select(*part, F.col("kafka_offset").alias("offset_after"),
                       (F.row_number().over(w) - 1).alias("_i"))
    gaps = starts.join(ends, part + ["_i"])
    return gaps.select(*part, "offset_before", "offset_after",
                       (F.col("offset_after") - F.col("offset_before") - 1).alias("missing"))


FEED_OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM raw_feed),
n AS (SELECT *, lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS nx FROM o)
SELECT topic, kafka_partition, kafka_offset AS offset_before, nx AS offset_after, nx - kafka_offset - 1 AS missing
FROM n WHERE nx - kafka_offset > 1
"""


def replayed_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Messages produced more than once under different offsets (same topic, key and value)."""
    msgs = distinct_messages(_feed(spark, source_dir)).where(F.col("msg_value").isNotNull())
    first = F.min(F.struct("ingest_time", "kafka_partition", "kafka_offset"))
    groups = (msgs.groupBy("topic", "msg_key", "msg_value")
              .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"),
                   F.max("ingest_time").alias("last_ingest"))
              .where(F.col("copies") >= 2))
    return groups.select("topic", F.col("_first.kafka_partition").alias("kafka_partition"),
                         F.col("_first.kafka_offset").alias("kafka_offset"), "copies", "last_ingest")


REPLAYED_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT * FROM raw_feed WHERE msg_value IS NOT NULL),
g AS (SELECT topic, min({'t': ingest_time, 'p': kafka_partition, 'o': kafka_offset}) AS f, count(*) AS copies,
  max(ingest_time) AS last_ingest FROM m GROUP BY topic, msg_key, msg_value HAVING count(*) >= 2)
SELECT topic, f.p AS kafka_partition, f.o AS kafka_offset, copies, last_ingest FROM g
"""

SELECTED_TABLES = ["dbo.house_info", "dbo.member_phone"]


def select_tables(feed: DataFrame, tables: list[str]) -> DataFrame:
    """Messages of the listed ``schema.table`` names (exact, case-sensitive),
    tombstones included; topics with fewer than three parts are not kept."""
    parts = topic_parts(F.col("topic"))
    name = F.concat_ws(".", F.get(parts, 1), F.get(parts, 2))
    return (distinct_messages(feed)
            .where((F.size(parts) >= 3) & name.isin(*tables))
            .select(*MESSAGE_ID, F.get(parts, 2).alias("table_name"), "msg_value"))


def cdc_select_tables(spark: SparkSession, source_dir: str, tables: list[str] | None = None,
                      output: str | None = None) -> DataFrame:
    """Keep the listed source tables of the mixed feed; with ``output``, write
    one folder per table name."""
    kept = select_tables(_feed(spark, source_dir), tables or SELECTED_TABLES)
    if output:
        kept.write.partitionBy("table_name").parquet(output)
    return kept


CDC_SELECT_TABLES_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value, string_split(topic, '.') AS parts FROM raw_feed)
SELECT topic, kafka_partition, kafka_offset, parts[3] AS table_name, msg_value FROM m
WHERE len(parts) >= 3 AND parts[2] || '.' || parts[3] IN ('dbo.house_info', 'dbo.member_phone')
"""


def bind_feed_to_house_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """House messages of the feed bound to the declared house columns, epoch
    times converted, so the feed can drive the typed sync jobs."""
    dec = decoded_messages(_feed(spark, source_dir))
    dec = dec.where((F.col("topic") == HOUSE_TOPIC) & F.col("op").isin("r", "c", "u", "d"))
    image = F.col("data")
    # Parsed on its own, so a HOUSE_ID that is not a JSON integer reads as
    # NULL without touching the other fields.
    house_id = F.from_json(image, "HOUSE_ID bigint")["HOUSE_ID"]
    return dec.select(
        "kafka_partition", "kafka_offset", "op", house_id.alias("house_id"),
        F.get_json_object(image, "$.SITE_CODE").alias("site_code"),
        F.get_json_object(image, "$.HOUSE_NAME").alias("house_name"),
        F.get_json_object(image, "$.TEMPERATURE").alias("temperature"),
        F.get_json_object(image, "$.REC_STATUS").alias("rec_status"),
        epoch_millis_to_wall_clock(F.get_json_object(image, "$.CREATE_TIME").try_cast("bigint"))
        .alias("create_time"))


BIND_FEED_TO_HOUSE_SCHEMA_SQL = "WITH " + DECODED_CTE + """
SELECT kafka_partition, kafka_offset, op,
  CASE WHEN json_type(data, '$.HOUSE_ID') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(data, '$.HOUSE_ID') AS BIGINT) END AS house_id,
  json_extract_string(data, '$.SITE_CODE') AS site_code, json_extract_string(data, '$.HOUSE_NAME') AS house_name,
  json_extract_string(data, '$.TEMPERATURE') AS temperature, json_extract_string(data, '$.REC_STATUS') AS rec_status,
  CAST(make_timestamp(CAST(json_extract(data, '$.CREATE_TIME') AS BIGINT) * 1000) AS TIMESTAMP) AS create_time
FROM dec WHERE topic = 'wms_src.dbo.house_info' AND op IN ('r', 'c', 'u', 'd')
"""


def current_feed_rows(feed: DataFrame) -> DataFrame:
    """Current rows of every captured table, keyed by (table_name, msg_key).

    The latest message wins by (commit_lsn, change_lsn -- missing lowest),
    then landing time, then (partition, offset); the row exists unless that
    message is a delete.  Truncate and message events are ignored.
    """
    dec = decoded_messages(feed).where(F.col("op").isin("r", "c", "u", "d"))
    position = F.struct(F.col("commit_lsn"), F.col("change_lsn").isNotNull().alias("_has"),
                        F.col("change_lsn"), F.col("ingest_time"), F.col("kafka_partition"),
                        F.col("kafka_offset"), F.col("op"), F.col("after"), F.col("commit_ms"))
    last = dec.groupBy("table_name", "msg_key").agg(F.max(position).alias("_last"))
    return (last.where(F.col("_last.op") != "d")
            .select("table_name", "msg_key", F.col("_last.after").alias("data"),
                    F.col("_last.commit_ms").alias("commit_ms")))


def feed_current_rows(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Mirror the current rows of every captured table from the mixed feed;
    with ``output``, write one current-state table per source table."""
    rows = current_feed_rows(_feed(spark, source_dir))
    if output:
        rows.write.partitionBy("table_name").parquet(output)
    return rows


FEED_CURRENT_ROWS_SQL = "WITH " + DECODED_CTE + """,
l AS (SELECT * FROM dec WHERE op IN ('r', 'c', 'u', 'd')
  QUALIFY row_number() OVER (PARTITION BY table_name, msg_key
    ORDER BY commit_lsn DESC, change_lsn DESC NULLS LAST, ingest_time DESC, kafka_partition DESC, kafka_offset DESC) = 1)
SELECT table_name, msg_key, CAST(after_j AS VARCHAR) AS data, commit_ms FROM l WHERE op <> 'd'
"""


def json_change_events(feed: DataFrame, topic: str) -> DataFrame:
    """Flat JSON events of one captured table: kafka_partition, kafka_offset, value."""
    dec = decoded_messages(feed.where(F.col("topic") == topic))
    return dec.select("kafka_partition", "kafka_offset", flat_event(dec).alias("value"))


def stream_changes_as_json_batch(spark: SparkSession, source_dir: str,
                                 topic: str = MEMBER_PHONE_TOPIC) -> DataFrame:
    """The JSON change events of one table, computed over the whole landed feed."""
    return json_change_events(_feed(spark, source_dir), topic)


# A merge patch onto an empty object drops the null-valued fields.
STREAM_CHANGES_AS_JSON_SQL = "WITH " + DECODED_CTE + """
SELECT kafka_partition, kafka_offset,
  CASE WHEN data IS NULL THEN json_object('database', database, 'table', table_name, 'type', type)
    ELSE json_object('database', database, 'table', table_name, 'data', json_merge_patch('{}', data), 'type', type)
  END AS value
FROM dec WHERE topic = 'wms_src.dbo.member_phone'
"""


def transform_feed(feed: DataFrame, fn) -> DataFrame:
    """Apply caller-supplied logic to the decoded feed.  ``fn`` maps a
    DataFrame of decoded messages to any DataFrame, so it may emit any number
    of rows per change (with ``explode``/``inline``) using built-in
    expressions; arbitrary Python belongs in ``mapInArrow``."""
    return decoded_messages(feed).transform(fn)


def transform_feed_batches(feed: DataFrame, fn, schema) -> DataFrame:
    """Apply arbitrary Python to the decoded feed, one Arrow record batch at a
    time.  ``fn`` maps a ``pyarrow.RecordBatch`` of decoded messages to an
    iterable of record batches matching ``schema`` -- any number of rows per
    message.  Spark still partitions and schedules the work; only the per-row
    logic runs in Python."""
    def run(batches):
        for batch in batches:
            yield from fn(batch)
    return decoded_messages(feed).mapInArrow(run, schema)


def image_fields(decoded: DataFrame) -> DataFrame:
    """One row per top-level field of each change's image: a transform that
    emits a variable number of rows per change."""
    fields = F.from_json(F.col("data"), "map<string,string>")
    return decoded.select(*MESSAGE_ID, "table_name", "type",
                          F.explode_outer(fields).alias("field", "value"))


def transform_feed_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed transformed into one row per image field of each change."""
    return transform_feed(_feed(spark, source_dir), image_fields)


# The active-areas table recomputed from the feed's house and site envelopes.
FEED_ACTIVE_AREAS_SQL = "WITH " + DECODED_CTE + """,
hs AS (SELECT *, CASE WHEN op = 'd' THEN before_j ELSE after_j END AS img FROM dec
  WHERE topic = 'wms_src.dbo.house_info' AND op IN ('r', 'c', 'u', 'd')),
hk AS (SELECT *, CASE WHEN json_type(img, '$.HOUSE_ID') IN ('BIGINT', 'UBIGINT')
  THEN CAST(json_extract(img, '$.HOUSE_ID') AS BIGINT) END AS k FROM hs),
hl AS (SELECT * FROM hk WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k
  ORDER BY commit_lsn DESC NULLS LAST, change_lsn DESC NULLS LAST, ingest_time DESC, kafka_partition DESC,
  kafka_offset DESC) = 1),
h AS (SELECT k AS id, json_extract_string(after_j, '$.SITE_CODE') AS site, json_extract_string(after_j, '$.HOUSE_CODE') AS code,
  json_extract_string(after_j, '$.HOUSE_NAME') AS name, json_extract_string(after_j, '$.TEMPERATE_ZONE') AS zone,
  json_extract_string(after_j, '$.TEMPERATURE') AS temp,
  CASE WHEN json_type(after_j, '$.CREATE_TIME') IN ('BIGINT', 'UBIGINT')
    THEN CAST(make_timestamp(CAST(json_extract(after_j, '$.CREATE_TIME') AS BIGINT) * 1000) AS TIMESTAMP) END AS ctime,
  json_extract_string(after_j, '$.CREATED_BY') AS cby,
  CASE WHEN json_type(after_j, '$.UPDATE_TIME') IN ('BIGINT', 'UBIGINT')
    THEN CAST(make_timestamp(CAST(json_extract(after_j, '$.UPDATE_TIME') AS BIGINT) * 1000) AS TIMESTAMP) END AS utime,
  json_extract_string(after_j, '$.UPDATED_BY') AS uby, json_extract_string(after_j, '$.REC_STATUS') AS status
  FROM hl WHERE op <> 'd'),
ss AS (SELECT *, json_extract_string(CASE WHEN op = 'd' THEN before_j ELSE after_j END, '$.SITE_CODE') AS k FROM dec
  WHERE topic = 'wms_src.dbo.site_mapping' AND op IN ('r', 'c', 'u', 'd')),
sl AS (SELECT * FROM ss WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k
  ORDER BY commit_lsn DESC NULLS LAST, change_lsn DESC NULLS LAST, ingest_time DESC, kafka_partition DESC,
  kafka_offset DESC) = 1),
s AS (SELECT k, json_extract_string(after_j, '$.WAREHOUSE_CODE') AS wh, json_extract_string(after_j, '$.SITE_COS_NAME') AS sname
  FROM sl WHERE op <> 'd')
SELECT id, site AS wh_code, wh AS wms_wh_code, sname AS wh_name, code AS wh_area_code, name AS wh_area_name,
  zone AS temperature_zone, temp AS area_temperature_info, ctime AS create_time, cby AS created_by,
  utime AS update_time, uby AS updated_by
FROM h LEFT JOIN s ON h.site = s.k WHERE status = '1'
"""


# The member-contacts table recomputed from the feed's member and phone envelopes.
FEED_USER_CONTACTS_SQL = "WITH " + DECODED_CTE + """,
ms AS (SELECT *, CASE WHEN op = 'd' THEN before_j ELSE after_j END AS img FROM dec
  WHERE topic = 'wms_src.dbo.member' AND op IN ('r', 'c', 'u', 'd')),
mk AS (SELECT *, CASE WHEN json_type(img, '$.ID') IN ('BIGINT', 'UBIGINT')
  THEN CAST(json_extract(img, '$.ID') AS BIGINT) END AS k FROM ms),
ml AS (SELECT * FROM mk WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k
  ORDER BY commit_lsn DESC NULLS LAST, change_lsn DESC NULLS LAST, ingest_time DESC, kafka_partition DESC,
  kafka_offset DESC) = 1),
mem AS (SELECT k AS id, json_extract_string(after_j, '$.USER_NAME') AS user_name,
  json_extract_string(after_j, '$.SEX') AS sex FROM ml WHERE op <> 'd'),
ps AS (SELECT *, CASE WHEN op = 'd' THEN before_j ELSE after_j END AS img FROM dec
  WHERE topic = 'wms_src.dbo.member_phone' AND op IN ('r', 'c', 'u', 'd')),
pk AS (SELECT *, CASE WHEN json_type(img, '$.ID') IN ('BIGINT', 'UBIGINT')
  THEN CAST(json_extract(img, '$.ID') AS BIGINT) END AS k FROM ps),
pl AS (SELECT * FROM pk WHERE k IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k
  ORDER BY commit_lsn DESC NULLS LAST, change_lsn DESC NULLS LAST, ingest_time DESC, kafka_partition DESC,
  kafka_offset DESC) = 1),
ph AS (SELECT k, json_extract_string(after_j, '$.PHONE') AS phone FROM pl WHERE op <> 'd')
SELECT mem.id, mem.user_name, mem.sex, ph.phone FROM mem LEFT JOIN ph ON mem.id = ph.k
"""


# One row per top-level image field of each decodable message (a row with NULL
# field and value when the image is absent or empty).
TRANSFORM_FEED_FIELDS_SQL = "WITH " + DECODED_CTE + """,
x AS (SELECT topic, kafka_partition, kafka_offset, table_name, type, data,
  CASE WHEN data IS NULL OR len(json_keys(data)) = 0 THEN [NULL] ELSE json_keys(data) END AS ks FROM dec)
SELECT topic, kafka_partition, kafka_offset, table_name, type, k AS field,
  CASE WHEN k IS NOT NULL THEN json_extract_string(data, '$."' || k || '"') END AS value
FROM x, unnest(ks) AS t(k)
"""

# Every decodable house message in full, late ones included, one row per printed line.
PRINT_CHANGES_AS_JSON_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, msg_value FROM raw_feed
  WHERE topic = 'wms_src.dbo.house_info' AND msg_value IS NOT NULL),
j AS (SELECT TRY_CAST(msg_value AS JSON) AS j FROM m),
e AS (SELECT j->>'op' AS op, CASE WHEN json_type(j->'after') = 'OBJECT' THEN j->'after' ELSE j->'before' END AS d
  FROM j WHERE json_type(j) = 'OBJECT')
SELECT 'dbo' AS database, 'house_info' AS table_name,
  CASE op WHEN 'r' THEN 'read' WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
    WHEN 't' THEN 'truncate' ELSE 'message' END AS type,
  CAST(d->>'HOUSE_ID' AS BIGINT) AS house_id, d->>'HOUSE_NAME' AS house_name, d->>'REC_STATUS' AS rec_status
FROM e WHERE op IN ('r', 'c', 'u', 'd', 't', 'm')
"""
