"""Continuous sync jobs: change feeds read as streams, views maintained per micro-batch.

Each job tags and unions its input feeds into one stream, so a single
checkpoint covers both, and applies every micro-batch with
:class:`~changeflow.streaming.maintained.LeftJoinSync` inside
``foreachBatch``.  Progress is saved to the checkpoint folder at every
trigger (every 5 seconds by default); after a stop the query resumes from the
last committed batch, and a batch interrupted before its commit is replayed
with the same id, which rewrites the same result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from changeflow.sinks.batches import BatchFolders
from changeflow.sources.change_tables import DELETE, LiveChangeTable
from changeflow.sources.tables import (
    HOUSE_LOG_SCHEMA, MEMBER_LOG_SCHEMA, PHONE_CT_SCHEMA, SITE_LOG_SCHEMA, stream_table,
)
from changeflow.streaming.maintained import ChangeSide, KeyedCounts, KeyedRollup, LeftJoinSync

PROGRESS_INTERVAL = "5 seconds"

HOUSE_ROW = HOUSE_LOG_SCHEMA["after"].dataType
SITE_ROW = SITE_LOG_SCHEMA["after"].dataType
MEMBER_ROW = MEMBER_LOG_SCHEMA["after"].dataType

ACTIVE_AREA_ROW = T.StructType([
    T.StructField("wh_code", T.StringType()), T.StructField("wms_wh_code", T.StringType()),
    T.StructField("wh_name", T.StringType()), T.StructField("wh_area_code", T.StringType()),
    T.StructField("wh_area_name", T.StringType()), T.StructField("temperature_zone", T.StringType()),
    T.StructField("area_temperature_info", T.StringType()),
    T.StructField("create_time", T.TimestampNTZType()), T.StructField("created_by", T.StringType()),
    T.StructField("update_time", T.TimestampNTZType()), T.StructField("updated_by", T.StringType()),
])
JOINED_AREA_ROW = T.StructType(list(ACTIVE_AREA_ROW.fields) + [T.StructField("_hseq", T.LongType())])
CONTACT_ROW = T.StructType([T.StructField("user_name", T.StringType()),
                            T.StructField("sex", T.StringType()),
                            T.StructField("phone", T.StringType())])
AREA_VALUES = ["wh_name", "wh_area_name", "temperature_zone", "area_temperature_info"]
AUDIT_VALUES = ["create_time", "created_by", "update_time", "updated_by"]
AREA_KEY = ["wh_code", "wms_wh_code", "wh_area_code"]


# -- feeds -----------------------------------------------------------------

def area_feed(spark: SparkSession, house_path: str, site_path: str,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """House and site change logs as one tagged stream."""
    house = stream_table(spark, house_path, HOUSE_LOG_SCHEMA, max_files_per_trigger).select(
        F.lit("house").alias("_src"), "seq", "op", F.col("before").alias("hb"), F.col("after").alias("ha"))
    site = stream_table(spark, site_path, SITE_LOG_SCHEMA, max_files_per_trigger).select(
        F.lit("site").alias("_src"), "seq", "op", F.col("before").alias("sb"), F.col("after").alias("sa"))
    return house.unionByName(site, allowMissingColumns=True)


def _log_side(name: str, tag: str, before: str, after: str, key_field: str,
              row_type: T.StructType) -> ChangeSide:
    def select(batch: DataFrame) -> DataFrame:
        part = batch.where(F.col("_src") == tag)
        key = F.when(F.col("op") == "d", F.col(before)[key_field]).otherwise(F.col(after)[key_field])
        return part.select(key.alias("_key"), F.col("seq").alias("_order"),
                           (F.col("op") != "d").alias("_present"), F.col(after).alias("_row"))
    key_type = {f.name: f.dataType for f in row_type.fields}[key_field]
    return ChangeSide(name, select, row_type, key_type, T.LongType())


HOUSE_SIDE = _log_side("house", "house", "hb", "ha", "HOUSE_ID", HOUSE_ROW)
SITE_SIDE = _log_side("site", "site", "sb", "sa", "SITE_CODE", SITE_ROW)
MEMBER_SIDE = _log_side("member", "member", "mb", "ma", "ID", MEMBER_ROW)

PHONE_ORDER = T.StructType([T.StructField("start_lsn", T.BinaryType()),
                            T.StructField("seqval", T.BinaryType()),
                            T.StructField("operation", T.IntegerType())])


def _phone_rows(batch: DataFrame) -> DataFrame:
    """Raw phone change-table rows as keyed versions.  An update's two halves
    need no pairing here: the new image (operation 4) orders after the old one
    (3) at the same position, so whichever batch brings it settles the row."""
    part = batch.where(F.col("_src") == "phone")
    return part.select(F.col("id").alias("_key"),
                       F.struct("start_lsn", "seqval", "operation").alias("_order"),
                       (F.col("operation") != DELETE).alias("_present"),
                       F.struct("phone").alias("_row"))


PHONE_SIDE = ChangeSide("phone", _phone_rows, T.StructType([T.StructField("phone", T.StringType())]),
                        T.LongType(), PHONE_ORDER)


def contact_feed(spark: SparkSession, member_path: str, phone_ct_path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Member changes and raw phone change-table rows as one tagged stream."""
    phone = phone_feed(stream_table(spark, phone_ct_path, PHONE_CT_SCHEMA, max_files_per_trigger))
    return member_feed(spark, member_path, max_files_per_trigger).unionByName(phone, allowMissingColumns=True)


def member_feed(spark: SparkSession, member_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Member changes as a tagged stream."""
    return stream_table(spark, member_path, MEMBER_LOG_SCHEMA, max_files_per_trigger).select(
        F.lit("member").alias("_src"), "seq", "op", F.col("before").alias("mb"), F.col("after").alias("ma"))


def phone_feed(change_table: DataFrame) -> DataFrame:
    """Tagged rows of the raw phone change table."""
    return change_table.select(F.lit("phone").alias("_src"), "start_lsn", "seqval", "operation", "id", "phone")


# -- views -----------------------------------------------------------------

def _area_struct(house: Column, site: Column, with_seq: bool = False) -> Column:
    cols = [house["SITE_CODE"].alias("wh_code"), site["WAREHOUSE_CODE"].alias("wms_wh_code"),
            site["SITE_COS_NAME"].alias("wh_name"), house["HOUSE_CODE"].alias("wh_area_code"),
            house["HOUSE_NAME"].alias("wh_area_name"), house["TEMPERATE_ZONE"].alias("temperature_zone"),
            house["TEMPERATURE"].alias("area_temperature_info"),
            house["CREATE_TIME"].alias("create_time"), house["CREATED_BY"].alias("created_by"),
            house["UPDATE_TIME"].alias("update_time"), house["UPDATED_BY"].alias("updated_by")]
    return F.struct(*cols)


def active_area_view(house: Column, site: Column):
    """Active houses (REC_STATUS exactly '1') with their site mapping."""
    return house["REC_STATUS"] == F.lit("1"), _area_struct(house, site)


def contact_view(member: Column, phone: Column):
    return F.lit(True), F.struct(member["USER_NAME"].alias("user_name"),
                                 member["SEX"].alias("sex"), phone["phone"].alias("phone"))


def active_areas_sync(spark: SparkSession, state_dir: str, snapshot_every: int = 20) -> LeftJoinSync:
    return LeftJoinSync(spark, state_dir, HOUSE_SIDE, SITE_SIDE, "SITE_CODE",
                        active_area_view, ACTIVE_AREA_ROW, snapshot_every)


def user_contacts_sync(spark: SparkSession, state_dir: str, snapshot_every: int = 20) -> LeftJoinSync:
    return LeftJoinSync(spark, state_dir, MEMBER_SIDE, PHONE_SIDE, "ID", contact_view, CONTACT_ROW,
                        snapshot_every)


class AreaTableSync:
    """All houses joined to sites, re-keyed by (wh_code, wms_wh_code, wh_area_code).

    The joined rows are maintained per house (with the house's current
    ``seq``), then rolled up per three-part key: the latest house wins, rows
    with a NULL key part are set aside, and a key a house leaves is
    recomputed from the houses still holding it.
    """

    def __init__(self, spark: SparkSession, state_dir: str, value_fields: list[str],
                 snapshot_every: int = 20):
        self.root = state_dir.rstrip("/")
        self.joined = LeftJoinSync(spark, state_dir, HOUSE_SIDE, SITE_SIDE, "SITE_CODE",
                                   self._view_with_seq, JOINED_AREA_ROW, snapshot_every)
        self.rollup = KeyedRollup(spark, state_dir, self.joined.target, AREA_KEY, "_hseq",
                                  value_fields, JOINED_AREA_ROW, snapshot_every)

    @staticmethod
    def _view_with_seq(house: Column, site: Column):
        # The view is evaluated on the joined left rows, whose ``_order`` is
        # the house's current seq; it travels in the row for the tie-break.
        return F.lit(True), _area_struct(house, site).withField("_hseq", F.col("_order"))

    def initialize(self) -> "AreaTableSync":
        self.joined.initialize()
        self.rollup.initialize()
        return self

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.joined.process_batch(batch, batch_id)
        self.rollup.process_batch(batch_id)
        self._set_aside(batch_id)

    def _set_aside(self, batch_id: int) -> None:
        """Record this batch's joined rows that no keyed row can hold."""
        miss = F.lit(False)
        for k in AREA_KEY:
            miss = miss | F.col("_row")[k].isNull()
        rows = self.joined.target.batch(batch_id).where(~F.col("_deleted") & miss)
        BatchFolders(rows.sparkSession, f"{self.root}/rejects").write(
            rows.select(F.col("_key").alias("house_id"), "_row.*"), batch_id)

    def changes_of_batch(self, batch_id: int) -> DataFrame:
        """Net changes the table took in one batch: ``_key`` (its parts), ``_deleted``, ``_row``."""
        return self.rollup.store.batch(batch_id).select(F.struct(*AREA_KEY).alias("_key"), "_deleted", "_row")

    def current(self) -> DataFrame:
        return self.rollup.current()

    def rejected(self) -> DataFrame:
        """Joined rows set aside because a key part is NULL."""
        rows = self.joined.current()
        miss = F.lit(False)
        for k in AREA_KEY:
            miss = miss | F.col("_row")[k].isNull()
        return rows.where(miss)


class PositionSync:
    """Adds a live change table to the batches of a sync, one range of commit positions for each batch.

    A batch's range goes from where the one before ended to the last position
    committed, so the rows of one commit stay together.  It is written down
    before it is read: a batch that is run again reads the same range, and after
    a stop the next range continues from the last.
    """

    RANGE = T.StructType([T.StructField("after", T.BinaryType()), T.StructField("upto", T.BinaryType())])

    def __init__(self, spark: SparkSession, sync: LeftJoinSync, table: LiveChangeTable, tagged: Callable[[DataFrame], DataFrame]):
        """``tagged`` makes change-table rows into rows of the sync's feed."""
        self.sync, self.table, self.tagged, self.root = sync, table, tagged, sync.root
        self.spark, self.ranges = spark, BatchFolders(spark, f"{sync.root}/positions")

    def initialize(self) -> "PositionSync":
        self.sync.initialize()
        return self

    def range_of(self, batch_id: int) -> tuple[bytes, bytes]:
        """The positions a batch reads: after the first, up to the second."""
        if not self.ranges.committed([batch_id]):
            after = self.range_of(batch_id - 1)[1] if batch_id else b""
            low, high = self.table.bounds()
            if after and low and low > after:
                raise ValueError(f"changes after position {after.hex()} were purged before they were read; the table holds them "
                                 f"from {low.hex()} on. Load the table anew with a new state folder")
            self.ranges.write(self.spark.createDataFrame([(after, max(after, high or b""))], self.RANGE), batch_id)
        row = self.ranges.read(self.RANGE, [batch_id]).first()
        return bytes(row.after), bytes(row.upto)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        changes = self.tagged(self.table.read(*self.range_of(batch_id)))
        self.sync.process_batch(batch.unionByName(changes, allowMissingColumns=True), batch_id)

    def changes_of_batch(self, batch_id: int) -> DataFrame:
        return self.sync.changes_of_batch(batch_id)

    def current(self) -> DataFrame:
        return self.sync.current()


def with_heartbeat(feed: DataFrame) -> DataFrame:
    """A feed that has a batch at every trigger, so that a change table is asked for news while the feed is quiet."""
    beat = feed.sparkSession.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).option("numPartitions", 1).load()
    return feed.unionByName(beat.select(F.lit("heartbeat").alias("_src")), allowMissingColumns=True)


class AreaCountsSync:
    """The number of active areas per warehouse and temperature zone.

    The joined view holds only the two counted columns, so changes to others
    end there.
    """

    FIELDS = ["wms_wh_code", "temperature_zone"]

    def __init__(self, spark: SparkSession, state_dir: str, snapshot_every: int = 20):
        self.root = state_dir.rstrip("/")
        row = T.StructType([ACTIVE_AREA_ROW[f] for f in self.FIELDS])
        self.joined = LeftJoinSync(spark, state_dir, HOUSE_SIDE, SITE_SIDE, "SITE_CODE", self._view, row, snapshot_every)
        self.counts = KeyedCounts(spark, state_dir, self.joined.target, self.FIELDS, snapshot_every)

    @classmethod
    def _view(cls, house: Column, site: Column):
        keep, area = active_area_view(house, site)
        return keep, F.struct(*[area[f].alias(f) for f in cls.FIELDS])

    def initialize(self) -> "AreaCountsSync":
        self.joined.initialize()
        self.counts.initialize()
        return self

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.joined.process_batch(batch, batch_id)
        self.counts.process_batch(batch_id)

    def current(self) -> DataFrame:
        return self.counts.current().withColumnRenamed("n", "areas")


# -- running ---------------------------------------------------------------

OWNER = T.StructType([T.StructField("checkpoint", T.StringType())])


def claim_state(spark: SparkSession, root: str, checkpoint_dir: str) -> None:
    """Record that the state under ``root`` follows the progress in ``checkpoint_dir``.

    Another checkpoint would count its batches from 0 again on top of old
    state, so it is refused.
    """
    # A claim that was cut short is no committed attempt, so the next start makes its own.
    owner, mine = BatchFolders(spark, f"{root}/owner"), checkpoint_dir.rstrip("/")
    if not owner.committed([0]):
        owner.write(spark.createDataFrame([(mine,)], OWNER), 0)
        return
    held = owner.read(OWNER, [0]).first()[0]
    if held != mine:
        raise ValueError(f"the state in {root} belongs to the checkpoint {held}, not {mine}; use a new state folder")


def start_sync(feed: DataFrame, sync, checkpoint_dir: str, available_now: bool = False,
               interval: str = PROGRESS_INTERVAL, name: str | None = None) -> StreamingQuery:
    """Start a sync: ``foreachBatch`` over the tagged feed, progress saved to
    ``checkpoint_dir`` at every trigger.  ``available_now`` drains what has
    landed and stops; otherwise a trigger fires every ``interval``."""
    claim_state(feed.sparkSession, sync.root, checkpoint_dir)
    sync.initialize()
    writer = (feed.writeStream.foreachBatch(sync.process_batch)
              .option("checkpointLocation", checkpoint_dir))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_until_drained(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def active_areas_rows(sync: LeftJoinSync) -> DataFrame:
    return sync.current().select(F.col("_key").alias("id"), "_row.*")


def contacts_rows(sync: LeftJoinSync) -> DataFrame:
    return sync.current().select(F.col("_key").alias("id"), "_row.*")


def keyed_area_rows(sync: AreaTableSync, columns: list[str]) -> DataFrame:
    cur = sync.current()
    return cur.select(*[F.col(c) if c in AREA_KEY else F.col("_row")[c].alias(c) for c in columns])



# -- the same sync driven by the message feed ---------------------------------

HOUSE_TOPIC = "wms_src.dbo.house_info"
SITE_TOPIC = "wms_src.dbo.site_mapping"
HOUSE_EPOCH_FIELDS = ["CREATE_TIME", "UPDATE_TIME"]
FEED_POSITION = T.StructType([
    T.StructField("commit_lsn", T.StringType()), T.StructField("has_change_lsn", T.BooleanType()),
    T.StructField("change_lsn", T.StringType()), T.StructField("ingest_time", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())])


def _feed_side(name: str, topic: str, row_type: T.StructType, key_field: str,
               epoch_fields: list[str]) -> ChangeSide:
    def select(batch: DataFrame) -> DataFrame:
        from changeflow.sources.feed import decoded_messages, feed_change_log
        changes = feed_change_log(decoded_messages(batch), topic, row_type, epoch_fields)
        key = F.when(F.col("op") == "d", F.col("before")[key_field]).otherwise(F.col("after")[key_field])
        return changes.select(key.alias("_key"), F.col("_pos").alias("_order"),
                              (F.col("op") != "d").alias("_present"), F.col("after").alias("_row"))
    key_type = {f.name: f.dataType for f in row_type.fields}[key_field]
    return ChangeSide(name, select, row_type, key_type, FEED_POSITION)


HOUSE_FEED_SIDE = _feed_side("house", HOUSE_TOPIC, HOUSE_ROW, "HOUSE_ID", HOUSE_EPOCH_FIELDS)
SITE_FEED_SIDE = _feed_side("site", SITE_TOPIC, SITE_ROW, "SITE_CODE", [])


def active_areas_feed_sync(spark: SparkSession, state_dir: str, snapshot_every: int = 20) -> LeftJoinSync:
    """The active-areas sync fed by change envelopes of the house and site topics."""
    return LeftJoinSync(spark, state_dir, HOUSE_FEED_SIDE, SITE_FEED_SIDE, "SITE_CODE",
                        active_area_view, ACTIVE_AREA_ROW, snapshot_every)


MEMBER_TOPIC = "wms_src.dbo.member"
PHONE_TOPIC = "wms_src.dbo.member_phone"
PHONE_ROW = T.StructType([T.StructField("ID", T.LongType()), T.StructField("PHONE", T.StringType())])
MEMBER_FEED_SIDE = _feed_side("member", MEMBER_TOPIC, MEMBER_ROW, "ID", [])
PHONE_FEED_SIDE = _feed_side("phone", PHONE_TOPIC, PHONE_ROW, "ID", [])


def feed_contact_view(member: Column, phone: Column):
    return F.lit(True), F.struct(member["USER_NAME"].alias("user_name"),
                                 member["SEX"].alias("sex"), phone["PHONE"].alias("phone"))


def user_contacts_feed_sync(spark: SparkSession, state_dir: str, snapshot_every: int = 20) -> LeftJoinSync:
    """The member-contacts sync fed by change envelopes of the member and phone topics."""
    return LeftJoinSync(spark, state_dir, MEMBER_FEED_SIDE, PHONE_FEED_SIDE, "ID",
                        feed_contact_view, CONTACT_ROW, snapshot_every)


def envelope_feed(spark: SparkSession, feed_path: str, max_files_per_trigger: int | None = None,
                  topics: tuple[str, ...] = (HOUSE_TOPIC, SITE_TOPIC)) -> DataFrame:
    """The landed feed as a stream of the given topics' messages (the area topics by default)."""
    from changeflow.sources.tables import RAW_FEED_SCHEMA
    stream = stream_table(spark, feed_path, RAW_FEED_SCHEMA, max_files_per_trigger)
    return stream.where(F.col("topic").isin(*topics))
