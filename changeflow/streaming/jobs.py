"""Entry points of the continuous syncs, drained over landed change logs.

Each ``sync_*`` function runs its sync as a stream over the landed tables
until everything landed is applied, then returns the maintained table read
back from its store.  State and checkpoint folders default to fresh folders
under the session's shared checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.templates import render
from changeflow.session import work_folder
from changeflow.sources.change_tables import LiveChangeTable, landed_change_table
from changeflow.sources.tables import COUNT_CHANGELOG_SCHEMA, PHONE_CT_SCHEMA, read_table, stream_table, table_path
from changeflow.streaming.expiries import KeyExpiries
from changeflow.streaming.feeds import feed_stream
from changeflow.streaming.stores import AreaStoreSync
from changeflow.streaming.syncs import (
    AREA_VALUES, AUDIT_VALUES, HOUSE_TOPIC, AreaCountsSync, AreaTableSync, PositionSync, active_areas_rows,
    active_areas_sync, area_feed, contact_feed, contacts_rows, keyed_area_rows, member_feed, phone_feed, run_until_drained,
    start_sync, user_contacts_sync, with_heartbeat,
)
from changeflow.streaming.typed_tables import TypedTables

AREA_COLUMNS = ["wh_code", "wms_wh_code", "wh_name", "wh_area_code", "wh_area_name",
                "temperature_zone", "area_temperature_info"]
AUDITED_COLUMNS = AREA_COLUMNS + ["create_time", "created_by", "update_time", "updated_by"]


def _folders(spark, name, state_dir, checkpoint_dir):
    state_dir = state_dir or work_folder(spark, name)
    return state_dir, checkpoint_dir or f"{state_dir.rstrip('/')}/checkpoint"


def run_active_areas(spark: SparkSession, house_path: str, site_path: str, state_dir: str,
                     checkpoint_dir: str, available_now: bool = True,
                     max_files_per_trigger: int | None = None):
    """Start the active-areas sync; returns ``(query, sync)``."""
    sync = active_areas_sync(spark, state_dir)
    feed = area_feed(spark, house_path, site_path, max_files_per_trigger)
    return start_sync(feed, sync, checkpoint_dir, available_now=available_now), sync


def sync_active_areas(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                      checkpoint_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the active-areas table (houses with status '1' joined to their
    site mapping, keyed by house id) over both change logs; returns the table."""
    state_dir, checkpoint_dir = _folders(spark, "active-areas", state_dir, checkpoint_dir)
    query, sync = run_active_areas(spark, table_path(source_dir, "house_changes"),
                                   table_path(source_dir, "site_changes"), state_dir,
                                   checkpoint_dir, True, max_files_per_trigger)
    run_until_drained(query)
    return active_areas_rows(sync)


def run_area_table(spark: SparkSession, house_path: str, site_path: str, state_dir: str,
                   checkpoint_dir: str, audited: bool = True, available_now: bool = True,
                   max_files_per_trigger: int | None = None):
    """Start the three-part-key area sync (audited or basic columns); returns ``(query, sync)``."""
    values = AREA_VALUES + AUDIT_VALUES if audited else AREA_VALUES
    sync = AreaTableSync(spark, state_dir, values)
    feed = area_feed(spark, house_path, site_path, max_files_per_trigger)
    return start_sync(feed, sync, checkpoint_dir, available_now=available_now), sync


def _sync_area_table(spark, source_dir, audited, columns, name, state_dir, checkpoint_dir,
                     max_files_per_trigger):
    state_dir, checkpoint_dir = _folders(spark, name, state_dir, checkpoint_dir)
    query, sync = run_area_table(spark, table_path(source_dir, "house_changes"),
                                 table_path(source_dir, "site_changes"), state_dir, checkpoint_dir,
                                 audited, True, max_files_per_trigger)
    run_until_drained(query)
    return keyed_area_rows(sync, columns)


def sync_audited_areas(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                       checkpoint_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the audited area table, keyed by (wh_code, wms_wh_code, wh_area_code)."""
    return _sync_area_table(spark, source_dir, True, AUDITED_COLUMNS,
                            "audited-areas", state_dir, checkpoint_dir, max_files_per_trigger)


def sync_areas(spark: SparkSession, source_dir: str, state_dir: str | None = None,
               checkpoint_dir: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the basic seven-column area table, keyed by (wh_code, wms_wh_code, wh_area_code)."""
    return _sync_area_table(spark, source_dir, False, AREA_COLUMNS, "areas",
                            state_dir, checkpoint_dir, max_files_per_trigger)


def run_user_contacts(spark: SparkSession, member_path: str, phone_ct_path: str, state_dir: str,
                      checkpoint_dir: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None):
    """Start the member-contacts sync; returns ``(query, sync)``."""
    sync = user_contacts_sync(spark, state_dir)
    feed = contact_feed(spark, member_path, phone_ct_path, max_files_per_trigger)
    return start_sync(feed, sync, checkpoint_dir, available_now=available_now), sync


def sync_user_contacts(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                       checkpoint_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the member-contacts table (members left-joined to their current
    phone, keyed by id) over the member log and the raw phone change table."""
    state_dir, checkpoint_dir = _folders(spark, "user-contacts", state_dir, checkpoint_dir)
    query, sync = run_user_contacts(spark, table_path(source_dir, "member_changes"),
                                    table_path(source_dir, "phone_ct"), state_dir,
                                    checkpoint_dir, True, max_files_per_trigger)
    run_until_drained(query)
    return contacts_rows(sync)


def run_live_user_contacts(spark: SparkSession, member_path: str, phones: LiveChangeTable, state_dir: str,
                           checkpoint_dir: str, available_now: bool = True):
    """Start the member-contacts sync over the member log and a live phone change table,
    which every batch reads on from the last commit position; returns ``(query, sync)``."""
    sync = PositionSync(spark, user_contacts_sync(spark, state_dir), phones, phone_feed)
    feed = with_heartbeat(member_feed(spark, member_path))
    return start_sync(feed, sync, checkpoint_dir, available_now=available_now), sync


def sync_user_contacts_by_position(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                   checkpoint_dir: str | None = None) -> DataFrame:
    """Keep the member-contacts table with the phone change table read in ranges of
    commit positions, each from where the last ended; returns the table.  Run again
    with the same folders, it reads on from the last position."""
    state_dir, checkpoint_dir = _folders(spark, "live-contacts", state_dir, checkpoint_dir)
    phones = landed_change_table(spark, table_path(source_dir, "phone_ct"), PHONE_CT_SCHEMA)
    query, sync = run_live_user_contacts(spark, table_path(source_dir, "member_changes"), phones, state_dir, checkpoint_dir)
    run_until_drained(query)
    return contacts_rows(sync)


# -- feeds and aggregates ------------------------------------------------------

MEMBER_PHONE_TOPIC = "wms_src.dbo.member_phone"


def stream_changes_as_json(spark: SparkSession, source_dir: str, topic: str = MEMBER_PHONE_TOPIC,
                           output_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Stream one table's changes from the landed feed as flat JSON events,
    written in (partition, offset) order; returns the delivered events."""
    from changeflow.streaming.feeds import read_json_feed, start_json_feed
    work, checkpoint_dir = _folders(spark, "json-feed", None, checkpoint_dir)
    output_dir = output_dir or f"{work}/events"
    query = start_json_feed(spark, table_path(source_dir, "raw_feed"), output_dir, checkpoint_dir,
                            topic, rejects_dir=f"{work}/rejects", available_now=True)
    run_until_drained(query)
    return read_json_feed(spark, output_dir)


def land_feed_as_typed_tables(spark: SparkSession, source_dir: str, output_dir: str | None = None, checkpoint_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Land every source table of the mixed feed as its own typed table, taking up
    columns that appear or change type while the feed runs; returns what each column
    of the landed tables holds."""
    output_dir, checkpoint_dir = _folders(spark, "typed-tables", output_dir, checkpoint_dir)
    tables = TypedTables(spark, output_dir)
    feed = feed_stream(spark, table_path(source_dir, "raw_feed"), max_files_per_trigger=max_files_per_trigger)
    run_until_drained(start_sync(feed, tables, checkpoint_dir, available_now=True))
    return tables.report()


def print_changes_as_json(spark: SparkSession, source_dir: str, topic: str = HOUSE_TOPIC,
                          output_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Print every change of one table as a line of flat JSON, as the feed
    runs, and read the printed house lines back."""
    from changeflow.streaming.feeds import read_printed_feed, start_json_feed
    work, checkpoint_dir = _folders(spark, "printed-feed", None, checkpoint_dir)
    output_dir = output_dir or f"{work}/lines"
    query = start_json_feed(spark, table_path(source_dir, "raw_feed"), output_dir, checkpoint_dir,
                            topic, rejects_dir=f"{work}/rejects", as_text=True, available_now=True)
    run_until_drained(query)
    event = F.from_json("value", "database string, table string, type string, "
                                 "data struct<HOUSE_ID: bigint, HOUSE_NAME: string, REC_STATUS: string>")
    return read_printed_feed(spark, output_dir).select(event.alias("e")).select(
        "e.database", F.col("e.table").alias("table_name"), "e.type", F.col("e.data.HOUSE_ID").alias("house_id"),
        F.col("e.data.HOUSE_NAME").alias("house_name"), F.col("e.data.REC_STATUS").alias("rec_status"))


def resume_json_feed_after_stop(spark: SparkSession, source_dir: str,
                                topic: str = MEMBER_PHONE_TOPIC, restarts: int = 2,
                                output_dir: str | None = None,
                                checkpoint_dir: str | None = None, batches: int = 4) -> DataFrame:
    """Run the JSON feed into a folder with the exactly-once file sink, stop
    it, and restart it from its checkpoint ``restarts`` times; returns the
    folder's content, which holds every message once.

    The landed files are dealt over at most ``batches`` batches: every batch
    visits all partitions of the sink's state, so one for each file would cost
    files times partitions.
    """
    from changeflow.streaming.feeds import start_json_feed_to_folder
    work, checkpoint_dir = _folders(spark, "json-feed-folder", None, checkpoint_dir)
    output_dir = output_dir or f"{work}/events"
    files = len(read_table(spark, source_dir, "raw_feed").inputFiles())
    for _ in range(1 + restarts):
        query = start_json_feed_to_folder(spark, table_path(source_dir, "raw_feed"), output_dir,
                                          checkpoint_dir, topic, available_now=True,
                                          max_files_per_trigger=max(1, math.ceil(files / batches)))
        run_until_drained(query)
    return spark.read.parquet(output_dir)


def windowed_change_rate(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """House changes per UTC hour of commit and operation, kept by a streaming
    aggregate; returns the counts after the landed log is applied."""
    from changeflow.streaming.feeds import read_change_rate, start_change_rate
    state_dir, checkpoint_dir = _folders(spark, "change-rate", state_dir, checkpoint_dir)
    query = start_change_rate(spark, table_path(source_dir, "house_changes"), f"{state_dir}/counts",
                              checkpoint_dir, available_now=True)
    run_until_drained(query)
    return read_change_rate(spark, f"{state_dir}/counts")


def _drain_continuous(query) -> None:
    """Wait until a processing-time query has applied everything landed, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def stream_sync_active_areas(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                             checkpoint_dir: str | None = None) -> DataFrame:
    """The active-areas sync run continuously (a trigger every 5 seconds),
    stopped once it has applied both landed logs; returns the table."""
    state_dir, checkpoint_dir = _folders(spark, "active-areas-stream", state_dir, checkpoint_dir)
    query, sync = run_active_areas(spark, table_path(source_dir, "house_changes"),
                                   table_path(source_dir, "site_changes"), state_dir,
                                   checkpoint_dir, available_now=False)
    _drain_continuous(query)
    return active_areas_rows(sync)


def stream_area_counts_by_warehouse(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                    checkpoint_dir: str | None = None) -> DataFrame:
    """Keep the number of active areas per warehouse and temperature zone while
    both change logs stream in; returns the counts once all landed changes are applied."""
    state_dir, checkpoint_dir = _folders(spark, "area-counts", state_dir, checkpoint_dir)
    sync = AreaCountsSync(spark, state_dir)
    feed = area_feed(spark, table_path(source_dir, "house_changes"), table_path(source_dir, "site_changes"))
    _drain_continuous(start_sync(feed, sync, checkpoint_dir))
    return sync.current()


def kv_active_areas(spark: SparkSession, source_dir: str, client_factory=None, state_dir: str | None = None,
                    checkpoint_dir: str | None = None) -> DataFrame:
    """Serve the active areas from a key-value store, one hash per area, kept current
    as both change logs stream in (a trigger every 5 seconds); returns the store's
    content once all landed changes are applied.  ``client_factory`` opens the store."""
    state_dir, checkpoint_dir = _folders(spark, "area-store", state_dir, checkpoint_dir)
    sync = AreaStoreSync(spark, state_dir, client_factory)
    feed = area_feed(spark, table_path(source_dir, "house_changes"), table_path(source_dir, "site_changes"))
    _drain_continuous(start_sync(feed, sync, checkpoint_dir))
    return sync.current()


def stream_key_expiries(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                        checkpoint_dir: str | None = None) -> DataFrame:
    """Remove the set ``s:<shop>`` a day after its last write while counts stream in (a
    trigger every 5 seconds); returns every removal with the number of members it removed."""
    state_dir, checkpoint_dir = _folders(spark, "key-expiries", state_dir, checkpoint_dir)
    sync = KeyExpiries(spark, state_dir, render("s:${shop}"), F.col("n").cast("string"), 86400)
    feed = stream_table(spark, table_path(source_dir, "count_changelog"), COUNT_CHANGELOG_SCHEMA)
    _drain_continuous(start_sync(feed, sync, checkpoint_dir))
    return sync.current()


def stream_sync_user_contacts(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                              checkpoint_dir: str | None = None) -> DataFrame:
    """The member-contacts sync run continuously, stopped once drained; returns the table."""
    state_dir, checkpoint_dir = _folders(spark, "user-contacts-stream", state_dir, checkpoint_dir)
    query, sync = run_user_contacts(spark, table_path(source_dir, "member_changes"),
                                    table_path(source_dir, "phone_ct"), state_dir,
                                    checkpoint_dir, available_now=False)
    _drain_continuous(query)
    return contacts_rows(sync)


def sync_active_areas_from_feed(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                checkpoint_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the active-areas table straight from the message feed's house and
    site change envelopes (no landed change logs needed); returns the table.
    Image fields the envelopes do not carry are NULL."""
    from changeflow.streaming.syncs import active_areas_feed_sync, envelope_feed
    state_dir, checkpoint_dir = _folders(spark, "active-areas-feed", state_dir, checkpoint_dir)
    sync = active_areas_feed_sync(spark, state_dir)
    feed = envelope_feed(spark, table_path(source_dir, "raw_feed"), max_files_per_trigger)
    run_until_drained(start_sync(feed, sync, checkpoint_dir, available_now=True))
    return active_areas_rows(sync)


def sync_user_contacts_from_feed(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                 checkpoint_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the member-contacts table straight from the message feed's member
    and member-phone change envelopes; returns the table."""
    from changeflow.streaming.syncs import (
        MEMBER_TOPIC, PHONE_TOPIC, envelope_feed, user_contacts_feed_sync,
    )
    state_dir, checkpoint_dir = _folders(spark, "user-contacts-feed", state_dir, checkpoint_dir)
    sync = user_contacts_feed_sync(spark, state_dir)
    feed = envelope_feed(spark, table_path(source_dir, "raw_feed"), max_files_per_trigger,
                         (MEMBER_TOPIC, PHONE_TOPIC))
    run_until_drained(start_sync(feed, sync, checkpoint_dir, available_now=True))
    return contacts_rows(sync)


def replay_daily_area_batches(spark: SparkSession, source_dir: str, first_day: str = "2026-03-02",
                              days: int = 30, state_dir: str | None = None,
                              snapshot_every: int = 20) -> DataFrame:
    """Replay the area change logs in daily batches through the incremental
    join: everything before ``first_day`` as batch 0, then one batch per UTC
    day, each applied to the target before the next.  Returns every day's net
    changes to the active-areas view: ``day, id, change, wms_wh_code``.

    This is the batch-by-batch form of
    :func:`changeflow.plans.areas.daily_area_change_batches`, which computes the
    same changes in one plan.
    """
    import datetime as dt

    from pyspark.sql import functions as F

    from changeflow.functions.columns import instant
    from changeflow.sources.tables import read_table

    state_dir = state_dir or work_folder(spark, "daily-replay")
    start = dt.date.fromisoformat(first_day)
    cuts = [instant(f"{start + dt.timedelta(days=i)} 00:00:00") for i in range(days + 1)]
    house = read_table(spark, source_dir, "house_changes").select(
        F.lit("house").alias("_src"), "seq", "op", F.col("before").alias("hb"), F.col("after").alias("ha"),
        "commit_time")
    site = read_table(spark, source_dir, "site_changes").select(
        F.lit("site").alias("_src"), "seq", "op", F.col("before").alias("sb"), F.col("after").alias("sa"),
        "commit_time")
    tagged = house.unionByName(site, allowMissingColumns=True)
    sync = active_areas_sync(spark, state_dir, snapshot_every).initialize()
    sync.process_batch(tagged.where(F.col("commit_time") < cuts[0]).drop("commit_time"), 0)
    for i in range(days):
        window = (F.col("commit_time") >= cuts[i]) & (F.col("commit_time") < cuts[i + 1])
        sync.process_batch(tagged.where(window).drop("commit_time"), i + 1)
    from pyspark.sql import Window
    versions = sync.target.all_batches().where(F.col("batch_id") <= days)
    # A key's target versions are at most one per batch, so this window is small per key.
    before = F.lag("_deleted").over(Window.partitionBy("_key").orderBy("batch_id"))
    changes = versions.withColumn("_existed", F.coalesce(~before, F.lit(False))).where(F.col("batch_id") >= 1)
    change = (F.when(F.col("_deleted"), F.lit("delete"))
              .when(F.col("_existed"), F.lit("update")).otherwise(F.lit("insert")))
    return changes.select(
        F.date_add(F.lit(start), (F.col("batch_id") - 1).cast("int")).alias("day"),
        F.col("_key").alias("id"), change.alias("change"),
        F.when(~F.col("_deleted"), F.col("_row.wms_wh_code")).alias("wms_wh_code"))
