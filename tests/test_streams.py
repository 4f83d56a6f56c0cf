"""Streaming behaviour: daily replay through the maintained join equals the
per-day view changes; phone update halves split across batches; the JSON
folder feed across stops; JDBC delivery of a replayed batch."""

import datetime as dt
import os
import tempfile

import pytest

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from changeflow.functions.columns import instant
from changeflow.plans import areas, contacts, feed_jobs
from changeflow.sources.tables import read_table, table_path
from changeflow.streaming.feeds import start_json_feed_to_folder
from changeflow.streaming.jobs import run_user_contacts
from changeflow.streaming.syncs import contacts_rows, run_until_drained
from tests.oracle import assert_same, duck


def _scale(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _tagged(spark, source):
    house = read_table(spark, source, "house_changes").select(
        F.lit("house").alias("_src"), "seq", "op", F.col("before").alias("hb"), F.col("after").alias("ha"),
        "commit_time")
    site = read_table(spark, source, "site_changes").select(
        F.lit("site").alias("_src"), "seq", "op", F.col("before").alias("sb"), F.col("after").alias("sa"),
        "commit_time")
    return house.unionByName(site, allowMissingColumns=True)


def test_daily_replay_matches_daily_view_changes(spark):
    from changeflow.streaming.jobs import replay_daily_area_batches

    source = _scale("sf0.001")
    days = 6
    replayed = [tuple(r) for r in replay_daily_area_batches(spark, source, days=days,
                                                             snapshot_every=3).collect()]
    want = [tuple(r) for r in areas.daily_area_change_batches(spark, source, days=days).collect()]
    assert sorted(replayed, key=repr) == sorted(want, key=repr)


def test_phone_update_halves_in_different_batches(spark):
    source = _scale("sf0.01")
    work = tempfile.mkdtemp(prefix="halves-")
    phones = pq.read_table(table_path(source, "phone_ct"))
    members = pq.read_table(table_path(source, "member_changes"))
    folders = {n: os.path.join(work, n) for n in ("member", "phone")}
    for f in folders.values():
        os.makedirs(f)
    pq.write_table(members, os.path.join(folders["member"], "part-000.parquet"))
    # Old images first, new images in a later file: every update is cut in two.
    for i, ops in enumerate(([1, 2, 3], [4])):
        mask = pc.is_in(phones["operation"], value_set=pa.array(ops, "int32"))
        pq.write_table(phones.filter(mask), os.path.join(folders["phone"], f"part-{i:03d}.parquet"))
    query, sync = run_user_contacts(spark, folders["member"], folders["phone"],
                                    os.path.join(work, "state"), os.path.join(work, "ckpt"),
                                    available_now=True, max_files_per_trigger=1)
    run_until_drained(query)
    assert_same(contacts_rows(sync), duck(source), contacts.SYNC_USER_CONTACTS_SQL)


def test_json_folder_feed_across_stops(spark):
    source = _scale("sf0.01")
    work = tempfile.mkdtemp(prefix="json-restart-")
    feed = pq.read_table(table_path(source, "raw_feed"))
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    parts = 5
    for i in range(parts):
        idx = pa.array(list(range(i, feed.num_rows, parts)))
        pq.write_table(feed.take(idx), os.path.join(work, f"part-{i:03d}.parquet"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for i in range(parts):
        os.link(os.path.join(work, f"part-{i:03d}.parquet"), os.path.join(landing, f"part-{i:03d}.parquet"))
        if i % 2 == 0:
            query = start_json_feed_to_folder(spark, landing, out, ckpt, "wms_src.dbo.member_phone",
                                              available_now=True, max_files_per_trigger=1)
            run_until_drained(query)
    query = start_json_feed_to_folder(spark, landing, out, ckpt, "wms_src.dbo.member_phone",
                                      available_now=True)
    run_until_drained(query)
    assert_same(spark.read.parquet(out), duck(source), feed_jobs.STREAM_CHANGES_AS_JSON_SQL,
                json_cols=("value",))


def test_json_folder_feed_takes_few_batches_for_many_files(spark, tmp_path):
    from changeflow.streaming.jobs import resume_json_feed_after_stop

    spark.read.parquet(table_path(_scale("sf0.001"), "raw_feed")).repartition(9).write.parquet(table_path(str(tmp_path), "raw_feed"))
    found = resume_json_feed_after_stop(spark, str(tmp_path), checkpoint_dir=str(tmp_path / "progress"))
    assert_same(found, duck(_scale("sf0.001")), feed_jobs.STREAM_CHANGES_AS_JSON_SQL, json_cols=("value",))
    assert len([name for name in os.listdir(tmp_path / "progress" / "commits") if name.isdigit()]) <= 4


def test_a_late_message_still_comes_out_once(spark):
    """A message that lands hours after newer ones, and a copy of an earlier one."""
    from changeflow.streaming.feeds import read_printed_feed, start_json_feed

    source, work = _scale("sf0.01"), tempfile.mkdtemp(prefix="late-")
    feed = (spark.read.parquet(table_path(source, "raw_feed")).where("topic = 'wms_src.dbo.house_info'")
            .where("get_json_object(msg_value, '$.op') is not null").dropDuplicates(["kafka_partition", "kafka_offset"])
            .orderBy("ingest_time").limit(40))
    rows = feed.orderBy("ingest_time").collect()
    for landed in (rows[10:30], rows[30:], rows[:10] + rows[12:14]):
        spark.createDataFrame(landed, feed.schema).coalesce(1).write.mode("append").parquet(f"{work}/feed")
        run_until_drained(start_json_feed(spark, f"{work}/feed", f"{work}/lines", f"{work}/ckpt", "wms_src.dbo.house_info",
                                          as_text=True, available_now=True))
    assert read_printed_feed(spark, f"{work}/lines").count() == len(rows) == 40


def test_printed_feed_holds_every_change_in_full(spark):
    from changeflow.plans.feed_jobs import PRINT_CHANGES_AS_JSON_SQL
    from changeflow.streaming.jobs import print_changes_as_json

    for scale in ("sf0.01", "odd"):
        source = _scale(scale)
        assert_same(print_changes_as_json(spark, source), duck(source), PRINT_CHANGES_AS_JSON_SQL)


def test_initial_load_writes_target_and_positions(spark):
    source = _scale("sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="initial-"), "areas")
    areas.initial_load_active_areas(spark, source, target=target)
    assert_same(spark.read.parquet(target), duck(source), areas.INITIAL_LOAD_ACTIVE_AREAS_SQL)
    positions = areas.snapshot_positions(spark, source)
    con = duck(source)
    for table in ("house_changes", "site_changes"):
        want = con.sql(f"SELECT max(seq) FROM {table} WHERE op = 'r'").fetchall()[0][0]
        assert positions[table] == want
