"""The continuous syncs equal their views recomputed from scratch, whatever
the batch boundaries, arrival order, repeated delivery or restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from changeflow.plans import areas, contacts
from changeflow.sources.tables import table_path
from changeflow.streaming import jobs
from changeflow.streaming.syncs import (
    active_areas_rows, active_areas_sync, area_feed, claim_state, run_until_drained, start_sync,
)
from tests.oracle import assert_same, duck

SYNCS = {
    "active_areas": (jobs.sync_active_areas, areas.SYNC_ACTIVE_AREAS_SQL),
    "audited_areas": (jobs.sync_audited_areas, areas.SYNC_AUDITED_AREAS_SQL),
    "areas": (jobs.sync_areas, areas.SYNC_AREAS_SQL),
    "user_contacts": (jobs.sync_user_contacts, contacts.SYNC_USER_CONTACTS_SQL),
}


def _scale(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.mark.parametrize("name", sorted(SYNCS))
def test_sync_in_one_batch_matches_view(spark, name):
    job, sql = SYNCS[name]
    source = _scale("sf0.01")
    assert_same(job(spark, source), duck(source), sql)


@pytest.mark.parametrize("name", sorted(SYNCS))
def test_sync_ignores_keyless_changes_on_odd_rows(spark, name):
    # A change whose image lacks its key addresses no row of a keyed target.
    job, sql = SYNCS[name]
    source = _scale("odd")
    key = "id" if name in ("active_areas", "user_contacts") else "wh_code"
    assert_same(job(spark, source), duck(source), f"SELECT * FROM ({sql}) WHERE {key} IS NOT NULL")


def _split(source_dir, name, out_dir, parts, seed):
    """Land a table as ``parts`` files of rows in shuffled order, one copy of
    some rows delivered twice, so batches cut the log at arbitrary points."""
    table = pq.read_table(table_path(source_dir, name))
    import random
    rng = random.Random(seed)
    idx = list(range(table.num_rows))
    rng.shuffle(idx)
    idx += idx[: max(1, len(idx) // 50)]
    os.makedirs(out_dir, exist_ok=True)
    chunks = [idx[i::parts] for i in range(parts)]
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.take(pa.array(chunk)), path)
        paths.append(path)
    return paths


def test_active_areas_over_many_batches_with_restart(spark):
    source = _scale("sf0.01")
    work = tempfile.mkdtemp(prefix="sync-restart-")
    staged = os.path.join(work, "staged")
    house_all = _split(source, "house_changes", os.path.join(staged, "house"), 6, seed=7)
    site_all = _split(source, "site_changes", os.path.join(staged, "site"), 6, seed=8)
    house_dir, site_dir = os.path.join(work, "house"), os.path.join(work, "site")
    os.makedirs(house_dir)
    os.makedirs(site_dir)

    def land(paths, folder):
        for p in paths:
            os.link(p, os.path.join(folder, os.path.basename(p)))

    state, ckpt = os.path.join(work, "state"), os.path.join(work, "ckpt")
    land(house_all[:3], house_dir)
    land(site_all[:2], site_dir)
    sync = active_areas_sync(spark, state, snapshot_every=2)
    run_until_drained(start_sync(area_feed(spark, house_dir, site_dir, 1), sync, ckpt,
                                 available_now=True))
    land(house_all[3:], house_dir)
    land(site_all[2:], site_dir)
    sync = active_areas_sync(spark, state, snapshot_every=2)
    run_until_drained(start_sync(area_feed(spark, house_dir, site_dir, 1), sync, ckpt,
                                 available_now=True))
    assert_same(active_areas_rows(sync), duck(source), areas.SYNC_ACTIVE_AREAS_SQL)
    batches = sorted(int(d.split("=")[1]) for d in os.listdir(os.path.join(state, "target", "delta"))
                     if d.startswith("batch_id="))
    assert batches[-1] >= 5


def test_replayed_batch_leaves_target_unchanged(spark):
    source = _scale("sf0.01")
    work = tempfile.mkdtemp(prefix="sync-replay-")
    sync = active_areas_sync(spark, os.path.join(work, "state")).initialize()
    batch = area_feed(spark, table_path(source, "house_changes"), table_path(source, "site_changes"))
    from pyspark.sql import functions as F
    from changeflow.sources.tables import read_table
    house = read_table(spark, source, "house_changes").select(
        F.lit("house").alias("_src"), "seq", "op", F.col("before").alias("hb"), F.col("after").alias("ha"))
    site = read_table(spark, source, "site_changes").select(
        F.lit("site").alias("_src"), "seq", "op", F.col("before").alias("sb"), F.col("after").alias("sa"))
    tagged = house.unionByName(site, allowMissingColumns=True)
    half = F.pmod(F.xxhash64("seq"), F.lit(2))
    first, second = tagged.where(half == 0), tagged.where(half == 1)
    assert not first.isEmpty() and not second.isEmpty()
    sync.process_batch(first, 0)
    sync.process_batch(second, 1)
    before = sorted(map(tuple, active_areas_rows(sync).collect()), key=repr)
    sync.process_batch(second, 1)
    after = sorted(map(tuple, active_areas_rows(sync).collect()), key=repr)
    assert before == after
    assert_same(active_areas_rows(sync), duck(source), areas.SYNC_ACTIVE_AREAS_SQL)
    assert batch.isStreaming


def test_feed_driven_sync_over_many_batches(spark):
    from changeflow.plans.feed_jobs import FEED_ACTIVE_AREAS_SQL
    from changeflow.streaming.syncs import active_areas_feed_sync, envelope_feed

    source = _scale("sf0.01")
    work = tempfile.mkdtemp(prefix="feed-sync-")
    landing = os.path.join(work, "feed")
    _split(source, "raw_feed", landing, 4, seed=11)
    sync = active_areas_feed_sync(spark, os.path.join(work, "state"), snapshot_every=2)
    run_until_drained(start_sync(envelope_feed(spark, landing, 1), sync, os.path.join(work, "ckpt"),
                                 available_now=True))
    assert_same(active_areas_rows(sync), duck(source), FEED_ACTIVE_AREAS_SQL)


def test_a_second_checkpoint_cannot_use_old_state(spark):
    source, work = _scale("sf0.001"), tempfile.mkdtemp(prefix="owner-")

    def start(checkpoint):
        feed = area_feed(spark, table_path(source, "house_changes"), table_path(source, "site_changes"))
        sync = active_areas_sync(spark, f"{work}/state")
        run_until_drained(start_sync(feed, sync, f"{work}/{checkpoint}", available_now=True))

    start("first")
    start("first")
    with pytest.raises(ValueError, match="belongs to the checkpoint"):
        start("second")


def test_a_claim_cut_short_does_not_block_the_next_start(spark, tmp_path):
    (tmp_path / "owner" / "batch_id=0" / "attempt=0").mkdir(parents=True)  # written without its success mark
    for _ in range(2):
        claim_state(spark, str(tmp_path), "/progress/a")
    with pytest.raises(ValueError, match="belongs to the checkpoint /progress/a"):
        claim_state(spark, str(tmp_path), "/progress/b")
