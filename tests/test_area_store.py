"""Active areas served from a key-value store: the calls of all batches leave what the SQL says."""

import json
import os
import time
import uuid

from pyspark.sql import functions as F

from changeflow.sources.tables import read_table
from changeflow.streaming.stores import KV_ACTIVE_AREAS_SQL, AreaStoreSync
from tests.oracle import duck


class RecordingClient:
    """Appends every call, with its time, to a file of its own."""

    def __init__(self, folder):
        self.out = open(os.path.join(folder, uuid.uuid4().hex), "a", encoding="utf-8")

    def _note(self, *call):
        self.out.write(json.dumps([time.time_ns(), *call]) + "\n")

    def hset(self, key, mapping):
        self._note("hset", key, mapping)

    def hdel(self, key, field):
        self._note("hdel", key, field)

    def delete(self, key):
        self._note("del", key, None)

    def close(self):
        self.out.close()


def _store(folder):
    """The store's content after all recorded calls, and how many fields each ``hset`` wrote."""
    calls = sorted((json.loads(line) for name in os.listdir(folder) for line in open(os.path.join(folder, name), encoding="utf-8")),
                   key=lambda call: call[0])
    store = {}
    for _, command, key, what in calls:
        if command == "hset":
            store.setdefault(key, {}).update(what)
        elif command == "hdel":
            store.get(key, {}).pop(what, None)
        else:
            store.pop(key, None)
    return {(key, field, value) for key, fields in store.items() for field, value in fields.items()}, calls


def test_store_follows_shuffled_batches_and_a_replay(spark, sf001, tmp_path):
    folder = tmp_path / "calls"
    folder.mkdir()
    house = read_table(spark, sf001, "house_changes").select(
        F.lit("house").alias("_src"), "seq", "op", F.col("before").alias("hb"), F.col("after").alias("ha"))
    site = read_table(spark, sf001, "site_changes").select(
        F.lit("site").alias("_src"), "seq", "op", F.col("before").alias("sb"), F.col("after").alias("sa"))
    feed = house.unionByName(site, allowMissingColumns=True).withColumn("part", F.pmod(F.xxhash64("seq"), F.lit(3)))
    sync = AreaStoreSync(spark, str(tmp_path / "state"), lambda: RecordingClient(str(folder))).initialize()
    for batch_id in (0, 1, 2, 2):
        sync.process_batch(feed.where(F.col("part") == batch_id).drop("part"), batch_id)
    got, calls = _store(folder)
    want = set(duck(sf001).sql(KV_ACTIVE_AREAS_SQL).fetchall())
    assert got == want == {tuple(row) for row in sync.current().collect()}
    assert max(len(call[3]) for call in calls if call[1] == "hset") == 7 and any(call[1] == "del" for call in calls)
