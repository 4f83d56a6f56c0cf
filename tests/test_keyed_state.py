"""Keyed state in parts: what a small batch opens, and counts that rise and fall."""

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from changeflow.plans.areas import AREA_COUNTS_BY_WAREHOUSE_SQL, active_areas
from changeflow.streaming import jobs
from changeflow.streaming.syncs import AreaCountsSync, active_areas_rows, active_areas_sync
from tests.oracle import assert_same, duck
from tests.test_join_scenario import SCHEMA, _house, _site
from tests.test_sync_properties import histories


def test_a_small_batch_opens_only_the_parts_of_its_keys(spark):
    root = tempfile.mkdtemp(prefix="parts-")
    sync = active_areas_sync(spark, root).initialize()
    log = [("house", i, "c", None, _house(i, f"S{i % 40}", "1"), None, None) for i in range(400)]
    log += [("site", 1000 + i, "c", None, None, None, _site(f"S{i}", "W1")) for i in range(40)]
    sync.process_batch(spark.createDataFrame(log, SCHEMA), 0)

    def part(store, key):
        values = spark.createDataFrame([(key,)], f"{store.part_by[0]} {store.schema[store.part_by[0]].dataType.simpleString()}")
        return values.select(store.part_of()).first()[0]

    # House 7 moves to site S8, and site S3 gets another warehouse: only these parts may be opened.
    at_s3 = [i for i in range(400) if i % 40 == 3]
    wanted = {"left": {part(sync.left_store, i) for i in [7, *at_s3]}, "target": {part(sync.target, i) for i in [7, *at_s3]},
              "right": {part(sync.right_store, c) for c in ("S3", "S8")}, "left-index": {part(sync.left_index, "S3")}}
    damaged = 0
    for store, parts in wanted.items():
        for folder, _, files in os.walk(f"{root}/{store}"):
            if "_part=" in folder and int(folder.rsplit("=", 1)[1]) not in parts:
                for name in files:
                    with open(os.path.join(folder, name), "wb") as out:
                        out.write(b"damaged on purpose, so that reading it fails")
                    damaged += 1
    assert damaged
    sync.process_batch(spark.createDataFrame([
        ("house", 2000, "u", _house(7, "S7", "1"), _house(7, "S8", "1"), None, None),
        ("site", 2001, "u", None, None, _site("S3", "W1"), _site("S3", "W2"))], SCHEMA), 1)
    changes = sync.changes_of_batch(1).select("_key", "_row.wh_code", "_row.wms_wh_code").collect()
    assert sorted(map(tuple, changes)) == sorted([(7, "S8", "W1")] + [(i, "S3", "W2") for i in at_s3])
    with pytest.raises(Exception):
        active_areas_rows(sync).count()


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories())
def test_counts_do_not_depend_on_batches(spark, history):
    log, labels, repeats, batches = history
    sync = AreaCountsSync(spark, tempfile.mkdtemp(prefix="counts-"), snapshot_every=2).initialize()
    for b in range(batches):
        rows = [r for r, lab, rep in zip(log, labels, repeats) if lab == b or (rep and lab < b)]
        batch = spark.createDataFrame(list(reversed(rows)), SCHEMA)
        sync.process_batch(batch, b)
        if b % 2:
            sync.process_batch(batch, b)  # a replay of the same batch
    whole = spark.createDataFrame(log, SCHEMA)
    house = whole.where("_src = 'house'").selectExpr("seq", "op", "hb AS before", "ha AS after")
    site = whole.where("_src = 'site'").selectExpr("seq", "op", "sb AS before", "sa AS after")
    want = active_areas(house, site).groupBy("wms_wh_code", "temperature_zone").agg(F.count("*")).collect()
    assert sorted(map(tuple, sync.current().collect()), key=repr) == sorted(map(tuple, want), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_match_sql(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(jobs.stream_area_counts_by_warehouse(spark, source), duck(source), AREA_COUNTS_BY_WAREHOUSE_SQL)
