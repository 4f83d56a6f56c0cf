"""Expiring keys: one batch or many in any order, with repeats and a replay, give what the SQL says."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from changeflow.functions.templates import render
from changeflow.sources.tables import read_table
from changeflow.streaming.expiries import STREAM_KEY_EXPIRIES_SQL, KeyExpiries
from changeflow.streaming.jobs import stream_key_expiries
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expiries_match_sql(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(stream_key_expiries(spark, source), duck(source), STREAM_KEY_EXPIRIES_SQL)


@pytest.mark.parametrize("in_order", [True, False])
def test_batches_in_any_order(spark, sf001, tmp_path, in_order):
    log = read_table(spark, sf001, "count_changelog")
    part = F.ntile(3).over(Window.orderBy("emitted_at")) - 1 if in_order else F.pmod(F.xxhash64("seq"), F.lit(3))
    log = log.withColumn("part", part).cache()
    # Keys of many shops and items, so that some get no write after their first batch.
    sync = KeyExpiries(spark, str(tmp_path), render("i:${item}"), F.col("n").cast("string"), 86400, snapshot_every=2).initialize()
    for batch_id in (0, 1, 1, 2):
        sync.process_batch(log.where(F.col("part") == batch_id).drop("part"), batch_id)
        if in_order and batch_id == 1:
            assert sync.removals.batch(1).count() > 0
    assert_same(sync.current(), duck(sf001), STREAM_KEY_EXPIRIES_SQL.replace("'s:' || shop", "'i:' || item"))
