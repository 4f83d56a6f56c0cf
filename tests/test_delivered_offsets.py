"""Spans of delivered offsets: every message once in any order of landing, and state as large as the gaps."""

import random

import pytest
from pyspark.sql import functions as F

from changeflow.streaming.delivered import DeliveredOffsets

FEED = "topic string, kafka_partition int, kafka_offset long, msg_value string"


def _deliver(offsets, batch, batch_id):
    marked = offsets.mark(batch, batch_id).persist()
    messages = [(r.topic, r.kafka_partition, r.kafka_offset) for r in offsets.messages(marked).collect()]
    offsets.record(marked, batch_id)
    marked.unpersist()
    return messages


def _runs(ids):
    """Unbroken runs of offsets, by walking over all of them."""
    runs = []
    for topic, part, offset in sorted(ids):
        if runs and runs[-1][:2] == [topic, part] and runs[-1][3] + 1 == offset:
            runs[-1][3] = offset
        else:
            runs.append([topic, part, offset, offset])
    return sorted(map(tuple, runs))


def test_every_message_comes_out_once(spark, tmp_path):
    rng = random.Random(5)
    # One partition holds most messages; offsets 50 to 59 never land.
    ids = [("a", 0, i) for i in range(400) if not 50 <= i < 60] + [("a", 1, i) for i in range(7, 40)] + [("b", 0, 3)]
    landed = ids + rng.choices(ids, k=150)
    rng.shuffle(landed)
    offsets, seen = DeliveredOffsets(spark, str(tmp_path)), []
    for batch_id in range(4):
        part = landed[batch_id::4]
        batch = spark.createDataFrame([(*i, "{}") for i in part], FEED)
        fresh = _deliver(offsets, batch, batch_id)
        assert sorted(fresh) == sorted(set(part) - set(seen))
        if batch_id == 2:  # run again, as after a failure
            assert sorted(_deliver(DeliveredOffsets(spark, str(tmp_path)), batch, batch_id)) == sorted(fresh)
        seen += fresh
        assert sorted(map(tuple, offsets.spans(batch_id).collect())) == _runs(seen)
    assert sorted(seen) == sorted(ids) and offsets.spans(3).count() == 4


def test_messages_without_ids_and_empty_batches(spark, tmp_path):
    offsets = DeliveredOffsets(spark, str(tmp_path))
    odd = spark.createDataFrame([("a", 0, None, "x"), ("a", 0, None, "x"), (None, None, 0, "y"), ("a", 0, 0, "z")], FEED)
    assert len(_deliver(offsets, odd, 0)) == 3
    assert _deliver(offsets, odd.where(F.lit(False)), 1) == []
    assert _deliver(offsets, odd, 2) == []


def test_a_feed_does_not_go_on_without_its_spans(spark, tmp_path):
    with pytest.raises(ValueError, match="output folder"):
        DeliveredOffsets(spark, str(tmp_path)).spans(3)
