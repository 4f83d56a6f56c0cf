"""Decoding change envelopes into flat JSON events, on hand-written messages."""

import json

import pytest

from changeflow.plans.feed_jobs import json_change_events
from changeflow.sources.feed import split_feed

TOPIC = "srv.dbo.phone"


def _message(op, before, after, topic=TOPIC, offset=0):
    value = json.dumps({"before": before, "after": after, "op": op,
                        "source": {"ts_ms": 1772410059633, "commit_lsn": "0001", "change_lsn": "0001"}},
                       ensure_ascii=False)
    return (topic, 0, offset, None, "{}", value)


@pytest.fixture
def feed(spark):
    # Messages made up for the test, covering every decoding rule.
    rows = [
        _message("r", None, {"ID": 1, "PHONE": "P1"}, offset=1),
        _message("c", None, {"ID": 2, "PHONE": "P2"}, offset=2),
        _message("u", {"ID": 2, "PHONE": "P2"}, {"ID": 2, "PHONE": "P3"}, offset=3),
        _message("u", {"ID": 2, "PHONE": "P3"}, {"ID": 2, "PHONE": None}, offset=4),
        _message("d", {"ID": 1, "PHONE": "P1"}, None, offset=5),
        _message("c", None, {"ID": 3, "PHONE": "<冷&>"}, offset=6),
        _message("u", None, None, offset=7),
        _message("c", None, {"ID": 9}, topic="srv.phone", offset=8),
        _message("x", None, {"ID": 9}, offset=9),
        (TOPIC, 0, 10, None, "{}", None),
        (TOPIC, 0, 11, None, "{}", '{"before": null, "after": {"ID": 1'),
        _message("c", None, {"ID": 2, "PHONE": "P2"}, offset=2),
    ]
    import datetime as dt
    rows = [(t, p, o, dt.datetime(2026, 3, 2), k, v) for t, p, o, _, k, v in rows]
    return spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, "
                                       "ingest_time timestamp, msg_key string, msg_value string")


def test_flat_events(feed):
    events = {r["kafka_offset"]: json.loads(r["value"]) for r in json_change_events(feed, TOPIC).collect()}
    base = {"database": "dbo", "table": "phone"}
    assert events == {
        1: {**base, "type": "read", "data": {"ID": 1, "PHONE": "P1"}},
        2: {**base, "type": "insert", "data": {"ID": 2, "PHONE": "P2"}},
        3: {**base, "type": "update", "data": {"ID": 2, "PHONE": "P3"}},
        4: {**base, "type": "update", "data": {"ID": 2}},
        5: {**base, "type": "delete", "data": {"ID": 1, "PHONE": "P1"}},
        6: {**base, "type": "insert", "data": {"ID": 3, "PHONE": "<冷&>"}},
        7: {**base, "type": "update"},
    }


def test_rejects_with_reasons(feed, spark):
    _, bad = split_feed(feed)
    reasons = {(r["topic"], r["kafka_offset"]): r["reason"] for r in bad.collect()}
    assert reasons == {("srv.phone", 8): "short_topic", (TOPIC, 9): "unknown_op",
                       (TOPIC, 11): "bad_json"}


def test_python_transform_emits_any_number_of_rows(feed):
    import pyarrow as pa

    from changeflow.plans.feed_jobs import transform_feed_batches

    def phone_digits(batch):
        # One row per digit of each phone number: a made-up fan-out.
        offsets, digits = [], []
        for offset, data in zip(batch.column("kafka_offset").to_pylist(), batch.column("data").to_pylist()):
            phone = json.loads(data).get("PHONE") if data else None
            for ch in (phone or ""):
                if ch.isdigit():
                    offsets.append(offset)
                    digits.append(ch)
        yield pa.RecordBatch.from_arrays([pa.array(offsets, pa.int64()), pa.array(digits, pa.string())],
                                         names=["kafka_offset", "digit"])

    out = transform_feed_batches(feed, phone_digits, "kafka_offset bigint, digit string")
    got = sorted((r["kafka_offset"], r["digit"]) for r in out.collect())
    assert got == [(1, "1"), (2, "2"), (3, "3"), (5, "1")]


def test_queue_records_take_the_feed_shape(spark):
    import datetime as dt

    from changeflow.sources.feed import from_queue_records
    from changeflow.sources.tables import RAW_FEED_SCHEMA

    # One record shaped as a queue source delivers it, made up for the test.
    records = spark.createDataFrame(
        [(b'{"ID": 1}', b'{"op": "c"}', TOPIC, 3, 42, dt.datetime(2026, 3, 2), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int")
    shaped = from_queue_records(records)
    assert [f.name for f in shaped.schema.fields] == [f.name for f in RAW_FEED_SCHEMA.fields]
    row = shaped.first()
    assert (row["kafka_partition"], row["kafka_offset"], row["msg_key"]) == (3, 42, '{"ID": 1}')
