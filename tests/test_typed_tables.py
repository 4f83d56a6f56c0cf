"""Typed tables from the feed: against SQL, and over batches that bring new columns and types."""

import json
import os

import pytest

from changeflow.streaming.jobs import land_feed_as_typed_tables
from changeflow.streaming.typed_tables import TYPED_COLUMNS_SQL, TypedTables
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_columns_match_sql(spark, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(land_feed_as_typed_tables(spark, source), duck(source), TYPED_COLUMNS_SQL)


def test_types_widen_and_earlier_values_stay(spark, tmp_path):
    # The images are made up for the test.
    batches = [[{"A": 1, "B": True, "C": None}, {"A": 2, "b": "x"}],
               [{"A": 2.5, "B": False, "D": {"k": [1, 2]}}, None],
               [{"A": 10 ** 30, "B": 7, "C": "text"}, {}]]
    tables = TypedTables(spark, str(tmp_path)).initialize()
    offset = 0
    for batch_id, images in enumerate(batches):
        rows = []
        for image in images:
            offset += 1
            rows.append(("server.db.t", 0, offset, None, "k", json.dumps({"op": "c", "after": image})))
        rows.append(("server.db.t", 0, -offset, None, "k", '{"op": "c", "aft'))
        feed = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, ingest_time timestamp, msg_key string, msg_value string")
        for _ in range(2 if batch_id == 1 else 1):  # one batch is run again
            tables.process_batch(feed, batch_id)
    assert {name: kind for name, (_, kind) in tables.column_types("db", "t").items()} == {
        "A": "double", "B": "string", "b": "string", "C": "string", "D": "string"}
    columns = [stored for stored, _ in (tables.column_types("db", "t")[name] for name in ("A", "B", "b", "C", "D"))]
    got = [tuple(row[c] for c in columns) for row in tables.table("db", "t").orderBy("_message.kafka_offset").collect()]
    assert got == [(1.0, "true", None, None, None), (2.0, None, "x", None, None), (2.5, "false", None, None, '{"k":[1,2]}'),
                   (1e30, "7", None, "text", None), (None, None, None, None, None)]
    assert tables.rejects.read(spark.createDataFrame([], "reason string").schema).count() == 3
